"""Trial runs of the streaming jobs: each consumes the data folder's feed and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.rules import FraudRules
from fraudlens.operators.joins import semi_join
from fraudlens.queries.inputs import COLUMN_RULES, load_saved_model, trial_warehouse
from fraudlens.schema import STORED_TABLES
from fraudlens.sources.tables import DataFolder
from fraudlens.sources.warehouse import Warehouse
from fraudlens.streaming import monitors, payments
from fraudlens.streaming.feed import Feed
from fraudlens.streaming.ingest import QUARANTINE, ingest
from fraudlens.streaming.sinks import await_queries


def _feed(spark: SparkSession, data_dir: str) -> Feed:
    data_folder = DataFolder(spark, data_dir)
    return Feed(spark, data_folder.path("txn_feed"), history=data_folder.table("txns"))


def _set_up_stream(
    spark: SparkSession, data_dir: str
) -> tuple[Feed, DataFrame, Warehouse]:
    merchants_df = DataFolder(spark, data_dir).table("merchants")
    return _feed(spark, data_dir), merchants_df, Warehouse.scratch(spark)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed transaction's ingestion outcome: appended, or its quarantine reason."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = trial_warehouse(data_folder, *STORED_TABLES)
    await_queries(ingest(_feed(spark, data_dir), warehouse, COLUMN_RULES))
    quarantined_df = warehouse.table(QUARANTINE).select("txn_id", "outcome", "is_fraud")
    stored_df = semi_join(
        warehouse.table("txns"), data_folder.table("txn_feed"), "txn_id"
    )
    appended_df = stored_df.join(quarantined_df, "txn_id", "left_anti").withColumn(
        "outcome", F.lit("appended")
    )
    return quarantined_df.unionByName(appended_df.select(quarantined_df.columns))


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed transactions with merchant details and features."""
    feed, merchants_df, warehouse = _set_up_stream(spark, data_dir)
    await_queries(payments.enrich_live(feed, merchants_df, warehouse))
    return warehouse.table(payments.ENRICHED)


def stream_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed transaction with the active model, or report why it was skipped."""
    feed, merchants_df, warehouse = _set_up_stream(spark, data_dir)
    await_queries(
        payments.score_live(
            feed, merchants_df, warehouse, load_saved_model(spark, data_dir)
        )
    )
    scores_df = warehouse.table(payments.SCORES)
    scored_df = scores_df.select(
        "txn_id", F.lit("scored").alias("status"), "proba", "pred"
    )
    unscored_df = warehouse.table(payments.UNSCORED).select("txn_id", "status")
    return scored_df.unionByName(unscored_df, allowMissingColumns=True)


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each fraud rule that a streamed transaction triggers."""
    feed, merchants_df, warehouse = _set_up_stream(spark, data_dir)
    await_queries(payments.alert_live(feed, merchants_df, warehouse, FraudRules()))
    return warehouse.table(payments.ALERTS)


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed spend by day and category."""
    feed, merchants_df, warehouse = _set_up_stream(spark, data_dir)
    await_queries(monitors.track_daily_spend(feed, merchants_df, warehouse))
    return warehouse.table(monitors.DAILY_SPEND)


def stream_hourly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly flag rate, counting transactions over 24 hours late separately."""
    feed, merchants_df, warehouse = _set_up_stream(spark, data_dir)
    await_queries(
        *monitors.track_hourly_flags(
            feed, merchants_df, warehouse, load_saved_model(spark, data_dir)
        )
    )
    return warehouse.table(monitors.HOURLY_FLAGS)


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream's ROC and precision-recall points for each threshold slider value."""
    feed, merchants_df, warehouse = _set_up_stream(spark, data_dir)
    await_queries(
        monitors.track_metrics(
            feed, merchants_df, warehouse, load_saved_model(spark, data_dir)
        )
    )
    return warehouse.table(monitors.METRICS).drop("flagged_amount", "missed_amount")


def stream_recent_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 6,000 streamed transactions with their scores."""
    feed, merchants_df, warehouse = _set_up_stream(spark, data_dir)
    await_queries(
        monitors.track_recent(
            feed, merchants_df, warehouse, load_saved_model(spark, data_dir)
        )
    )
    return warehouse.table(monitors.RECENT)


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's running totals and latest streamed transaction."""
    warehouse = Warehouse.scratch(spark)
    await_queries(monitors.track_vehicles(_feed(spark, data_dir), warehouse))
    return warehouse.table(monitors.VEHICLE_STATE)
