"""Dashboard queries: the enriched view, filters, slices, KPIs and flagged lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.ml.models import score
from fraudlens.operators import slices
from fraudlens.operators.enrichment import VIEW_NAME, define_view, filter_scorable
from fraudlens.operators.ordering import with_bounded_rank
from fraudlens.operators.slices import ALL, SLICE_ROWS, Request
from fraudlens.operators.spend import daily_spend, daily_spend_per_filter_option
from fraudlens.plans.dashboard import DEFAULT_REQUEST, refresh_dashboard
from fraudlens.plans.spend_table import (
    DAILY_SPEND,
    build_spend_table,
    refresh_spend_table,
)
from fraudlens.queries.inputs import load_saved_model, scored_view, stored_view
from fraudlens.runtime import union_all
from fraudlens.sources.tables import DataFolder
from fraudlens.sources.warehouse import Warehouse

# The last two return no rows: filters require an exact match, and values are never parsed as SQL.
SAMPLE_REQUESTS = (
    Request("Fuel", "web", 6000),
    Request("Tolls", ALL, 10_000),
    Request("", "in_app", 100),
    Request("fuel", None, 2000),
    Request("Fuel' OR '1'='1", None, 2000),
)


def _read_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("txns")


def enriched_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with merchant attributes and features from the `enriched_txns` view."""
    data = DataFolder(spark, data_dir)
    txns_table, merchants_table = (
        f"parquet.`{data.path(name)}`" for name in ("txns", "merchants")
    )
    define_view(spark, VIEW_NAME, txns_table, merchants_table, temporary=True)
    return spark.table(VIEW_NAME)


def filter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct category-channel pairs in the transactions."""
    return slices.occurring_pairs(stored_view(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the category and channel filters."""
    return slices.option_lists(stored_view(spark, data_dir))


def latest_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2,000 transactions with features and recency rank, without the label."""
    latest_df = slices.latest(
        stored_view(spark, data_dir), Request(), _read_txns(spark, data_dir)
    )
    return with_bounded_rank(latest_df, slices.newest_first())


def filtered_txns(
    spark: SparkSession, data_dir: str, requests: Sequence[Request] = SAMPLE_REQUESTS
) -> DataFrame:
    """Run dashboard requests, numbered from 1, as parameterised SQL and union the results."""
    stored_view(spark, data_dir).createOrReplaceTempView("requested_txns")
    results = enumerate(slices.query_view(spark, "requested_txns", requests), start=1)
    return union_all(
        df.select(F.lit(request_no).alias("request_no"), "*")
        for request_no, df in results
    )


def slice_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend for the latest 6,000 Fuel transactions; the oldest day may be partial."""
    request = Request(category="Fuel", limit=SLICE_ROWS)
    latest_df = slices.latest(
        stored_view(spark, data_dir), request, _read_txns(spark, data_dir)
    )
    return daily_spend(latest_df).drop("row_count")


def flagged_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 highest-scoring flagged payments among the latest 6,000."""
    scorable_df = filter_scorable(stored_view(spark, data_dir))
    latest_df = slices.latest(scorable_df, DEFAULT_REQUEST, _read_txns(spark, data_dir))
    return slices.flagged_list(score(latest_df, load_saved_model(spark, data_dir)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job with the default request and return its KPIs."""
    data = DataFolder(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return refresh_dashboard(
        data.table("txns"), data.table("merchants"), model, warehouse
    )


def kpis_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs over the latest 6,000 rows of each filter combination."""
    return slices.kpis_per_choice(scored_view(spark, data_dir))


def daily_spend_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend over the full history for each filter combination."""
    return daily_spend_per_filter_option(stored_view(spark, data_dir))


def flagged_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 flagged payments by score over the full history per filter combination."""
    return slices.flagged_per_choice(scored_view(spark, data_dir))


def daily_spend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily spend table from stored transactions, then refresh it with the feed."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    txns = data.table("txns")
    merchants = data.table("merchants")
    build_spend_table(txns, merchants, warehouse)
    refresh_spend_table(data.table("txn_feed"), txns, merchants, warehouse)
    return warehouse.table(DAILY_SPEND)
