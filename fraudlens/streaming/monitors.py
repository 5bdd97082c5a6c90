"""Streaming jobs that maintain running aggregates and top-N tables over the live feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.ml.decisions import slider_counts, slider_table
from fraudlens.ml.models import DEFAULT_THRESHOLD, FraudModel, score
from fraudlens.ml.preprocessing import with_label
from fraudlens.operators.enrichment import filter_scorable
from fraudlens.operators.history import vehicle_totals
from fraudlens.operators.ordering import take_ordered, with_bounded_rank
from fraudlens.operators.slices import SLICE_ROWS, newest_first
from fraudlens.operators.spend import VALID_SPEND_CONDITION, daily_spend
from fraudlens.schema import TIMESTAMP
from fraudlens.sources.warehouse import Warehouse
from fraudlens.streaming.feed import Feed
from fraudlens.streaming.sinks import (
    append_to_table,
    for_each_batch,
    maintain_summary_table,
)

DAILY_SPEND = "live_daily_spend"
HOURLY_FLAGS = "live_hourly_flags"
LATE_PAYMENTS = "live_late_payments"
METRICS = "live_metrics"
RECENT = "live_recent"
VEHICLE_STATE = "live_vehicle_state"
VEHICLE_CHANGES = "live_vehicle_changes"

_SCORING_INPUT_COLUMNS = (
    "merchant_id",
    "txn_ts",
    "amount",
    "latitude",
    "longitude",
    "channel",
)
_RECENT_COLUMNS = (
    "txn_id",
    "txn_ts",
    "merchant_name",
    "category",
    "channel",
    "amount",
    "proba",
    "pred",
)


def track_daily_spend(
    feed: Feed, merchants: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Maintain `live_daily_spend` by event date and category, including late payments."""
    view = feed.view(
        merchants, "merchant_id", "txn_ts", "amount", where=VALID_SPEND_CONDITION
    )
    return maintain_summary_table(
        daily_spend(view, "category"), feed, warehouse, DAILY_SPEND
    )


def track_hourly_flags(
    feed: Feed,
    merchants: DataFrame,
    warehouse: Warehouse,
    model: FraudModel,
    threshold: float = DEFAULT_THRESHOLD,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain hourly flag rates in `live_hourly_flags` and late rows in `live_late_payments`.

    Lateness is computed per row as `received_at` minus `txn_ts`. With a watermark, one clock
    running ahead could cause other payments to be treated as late.
    """
    is_late = F.col("received_at") - F.col("txn_ts") > allowed_lateness
    view = feed.view(merchants, *_SCORING_INPUT_COLUMNS, "received_at")
    by_hour = score(view, model, threshold).groupBy(F.window("txn_ts", "1 hour"))
    counts = by_hour.agg(
        F.count_if(~is_late).alias("row_count"),
        F.count_if(~is_late & (F.col("pred") == 1)).alias("flagged"),
        F.count_if(is_late).alias("late_rows"),
    )
    hourly_df = counts.select(
        F.col("window.start").alias("hour_start"),
        "row_count",
        "flagged",
        F.try_divide(100 * F.col("flagged"), "row_count").alias("flag_rate_pct"),
        "late_rows",
    )
    late_df = filter_scorable(feed.view(merchants, where=is_late))
    return (
        maintain_summary_table(hourly_df, feed, warehouse, HOURLY_FLAGS),
        append_to_table(late_df, feed, warehouse, LATE_PAYMENTS),
    )


def track_metrics(
    feed: Feed, merchants: DataFrame, warehouse: Warehouse, model: FraudModel
) -> StreamingQuery:
    """Maintain classification metrics for each slider threshold in `live_metrics`."""
    view = feed.view(merchants, *_SCORING_INPUT_COLUMNS, "is_fraud")
    counts = slider_counts(with_label(score(view, model)))
    return maintain_summary_table(counts, feed, warehouse, METRICS, finish=slider_table)


def track_recent(
    feed: Feed,
    merchants: DataFrame,
    warehouse: Warehouse,
    model: FraudModel,
    threshold: float = DEFAULT_THRESHOLD,
    limit: int = SLICE_ROWS,
) -> StreamingQuery:
    """Maintain the latest `limit` scored payments in `live_recent`, with their rank in `place`.

    No deduplication state is needed: a duplicate is either in the table or too old to qualify.
    Once the table is full, payments older than its last row are filtered out before the shuffle.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        current_df = warehouse.table(RECENT)
        if (
            cutoff := current_df.filter(F.col("place") == limit)
            .selectExpr("string(txn_ts)")
            .first()
        ):
            batch_df = batch_df.filter(
                F.col("txn_ts") >= F.lit(cutoff[0]).cast(TIMESTAMP)
            )
        merged_df = batch_df.unionByName(current_df.drop("place")).dropDuplicates(
            ["txn_id"]
        )
        latest_df = take_ordered(merged_df, newest_first(), limit)
        warehouse.replace({RECENT: with_bounded_rank(latest_df, newest_first())})

    scored_df = score(
        feed.enriched(feed.deliveries(*_SCORING_INPUT_COLUMNS), merchants),
        model,
        threshold,
    )
    output_df = scored_df.select(*_RECENT_COLUMNS)
    warehouse.create(RECENT, output_df.withColumn("place", F.lit(1)).schema)
    return for_each_batch(output_df, feed, warehouse, RECENT, write_batch)


def track_vehicles(
    feed: Feed, warehouse: Warehouse, compact_every: int = 100
) -> StreamingQuery:
    """Maintain one row per vehicle in `live_vehicle_state` with its totals and latest payment.

    Each batch only appends updated rows to `live_vehicle_changes`. The state view selects the row
    with the highest payment count per vehicle, so replays are idempotent. Compaction removes
    superseded rows every `compact_every` batches.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        warehouse.append(VEHICLE_CHANGES, updates_df)
        warehouse.spark.catalog.refreshTable(changelog)
        if (batch_id + 1) % compact_every == 0:
            warehouse.replace({VEHICLE_CHANGES: warehouse.table(VEHICLE_STATE)})

    totals = vehicle_totals(
        feed.payments("vehicle_id", "merchant_id", "txn_ts", "amount")
    )
    changelog, state_view = map(warehouse.qualified, (VEHICLE_CHANGES, VEHICLE_STATE))
    warehouse.create(VEHICLE_CHANGES, totals.schema)
    warehouse.spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {state_view} AS SELECT newest.*
        FROM (SELECT max_by(struct(*), row_count) AS newest FROM {changelog} GROUP BY vehicle_id)
        """)
    return for_each_batch(
        totals, feed, warehouse, VEHICLE_STATE, write_batch, mode="update"
    )
