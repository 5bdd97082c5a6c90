"""Validate live payments and append the valid ones to the transactions table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.coercion import concat_true_condition_names
from fraudlens.operators.joins import filter_new_rows, semi_join
from fraudlens.operators.validation import look_up_parents, value_faults
from fraudlens.plans.reloading import keep_view_current
from fraudlens.schema import TXNS, ColumnRules
from fraudlens.sources.tables import Tables
from fraudlens.sources.warehouse import Warehouse
from fraudlens.streaming.feed import Feed
from fraudlens.streaming.sinks import for_each_batch, with_materialised_batch

QUARANTINE = "feed_quarantine"

_VIEW_REFRESH_INTERVAL = 1000


def _find_rejected_payments(
    batch_df: DataFrame, tables: Tables, rules: ColumnRules
) -> DataFrame:
    """Return rejected payments with the first matching `outcome` and the rejection `reasons`."""
    parents = {parent: tables[parent] for parent in TXNS.parents}
    df, foreign_key_errors = look_up_parents(
        batch_df, parents, ["txn_id"], source=batch_df
    )
    existing_ids = semi_join(tables[TXNS].select("txn_id"), batch_df, "txn_id")
    df = df.join(existing_ids.withColumn("taken", F.lit(True)), "txn_id", "left")
    value_errors = value_faults(TXNS, rules)
    outcome = (
        F.when(F.col("taken"), "already_stored")
        .when(F.greatest(*value_errors.values()), "invalid")
        .when(F.greatest(*foreign_key_errors.values()), "unknown_parent")
    )
    reasons = concat_true_condition_names(value_errors | foreign_key_errors)
    checked_df = df.select(
        *batch_df.columns, outcome.alias("outcome"), reasons.alias("reasons")
    )
    return checked_df.dropna(subset="outcome")


def ingest(feed: Feed, warehouse: Warehouse, rules: ColumnRules) -> StreamingQuery:
    """Append valid payments to the transactions table and write the rest to `feed_quarantine`.

    Each batch's quarantine partition is committed first and never rewritten. A replay skips
    validation, which would reject its own rows as already stored, and appends only missing rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = warehouse.stored()
        is_replay = warehouse.has_batch(QUARANTINE, batch_id)
        if not is_replay:
            warehouse.put_batch(
                QUARANTINE, batch_id, _find_rejected_payments(batch_df, tables, rules)
            )
        valid_df = batch_df.join(
            warehouse.batch(QUARANTINE, batch_id), "txn_id", "left_anti"
        )
        warehouse.append(
            TXNS.name,
            (
                filter_new_rows(valid_df, tables[TXNS], "txn_id")
                if is_replay
                else valid_df
            ),
        )
        if batch_id % _VIEW_REFRESH_INTERVAL == 0:
            keep_view_current(warehouse)

    return for_each_batch(
        feed.payments(),
        feed,
        warehouse,
        "ingest",
        with_materialised_batch(feed.spark, write_batch),
    )
