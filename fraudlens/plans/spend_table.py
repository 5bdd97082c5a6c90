"""Incrementally maintain `daily_spend` by day and category, including late-arriving payments."""

from bisect import bisect

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import total, sum_amounts
from fraudlens.operators.enrichment import enrich
from fraudlens.operators.joins import filter_new_rows
from fraudlens.operators.spend import filter_valid_spend, daily_spend
from fraudlens.schema import PERIOD, TXNS
from fraudlens.sources.warehouse import Warehouse

DAILY_SPEND = "daily_spend"
ARRIVALS = "daily_spend_arrivals"


def _aggregate_spend(
    payments_df: DataFrame, merchants: DataFrame, profile: DataFrame
) -> DataFrame:
    """Aggregate spend by day and category, with a separate count of the rows marked `added`."""
    view_df = enrich(payments_df, merchants, keep=["added"], profile=profile)
    return (
        daily_spend(view_df, "category", "added")
        .groupBy("date", "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_amounts("amount_spent").alias("amount_spent"),
            total(F.when(F.col("added"), F.col("row_count"))).alias("rows_added"),
        )
    )


def build_spend_table(
    txns: DataFrame, merchants: DataFrame, warehouse: Warehouse
) -> None:
    """Fully rebuild the daily spend table from the stored transactions."""
    totals_df = _aggregate_spend(
        txns.withColumn("added", F.lit(False)), merchants, profile=txns
    )
    warehouse.replace(
        {ARRIVALS: txns.select(TXNS.columns).limit(0), DAILY_SPEND: totals_df}
    )


def refresh_spend_table(
    feed: DataFrame, txns: DataFrame, merchants: DataFrame, warehouse: Warehouse
) -> None:
    """Recompute spend for the transaction dates in `feed`, leaving other dates unchanged.

    Each date covers its stored transactions plus any rows from this or an earlier feed that are
    not in `txns`; `rows_added` counts the latter. Recomputing totals instead of incrementing them
    makes the refresh idempotent. When `txns` is `warehouse.history.rows()`, only keys are read
    for the other dates.
    """
    incoming_df = (
        filter_valid_spend(feed).select(TXNS.columns).dropDuplicates(["txn_id"])
    )
    warehouse.append(
        ARRIVALS, incoming_df.join(warehouse.table(ARRIVALS), "txn_id", "left_anti")
    )

    txn_date = F.to_date("txn_ts").cast("string")
    affected_dates = [
        date
        for (date,) in filter_valid_spend(feed).select(txn_date).distinct().collect()
    ]
    added_df = filter_new_rows(
        warehouse.table(ARRIVALS).filter(txn_date.isin(affected_dates)), txns, "txn_id"
    )
    stored_df = txns.filter(txn_date.isin(affected_dates))
    if PERIOD in txns.columns:
        period = F.col(PERIOD).cast("string")
        period_starts = [
            "",
            *sorted(
                row[0] for row in txns.select(period).dropna().distinct().collect()
            ),
        ]
        stored_df = stored_df.filter(
            period.isin(
                [
                    period_starts[bisect(period_starts, date) - 1]
                    for date in affected_dates
                ]
            )
        )
    stored_df = stored_df.select(*TXNS.columns, F.lit(False).alias("added"))
    payments_df = stored_df.unionByName(added_df.withColumn("added", F.lit(True)))
    recomputed_df = _aggregate_spend(
        payments_df, merchants, stored_df.unionByName(feed, allowMissingColumns=True)
    )
    unchanged_df = warehouse.table(DAILY_SPEND).filter(
        ~F.col("date").cast("string").isin(affected_dates)
    )
    warehouse.replace({DAILY_SPEND: unchanged_df.unionByName(recomputed_df)})
