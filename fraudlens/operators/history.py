"""Compute chronological transaction history, per vehicle and across the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.formatting import format_padded_key
from fraudlens.functions.numeric import sum_amounts
from fraudlens.operators.joins import lookup_join
from fraudlens.operators.ordering import running_totals, with_rank
from fraudlens.runtime import map_concurrently
from fraudlens.schema import (
    MERCHANTS,
    MONEY_TOTAL,
    STORED_TABLES,
    TXNS,
    VEHICLES,
    Table,
)
from fraudlens.sources.scratch import materialise
from fraudlens.sources.tables import Tables

TIME_ORDER = ("txn_ts", "txn_id")

# Prefix and minimum number of digits for each table's sequential keys.
KEY_FORMATS = {VEHICLES: ("V", 4), MERCHANTS: ("M", 4), TXNS: ("T", 6)}


def vehicle_timelines(txns: DataFrame) -> DataFrame:
    """Return each payment's per-vehicle sequence number, time since the last and running spend."""
    payments = txns.select("txn_id", "vehicle_id", "txn_ts", "amount")
    history = running_totals(
        payments,
        within=["vehicle_id"],
        order=TIME_ORDER,
        totals={"seq": F.lit(1), "running_spend": F.col("amount")},
        previous={"previous_ts": F.col("txn_ts")},
    )
    # Subtraction uses timezone-naive time; timestamp_diff would apply daylight saving.
    gap_seconds = (F.col("txn_ts") - F.col("previous_ts")).cast("decimal(19,6)")
    return history.select(
        *payments.columns,
        "seq",
        (gap_seconds * 1_000_000).cast("bigint").alias("gap_micros"),
        F.col("running_spend").cast(MONEY_TOTAL),
    )


def vehicle_totals(txns: DataFrame) -> DataFrame:
    """Return each vehicle's totals and latest payment from a batch or stream in any row order."""
    latest_txn = F.max(F.struct(*TIME_ORDER, "merchant_id"))
    return (
        txns.dropna(subset=["vehicle_id", "txn_ts"])
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("row_count"),
            sum_amounts(F.when(F.col("amount") > 0, F.col("amount"))).alias(
                "amount_spent"
            ),
            F.min("txn_ts").alias("first_ts"),
            latest_txn["txn_ts"].alias("last_ts"),
            latest_txn["txn_id"].alias("last_txn_id"),
            latest_txn["merchant_id"].alias("last_merchant_id"),
        )
    )


def find_busiest_vehicle(txns: DataFrame) -> str | None:
    """Return the vehicle id with the most payments (smallest id on ties), or None if empty."""
    top_row = (
        txns.groupBy("vehicle_id")
        .count()
        .orderBy(F.desc("count"), "vehicle_id")
        .first()
    )
    return top_row.vehicle_id if top_row else None


def assign_sequential_keys(stored: Tables) -> DataFrame:
    """Map each transaction to a gapless, time-ordered key and its new vehicle and merchant keys."""

    def build_key_mapping(table: Table) -> DataFrame:
        prefix, digits = KEY_FORMATS[table]
        ranked_df = with_rank(
            stored[table], "rank", TIME_ORDER if table is TXNS else [table.key]
        )
        new_key = format_padded_key(prefix, F.col("rank") - 1, digits).alias(
            f"new_{table.key}"
        )
        keys = ranked_df.select(
            table.key, *[parent.key for parent in table.parents], new_key
        )
        return keys if table is TXNS else materialise(keys, f"new_{table.key}")

    txns = stored[TXNS]
    key_mappings = map_concurrently(txns.sparkSession, build_key_mapping, STORED_TABLES)
    df = key_mappings[TXNS]
    for parent in TXNS.parents:
        df = lookup_join(df, key_mappings[parent], parent.key, "left", profile=txns)
    return df.select("txn_id", "new_txn_id", "new_vehicle_id", "new_merchant_id")
