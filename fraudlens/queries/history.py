"""Queries that order transactions chronologically."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.history import (
    TIME_ORDER,
    find_busiest_vehicle,
    assign_sequential_keys,
    vehicle_timelines,
)
from fraudlens.operators.ordering import with_rank
from fraudlens.sources.scratch import scratch_path
from fraudlens.sources.tables import DataFolder
from fraudlens.sources.vehicle_store import read_vehicle, write_by_vehicle


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each vehicle's payments, with the time since the previous one and running spend."""
    return vehicle_timelines(DataFolder(spark, data_dir).table("txns"))


def vehicle_lookup(
    spark: SparkSession, data_dir: str, vehicle_id: str | None = None
) -> DataFrame:
    """Return one vehicle's payments in time order from a store optimised for lookups by vehicle.

    Defaults to the vehicle with the most transactions.
    """
    txns = DataFolder(spark, data_dir).table("txns")
    store_path = scratch_path(spark, "txns_by_vehicle")
    write_by_vehicle(txns, store_path)
    payments_df = read_vehicle(
        spark, store_path, vehicle_id or find_busiest_vehicle(txns)
    )
    return with_rank(payments_df, "seq", TIME_ORDER)


def renumber_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless, zero-padded keys to transactions (in time order), vehicles and merchants."""
    return assign_sequential_keys(DataFolder(spark, data_dir).stored())
