"""Queries that parse raw text into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.coercion import coerce, floor_amounts
from fraudlens.operators.csv_records import parse_records
from fraudlens.schema import MERCHANTS, TXNS, VEHICLES
from fraudlens.sources.tables import DataFolder


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the small CSV files into named string columns and flag malformed records."""
    return parse_records(DataFolder(spark, data_dir).table("txn_csv_lines"))


def coerce_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw vehicles to the target schema and flag years that failed to cast."""
    vehicles_df = coerce(DataFolder(spark, data_dir).table("raw_vehicles"), VEHICLES)
    return vehicles_df.select(
        *VEHICLES.columns, (F.col("unreadable") != "").alias("year_unreadable")
    )


def coerce_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw merchants to the target schema and list the fields that failed to cast."""
    return coerce(DataFolder(spark, data_dir).table("raw_merchants"), MERCHANTS)


def coerce_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw transactions to the target schema and list the fields that failed to cast."""
    return coerce(DataFolder(spark, data_dir).table("raw_txns"), TXNS)


def normalise_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp raw amounts to a minimum of 1 and round them to cents."""
    raw_df = DataFolder(spark, data_dir).table("raw_txns")
    return floor_amounts(
        raw_df.select("txn_id", F.col("amount").alias("raw_amount")), "raw_amount"
    )
