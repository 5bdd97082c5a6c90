"""Data quality queries for raw tables before a load and stored tables after it."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import inspection
from fraudlens.operators.validation import check_delivery, list_violations
from fraudlens.queries.inputs import COLUMN_RULES
from fraudlens.schema import VEHICLES
from fraudlens.sources.tables import DataFolder


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw tables' type, not-null, range, primary and foreign key violations by key."""
    return list_violations(
        check_delivery(DataFolder(spark, data_dir).delivery(), COLUMN_RULES)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and distinct values in each raw column."""
    return inspection.profile_columns(DataFolder(spark, data_dir).delivery())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or already stored source keys that would violate a primary key on append."""
    data_folder = DataFolder(spark, data_dir)
    return inspection.find_key_collisions(data_folder.delivery(), data_folder.stored())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle and merchant keys in raw transactions that the raw parent tables lack."""
    data_folder = DataFolder(spark, data_dir)
    return inspection.find_missing_parents(data_folder.delivery(), data_folder.stored())


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in each table that a reload would add, drop, leave unchanged or update."""
    data_folder = DataFolder(spark, data_dir)
    return inspection.compare_with_stored(data_folder.delivery(), data_folder.stored())


def load_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts of the three stored tables and the overall fraud rate."""
    return inspection.sanity_report(DataFolder(spark, data_dir).stored())


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three vehicles in primary key order."""
    return inspection.preview(DataFolder(spark, data_dir).table("vehicles"), VEHICLES)


def delivery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview three rows of each raw table, unpivoted to one row per field."""
    return inspection.preview_delivery(DataFolder(spark, data_dir).delivery())
