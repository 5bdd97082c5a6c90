"""Shared inputs and settings for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudlens.ml.models import LogisticModel, score
from fraudlens.ml.store import read_model
from fraudlens.operators.enrichment import enrich
from fraudlens.schema import ColumnRules, Table
from fraudlens.sources.tables import DataFolder
from fraudlens.sources.warehouse import Warehouse
from fraudlens.streaming.feed import deduplicate_payments

# Validate model years against a fixed load date so that query results stay reproducible.
COLUMN_RULES = ColumnRules(load_date=date(2024, 6, 1))
ACTIVE_MODEL = "logreg"
PREVIOUS_MODEL = "logreg_prev"


def stored_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched view of the stored transactions."""
    data = DataFolder(spark, data_dir)
    return enrich(data.table("txns"), data.table("merchants"))


def feed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched, deduplicated view of the feed payments received so far."""
    data = DataFolder(spark, data_dir)
    feed = data.table("txn_feed")
    return enrich(deduplicate_payments(feed), data.table("merchants"), profile=feed)


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = ACTIVE_MODEL
) -> LogisticModel:
    """Load a model by name from the data directory's `model_terms` table."""
    return read_model(DataFolder(spark, data_dir).table("model_terms"), name)


def scored_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorable stored transactions with `proba` and `pred` from the active model."""
    return score(stored_view(spark, data_dir), load_saved_model(spark, data_dir))


def trial_warehouse(data: DataFolder, *tables: Table) -> Warehouse:
    """Create a scratch warehouse with copies of `tables` for jobs that modify them."""
    warehouse = Warehouse.scratch(data.spark)
    warehouse.replace({table.name: data.table(table.name) for table in tables})
    return warehouse
