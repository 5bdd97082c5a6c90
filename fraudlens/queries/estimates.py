"""Approximate queries that run in a single scan with a small, documented error."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import sketches
from fraudlens.plans.activity import record_activity
from fraudlens.queries.inputs import scored_view, stored_view
from fraudlens.sources.warehouse import Warehouse


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active vehicles and merchants by month and category from saved sketches."""
    return record_activity(stored_view(spark, data_dir), Warehouse.scratch(spark))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category, for reviewing the high-amount rule's baselines."""
    percents = [1, 25, 50, 75, 95, 99]
    return sketches.percentiles(
        stored_view(spark, data_dir), "amount", percents, by=["category"]
    )


def approx_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds at which the active model flags 1, 2, 5 and 10% of all payments."""
    return sketches.alert_thresholds(scored_view(spark, data_dir), [1, 2, 5, 10])
