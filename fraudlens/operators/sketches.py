"""Approximate aggregates using bounded-size sketches. Only sketches are shuffled, never rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fraudlens.operators.slices import ALL
from fraudlens.runtime import get_shuffle_partitions

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error of at most about 0.02%.
_RANK_SKETCH_SIZE = 16_384


def _group_by_partition_bucket(df: DataFrame, *by: Column | str) -> GroupedData:
    """Group by `by` and a partition bucket, so partial sketches merge in a small second stage."""
    num_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession))
    return df.withColumn("team", F.spark_partition_id() % num_buckets).groupBy(
        *by, "team"
    )


def activity_summaries(enriched_df: DataFrame) -> DataFrame:
    """Return the row count and HLL sketches of vehicles and merchants per month and category."""
    month = F.trunc(F.to_date("txn_ts"), "month").alias("month")
    partial_df = _group_by_partition_bucket(enriched_df, month, "category").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("vehicle_id", _REGISTER_BITS).alias("vehicles"),
        F.hll_sketch_agg("merchant_id", _REGISTER_BITS).alias("merchants"),
    )
    merged_sketches = [
        F.hll_union_agg(name).alias(name) for name in ("vehicles", "merchants")
    ]
    return partial_df.groupBy("month", "category").agg(
        F.sum("row_count").alias("row_count"), *merged_sketches
    )


def active_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vehicle and merchant counts by month, by category, by both and overall.

    A month and category may have any number of summaries, such as one per load.
    """

    def label_subtotal(column: str) -> Column:
        return F.when(F.grouping(column) == 1, ALL).otherwise(F.col(column))

    monthly_df = summaries.withColumn(
        "month", F.substring(F.col("month").cast("string"), 1, 7)
    )
    counts = monthly_df.cube("month", "category").agg(
        label_subtotal("month").alias("period"),
        label_subtotal("category").alias("category_filter"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicle_count"),
        F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("merchant_count"),
    )
    return counts.drop("month", "category")


def percentiles(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` and the approximate percentile of `column` per non-empty group and `pct`."""
    sketch = F.kll_sketch_agg_double(F.col(column).cast("double"), _RANK_SKETCH_SIZE)
    partial_df = _group_by_partition_bucket(df.dropna(subset=column), *by).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )
    merged_df = partial_df.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        F.kll_merge_agg_double("sketch", _RANK_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percents])
    )
    typed_quantiles = quantiles.cast(ArrayType(df.schema[column].dataType))
    estimates = F.map_from_arrays(F.lit(list(percents)), typed_quantiles)
    estimates_df = merged_df.withColumn(
        "estimates", F.when(F.col("row_count") > 0, estimates)
    )
    exploded_df = estimates_df.select(
        *by, "row_count", F.explode("estimates").alias("pct", column)
    )
    return exploded_df.select(*by, "pct", "row_count", column)


def alert_thresholds(scored_df: DataFrame, budgets_pct: Sequence[int]) -> DataFrame:
    """For each review budget, estimate the score threshold that this percentage of rows exceeds."""
    return percentiles(
        scored_df, "proba", [100 - budget for budget in budgets_pct]
    ).select(
        (100 - F.col("pct")).alias("budget_pct"),
        "row_count",
        F.col("proba").alias("threshold"),
    )
