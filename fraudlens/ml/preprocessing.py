"""Feature preprocessing: standardise numeric features and one-hot encode categorical ones.

Fitted preprocessing is a tuple of `Term`s. Each is a plain column expression, so applying it
needs no vectors, UDFs or shuffles, in batch or streaming.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import is_finite
from fraudlens.operators.enrichment import filter_scorable

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 1_000_000

Number = TypeVar("Number", float, Column)

# Row count per observed label.
ClassSizes = dict[int, int]


@dataclass(frozen=True)
class Features:
    """A model's input columns, in feature vector order.

    Every categorical level becomes a model term. `max_levels` caps the total across all columns, so
    a high-cardinality key selected by mistake is rejected instead of collected to the driver.
    """

    numeric: Sequence[str] = ("log_amount", "hour", "dow", "geo_delta")
    categorical: Sequence[str] = ("channel", "category")
    max_levels: int = 100_000

    def __post_init__(self) -> None:
        names = [*self.columns, "txn_id", "label", "is_fraud", "bias"]
        if not self.columns or len(set(names)) < len(names):
            raise ValueError(
                f"Features must be distinct, and not key or label: {self.columns}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


STANDARD_FEATURES = Features()


@dataclass(frozen=True)
class Term:
    """A single model input, scaled as `(x - mean) / scale`.

    `name` is the numeric `feature` itself, 'FEATURE=LEVEL' (x is 1 on an exact match, else 0) or
    'bias' (x is 1). For standard features, `feature` is inferred from `name` if omitted. For any
    other name without a `feature`, x is 0.
    """

    name: str
    mean: float = 0.0
    scale: float = 1.0
    feature: str | None = None

    def __post_init__(self) -> None:
        column, has_level, _ = self.name.partition("=")
        standard_cols = (
            STANDARD_FEATURES.categorical if has_level else STANDARD_FEATURES.numeric
        )
        if self.feature is None and column in standard_cols:
            object.__setattr__(self, "feature", column)

    @property
    def is_numeric(self) -> bool:
        return self.name == self.feature

    @property
    def level(self) -> str | None:
        """The categorical level that this term encodes, if any."""
        return (
            self.name[len(self.feature) + 1 :]
            if self.feature and not self.is_numeric
            else None
        )

    def scaled(self, x: Number) -> Number:
        return (x - self.mean) / self.scale

    @property
    def resting_value(self) -> float:
        """The default scaled value of a non-numeric term, used unless the row matches its level."""
        return self.scaled(float(self.name == BIAS.name))

    def value(self) -> Column:
        """Return the scaled input as a column expression."""
        if self.is_numeric:
            return self.scaled(F.col(self.feature))
        if self.level is None:
            return F.lit(self.resting_value)
        matches_level = F.col(self.feature).cast("string") == self.level
        return F.when(matches_level, self.scaled(1.0)).otherwise(self.resting_value)


BIAS = Term("bias")


def with_label(df: DataFrame) -> DataFrame:
    """Add `label`: 1 for fraud, else 0."""
    return df.withColumn("label", F.col("is_fraud").cast("int"))


def filter_valid_features(df: DataFrame, numeric_cols: Iterable[str]) -> DataFrame:
    """Filter to scorable rows whose non-standard `numeric_cols` are also finite."""
    valid_df = filter_scorable(df)
    for feature in numeric_cols:
        if feature not in STANDARD_FEATURES.numeric:
            valid_df = valid_df.filter(is_finite(F.col(feature)))
    return valid_df


def model_inputs(
    df: DataFrame, features: Features = STANDARD_FEATURES, *extra_cols: Column
) -> DataFrame:
    """Select the key, features, label and `extra_cols` from rows with valid features."""
    labelled_df = with_label(filter_valid_features(df, features.numeric))
    return labelled_df.select("txn_id", *features.columns, "label", *extra_cols)


def repartition_for_training(
    df: DataFrame, row_count: int, num_partitions: int | None = None
) -> DataFrame:
    """Repartition and sort `df` by `txn_id` for a deterministic layout, then drop `txn_id`.

    Random sampling depends on partitioning and row order, so this makes seeded training
    reproducible across storage layouts and clusters. Defaults to one partition per million rows,
    with a minimum of 8.
    """
    num_partitions = num_partitions or max(
        math.ceil(row_count / _ROWS_PER_PARTITION), _MIN_PARTITIONS
    )
    return (
        df.repartition(num_partitions, "txn_id")
        .sortWithinPartitions("txn_id")
        .drop("txn_id")
    )


def _scaling_aggregates(numeric_cols: Sequence[str]) -> Column:
    """Return an aggregate expression for each feature's row count, mean and scale.

    The scale is the population standard deviation, or 1 for a constant feature.
    """
    statistics = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("row_count"),
            F.avg(F.col(feature).cast("double")).alias("mean"),
            # Merging partial aggregates can leave floating-point error in the standard deviation,
            # so detect constant features with min == max.
            F.when(F.min(feature) == F.max(feature), 1.0)
            .otherwise(F.stddev_pop(feature))
            .alias("scale"),
        )
        for feature in numeric_cols
    ]
    fields = "feature string, row_count bigint, mean double, scale double"
    return F.array(*statistics).cast(f"array<struct<{fields}>>").alias("statistics")


def scaling_statistics(
    df: DataFrame, features: Features = STANDARD_FEATURES
) -> DataFrame:
    """Compute `row_count`, `mean` and `scale` for each numeric `feature`."""
    stats_df = df.agg(_scaling_aggregates(features.numeric))
    return stats_df.select(F.inline("statistics")).filter("row_count > 0")


def fit_preprocessing(
    df: DataFrame, features: Features = STANDARD_FEATURES
) -> tuple[tuple[Term, ...], ClassSizes]:
    """Fit the terms (numeric first, then sorted one-hot) and compute class sizes in one scan."""
    level_cols = {
        f"_level{i}": F.col(c).cast("string")
        for i, c in enumerate(features.categorical)
    }
    group_cols = ["label", *level_cols]
    grouped = df.withColumns(level_cols).groupingSets(
        [[], *([key] for key in group_cols)], *group_cols
    )
    is_grand_total = (F.grouping_id() == 2 ** len(group_cols) - 1).alias("whole")
    stats_df = grouped.agg(
        is_grand_total,
        F.count("*").alias("size"),
        _scaling_aggregates(features.numeric),
    )
    # Allow for a null group per column, in addition to the two classes and the grand total.
    stats_rows = (
        stats_df.limit(features.max_levels + len(group_cols) + 4).toArrow().to_pylist()
    )
    one_hot_terms = [
        Term(f"{feature}={level}", feature=feature)
        for feature, key in zip(features.categorical, level_cols)
        for level in sorted({row[key] for row in stats_rows} - {None})
    ]
    if len(one_hot_terms) > features.max_levels:
        raise ValueError(f"The levels of {features.categorical} exceed max_levels")
    global_stats = [
        stats for row in stats_rows if row["whole"] for stats in row["statistics"]
    ]
    scaling = {
        stats["feature"]: (stats["mean"], stats["scale"]) for stats in global_stats
    }
    numeric_terms = [
        Term(name, *scaling.get(name, ()), feature=name) for name in features.numeric
    ]
    class_sizes = {
        row["label"]: row["size"] for row in stats_rows if row["label"] is not None
    }
    return (*numeric_terms, *one_hot_terms), class_sizes


def fit_terms(
    df: DataFrame, features: Features = STANDARD_FEATURES
) -> tuple[Term, ...]:
    """Return only the terms from `fit_preprocessing`. Needs no label and adds no bias term."""
    return fit_preprocessing(df.withColumn("label", F.lit(0)), features)[0]


def fit_scaling(
    df: DataFrame, features: Features = STANDARD_FEATURES
) -> tuple[Term, ...]:
    """Fit one standardised term for each numeric feature."""
    return fit_terms(df, replace(features, categorical=()))


def fit_levels(
    df: DataFrame, features: Features = STANDARD_FEATURES
) -> dict[str, list[Term]]:
    """Fit a one-hot term for every observed level of each categorical feature, in sorted order."""
    terms = fit_terms(df, replace(features, numeric=()))
    return {
        name: [term for term in terms if term.feature == name]
        for name in features.categorical
    }


def feature_array(terms: Sequence[Term]) -> Column:
    """Return the values of `terms` as an array of doubles."""
    return F.array(*[term.value() for term in terms])


def feature_vector(terms: Sequence[Term]) -> Column:
    """Return the values of `terms` as an MLlib feature vector."""
    return array_to_vector(feature_array(terms))


def balanced_weights(df: DataFrame) -> DataFrame:
    """Compute the `row_count` and balanced class `weight` for each observed label."""
    counts_df = df.groupBy("label").agg(F.count("*").alias("row_count"))
    summary_df = counts_df.agg(
        F.collect_list(F.struct("label", "row_count")).alias("classes"),
        F.avg("row_count").alias("even_share"),
    )
    weight = (F.col("even_share") / F.col("row_count")).alias("weight")
    return summary_df.select(F.inline("classes"), "even_share").select(
        "label", "row_count", weight
    )
