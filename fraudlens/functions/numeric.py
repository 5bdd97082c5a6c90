"""Numeric helpers shared by features, models and reports."""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.schema import MONEY_TOTAL

# Added inside the logarithm to keep the log loss finite for scores of exactly 0 or 1.
LOG_EPSILON = 1e-12


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < math.inf


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(counts: Column | str) -> Column:
    """Sum `counts` across rows, returning 0 for empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))


def sum_amounts(amounts: Column | str) -> Column:
    """Sum `amounts` across rows as an exact decimal, returning 0 for empty input."""
    return total(amounts).cast(MONEY_TOTAL)


def map_to_number(mapping: Mapping[str, float], column: Column | str) -> Column:
    """Look up the value of `column` in `mapping`, returning null for unknown keys."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), column)


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function. Extreme inputs saturate to 0 or 1 without raising an error."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def cross_entropy(label: Column, proba: Column) -> Column:
    """Compute the per-row log loss for a 0/1 `label`."""
    return -F.log(F.when(label == 1, proba).otherwise(1.0 - proba) + LOG_EPSILON)


def deterministic_random_bits(key: Column | str, seed: int, n_bits: int) -> Column:
    """Hash `key` and `seed` to a uniformly distributed integer in [0, 2 ** `n_bits`).

    Unlike `rand()`, it is stable across task retries, repartitioning and changes to other rows.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), key), 64 - n_bits
    )
