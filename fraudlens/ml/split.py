"""Stratified random train/validation split with exact sizes, without shuffling the input rows.

Each row gets a pseudo-random number (`draw`) from its key and the seed, and the rows with the
lowest draws in each class go to validation. The cutoff is found by radix selection, counting draws
digit by digit. Once the cutoffs are known, each row can be assigned independently.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import deterministic_random_bits

TRAIN = "train"
VALIDATION = "validation"
LABELS = (0, 1)

_RANDOM_BITS = 60
_RADIX_BITS = 10
_MAX_CANDIDATES = 10_000


@dataclass(frozen=True)
class _CutoffSearch:
    """Search state for a class: its cutoff row is at `rank` among `size` draws sharing `prefix`."""

    prefix: int
    rank: int
    size: int


def allocate_validation_quotas(
    class_sizes: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Allocate validation rows to classes using the largest remainder method.

    The quotas sum to `test_size` times the total row count, rounded up.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"The test size must lie between 0 and 1: {test_size}")
    if min(class_sizes.values()) < 2:
        raise ValueError(
            f"Each class needs at least two rows, but there are {dict(class_sizes)}"
        )
    row_count = sum(class_sizes.values())
    validation_count = math.ceil(row_count * Fraction(str(test_size)))
    quotas = {
        label: validation_count * size // row_count
        for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(validation_count * class_sizes[label] % row_count), label),
    )
    for label in labels_by_remainder[: validation_count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _count_prefixes(draws_df: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    """Count draws by label and prefix (`draw >> shift`), in ascending prefix order."""
    prefix_col = F.shiftright("draw", shift).alias("prefix")
    counts = {label: {} for label in LABELS}
    for label, prefix, count in sorted(
        draws_df.groupBy("label", prefix_col).count().collect()
    ):
        counts[label][prefix] = count
    return counts


def _narrow_search(counts: Mapping[int, int], rank: int) -> _CutoffSearch:
    cumulative_counts = list(accumulate(counts.values()))
    index = bisect_left(cumulative_counts, rank)
    prefix, size = list(counts.items())[index]
    return _CutoffSearch(prefix, rank - (cumulative_counts[index] - size), size)


def _filter_candidates(
    draws_df: DataFrame, searches: Mapping[int, _CutoffSearch], shift: int
) -> DataFrame:
    is_candidate = F.lit(False)
    for label, search in searches.items():
        is_candidate |= (F.col("label") == label) & (
            F.shiftright("draw", shift) == search.prefix
        )
    return draws_df.filter(is_candidate)


def with_split(
    df: DataFrame, test_size: float = 0.25, seed: int = 123, key_col: str = "txn_id"
) -> DataFrame:
    """Add `split` ('train' or 'validation'). Requires a unique `key_col` and a 0/1 `label`.

    The same rows and seed give the same split, regardless of row order or storage layout. The key
    and label columns are scanned one extra time for every thousandfold increase in row count.
    """
    sort_cols = [
        deterministic_random_bits(key_col, seed, _RANDOM_BITS).alias("draw"),
        F.col(key_col).alias("key"),
    ]
    draws_df = df.select("label", *sort_cols)

    shift = _RANDOM_BITS - _RADIX_BITS
    counts = _count_prefixes(draws_df, shift)
    quotas = allocate_validation_quotas(
        {label: sum(counts[label].values()) for label in LABELS}, test_size
    )
    searches = {
        label: _narrow_search(counts[label], quota)
        for label, quota in quotas.items()
        if quota
    }
    while shift and any(search.size > _MAX_CANDIDATES for search in searches.values()):
        counts = _count_prefixes(
            _filter_candidates(draws_df, searches, shift), shift - _RADIX_BITS
        )
        searches = {
            label: _narrow_search(counts[label], s.rank)
            for label, s in searches.items()
        }
        shift -= _RADIX_BITS

    candidate_rows = sorted(_filter_candidates(draws_df, searches, shift).collect())
    is_validation = F.lit(False)
    for label, search in searches.items():
        cutoff_row = [row for row in candidate_rows if row.label == label][
            search.rank - 1
        ]
        cutoff = F.struct(
            F.lit(cutoff_row.draw).cast("bigint").alias("draw"),
            F.lit(cutoff_row.key).alias("key"),
        )
        is_validation |= (F.col("label") == label) & (F.struct(*sort_cols) <= cutoff)
    return df.withColumn("split", F.when(is_validation, VALIDATION).otherwise(TRAIN))
