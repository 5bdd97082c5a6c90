"""Exact ranks, running totals and top-k lists that never put a whole group into one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fraudlens.runtime import get_shuffle_partitions

# Many small ranges balance well across tasks, and each can be sorted within the CPU cache.
_ROWS_PER_RANGE = 10_000
_MIN_RANGES_PER_PARTITION = 4
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 20
_MAX_SALT_BUCKETS = 1024
_MERGE_FAN_IN = 256
_IDS_PER_TASK = 2**33

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class _RangePartitioner:
    """Partitions `keyed_df` by `_key` into ordered ranges of similar size.

    Every range but the last has a sampled key as its upper bound. Sampling affects load balancing,
    never the result. The bounds are literals in the plan, so task retries partition identically.
    """

    def __init__(self, keyed_df: DataFrame):
        row_count = max(keyed_df.count(), 1)
        min_ranges = _MIN_RANGES_PER_PARTITION * get_shuffle_partitions(
            keyed_df.sparkSession
        )
        num_ranges = min(max(row_count // _ROWS_PER_RANGE, min_ranges), _MAX_RANGES)
        sample_df = keyed_df.sample(
            min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count), seed=0
        )
        sorted_keys = F.sort_array(F.collect_list("_key"))
        bounds = F.filter(
            sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
        )
        (self._bounds,) = sample_df.agg(F.transform(bounds, self._as_json)).first()
        self._keyed = keyed_df

    @staticmethod
    def _as_json(key: Column) -> Column:
        return F.to_json(key, _MICROSECOND_FORMAT_OPTIONS)

    def _constant(self, bounds: Sequence[str]) -> Column:
        schema = ArrayType(self._keyed.schema["_key"].dataType)
        return F.from_json(
            F.lit(f"[{','.join(bounds)}]"), schema, _MICROSECOND_FORMAT_OPTIONS
        )

    def numbered(self) -> DataFrame:
        """Add each row's `_range` index using a binary search, unrolled to stay in codegen."""
        df = self._keyed.withColumn("_range", F.lit(0))
        node = F.col("_range")
        for power in reversed(range(len(self._bounds).bit_length())):
            pivots = self._constant(self._bounds[2**power - 1 :: 2 ** (power + 1)])
            above_pivot = F.when(F.get(pivots, node) < F.col("_key"), 1).otherwise(0)
            df = df.withColumn("_range", 2 * node + above_pivot)
        return df

    def last_key(self) -> Column:
        """Return the inclusive upper bound of a row's `_range`, or null for the last range."""
        return F.get(self._constant(self._bounds), "_range")


def running_totals(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str | Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive running sums (`totals`) and the preceding row's values (`previous`) by group.

    `order` is ascending and must be unique within a group; negate a number to sort descending.
    Summed and lagged values must not be null. `df` is read several times, so pass a plain scan.

    A plain window sorts each group in one task. Here the rows are range-partitioned and windows
    are computed per range. Only a range's last group can continue into the next range, so one
    broadcast row per range carries its totals forward. The rows are shuffled once.
    """
    previous = previous or {}
    order = [F.col(column) if isinstance(column, str) else column for column in order]
    sort_key = F.struct(
        *within, *[column.alias(f"_order{i}") for i, column in enumerate(order)]
    )
    partitioner = _RangePartitioner(df.withColumn("_key", sort_key))
    ranged_df = partitioner.numbered()
    carry_cols = {name: f"_carry_{name}" for name in (*totals, *previous)}

    in_last_group = F.expr(
        " AND ".join(f"`{c}` <=> _last.`{c}`" for c in within) or "true"
    )
    is_last_row = F.col("_key") == F.col("_last")
    carry_out_df = (
        ranged_df.withColumn("_last", partitioner.last_key())
        .groupBy("_range")
        .agg(
            *[
                F.sum(F.when(in_last_group, value)).alias(name)
                for name, value in totals.items()
            ],
            *[
                F.max(F.when(is_last_row, value)).alias(name)
                for name, value in previous.items()
            ],
        )
        .withColumn("_last", partitioner.last_key())
    )
    carry_window = Window.partitionBy(*[F.col("_last")[c] for c in within]).orderBy(
        "_range"
    )
    carry_in_df = carry_out_df.select(
        (F.col("_range") + 1).alias("_next_range"),
        "_last",
        *[F.sum(name).over(carry_window).alias(carry_cols[name]) for name in totals],
        *[F.col(name).alias(carry_cols[name]) for name in previous],
    )

    local_window = Window.partitionBy("_range", *within).orderBy(*order)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = ranged_df.drop("_key").withColumns(
        {name: F.sum(value).over(cumulative_window) for name, value in totals.items()}
        | {name: F.lag(value).over(local_window) for name, value in previous.items()}
    )
    continues_group = (F.col("_range") == F.col("_next_range")) & in_last_group
    return local_totals.join(F.broadcast(carry_in_df), continues_group, "left").select(
        *df.columns,
        *[
            (F.col(name) + F.coalesce(carry_cols[name], F.lit(0))).alias(name)
            for name in totals
        ],
        *[F.coalesce(name, carry_cols[name]).alias(name) for name in previous],
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1, without gaps, in ascending `order`."""
    return running_totals(df, within, order, {rank_col: F.lit(1)})


def take_ordered(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order`, in a single partition.

    Each task computes a local top-k. On a large cluster these are merged by tree reduction, so
    the work per task does not grow with the number of files.
    """
    num_tasks = get_shuffle_partitions(df.sparkSession)
    while (num_tasks := math.ceil(num_tasks / _MERGE_FAN_IN)) > 1:
        local_index = F.monotonically_increasing_id() % _IDS_PER_TASK
        df = (
            df.sortWithinPartitions(*order)
            .filter(local_index < limit)
            .repartition(num_tasks)
        )
    # Without the coalesce, later projections are pushed below the limit and force a full sort.
    return df.orderBy(*order).limit(limit).coalesce(1)


def with_bounded_rank(
    df: DataFrame, order: Sequence[Column], within: Sequence[str | Column] = ()
) -> DataFrame:
    """Add `place`, the 1-based row number within each group. Use only for bounded group sizes."""
    window = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn("place", F.row_number().over(window))


def top_per_group(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column],
    limit: int,
    spread_by: str,
) -> DataFrame:
    """Return the first `limit` rows of each group by `order`, with their rank in `place`.

    Each group is first split into salt buckets by a hash of `spread_by`. Only the top rows of
    each bucket go to a single task for the final ranking.
    """
    num_buckets = min(get_shuffle_partitions(df.sparkSession), _MAX_SALT_BUCKETS)
    salt = F.pmod(F.xxhash64(spread_by), F.lit(num_buckets))
    in_top_k = F.col("place") <= limit
    candidates = with_bounded_rank(df, order, [*within, salt]).filter(in_top_k)
    return with_bounded_rank(candidates, order, within).filter(in_top_k)
