"""Many-to-one joins that handle large dimension tables and skewed join keys."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from fraudlens.functions.numeric import total
from fraudlens.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    scans_in_one_wave,
    get_shuffle_partitions,
    unique_column_name,
)

MAX_BROADCAST_BYTES = 256 * 2**20
# Maximum stored dimension size per task for a shuffle hash join, which avoids sorting the facts.
_MAX_HASHED_BYTES = 10 * 2**20

# Broadcast hash table overhead in bytes per row and per field, excluding string data.
_ROW_OVERHEAD = 64
_FIELD_OVERHEAD = 16

# Bloom filter of 64-bit words. The false positive rate is about 4%, and higher at the size cap.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 3
_MAX_WORDS = MAX_BROADCAST_BYTES // (_ROW_OVERHEAD + 2 * _FIELD_OVERHEAD)

# Hot keys are split into salt buckets of at most a quarter of an average shuffle partition.
_PIECES_PER_PARTITION = 4
_PROFILED_SHARE = 0.01
_LOOKUPS = ("inner", "left")
_SALT = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast.

    The size estimate is trusted up to the session's broadcast threshold. Above it the rows are
    measured, because compression can hide much larger strings. A negative threshold disables
    broadcasting.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    estimated_bytes = estimate_size_bytes(df)
    if estimated_bytes <= threshold:
        return True
    if threshold < 0 or estimated_bytes > MAX_BROADCAST_BYTES:
        return False
    text = F.concat_ws(
        "", *[f.name for f in df.schema if isinstance(f.dataType, StringType)]
    )
    row_bytes = F.octet_length(text) + _ROW_OVERHEAD + _FIELD_OVERHEAD * len(df.columns)
    return df.agg(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def _find_hot_keys(facts: DataFrame, key: str) -> list[Row]:
    """Return the keys too frequent for one task, with the number of salt buckets each needs.

    Each hot key has more than one bucket's share of the rows, so there are fewer hot keys than
    buckets, whatever the size of `facts`. Sampling affects load balancing, never the join result.
    """
    spark = facts.sparkSession
    total_buckets = _PIECES_PER_PARTITION * get_shuffle_partitions(spark)
    counts = (
        facts.select(key).dropna().sample(_PROFILED_SHARE, seed=0).groupBy(key).count()
    )
    num_buckets = F.ceil(
        F.col("count") / counts.agg(F.sum("count")).scalar() * total_buckets
    )
    return (
        counts.select(key, num_buckets.alias("pieces")).filter("pieces > 1").collect()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("txn_id",),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` many-to-one on `key`. `how` must be 'inner' or 'left'.

    Broadcasts the dimension if it is small enough, and otherwise falls back to `salted_join`.
    """
    if how in _LOOKUPS and fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, how, spread_by=spread_by, profile=profile)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str | Column],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` that shuffles both sides, for a dimension that grows with the facts.

    Fact rows with a hot key are salted by a hash of `spread_by`; only the dimension rows for
    those keys are replicated. Hot keys are detected in `profile`, which defaults to `facts`.
    Pass a plain scan with the same keys if `facts` is a stream or expensive to compute.
    """
    if how not in _LOOKUPS:
        raise ValueError(f"A lookup is an 'inner' or a 'left' join, not {how!r}")
    spark = dimension.sparkSession
    buckets_col = unique_column_name(facts, "pieces")
    salt_col = unique_column_name(facts, "salt")
    row_hash = F.xxhash64(*spread_by)
    num_buckets = F.lit(1)
    use_hash_join = estimate_size_bytes(
        dimension
    ) <= _MAX_HASHED_BYTES * get_shuffle_partitions(spark)
    if hot_keys := _find_hot_keys(facts if profile is None else profile, key):
        schema = ArrayType(StructType([facts.schema[key]]).add(buckets_col, "long"))
        hot_keys_json = json.dumps(
            [{key: value, buckets_col: count} for value, count in hot_keys]
        )
        hot_key_rows = F.inline(F.from_json(F.lit(hot_keys_json), schema))
        hot_df = F.broadcast(spark.range(1, numPartitions=1).select(hot_key_rows))
        num_buckets = F.coalesce(buckets_col, num_buckets)
        facts = facts.join(hot_df, key, "left")
        dimension = dimension.join(hot_df, key, "left")
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(
        F.pmod(row_hash, num_buckets)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted_facts = facts.withColumn(salt_col, salt).drop(buckets_col)
    salted_dimension = dimension.withColumn(salt_col, all_salts).drop(buckets_col)
    if use_hash_join:
        salted_dimension = salted_dimension.hint("shuffle_hash")
    return salted_facts.join(salted_dimension, [key, salt_col], how).drop(salt_col)


def lookup_join_sql(spark: SparkSession, facts: str, dimension: str, key: str) -> str:
    """Return an inner `lookup_join` of two named tables as a FROM clause for a stored view.

    The tables are aliased as `facts` and `dimension`. The clause stays correct as rows are added,
    but it is tuned to the current table sizes and hot keys, so regenerate it after a load.
    """
    if fits_broadcast(spark.table(dimension)):
        broadcast_subquery = f"(SELECT /*+ BROADCAST(side) */ * FROM {dimension} side)"
        return f"{facts} facts JOIN {broadcast_subquery} dimension USING ({key})"
    hot_keys = _find_hot_keys(spark.table(facts), key)
    if not hot_keys:
        return f"{facts} facts JOIN {dimension} dimension USING ({key})"
    # Keys are arbitrary data, so embed them as hex literals, which need no SQL escaping.
    values_sql = ", ".join(
        f"(string(X'{value.encode().hex()}'), {count})" for value, count in hot_keys
    )

    def build_salted_sql(table: str, salt_expr: str) -> str:
        return f"""(
            SELECT /*+ BROADCAST(hot) */ side.*, {salt_expr} AS {_SALT}
            FROM {table} side LEFT JOIN (VALUES {values_sql}) hot ({key}, pieces) USING ({key})
        )"""

    salted_facts = build_salted_sql(
        facts, "pmod(xxhash64(txn_id), coalesce(pieces, 1))"
    )
    salted_dimension = build_salted_sql(
        dimension, "explode(sequence(0, coalesce(pieces, 1) - 1))"
    )
    return (
        f"{salted_facts} facts JOIN {salted_dimension} dimension USING ({key}, {_SALT})"
    )


def mark_matches(
    rows: DataFrame,
    keys: DataFrame,
    flag_col: str,
    *,
    spread_by: Sequence[str] = ("txn_id",),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_col`, true if the row's key is in `keys`, a single column of distinct values."""
    (key,) = keys.columns
    flagged_keys = keys.withColumn(flag_col, F.lit(True))
    joined_df = lookup_join(
        rows, flagged_keys, key, "left", spread_by=spread_by, profile=profile
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys` and definite non-matches, without shuffling it.

    Only a Bloom filter of the keys is broadcast. Its size is bounded regardless of the key count.
    """
    (key,) = keys.columns
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    offsets = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    bloom_df = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed_df = df.withColumn(word_col, word_index).join(
        F.broadcast(bloom_df), word_col, "left"
    )
    may_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(mask) == mask
    return probed_df.filter(may_match).select(df.columns), probed_df.filter(
        ~may_match
    ).select(df.columns)


def semi_join(
    stored_df: DataFrame, incoming_df: DataFrame, key: str, *, bulk: bool = False
) -> DataFrame:
    """Return the rows of `stored_df` whose key occurs in `incoming_df`.

    An outer or anti join from `incoming_df` would always shuffle all of `stored_df`. This semi
    join only scans it when the incoming keys are small enough to broadcast. Keys tend to increase
    over time, so a large table is also filtered by key range, which prunes most of its row groups.

    Use `bulk` when the incoming data grows with the table and is cheap to reread. Its keys are
    never broadcast; only the stored rows that pass a Bloom filter are shuffled for the join.
    """
    keys = incoming_df.select(key)
    is_large = not scans_in_one_wave(stored_df)
    if is_large:
        stored_df = stored_df.filter(
            F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())
        )
    if bulk:
        candidates, _ = _split_by_bloom_filter(stored_df, keys)
        return candidates.join(keys.hint("merge"), key, "left_semi")
    distinct_keys = (
        F.broadcast(keys.distinct())
        if is_large and fits_broadcast(keys)
        else keys.distinct()
    )
    return stored_df.join(distinct_keys, key, "left_semi")


def anti_join(stored_df: DataFrame, incoming_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `stored_df` whose key is not in `incoming_df`.

    This is the complement of a `bulk` `semi_join`. A Bloom filter keeps most of these rows out of
    the shuffle.
    """
    keys = incoming_df.select(key)
    candidates, unmatched_df = _split_by_bloom_filter(stored_df, keys)
    return unmatched_df.unionByName(
        candidates.join(keys.hint("merge"), key, "left_anti")
    )


def filter_new_rows(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored_df`. Incoming keys must be unique."""
    return incoming_df.join(
        semi_join(stored_df.select(key), incoming_df, key), key, "left_anti"
    )
