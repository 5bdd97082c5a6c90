"""Build and prune the shingle sets of a corpus for a set similarity join.

Only shingles shared between texts contribute to an overlap. Shingles that occur in exactly the same
texts are grouped into a *bundle*, so a near-duplicate pair has a few bundles instead of hundreds of
shingles, and the overlap of two texts is the total weight of their common bundles. Shingles,
bundles and texts are identified by 64-bit hashes; text keys also include the length.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm import arrays
from fraudlens.llm.frames import flat_map, alias_columns
from fraudlens.llm.words import Words, hash_windows
from fraudlens.operators.joins import salted_join
from fraudlens.sources.scratch import materialise, release_shuffles

_BITS_PER_SHINGLE = 4
# Ratio of the shingle sampling rate to the fraction of exclusive shingles needed to prune a text.
_PROBE_MARGIN = 1.3


def text_key(text: Column) -> dict[str, Column]:
    return {"text_hash": F.xxhash64(text), "text_bytes": F.octet_length(text)}


def _build_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return sorted, distinct shingle hashes per text. Texts under `length` words get one hash."""
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = hash_windows(word_hashes, length)
    shingle_sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count >= length:
            shingles = np.sort(window_hashes[start : start + count - length + 1])
        else:
            shingles = hash_windows(
                word_hashes[start : start + count], max(count, 1)
            ) + np.uint64(count)
        shingle_sets.append(shingles[arrays.find_run_starts(shingles)])
    return shingle_sets


def _probes(
    length: int, share: float, texts: pa.Array, hashes: pa.Array, sizes: pa.Array
) -> dict:
    """Sample the shingles in the lowest `share` of the hash range, each with its text key."""
    cutoff = np.uint64(min(int(share * 2**64), 2**64 - 1))
    samples = [
        shingle_set[: shingle_set.searchsorted(cutoff)]
        for shingle_set in _build_shingle_sets(texts, length)
    ]
    text_idx = arrays.parent_indices([len(sample) for sample in samples])
    shingles = np.concatenate(samples).view(np.int64)
    return {
        "shingle": shingles,
        "text_hash": hashes.take(text_idx),
        "text_bytes": sizes.take(text_idx),
    }


def _count_exclusive_shingles(
    texts: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Return a lower bound on the number of shingles exclusive to each text.

    A text cannot match any other if more than 1 - threshold of its shingles are exclusive. Counting
    a fixed hash range is enough to prune most texts; the rest are counted in full later.
    """
    sample_shingles = partial(_probes, length, _PROBE_MARGIN * float(1 - threshold))
    sampled_df = flat_map(
        texts, sample_shingles, "shingle long, text_hash long, text_bytes int"
    )
    shingle_stats_df = sampled_df.groupBy("shingle").agg(
        F.min("text_hash").alias("text_hash"),
        F.max("text_hash").alias("last_holder"),
        F.min("text_bytes").alias("text_bytes"),
    )
    exclusive_df = shingle_stats_df.filter("text_hash = last_holder")
    return exclusive_df.groupBy("text_hash", "text_bytes").agg(
        F.count("*").alias("private")
    )


def _build_bitmap_signature(shingles: np.ndarray, band: int) -> bytes:
    """Hash each shingle to one bit of a bitmap. All sets in a size band use the same width."""
    bits = np.zeros(max(64, _BITS_PER_SHINGLE << band), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _profile_sets(
    length: int,
    threshold: Fraction,
    texts: pa.Array,
    private: pa.Array,
    facts: pa.StructArray,
) -> dict:
    """Return each set's size and size band, plus its shingles and signature unless it is pruned."""
    numerator, denominator = threshold.as_integer_ratio()
    shingle_sets = _build_shingle_sets(texts, length)
    sizes = [len(shingles) for shingles in shingle_sets]
    bands = [size.bit_length() for size in sizes]
    candidates = [
        (
            shingles
            if denominator * (size - n_exclusive) >= numerator * size
            else shingles[:0]
        )
        for shingles, size, n_exclusive in zip(
            shingle_sets, sizes, private.fill_null(0).to_pylist()
        )
    ]
    offsets = arrays.lengths_to_offsets([len(shingles) for shingles in candidates])
    return {
        **dict(zip(facts.type.names, facts.flatten())),
        "size": sizes,
        "band": bands,
        "signature": [
            _build_bitmap_signature(*pair) if len(pair[0]) else None
            for pair in zip(candidates, bands)
        ],
        "shingles": arrays.list_array(
            offsets, np.concatenate(candidates).view(np.int64)
        ),
    }


def build_distinct_shingle_sets(
    df: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct `text` in `df`, with a unique `node` ID.

    Each row has the text key, occurrence count (`copies`), minimum `id` (`first_id`), and the
    shingle set's `size` and size `band`. Match candidates also retain `shingles` and `signature`.
    """
    key = text_key(F.col("text"))
    keyed_df = df.select("text", *alias_columns(key), "id")
    distinct_df = keyed_df.groupBy(*key).agg(
        F.first("text").alias("text"),
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    with_counts_df = distinct_df.join(
        _count_exclusive_shingles(keyed_df.drop("id"), length, threshold),
        list(key),
        "left",
    )
    profiled_df = flat_map(
        with_counts_df.select("text", "private", F.struct(*key, "copies", "first_id")),
        partial(_profile_sets, length, threshold),
        "text_hash long, text_bytes int, copies long, first_id long, "
        "size long, band int, signature binary, shingles array<long>",
    )
    sets_df = materialise(
        profiled_df.withColumn("node", F.monotonically_increasing_id()), "sets"
    )
    release_shuffles(df.sparkSession)
    return sets_df


def _group_shingles(sets_df: DataFrame) -> DataFrame:
    """Return each node's bundles with `weight`, node count (`holders`) and min node (`leader`)."""
    postings_df = sets_df.select("node", F.explode("shingles").alias("shingle"))
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("bundle"),
        F.min("node").alias("leader"),
    )
    shared_df = salted_join(
        postings_df,
        shingle_stats_df.filter("holders > 1"),
        "shingle",
        spread_by=["node"],
    )
    return shared_df.groupBy("node", "bundle", "holders", "leader").agg(
        F.count("*").alias("weight")
    )


def profiles(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return texts with enough shared shingles to be match candidates, with sorted `bundles`.

    For prefix filtering, bundles are ordered by ascending frequency. The first bundle two texts
    share bounds their overlap and hence the maximum size of a match (`reach`). `prefix` lists the
    bundles whose bound still allows a match. Texts whose prefixes end with the same `leader` share
    a `cell`, a blocking key that groups near-duplicates. Cells affect performance only.
    """
    numerator, denominator = threshold.as_integer_ratio()
    metadata_df = sets_df.filter("signature IS NOT NULL")
    metadata_df = metadata_df.select("node", "size", "band", "copies", "signature")
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("bundle")
    )
    in_prefix = denominator * F.col("room") >= numerator * F.col("size")
    max_match_size = F.expr(
        f"room * {numerator + denominator} DIV {numerator} - size"
    ).alias("reach")
    prefixes_df = (
        _group_shingles(sets_df)
        .withColumn("room", F.sum("weight").over(suffix_window))
        .join(metadata_df.select("node", "size"), "node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("bundle", "weight"))).alias("held"),
            F.collect_list(F.when(in_prefix, F.struct("bundle", max_match_size))).alias(
                "prefix"
            ),
            F.min_by("leader", F.when(in_prefix, F.col("room"))).alias("cell"),
        )
        .filter("cell IS NOT NULL")
        .selectExpr(
            "node", "cell", "prefix", "held.bundle AS bundles", "held.weight AS weights"
        )
    )
    profiles_df = materialise(prefixes_df.join(metadata_df, "node"), "profiles")
    release_shuffles(sets_df.sparkSession)
    return profiles_df
