"""Compare shingle sets across tile pairs, using a bitmap filter followed by exact verification.

A *block* contains the texts of one cell and size band, and is split into tiles of bounded size. Two
blocks are compared only if their prefixes share a bundle and their set sizes are compatible. Each
text belongs to one tile, so each pair of texts is compared at most once.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm import arrays
from fraudlens.operators.joins import salted_join
from fraudlens.sources.scratch import materialise

_TILE_SHINGLES = 2**19
_MEMBER_COLUMNS = ("node", "size", "copies", "signature", "bundles", "weights")


class Tile:
    """Columnar NumPy representation of the texts in one tile."""

    def __init__(self, members: pa.StructArray):
        nodes, sizes, copies, signatures, bundles, weights = members.flatten()
        self.nodes = nodes.to_numpy()
        self.sizes = sizes.to_numpy()
        self.copies = copies.to_numpy()
        self.offsets = bundles.offsets.to_numpy()
        self.bundles = bundles.values.to_numpy()
        self.weights = weights.values.to_numpy()
        bitmaps = np.frombuffer(b"".join(signatures.to_pylist()), np.uint64)
        self.signatures = bitmaps.reshape(len(members), -1)

    def folded(self, width: int) -> np.ndarray:
        """OR-fold the signatures to match a band whose bitmaps have `width` 64-bit words."""
        return np.bitwise_or.reduce(
            self.signatures.reshape(len(self.nodes), -1, width), axis=1
        )

    def overlaps(
        self, text_idx: int, other: "Tile", candidates: np.ndarray
    ) -> np.ndarray:
        """Compute one text's exact overlap with `candidates` in `other`, using sorted bundles."""
        text_bundles = self.bundles[self.offsets[text_idx] : self.offsets[text_idx + 1]]
        lengths = other.offsets[candidates + 1] - other.offsets[candidates]
        bundle_idx = arrays.concat_ranges(other.offsets[candidates], lengths)
        other_bundles = other.bundles[bundle_idx]
        is_shared = (
            text_bundles.take(text_bundles.searchsorted(other_bundles), mode="clip")
            == other_bundles
        )
        return np.add.reduceat(
            other.weights[bundle_idx] * is_shared,
            arrays.lengths_to_offsets(lengths)[:-1],
        )


def compute_jaccard_similarities(
    left: Tile, right: Tile, threshold: Fraction
) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix, with 0 for pairs below `threshold`.

    Each bit that differs between two signatures implies a shingle present in only one set. This
    gives an upper bound on the overlap, and only pairs that pass the bound are intersected.
    """
    numerator, denominator = threshold.as_integer_ratio()
    width = min(left.signatures.shape[1], right.signatures.shape[1])
    right_signatures = right.folded(width)
    similarities = np.zeros((len(left.nodes), len(right.nodes)))
    for text_idx, signature in enumerate(left.folded(width)):
        size_sums = left.sizes[text_idx] + right.sizes
        max_overlap = (
            size_sums
            - np.bitwise_count(signature ^ right_signatures).sum(axis=1, dtype=int)
        ) // 2
        candidates = np.flatnonzero(
            denominator * max_overlap >= numerator * (size_sums - max_overlap)
        )
        candidates = candidates[candidates > text_idx] if left is right else candidates
        if len(candidates):
            overlap = left.overlaps(text_idx, right, candidates)
            union = size_sums[candidates] - overlap
            similarities[text_idx, candidates] = np.where(
                denominator * overlap >= numerator * union, overlap / union, 0
            )
    return similarities


def assign_tiles(profiles: DataFrame, texts_per_tile: int) -> DataFrame:
    """Add each text's `block`, the block's tile count (`tiles`) and the text's `tile` index.

    Texts with different `joined` values are assigned to different blocks.
    """
    texts_df = profiles.withColumn("block", F.concat_ws("/", "cell", "band", "joined"))
    required_tiles = F.greatest(
        F.count("*") / texts_per_tile, F.sum("size") / _TILE_SHINGLES
    )
    blocks_df = texts_df.groupBy("block").agg(F.ceil(required_tiles).alias("tiles"))
    with_counts_df = salted_join(texts_df, blocks_df, "block", spread_by=["node"])
    return materialise(
        with_counts_df.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles")), "tiles"
    )


def _build_tile_pairs(texts: DataFrame, first_tiles_only: bool) -> DataFrame:
    prefixes_df = texts.select("block", "tiles", "joined", "size", F.inline("prefix"))
    size_bounds_df = prefixes_df.groupBy("bundle", "block", "tiles", "joined").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    join_condition = F.expr("""
        a.bundle = b.bundle AND a.size <= b.reach AND b.size <= a.reach
        AND (a.joined = b.joined) IS NOT TRUE
        """)
    block_pairs_df = (
        size_bounds_df.alias("a")
        .join(size_bounds_df.alias("b"), join_condition)
        .selectExpr(
            "a.block", "a.tiles", "b.block AS other_block", "b.tiles AS other_tiles"
        )
        .distinct()
    )
    last_tile = "0L" if first_tiles_only else "tiles - 1"
    return (
        block_pairs_df.selectExpr("*", f"explode(sequence(0, {last_tile})) AS tile")
        .selectExpr("*", "explode(sequence(0, other_tiles - 1)) AS other_tile")
        .filter("tile < other_tile OR tile = other_tile AND block <= other_block")
    )


def compare_tiles(
    texts: DataFrame,
    threshold: Fraction,
    build_output: Callable[[Tile, Tile, np.ndarray], dict[str, np.ndarray]],
    schema: str,
    first_tiles_only: bool = False,
) -> DataFrame:
    """Apply `build_output` to each tile pair's similarity matrix, returning rows with `schema`.

    `texts` is the output of `assign_tiles`. Pairs with the same non-null `joined` are skipped. With
    `first_tiles_only`, pairs where neither text is in its block's first tile are also skipped.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            outputs = []
            for left_members, right_members in zip(*batch.columns):
                left = Tile(left_members.values)
                right = Tile(right_members.values) if right_members.is_valid else left
                outputs.append(
                    build_output(
                        left,
                        right,
                        compute_jaccard_similarities(left, right, threshold),
                    )
                )
            columns = {
                name: [output[name] for output in outputs] for name in outputs[0]
            }
            yield pa.record_batch(
                {name: np.concatenate(chunks) for name, chunks in columns.items()}
            )

    left_keys = ["block", "tile"]
    right_keys = ["other_block", "other_tile"]
    tiles_df = texts.groupBy(*left_keys).agg(
        F.collect_list(F.struct(*_MEMBER_COLUMNS)).alias("members")
    )
    return (
        _build_tile_pairs(texts, first_tiles_only)
        .join(tiles_df, left_keys)
        .join(tiles_df.toDF(*right_keys, "others"), right_keys)
        .withColumn(
            "others",
            F.expr("if(block = other_block AND tile = other_tile, NULL, others)"),
        )
        .repartition(*left_keys, *right_keys)
        .select("members", "others")
        .mapInArrow(compare_batches, schema)
    )
