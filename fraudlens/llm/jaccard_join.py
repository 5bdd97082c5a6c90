"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. `shingles` prunes texts that cannot have a match, and `tiles`
compares the remaining candidates in size-banded tiles using bitmap signatures. Neither step
introduces false negatives.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.components import connected_components
from fraudlens.llm.frames import text_or_empty
from fraudlens.llm.shingles import build_distinct_shingle_sets, profiles, text_key
from fraudlens.llm.tiles import Tile, compare_tiles, assign_tiles
from fraudlens.llm.words import WORD_PATTERN
from fraudlens.operators.joins import salted_join
from fraudlens.runtime import unique_column_name
from fraudlens.sources.scratch import materialise


def _pairs(left: Tile, right: Tile, similarity: np.ndarray) -> dict[str, np.ndarray]:
    indices = np.nonzero(similarity)
    return {
        "node": left.nodes[indices[0]],
        "other": right.nodes[indices[1]],
        "similarity": similarity[indices],
    }


def _summarise_links(
    left: Tile, right: Tile, similarity: np.ndarray
) -> dict[str, np.ndarray]:
    """Return one row per linked text with its `links` count, instead of emitting every pair.

    `root` is the smallest node in the left tile that is reachable through those links.
    """
    is_linked = similarity > 0
    adjacency = (
        is_linked | np.eye(len(is_linked), dtype=bool) if left is right else is_linked
    )
    sentinel = np.iinfo(np.int64).max
    left_roots, previous_roots = left.nodes, None
    while not np.array_equal(previous_roots, left_roots):
        previous_roots = left_roots
        right_roots = np.where(adjacency.T, left_roots, sentinel).min(axis=1)
        left_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, sentinel).min(axis=1)
        )
    link_counts = np.concatenate([is_linked @ right.copies, left.copies @ is_linked])
    return {
        "node": np.concatenate([left.nodes, right.nodes])[link_counts > 0],
        "root": np.concatenate([left_roots, right_roots])[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


class JaccardJoin:
    """Find links in `docs`: pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle set holds the distinct `shingle_words`-word n-grams of the full text after ASCII
    lowercasing; a shorter text forms a single shingle. Texts that are null or have no words have an
    empty set and no links. Ids are integers and may be null or duplicated: each row is a separate
    document, and nulls are ignored when taking the minimum id. Empty input produces empty output.

    `tile_texts` is the number of texts per tile. It affects performance only, never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        *,
        tile_texts: int = 128,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        if not 0 < self._threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word"
            )
        self._docs, self._tile_texts = docs, tile_texts
        self._id = F.col(id_col).cast("long")
        self._text = text_or_empty(text_col)
        input_df = docs.select(self._id.alias("id"), self._text.alias("text"))
        self._sets = build_distinct_shingle_sets(
            input_df, shingle_words, self._threshold
        )
        candidates = profiles(self._sets, self._threshold)
        self._texts = assign_tiles(
            candidates.withColumn("joined", F.lit(None).cast("long")), tile_texts
        )

    def pairs(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` once for each linked pair of distinct texts.

        Each text is identified by the smallest id among its exact duplicates.
        """
        schema_ddl = "node long, other long, similarity double"
        links = compare_tiles(self._texts, self._threshold, _pairs, schema_ddl)
        id_lookup = self._sets.select("node", "first_id")
        links_with_ids = links.join(id_lookup, "node").join(
            id_lookup.toDF("other", "other_id"), "other"
        )
        sorted_ids = F.sort_array(F.array("first_id", "other_id"))
        return links_with_ids.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )

    def components(self, count_links: bool = False) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest id in the row's connected component.

        `count_links` also adds `n_links`, the number of other rows linked to each row. This requires
        comparing all tiles in a near-duplicate cluster, which component labelling alone avoids.
        Existing columns with these names are overwritten.
        """
        if count_links:
            links = materialise(self._summaries(self._texts), "summaries")
            link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
            texts = self._with_heads(connected_components(links.select("node", "root")))
            texts = texts.join(link_counts, "node", "left").fillna({"links": 0})
        else:
            texts = self._with_heads(self._labels())

        key_col = unique_column_name(self._docs, "text_key")
        info_col = unique_column_name(self._docs, "text")
        key_parts = text_key(self._text)
        keyed_df = self._docs.withColumn(key_col, F.concat_ws("/", *key_parts.values()))
        texts = texts.select(
            F.concat_ws("/", *key_parts).alias(key_col), F.struct("*").alias(info_col)
        )
        text_info = F.col(info_col)
        has_words = text_info["size"] > 0
        output_cols = {
            "n_shingles": text_info["size"],
            "component_id": F.when(has_words, text_info["head_id"]).otherwise(self._id),
        }
        if count_links:
            output_cols["n_links"] = F.when(
                has_words, text_info["links"] + text_info["copies"] - 1
            ).otherwise(0)
        joined_df = salted_join(keyed_df, texts, key_col, spread_by=[self._id])
        return joined_df.withColumns(output_cols).drop(key_col, info_col)

    def representatives(self) -> DataFrame:
        """Return the row with the smallest id in each component, unchanged.

        Rows with the same id and text are deduplicated; other ties on id are broken by hash.
        """
        key_parts = text_key(self._text)
        key_col = unique_column_name(self._docs, "row_key")
        marker_col = unique_column_name(self._docs, "mark")
        representatives = self._with_heads(self._labels()).filter("is_head")
        representatives = representatives.select(
            F.concat_ws("/", *key_parts, "first_id").alias(key_col),
            F.lit(1).alias(marker_col),
        )
        return (
            self._docs.withColumn(
                key_col, F.concat_ws("/", *key_parts.values(), self._id)
            )
            .join(representatives, key_col, "left")
            .filter(F.col(marker_col).isNotNull() | ~self._text.rlike(WORD_PATTERN))
            .withColumn(
                marker_col,
                F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
            )
            .filter(F.col(marker_col) == 1)
            .drop(key_col, marker_col)
        )

    def _summaries(self, texts: DataFrame, first_tiles_only: bool = False) -> DataFrame:
        schema_ddl = "node long, root long, links long"
        return compare_tiles(
            texts, self._threshold, _summarise_links, schema_ddl, first_tiles_only
        )

    def _labels(self) -> DataFrame:
        """Label each linked text with its component, in time linear in near-duplicate cluster size.

        Each tile is compared with the first tile of every candidate block, which assigns most of a
        cluster the same root. The remaining tiles are then compared only where their roots differ.
        """
        links = materialise(
            self._summaries(self._texts, first_tiles_only=True), "summaries"
        )
        remaining_df = self._texts.filter("tile > 0").drop(
            "joined", "block", "tiles", "tile"
        )
        if remaining_df.count():
            roots = links.groupBy("node").agg(F.min("root").alias("joined"))
            regrouped_df = materialise(
                remaining_df.join(roots, "node", "left"), "regrouped"
            )
            links = links.union(
                self._summaries(assign_tiles(regrouped_df, self._tile_texts))
            )
        return connected_components(links.select("node", "root"))

    def _with_heads(self, labels: DataFrame) -> DataFrame:
        """Return the distinct texts with `head_id`, the smallest id in their component.

        `is_head` flags the text with that id, which is the component's representative.
        """
        texts = self._sets.drop("shingles", "signature", "band")
        sort_key = F.struct(
            F.isnull("first_id"), "first_id", "text_hash", "node"
        ).alias("order")
        linked_texts = labels.join(texts.select("node", sort_key), "node")
        representatives = linked_texts.groupBy("component").agg(
            F.min("order").alias("head")
        )
        node_representatives = salted_join(
            labels, representatives, "component", spread_by=["node"]
        )
        return texts.join(node_representatives, "node", "left").select(
            *texts.columns,
            F.coalesce("head.first_id", "first_id").alias("head_id"),
            F.expr("coalesce(head.node, node) = node").alias("is_head"),
        )
