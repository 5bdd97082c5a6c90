"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Rows are hash-partitioned into shards of bounded size, so clustered vectors do not cause task skew.
Each query block is searched against every shard, and the results are merged by exact score.

Vectors that are null, empty or all zero, or that contain a null or non-finite value, are ignored,
as are rows with a null id. Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numeric import is_finite
from fraudlens.llm import arrays
from fraudlens.llm.pruned_graph import beam_search, build_graph
from fraudlens.sources.scratch import materialise

# Graph search uses single precision, so a few extra candidates are re-ranked by exact score.
_EXTRA_CANDIDATES = 16


@dataclass(frozen=True)
class GraphSettings:
    """Graph size and construction parameters.

    Each graph indexes about `shard_rows` rows. A node has up to `degree` edges, pruned with factor
    `relaxation` from the candidates of a beam search of width `build_beam`.
    """

    shard_rows: int = 8192
    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)
    valid_df = df.filter(is_valid & F.col(id_col).isNotNull())
    return valid_df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a float64 matrix, each scaled by a power of two to avoid overflow."""
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(float)
    vectors = values.reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(n_buckets)).cast("int")


def build_index(
    df: DataFrame,
    settings: GraphSettings = GraphSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index every valid row. The result is a plain table that can be stored and searched later.

    The index has one row per `shard` and `node`, with the `vector`, the `ids` of the rows that have
    exactly that vector, and the node's `edges`. Rows are deduplicated and other columns are
    ignored. Empty input gives an empty index.
    """

    def build_shard_graph(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("draw").drop_columns(["draw", "length"])
        points = _l2_normalise(_to_scaled_matrix(nodes))
        edges = build_graph(
            points, settings.degree, settings.build_beam, settings.relaxation
        )
        offsets = np.arange(len(nodes) + 1) * edges.shape[1]
        adjacency_lists = arrays.list_array(offsets, edges.ravel().astype(np.int32))
        node_ids = pa.array(np.arange(len(nodes), dtype=np.int32))
        return nodes.append_column("node", node_ids).append_column(
            "edges", adjacency_lists
        )

    n_shards = math.ceil(df.count() / settings.shard_rows) or 1
    sharded = _select_valid_vectors(df, id_col, vector_col).withColumn(
        "shard", _hash_bucket(n_shards)
    )
    by_vector = sharded.repartitionById(n_shards, "shard").groupBy("shard", "vector")
    nodes = by_vector.agg(
        F.sort_array(F.collect_set("id")).cast("array<long>").alias("ids")
    )
    graphs = (
        nodes.withColumns({"draw": F.xxhash64("vector"), "length": F.size("vector")})
        .groupBy("shard", "length")
        .applyInArrow(
            build_shard_graph, f"{nodes.schema.toDDL()}, node int, edges array<int>"
        )
    )
    return materialise(graphs, "graphs")


def _search_shard(
    search_fn: Callable, k: int, queries: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Re-rank the candidates from `search_fn` by exact score and return the top `k` per query."""
    nodes = nodes.sort_by("node")
    query_vecs = _to_scaled_matrix(queries)
    node_vecs = _to_scaled_matrix(nodes)
    edges = nodes["edges"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    candidates = search_fn(_l2_normalise(node_vecs), edges, _l2_normalise(query_vecs))[
        :, : k + _EXTRA_CANDIDATES
    ]
    dot_products = np.column_stack(
        [(query_vecs * node_vecs[column]).sum(axis=1) for column in candidates.T]
    )
    cosines = dot_products / (
        _l2_norms(query_vecs)[:, None] * _l2_norms(node_vecs)[candidates]
    )

    query_idx, candidate_idx = np.nonzero(candidates >= 0)
    ids_by_node = nodes["ids"].combine_chunks()
    offsets = arrays.list_offsets(ids_by_node)
    node_idx = candidates[query_idx, candidate_idx]
    # A node's rows tie on score, so take its k smallest ids, plus one in case of a self-match.
    counts = np.minimum(np.diff(offsets)[node_idx], k + 1)
    ids = ids_by_node.flatten().to_numpy()[
        arrays.concat_ranges(offsets[node_idx], counts)
    ]
    query_ids = np.repeat(queries["id"].to_numpy()[query_idx], counts)
    scores = np.repeat(cosines[query_idx, candidate_idx], counts)

    order = np.lexsort((ids, -scores, query_ids))
    order = order[ids[order] != query_ids[order]]
    run_starts = arrays.find_run_starts(query_ids[order])
    top_k = order[
        arrays.concat_ranges(
            run_starts, np.minimum(np.diff(run_starts, append=len(order)), k)
        )
    ]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}
    )


def _find_top_k(
    index: DataFrame,
    valid_queries: DataFrame,
    k: int,
    search_fn: Callable,
    block_queries: int,
) -> DataFrame:
    def search_group(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        if len(queries) and len(nodes):
            return _search_shard(search_fn, k, queries, nodes)
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = math.ceil(valid_queries.count() / block_queries) or 1
    query_blocks = valid_queries.distinct().withColumn("block", _hash_bucket(n_blocks))
    replicated_queries = query_blocks.withColumn("shard", explode_range(n_shards))
    query_groups, index_groups = (
        side.withColumn("length", F.size("vector")).groupBy("shard", "block", "length")
        for side in (
            replicated_queries,
            index.withColumn("block", explode_range(n_blocks)),
        )
    )
    matches = query_groups.cogroup(index_groups).applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    beam: int = 96,
    block_queries: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top `k` per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors; ties go to the
    smaller id. Self-matches are excluded by id, and a small index may give fewer than `k` rows.
    Queries with the same id share one result list. A wider `beam` improves recall.
    """
    search_fn = partial(beam_search, width=max(beam, k + 1))
    return _find_top_k(
        index,
        _select_valid_vectors(queries, id_col, vector_col),
        k,
        search_fn,
        block_queries,
    )


def measure_recall(
    results: DataFrame,
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float | None:
    """Compute recall@k of the search `results` against an exact brute-force search."""

    def brute_force_search(
        points: np.ndarray, _: np.ndarray, query_vecs: np.ndarray
    ) -> np.ndarray:
        return np.argsort(-query_vecs @ points.T, axis=1)

    exact = _find_top_k(
        index,
        _select_valid_vectors(queries, id_col, vector_col),
        k,
        brute_force_search,
        block_queries=1024,
    )
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]
