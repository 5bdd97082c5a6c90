"""Tests for approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from fraudlens.llm.neighbours import GraphSettings, build_index, measure_recall, search
from fraudlens.llm.pruned_graph import build_graph, robust_prune
from fraudlens.runtime import create_small_df
from tests.llm import samples


def embeddings(spark, rows):
    return create_small_df(spark, list(rows), "vec_id long, embedding array<double>")


def test_pruning_prefers_diverse_neighbours_over_closer_ones():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [9, 0]], np.float32)

    def prune(degree: int, relaxation: float) -> list[int]:
        candidates = np.array([[4, 3, 2, 1, -1]])
        return robust_prune(points, np.array([0]), candidates, degree, relaxation)[
            0
        ].tolist()

    assert prune(3, 1.0) == [1, 3, 0]
    assert prune(3, 1.2) == [1, 3, 4]


def test_graph_has_bounded_degree_and_distinct_neighbours():
    points = np.random.default_rng(0).normal(size=(700, 8)).astype(np.float32)
    edges = build_graph(points, degree=6, width=12, relaxation=1.2)
    assert edges.shape == (700, 7)
    neighbours = [row[row != node] for node, row in enumerate(edges)]
    assert all(len(set(row)) == len(row) > 1 for row in neighbours)


def test_recall_with_one_third_of_vectors_in_dense_cluster(spark):
    vectors = np.random.default_rng(1).normal(size=(4500, 64))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, GraphSettings(shard_rows=2500))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = search(index, queries_df, block_queries=50)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::50] @ unit_vectors.T
    ground_truth = np.argsort(-similarities, axis=1)[:, 1:6]
    hits = result_df.collect()
    recall = (
        sum(hit.vec_id in ground_truth[hit.query_id // 50] for hit in hits)
        / ground_truth.size
    )
    assert len(hits) == ground_truth.size and recall >= 0.95
    assert all(
        hit.score == pytest.approx(similarities[hit.query_id // 50, hit.vec_id])
        for hit in hits
    )
    assert measure_recall(result_df, index, queries_df) == pytest.approx(recall)


def test_breaks_ties_by_lowest_id_across_shards(spark):
    vectors_df = embeddings(
        spark, [(n, [0.3, 0.7] if n % 2 else [n, -1.0]) for n in range(400)]
    )
    result_df = search(
        build_index(vectors_df, GraphSettings(shard_rows=100)),
        vectors_df.filter("vec_id = 3"),
    )
    assert [(row.rank, row.vec_id) for row in sorted(result_df.collect())] == list(
        enumerate([1, 5, 7, 9, 11], 1)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [3e200, 4e200]),
        (12, [-1e-200, 0.0]),
    ]
    unmatched_rows = [(None, [1.0, 0.0]), (13, [1.0, 0.0, 0.0])]
    vectors_df = samples.with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid_vectors), *valid_rows, *unmatched_rows])
    )
    result = sorted(search(build_index(vectors_df), vectors_df).collect())
    assert result[:2] == [(10, 1, 11, pytest.approx(0.6)), (10, 2, 12, -1)]
    assert [row.query_id for row in result] == [10, 10, 11, 11, 12, 12]


def test_handles_empty_inputs(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df).collect() == []
    assert search(build_index(single_row_df), empty_df).collect() == []
