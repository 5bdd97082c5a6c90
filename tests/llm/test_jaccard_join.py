"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, permutations
from types import SimpleNamespace

import numpy as np
import pytest

from fraudlens.llm import jaccard_join
from fraudlens.llm.components import connected_components
from fraudlens.llm.jaccard_join import JaccardJoin
from fraudlens.runtime import create_small_df
from tests.llm import samples
from tests.llm.samples import documents, replace_words, generate_text, words


def shingles(text: str | None) -> set:
    tokens = [word.encode().lower() for word in words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def find_similar_pairs(
    rows: list[tuple], threshold_pct: int = 75
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by row indices."""
    shingle_sets = [shingles(row[1]) for row in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    sizes = {(i, j): (len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a & b}
    return {
        pair: overlap / union
        for pair, (overlap, union) in sizes.items()
        if 100 * overlap >= threshold_pct * union
    }


def brute_force(rows: list[tuple], threshold_pct: int = 75) -> list[tuple]:
    """Return the expected (doc_id, n_shingles, component_id, n_links) for each row."""
    edges = find_similar_pairs(rows, threshold_pct)
    components = [{node} for node in range(len(rows))]
    for left, right in edges:
        for node in (merged := components[left] | components[right]):
            components[node] = merged
    degree = Counter(node for pair in edges for node in pair)
    component_ids = [
        min({rows[node][0] for node in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles(row[1])), component_ids[i], degree[i])
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus with near-duplicates above and below the similarity threshold.

    It also contains a chain of overlapping documents, exact duplicates and a shared passage.
    """
    base_text = generate_text("base", 130)
    passage = generate_text("passage", 70)
    chain_words = generate_text("chain", 400).split()
    texts = [replace_words(base_text, n, n % 5) for n in range(90)]
    texts += [f"{passage} {generate_text(n, 2 + n)}" for n in range(40)]
    texts += [" ".join(chain_words[9 * n : 9 * n + 80]) for n in range(30)]
    texts += [
        replace_words(generate_text(n // 2, 30 + n // 2), n, n % 3)
        for n in range(100, 160)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def join(spark, corpus) -> JaccardJoin:
    return JaccardJoin(documents(spark, corpus), tile_texts=6)


def test_components_match_brute_force_with_multiple_tiles_per_block(join, corpus):
    result = join.components().select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(result) == [row[:3] for row in brute_force(corpus)]


def test_link_counts_match_brute_force(join, corpus):
    result_df = join.components(count_links=True).drop(
        "text", "lang", "source", "n_chars"
    )
    assert sorted(result_df.collect()) == brute_force(corpus)


def test_returns_each_similar_pair_of_distinct_texts_once(join, corpus):
    first_doc_ids = {text: doc_id for doc_id, text in reversed(corpus)}.values()
    expected = [
        (*pair, score)
        for pair, score in find_similar_pairs(corpus).items()
        if set(pair) <= set(first_doc_ids)
    ]
    assert sorted(join.pairs().collect()) == sorted(expected)


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_chain_within_tile_has_single_root_regardless_of_order(order):
    tile = SimpleNamespace(nodes=np.array(order), copies=np.ones(3, int))
    assert set(jaccard_join._summarise_links(tile, tile, np.eye(3, k=1))["root"]) == {0}


def test_threshold_is_inclusive_across_size_bands(spark):
    tokens = generate_text("nested", 84).split()
    rows = [(size, " ".join(tokens[: size + 4])) for size in (80, 40, 19)]
    assert JaccardJoin(documents(spark, rows), 0.5).pairs().collect() == [(40, 80, 0.5)]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = samples.edge_case_rows()
    join = JaccardJoin(samples.with_conflicting_columns(documents(spark, rows)))
    result = join.components(count_links=True).collect()
    actual = Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.n_links) for row in result
    )
    assert actual == Counter(brute_force(rows))
    samples.assert_extra_columns_preserved(result, "component_id")

    representatives = join.representatives().collect()
    assert Counter(row.doc_id for row in representatives) == Counter(
        [1, 2, 3, 4, 6, 7, 8, 9, 9, *[None] * 3]
    )
    samples.assert_extra_columns_preserved(representatives)


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        (900, 900),
    ]
    actual = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(100, 400), 500], 100
    )


def test_new_root_propagates_to_children_of_merged_root(spark):
    edges_df = create_small_df(spark, [(2, 1), (3, 1), (3, 0)], "a long, b long")
    assert sorted(connected_components(edges_df).collect()) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
