"""Tests for substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from fraudlens.llm import substring_dedup
from fraudlens.llm.substring_dedup import level_lengths, remove_repeated_substrings
from tests.llm import samples
from tests.llm.samples import documents, generate_text, words


def brute_force(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [words(row[1]) for row in rows]
    ngrams_by_doc = [
        [tuple(doc[i : i + window]) for i in range(len(doc) - window + 1)]
        for doc in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = Counter()
    for row, doc, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(doc) if i not in removed_indices
        )
        results[row[0], len(doc), len(removed_indices), remaining_words] += 1
    return results


def count_results(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text))) for row in rows
    )


def test_window_length_doubles_at_each_level():
    assert level_lengths(35, 8) == [9, 18, 35]
    assert level_lengths(64, 8) == [8, 16, 32, 64]
    assert level_lengths(5, 8) == [5]


@pytest.mark.parametrize("window, shortest", [(12, 1), (9, 4)])
def test_matches_brute_force_on_two_word_vocabulary(spark, window, shortest):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for n in range(2**window // 64)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), window, shortest=shortest
    ).collect()
    assert count_results(result) == brute_force(rows, window)
    assert 0 < sum(row.n_removed for row in result) < sum(row.n_words for row in result)


def test_removes_only_duplicates_of_at_least_35_words(spark):
    long_passage = generate_text("long", 35)
    short_passage = generate_text("short", 34)
    rows = [
        (1, f"Head\n{long_passage}  tail\t{short_passage}"),
        (2, f"{short_passage} other {long_passage.replace(' ', '\n')}"),
        (3, "la " * 36),
        (4, "lo " * 35),
        (5, long_passage.upper()),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_substrings(documents(spark, rows)).collect()
    }
    texts = [result[doc_id].text for doc_id in range(1, 6)]
    assert texts == [
        f"Head\ntail\t{short_passage}",
        f"{short_passage} other ",
        "",
        rows[3][1],
        rows[4][1],
    ]
    assert result[1].removed_spans == [(1, 36)]


def test_stops_early_when_no_candidates_remain(spark, monkeypatch):
    lengths = []
    original_unique_windows = substring_dedup._unique_windows

    def spy_unique_windows(spans, length, window):
        lengths.append(length)
        return original_unique_windows(spans, length, window)

    monkeypatch.setattr(substring_dedup, "_unique_windows", spy_unique_windows)
    remove_repeated_substrings(
        documents(spark, [(n, generate_text(n, 100)) for n in range(5)])
    )
    assert lengths == [9]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = samples.edge_case_rows()
    result = remove_repeated_substrings(
        samples.with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert count_results(result) == brute_force(rows, 35)
    assert [row.text for row in result if row.doc_id == 1] == [None]
    samples.assert_extra_columns_preserved(result, "n_words")


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
