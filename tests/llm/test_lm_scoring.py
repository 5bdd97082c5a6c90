"""Tests for the attention network, context windows, and language model training and scoring."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from fraudlens.llm import attention
from fraudlens.llm.attention import AttentionNetwork, context_windows
from fraudlens.llm.lm_scoring import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from tests.llm import samples
from tests.llm.samples import documents, words

NETWORK = AttentionNetwork(symbols=7, classes=5, width=4, context=6)


@pytest.fixture
def batch() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    weights = 5 * NETWORK.initial_weights(np.full(5, 0.2), seed=0)
    return weights, rng.integers(7, size=(3, 6)), rng.integers(5, size=(3, 6))


@pytest.mark.parametrize("overlap", [0, 3, 7])
def test_overlapping_windows_count_each_position_once(overlap):
    lengths = np.array([1, 7, 8, 9, 13, 14, 5000])
    scored_positions = []
    for doc_indices, positions, loss_mask in context_windows(lengths, 8, overlap):
        scored_positions += positions[:, -loss_mask.shape[1] :][loss_mask].tolist()
        assert (
            np.searchsorted(lengths.cumsum(), positions, "right")
            == doc_indices[:, None]
        ).all()
    assert sorted(scored_positions) == list(range(lengths.sum()))


def test_probabilities_sum_to_one(batch):
    weights, inputs, _ = batch
    log_probs = [
        NETWORK.log_probabilities(weights, inputs, np.full((3, 6), c)) for c in range(5)
    ]
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(1)


def test_attention_is_causal(batch):
    weights, inputs, targets = batch
    perturbed = inputs.copy()
    perturbed[:, 3] = (perturbed[:, 3] + 1) % 7
    before, after = (
        NETWORK.log_probabilities(weights, x, targets) for x in (inputs, perturbed)
    )
    assert (before[:, :3] == after[:, :3]).all() and (
        before[:, 3:] != after[:, 3:]
    ).all()


def test_scoring_suffix_matches_scoring_full_sequence(batch):
    weights, inputs, targets = batch
    expected = NETWORK.log_probabilities(weights, inputs, targets)[:, 2:]
    actual = NETWORK.log_probabilities(weights, inputs, targets[:, 2:])
    assert actual == pytest.approx(expected, abs=1e-4)


def exact_exponentials(bits: np.ndarray) -> np.ndarray:
    return np.exp((bits - attention._BITS_OF_ONE) / attention._BITS_PER_NAT)


def test_fast_exp_approximation_is_within_tolerance():
    bits = np.linspace(*attention._BITS_RANGE, 5000, dtype=np.float32)
    ratios = attention._exponentiate(bits.copy()) / exact_exponentials(bits)
    assert 0.999 < ratios.min() and ratios.max() < 1.07


def test_extreme_logits_are_clipped():
    low, high = attention._BITS_RANGE
    actual = attention._exponentiate(np.array([-1e12, 1e12], np.float32))
    assert (actual == attention._exponentiate(np.array([low, high], np.float32))).all()


@pytest.mark.parametrize("width", [3, 4])
def test_gradients_accumulate_for_repeated_indices(width):
    gradients = np.zeros((3, width), np.float32)
    updates = np.arange(3 * width, dtype=np.float32)
    first, second, third = updates = updates.reshape(3, width)
    attention._scatter_add_rows(gradients, np.array([2, 0, 2]), updates)
    assert (gradients == [second, np.zeros(width), first + third]).all()


def test_gradient_matches_finite_differences(batch, monkeypatch):
    monkeypatch.setattr(attention, "_exponentiate", exact_exponentials)
    weights, inputs, targets = batch[0].astype(float), *batch[1:]
    loss_mask = np.arange(18).reshape(3, 6) % 4 > 0

    def loss(params: np.ndarray) -> float:
        return -NETWORK.log_probabilities(params, inputs, targets)[loss_mask].sum()

    numerical_grad = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    assert NETWORK.gradient(weights, inputs, targets, loss_mask) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_model_learns_dependencies_beyond_bigrams(spark, tokenizer):
    """The word after 'is' depends on the word before 'is', which a bigram model cannot capture."""
    rng = random.Random(0)
    facts = ["sky is blue", "grass is green", "snow is white"]
    rows = [(n, " ".join(rng.choices(facts, k=100))) for n in range(2500)]
    model = train_language_model(documents(spark, rows), tokenizer)
    eval_df = documents(
        spark, [(1, "sky is blue snow is white"), (2, "sky is white snow is blue")]
    )
    correct, swapped = sorted(score_documents(eval_df, model).collect())
    assert correct.base_score == pytest.approx(swapped.base_score)
    assert correct.score > swapped.score + 2


def test_scores_are_independent_of_cache_size_and_partitioning(spark, tokenizer):
    docs_df = documents(
        spark, [(n, samples.generate_text(n % 40, 20 + n)) for n in range(60)]
    )
    settings = ModelSettings(shard_words=500)

    def train_and_score(df, **overrides) -> np.ndarray:
        model = train_language_model(df, tokenizer, replace(settings, **overrides))
        scores_df = score_documents(df, model).select(
            "doc_id", "n_known", "base_score", "score"
        )
        return np.array(sorted(scores_df.collect()))

    assert train_and_score(docs_df.repartition(7), cached_words=30) == pytest.approx(
        train_and_score(docs_df), rel=1e-6
    )


def test_handles_edge_cases_and_conflicting_columns(spark, tokenizer):
    rows = samples.edge_case_rows()
    docs_df = samples.with_conflicting_columns(documents(spark, rows))
    result = score_documents(
        docs_df, train_language_model(docs_df, tokenizer)
    ).collect()

    tokenized_docs = [
        [*(word.encode().lower() for word in words(row[1])), None] for row in rows
    ]
    token_counts = Counter(token for doc in tokenized_docs for token in doc)
    total = token_counts.total() + len(token_counts) + 1
    expected = [
        sum(math.log10((token_counts[token] + 1) / total) for token in doc)
        for doc in tokenized_docs
    ]
    assert sorted(row.base_score for row in result) == pytest.approx(sorted(expected))
    assert all(
        row.n_known == row.n_tokens and -math.inf < row.score < 0 for row in result
    )
    samples.assert_extra_columns_preserved(result, "Score")


def test_handles_empty_inputs(spark, tokenizer):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df, tokenizer)
    assert score_documents(empty_df, model).collect() == []
    (row,) = score_documents(documents(spark, [(1, "the end")]), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(len(tokenizer)), rel=0.05)
