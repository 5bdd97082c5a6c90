"""Score document toxicity and locate toxic sentences using multiple-instance learning.

A sentence's score is a logistic function of its features (*cues*): words and word prefixes. A
document is toxic if any of its sentences is (noisy-OR). Labels exist only at the document level, so
training must infer which sentences account for them.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm import arrays
from fraudlens.llm.frames import (
    flat_map,
    apply_kernel,
    sanitise_utf8,
    with_struct_fields,
)
from fraudlens.llm.words import Words, is_space, hash_spans
from fraudlens.operators.joins import lookup_join
from fraudlens.operators.ordering import take_ordered
from fraudlens.sources.scratch import materialise

_STEM_BYTES = range(3, 13)
_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
_OFFENDING_DDL = "array<struct<start: int, end: int, sentence: string, score: double>>"

# Initial log odds of a sentence with no features, and the hazard values tried for each feature.
_INITIAL_BIAS = -9.0
_CANDIDATE_HAZARDS = (0.0, 0.3, 0.7, 1.5, 6.0)
_MIN_GAIN = 0.05
_VIEWS = 6


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Training uses up to `max_documents` labelled documents, sampled by ID hash, and the `max_cues`
    features most associated with the toxic class. A feature is eligible if it improves the log
    likelihood by `sure_evidence` on its own, or by `cue_price` where no such strong feature occurs.
    A `dropout` fraction of sentences is masked in training so that a few toxic sentences suffice.
    """

    max_documents: int = 20_000
    max_cues: int = 500
    cue_price: float = 4.0
    sure_evidence: float = 12.0
    dropout: float = 0.6
    steps: int = 40
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their weights, and the bias (log odds of a sentence with no features)."""

    cues: pd.Index
    weights: np.ndarray
    bias: float


def _separator_mask(data: np.ndarray) -> np.ndarray:
    """Flag bytes of non-alphanumeric ASCII, U+0080 to U+00BF and general punctuation (U+2000+)."""
    mask = _IS_SEPARATOR[data]
    latin_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data == 0xE2)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    mask[
        np.concatenate(
            [latin_idx, latin_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = True
    return mask


class _Sentences:
    """Sentence boundaries and candidate features for a batch of texts.

    A sentence has at least one word and ends at a newline or at whitespace after '.', '!' or '?'.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, _separator_mask)
        data = self.words.data
        terminators = np.flatnonzero(
            (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        )
        is_break = data == ord("\n")
        is_break[terminators + 1] = is_space(data[terminators + 1])
        bounds = np.append(0, np.flatnonzero(is_break) + 1)
        lengths = np.diff(np.searchsorted(self.words.starts, bounds))
        self.starts = bounds[:-1][lengths > 0]
        self.ends = bounds[1:][lengths > 0] - 1
        self.of_word = arrays.parent_indices(lengths[lengths > 0])
        self.offsets = np.searchsorted(self.starts, self.words.bounds)
        self.text = arrays.parent_indices(np.diff(self.offsets))

        encoded = self.words.array().dictionary_encode()
        self.spelling = encoded.indices.to_numpy()
        vocab_offsets, vocab_bytes = arrays.get_string_buffers(
            pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
        )
        word_lengths = np.diff(vocab_offsets)
        feature_counts = 1 + np.clip(
            word_lengths - _STEM_BYTES.start, 0, len(_STEM_BYTES)
        )
        word_idx = arrays.parent_indices(feature_counts)
        ordinal = arrays.concat_ranges(0, feature_counts)
        # Feature 0 is the whole word; the rest are prefixes of increasing length.
        feature_lengths = np.where(
            ordinal == 0, word_lengths[word_idx], _STEM_BYTES.start + ordinal - 1
        )
        self.cues = (
            hash_spans(vocab_bytes, vocab_offsets[word_idx], feature_lengths).view(
                np.int64
            )
            << 4
            | ordinal
        )
        self.cue_offsets = arrays.lengths_to_offsets(feature_counts)

    def uses(self, feature_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature ID of each occurrence, skipping IDs of -1."""
        offsets = arrays.lengths_to_offsets(feature_ids >= 0)[self.cue_offsets]
        counts = np.diff(offsets)[self.spelling]
        word_idx = np.flatnonzero(counts)
        positions = arrays.concat_ranges(
            offsets[self.spelling[word_idx]], counts[word_idx]
        )
        return (
            np.repeat(self.of_word[word_idx], counts[word_idx]),
            feature_ids[feature_ids >= 0][positions],
        )


def _count_features(texts: pa.Array, labels: pa.Array) -> dict:
    """Compute each feature's document frequency, overall and among toxic texts."""
    sentences = _Sentences(texts)
    feature_ids, feature_hashes = pd.factorize(sentences.cues)
    sentence_idx, feature_idx = sentences.uses(feature_ids)
    pairs = np.sort(sentences.text[sentence_idx] << 32 | feature_idx)
    pairs = pairs[arrays.find_run_starts(pairs)]
    feature_idx = pairs & 0xFFFFFFFF
    is_toxic = labels.to_numpy()[pairs >> 32] == 1
    count = partial(np.bincount, minlength=len(feature_hashes))
    return {
        "cue": feature_hashes,
        "texts": count(feature_idx),
        "toxic": count(feature_idx[is_toxic]),
    }


def _screen_features(sample_df: DataFrame, limit: int) -> pd.Series:
    """Return log likelihood ratios for the `limit` features most associated with toxic texts."""
    base_rate = sample_df.agg(
        F.expr("(count_if(label = 1) + 1) / (count(*) + 2)")
    ).first()[0]
    counts_df = flat_map(sample_df, _count_features, "cue long, texts long, toxic long")
    totals_df = counts_df.groupBy("cue").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    feature_rate = (n_toxic + base_rate) / (F.col("texts") + 1)
    llr = n_toxic * F.log(feature_rate / base_rate) + n_clean * F.log(
        (1 - feature_rate) / (1 - base_rate)
    )
    candidates_df = totals_df.where(n_toxic * (1 - base_rate) > 3 * n_clean * base_rate)
    scored_df = candidates_df.select("cue", llr.alias("evidence"))
    # Break ties by longest prefix so that it is the one selected.
    order = [F.desc("evidence"), F.expr("cue & 15").desc(), F.col("cue")]
    top_features = take_ordered(scored_df, order, limit).toArrow()
    return pd.Series(
        top_features["evidence"].to_numpy(), top_features["cue"].to_numpy()
    )


def _build_bags(cues: pd.Index, texts: pa.Array) -> dict:
    """Encode each text as a bag: its sentence count and its occurrences of `cues`."""
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.uses(cues.get_indexer(sentences.cues))
    offsets = np.searchsorted(sentence_idx, sentences.offsets)
    local_idx = sentence_idx - sentences.offsets[sentences.text[sentence_idx]]
    return {
        "sentences": np.diff(sentences.offsets),
        "sentence": arrays.list_array(offsets, local_idx),
        "cue": arrays.list_array(offsets, feature_idx),
    }


class _NoisyOrLikelihood:
    """Likelihood of bag labels under noisy-OR pooling of sentence scores.

    Uses hazards, -log(1 - score), because a bag's hazard is the sum of its sentence hazards.
    Each bag is replicated into several views, each with its own random sentence dropout mask.
    """

    def __init__(self, bags: pa.Table, settings: ToxicitySettings):
        self.toxic = np.tile(bags["label"].to_numpy() == 1, _VIEWS)
        self.sentences = np.tile(bags["sentences"].to_numpy(), _VIEWS)
        bag_idx = arrays.parent_indices(pc.list_value_length(bags["cue"]).to_numpy())
        local_idx = pc.list_flatten(bags["sentence"]).to_numpy()
        sentence_idx, sentence_keys = pd.factorize(bag_idx << 32 | local_idx)
        draws = np.random.default_rng(settings.seed).random(
            (_VIEWS, len(sentence_keys))
        )
        view_idx, occurrence_idx = np.nonzero(
            (draws >= settings.dropout)[:, sentence_idx]
        )
        self.cue = pc.list_flatten(bags["cue"]).to_numpy()[occurrence_idx]
        self.sentence, sentence_keys = pd.factorize(
            (view_idx * len(bags) + bag_idx[occurrence_idx]) << 32
            | local_idx[occurrence_idx]
        )
        self.bag = sentence_keys >> 32

    def _losses(self, bag_idx: np.ndarray, hazards: np.ndarray) -> np.ndarray:
        return np.where(self.toxic[bag_idx], -np.log(-np.expm1(-hazards)), hazards)

    def choose_cues(self, penalties: np.ndarray) -> np.ndarray:
        """Initialise weights greedily, adding, updating or dropping one feature per step.

        A feature is selected only if its log likelihood gain exceeds its penalty.
        """
        pairs, counts = np.unique(
            self.bag[self.sentence] << 32 | self.cue, return_counts=True
        )
        bag_idx = pairs >> 32
        feature_idx = pairs & 0xFFFFFFFF
        weights = np.zeros(len(penalties))
        base_hazards = self.sentences * np.logaddexp(0, _INITIAL_BIAS)
        while len(feature_idx):
            contributions = weights[feature_idx] * counts
            other_hazards = (
                base_hazards + np.bincount(bag_idx, contributions, len(base_hazards))
            )[bag_idx] - contributions
            current_losses = self._losses(bag_idx, other_hazards + contributions)
            gains = [
                current_losses - self._losses(bag_idx, other_hazards + hazard * counts)
                for hazard in _CANDIDATE_HAZARDS
            ]
            net_gains = (
                np.array(
                    [np.bincount(feature_idx, gain, len(penalties)) for gain in gains]
                )
                / _VIEWS
            )
            net_gains += np.where(weights > 0, penalties, 0)
            net_gains[1:] -= penalties
            if net_gains.max() < _MIN_GAIN:
                break
            hazard_idx, best_feature = np.unravel_index(
                net_gains.argmax(), net_gains.shape
            )
            weights[best_feature] = _CANDIDATE_HAZARDS[hazard_idx]
        weights[weights > 0] = np.log(np.expm1(weights[weights > 0])) - _INITIAL_BIAS
        return weights

    def gradient(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the negative log likelihood gradient for each weight, followed by the bias."""
        n_bags, n_active = len(self.toxic), len(self.bag)
        hazards = np.logaddexp(
            0, bias + np.bincount(self.sentence, weights[self.cue], n_active)
        )
        base_hazard = np.logaddexp(0, bias)
        inactive_counts = self.sentences - np.bincount(self.bag, None, n_bags)
        bag_hazards = (
            np.bincount(self.bag, hazards, n_bags) + inactive_counts * base_hazard
        )
        bag_grads = np.where(
            self.toxic, -1 / np.expm1(bag_hazards.clip(1e-12, 50)), 1.0
        )
        logit_grads = bag_grads[self.bag] * -np.expm1(-hazards)
        bias_grad = logit_grads.sum() - bag_grads @ inactive_counts * np.expm1(
            -base_hazard
        )
        return np.append(
            np.bincount(self.cue, logit_grads[self.sentence], len(weights)), bias_grad
        )


def _fit(
    bags: pa.Table, llr_scores: pd.Series, settings: ToxicitySettings
) -> ToxicityModel:
    """Select features greedily, then jointly fit their weights and the bias with AdaGrad."""
    is_strong = llr_scores.to_numpy() >= settings.sure_evidence
    features = bags["cue"].combine_chunks()
    strong_bag_idx = features.value_parent_indices().filter(
        is_strong[features.flatten().to_numpy()]
    )
    has_strong_feature = np.isin(np.arange(len(bags)), strong_bag_idx)
    residual_likelihood = _NoisyOrLikelihood(
        bags.filter(~has_strong_feature | (bags["label"].to_numpy() == 0)), settings
    )
    explains_residual = (
        residual_likelihood.choose_cues(np.full(len(is_strong), settings.cue_price))
        != 0
    )

    likelihood = _NoisyOrLikelihood(bags, settings)
    weights = np.append(
        likelihood.choose_cues(np.where(is_strong | explains_residual, 0.5, np.inf)),
        _INITIAL_BIAS,
    )
    is_selected = weights != 0
    sum_squared_grads = np.ones_like(weights)
    for _ in range(settings.steps):
        gradient = likelihood.gradient(weights[:-1], weights[-1]) * is_selected
        sum_squared_grads += gradient**2
        weights -= settings.learning_rate * gradient / np.sqrt(sum_squared_grads)
    return ToxicityModel(
        llr_scores.index[is_selected[:-1]],
        weights[is_selected][:-1],
        float(weights[-1]),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the `docs` whose ID has a label of 0 or 1 in `labels`.

    Other labels and null IDs are ignored. Texts are deduplicated and count as toxic if any copy is
    labelled so. Without toxic examples, the model has no features and scores every sentence near 0.
    """
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    labels_df = labels_df.where("id IS NOT NULL AND label IN (0, 1)")
    max_label = F.max("label").alias("label")
    order = [F.xxhash64(F.lit(settings.seed), "id"), F.col("id")]
    sampled_labels_df = take_ordered(
        labels_df.groupBy("id").agg(max_label), order, settings.max_documents
    )
    texts_df = docs.select(
        F.col(id_col).alias("id"), sanitise_utf8(text_col).alias("text")
    )
    labelled_df = lookup_join(
        texts_df, materialise(sampled_labels_df, "labels"), "id", spread_by=["text"]
    )
    sample_df = materialise(labelled_df.groupBy("text").agg(max_label), "sample")

    llr_scores = _screen_features(sample_df, settings.max_cues)
    schema = "sentences long, sentence array<int>, cue array<int>"
    bags_df = with_struct_fields(
        sample_df,
        apply_kernel(partial(_build_bags, llr_scores.index), schema, F.col("text")),
    )
    bags_df = bags_df.withColumn("text", F.xxhash64("text"))
    return _fit(bags_df.toArrow().sort_by("text"), llr_scores, settings)


def _score_batch(model: ToxicityModel, report_from: float, texts: pa.Array) -> dict:
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.uses(model.cues.get_indexer(sentences.cues))
    log_odds = model.bias + np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences.text)
    )
    hazard = np.logaddexp(0, log_odds)
    scores = -np.expm1(-hazard)

    flagged_idx = np.flatnonzero(scores >= report_from)
    data = sentences.words.data
    starts = sentences.starts[flagged_idx]
    ends = sentences.ends[flagged_idx]
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [sentences.words.bounds[sentences.text[flagged_idx]], starts, ends]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_idx, byte_offsets
    )
    sentence_texts = pa.array(
        [data[a:b].tobytes() for a, b in zip(starts, ends)], pa.string()
    )
    offending = arrays.struct_array(
        start=start - text_start,
        end=end - text_start,
        sentence=sentence_texts,
        score=scores[flagged_idx],
    )
    return {
        "score": np.abs(np.expm1(-np.bincount(sentences.text, hazard, len(texts)))),
        "offending": arrays.list_array(
            np.searchsorted(flagged_idx, sentences.offsets), offending
        ),
    }


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    report_from: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's toxicity probability (`score`) and its `offending` sentences.

    `offending` lists sentences scoring at least `report_from`, with zero-based code point offsets.
    Existing columns with either name are overwritten. Only the text is read, without truncation.
    Null texts and texts with no words score 0. Rows are scored independently, so duplicate rows get
    the same score and empty input gives empty output.
    """
    schema = f"score double, offending {_OFFENDING_DDL}"
    scores = apply_kernel(
        partial(_score_batch, model, report_from), schema, sanitise_utf8(text_col)
    )
    return with_struct_fields(docs, scores)
