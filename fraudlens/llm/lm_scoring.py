"""Train a small self-attention language model on a corpus, and score documents with it.

Each text is split into words, ASCII-lowercased, tokenized into subwords and terminated with an
end-of-sequence (EOS) token. The output layer is a class-factored softmax, because a full softmax
would cost a hundred times the rest of the model: the network predicts the class of the next
subword, and corpus counts give its probability within that class. Classes are equal-frequency
alphabetical ranges, so they carry information about a subword's prefix.

Training runs for one epoch. Corpus shards are trained in parallel from the same initial weights
and the results are averaged; this is repeated over a few phases of increasing size.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import deterministic_random_bits, total
from fraudlens.llm import arrays
from fraudlens.llm.attention import AttentionNetwork, context_windows
from fraudlens.llm.bpe import Tokenizer
from fraudlens.llm.frames import apply_kernel, iter_slices, text_or_empty
from fraudlens.llm.lexicon import (
    Lexicon,
    TokenizedTexts,
    count_words,
    get_most_frequent_words,
)
from fraudlens.operators.joins import salted_join
from fraudlens.runtime import unique_column_name
from fraudlens.sources.scratch import materialise, release_shuffles

# Cumulative corpus fractions at which the shard weights are averaged.
_PHASE_BOUNDARIES = (0, 1 / 16, 1 / 4, 1)
_RANDOM_BITS = 48
# Weight deltas are quantised to multiples of this, so their sum is independent of order.
_WEIGHT_STEP = 2.0**-20
# Each text slice incurs one copy of the lexicon and one round of BPE merges for its rare words.
_SCORING_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class ModelSettings:
    """Network dimensions and training hyperparameters.

    A window has `context` subwords; during scoring, consecutive windows share `overlap` of them.
    The `embedded_subwords` most frequent subwords have their own embedding, and the rest use their
    class embedding. Each task trains on about `shard_words` words. `cached_words` does not affect
    scores: tasks cache that many of the most frequent words, and a join supplies the other counts.
    """

    width: int = 16
    context: int = 16
    overlap: int = 4
    classes: int = 64
    embedded_subwords: int = 2048
    learning_rate: float = 0.2
    seed: int = 0
    shard_words: int = 1_000_000
    cached_words: int = 500_000

    def __post_init__(self):
        if not 0 <= self.overlap < self.context:
            raise ValueError("The overlap must be shorter than the context")


@dataclass(frozen=True)
class SubwordModel:
    """State for training and scoring tasks. Lookup arrays are indexed by subword id, EOS last."""

    lexicon: Lexicon
    symbol_of: np.ndarray
    class_of: np.ndarray
    log_share_in_class: np.ndarray
    network: AttentionNetwork
    weights: np.ndarray
    overlap: int

    def _sequences(
        self, tokenized: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sequence lengths, target ids, and the input symbol preceding each target."""
        eos_id = len(self.class_of) - 1
        targets = np.insert(tokenized.subwords, tokenized.subword_offsets[1:], eos_id)
        return (
            np.diff(tokenized.subword_offsets) + 1,
            targets,
            self.symbol_of[np.roll(targets, 1)],
        )

    def log10_probabilities(self, tokenized: TokenizedTexts) -> np.ndarray:
        lengths, targets, inputs = self._sequences(tokenized)
        classes = self.class_of[targets]
        sums = np.zeros(len(lengths))
        for text_idx, positions, mask in context_windows(
            lengths, self.network.context, self.overlap
        ):
            target_classes = classes[positions[:, -mask.shape[1] :]]
            log_probs = self.network.log_probabilities(
                self.weights, inputs[positions], target_classes
            )
            np.add.at(
                sums,
                text_idx,
                np.vecdot(log_probs, mask.astype(log_probs.dtype)).astype(float),
            )
        sums += np.add.reduceat(
            self.log_share_in_class[targets], arrays.lengths_to_offsets(lengths)[:-1]
        )
        return sums / math.log(10)

    def trained_weights(self, texts: pa.Array, learning_rate: float) -> np.ndarray:
        """Return the weights after one AdaGrad epoch over `texts`."""
        # An unpickled array has its own dtype object, which makes `np.add.at` very slow.
        weights = self.weights.view(np.float32).copy()
        grad_sq_sum = np.ones_like(weights)
        buffer = np.empty_like(weights)
        for (batch,) in iter_slices([texts]):
            lengths, targets, inputs = self._sequences(self.lexicon.read(batch))
            classes = self.class_of[targets]
            for _, positions, mask in context_windows(
                lengths, self.network.context, overlap=0
            ):
                step = self.network.gradient(
                    weights, inputs[positions], classes[positions], mask
                )
                grad_sq_sum += np.square(step, out=buffer)
                step /= np.sqrt(grad_sq_sum, out=buffer)
                step *= learning_rate
                weights -= step
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the word counts and size of its training corpus."""

    subwords: SubwordModel
    vocabulary: DataFrame
    texts: int
    words: int
    distinct_words: int


def _init_model(
    vocabulary: DataFrame, texts: int, tokenizer: Tokenizer, settings: ModelSettings
) -> SubwordModel:
    """Initialise an untrained model from subword unigram frequencies."""
    subword_counts = (
        vocabulary.select(F.explode("ids").alias("id"), "count")
        .groupBy("id")
        .sum("count")
    )
    ids, frequencies = (
        column.to_numpy() for column in subword_counts.toArrow().columns
    )
    # Additive smoothing ensures that no text has zero probability.
    counts = np.append(np.bincount(ids, frequencies, len(tokenizer)), texts) + 0.01

    sorted_ids = np.append(
        len(tokenizer), pc.sort_indices(tokenizer.spellings).cast(pa.int64())
    )
    midpoints = (np.cumsum(counts[sorted_ids]) - counts[sorted_ids] / 2) / counts.sum()
    class_of = np.empty(len(counts), np.int64)
    class_of[sorted_ids] = np.unique(
        (midpoints * settings.classes).astype(int), return_inverse=True
    )[1]
    class_counts = np.bincount(class_of, counts)

    embedded_ids = np.argsort(-counts, kind="stable")[: settings.embedded_subwords]
    symbol_of = class_of + len(embedded_ids)
    symbol_of[embedded_ids] = np.arange(len(embedded_ids))
    n_classes = len(class_counts)
    network = AttentionNetwork(
        len(embedded_ids) + n_classes, n_classes, settings.width, settings.context
    )
    return SubwordModel(
        lexicon=Lexicon(
            get_most_frequent_words(vocabulary, settings.cached_words), tokenizer
        ),
        symbol_of=symbol_of,
        class_of=class_of,
        log_share_in_class=np.log(counts / class_counts[class_of]),
        network=network,
        weights=network.initial_weights(class_counts / counts.sum(), settings.seed),
        overlap=settings.overlap,
    )


def _train_phase(
    model: SubwordModel, texts: DataFrame, n_shards: int, learning_rate: float
) -> SubwordModel:
    """Train on `n_shards` shards of `texts` in parallel and apply the mean weight delta."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_texts = shard.sort_by("draw")["text"].combine_chunks()
        deltas = np.rint(
            (model.trained_weights(shard_texts, learning_rate) - model.weights)
            / _WEIGHT_STEP
        )
        return pa.table(
            {"weight": np.arange(len(deltas)), "steps": deltas.astype(np.int64)}
        )

    sharded = texts.withColumn("shard", (F.col("draw") % n_shards).cast("int"))
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    shard_deltas = by_shard.applyInArrow(train_shard, "weight long, steps long")
    mean_deltas = (
        shard_deltas.groupBy("weight")
        .agg((F.sum("steps") / F.count("*")).alias("steps"))
        .toArrow()
    )
    weights = model.weights.copy()
    weights[mean_deltas["weight"].to_numpy()] += (
        mean_deltas["steps"].to_numpy() * _WEIGHT_STEP
    )
    return replace(model, weights=weights)


def train_language_model(
    docs: DataFrame,
    tokenizer: Tokenizer,
    settings: ModelSettings = ModelSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Compute word counts and train the network on all of `docs`.

    Shard assignment and training order come from a hash of id and text, so the model does not
    depend on input partitioning. Null text is treated as empty, and rows are not deduplicated.
    Empty input gives a roughly uniform distribution over subwords.
    """
    sample_hash = deterministic_random_bits(
        F.xxhash64(id_col, text_col), settings.seed, _RANDOM_BITS
    )
    texts = docs.select(
        text_or_empty(text_col).alias("text"), sample_hash.alias("draw")
    )
    vocabulary = count_words(texts.select("text"), tokenizer)
    n_texts = texts.count()
    n_words, n_distinct_words = vocabulary.agg(total("count"), F.count("*")).first()

    model = _init_model(vocabulary, n_texts, tokenizer, settings)
    for phase, (start, end) in enumerate(pairwise(_PHASE_BOUNDARIES), 1):
        in_phase = F.col("draw").between(
            int(start * 2**_RANDOM_BITS), int(end * 2**_RANDOM_BITS) - 1
        )
        n_shards = math.ceil((end - start) * n_words / settings.shard_words) or 1
        model = _train_phase(
            model, texts.filter(in_phase), n_shards, settings.learning_rate / phase
        )
    release_shuffles(docs.sparkSession)
    return LanguageModel(model, vocabulary, n_texts, n_words, n_distinct_words)


def _score_batch(model: SubwordModel, texts: pa.Array) -> dict:
    tokenized = model.lexicon.read(texts)
    n_words = np.diff(tokenized.word_offsets)
    is_rare = tokenized.counts == 0
    rare_offsets = arrays.lengths_to_offsets(is_rare)[tokenized.word_offsets]
    return {
        "score": model.log10_probabilities(tokenized),
        "subwords": np.diff(tokenized.subword_offsets),
        "words": n_words,
        "known": n_words - np.diff(rare_offsets),
        "log_counts": np.bincount(
            arrays.parent_indices(n_words), np.log10(tokenized.counts + 1), len(texts)
        ),
        "rare": arrays.list_array(rare_offsets, tokenized.hashes[is_rare]),
    }


def score_documents(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Score every row of `docs`, dropping the text column and overwriting existing score columns.

    `score` is the model's log10 probability of the whole text, whose length is `n_subwords`.
    `base_score` is the baseline from a word unigram model with add-one smoothing. `n_tokens` counts
    words plus EOS, `n_known` those seen in training, and `train_tokens` all training tokens.

    Null text is treated as empty and has one token, EOS. Rows are scored independently, so ids are
    ignored and duplicate rows get the same scores. Empty input gives an empty result.
    """
    row_col, scores_col, rare_col = (
        unique_column_name(docs, stem) for stem in ("row", "scores", "rare_words")
    )
    fields = "score double, subwords long, words long, known long, log_counts double"
    kernel = partial(_score_batch, model.subwords)
    text = text_or_empty(text_col)
    scores = apply_kernel(
        kernel, f"{fields}, rare array<long>", text, size=_SCORING_SLICE_BYTES
    )
    scored = docs.withColumn(scores_col, scores).drop(text_col)
    scored = materialise(
        scored.withColumn(row_col, F.monotonically_increasing_id()), "scores"
    )

    rare_words = scored.select(
        row_col, F.explode(F.col(scores_col)["rare"]).alias("word_hash")
    )
    rare_counts = salted_join(
        rare_words, model.vocabulary.drop("ids"), "word_hash", spread_by=[row_col]
    )
    rare_totals = F.expr(
        "struct(count(*) AS known, sum(log10(count + 1)) AS log_counts)"
    ).alias(rare_col)

    def sum_over_tokens(field: str, eos_value: float) -> Column:
        return (
            F.col(scores_col)[field]
            + F.coalesce(F.col(rare_col)[field], F.lit(0))
            + eos_value
        )

    n_tokens = F.col(scores_col)["words"] + 1
    eos_is_known = int(model.texts > 0)
    train_tokens = model.words + model.texts
    log_total = math.log10(train_tokens + model.distinct_words + eos_is_known + 1)
    results = {
        "n_tokens": n_tokens,
        "n_known": sum_over_tokens("known", eos_is_known),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": sum_over_tokens("log_counts", math.log10(model.texts + 1))
        - n_tokens * log_total,
        "score": F.col(scores_col)["score"],
        "n_subwords": F.col(scores_col)["subwords"] + 1,
    }
    joined = scored.join(rare_counts.groupBy(row_col).agg(rare_totals), row_col, "left")
    return joined.withColumns(results).drop(row_col, scores_col, rare_col)
