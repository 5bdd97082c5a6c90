"""Corpus vocabulary with word counts and subword ids, as a full table and as a bounded cache."""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm import arrays
from fraudlens.llm.bpe import ENCODING_SLICE_BYTES, Tokenizer
from fraudlens.llm.frames import flat_map
from fraudlens.llm.words import Words, hash_spans
from fraudlens.sources.scratch import materialise

_MAX_CACHED_SUBWORDS = 16


def _count_batch_words(texts: pa.Array) -> dict:
    words, counts = Words(pc.ascii_lower(texts)).array().value_counts().flatten()
    return {"word": words, "count": counts}


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode each word as subword ids, prepending a space to mark the word boundary."""
    return tokenizer.merge(pc.binary_replace_slice(words, 0, 0, b" "))


def _build_vocabulary_entries(
    tokenizer: Tokenizer, words: pa.Array, counts: pa.Array
) -> dict:
    offsets, data = arrays.get_string_buffers(words)
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64)
    return {
        "word_hash": hashes,
        "count": counts,
        "ids": _encode_words(tokenizer, words),
    }


def count_words(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `word_hash`, `count` and subword `ids` for each distinct word after ASCII lowercasing."""
    partial_counts = flat_map(
        texts, _count_batch_words, "word binary, count long", ENCODING_SLICE_BYTES
    )
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    schema_ddl = "word_hash long, count long, ids array<int>"
    return materialise(
        flat_map(counts, partial(_build_vocabulary_entries, tokenizer), schema_ddl),
        "vocabulary",
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words and subwords. `counts` is 0 for words not in the lexicon."""

    word_offsets: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    subword_offsets: np.ndarray
    subwords: np.ndarray


def get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short words, using a histogram to avoid a sort."""
    short_words = vocabulary.where(F.size("ids") <= _MAX_CACHED_SUBWORDS)
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(n_words for _, n_words in histogram)
    excluded_buckets = [
        row[0] for row, n_words in zip(histogram, cumulative_counts) if n_words > limit
    ]
    return short_words.where(bucket > max(excluded_buckets, default=-1)).toArrow()


class Lexicon:
    """An in-memory cache of a vocabulary's most frequent words, held by every task."""

    def __init__(self, frequent_words: pa.Table, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._places = pd.Index(frequent_words["word_hash"].to_numpy())
        # Append a sentinel entry, with a zero count and no ids, for cache misses.
        self._counts = np.append(frequent_words["count"].to_numpy(), 0)
        ids = frequent_words["ids"].combine_chunks().cast(pa.list_(pa.int32()))
        self._ids = pa.concat_arrays([ids, pa.array([[]], ids.type)])

    def read(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize `texts` by looking up each word, encoding cache misses on the fly."""
        words = Words(pc.ascii_lower(texts))
        hashes = words.hashes().view(np.int64)
        cache_indices = self._places.get_indexer(hashes)
        counts = self._counts[cache_indices]
        misses = np.flatnonzero(cache_indices < 0)
        lengths = words.ends[misses] - words.starts[misses]
        miss_bytes = words.data[arrays.concat_ranges(words.starts[misses], lengths)]
        miss_ids = _encode_words(
            self._tokenizer,
            arrays.binary_array(arrays.lengths_to_offsets(lengths), miss_bytes),
        )
        cached_ids = self._ids.take(
            np.where(cache_indices < 0, len(self._ids) - 1, cache_indices)
        )
        cached_offsets = cached_ids.offsets.to_numpy()
        miss_offsets = arrays.list_offsets(miss_ids)
        insert_positions = np.repeat(cached_offsets[misses], np.diff(miss_offsets))
        ids = np.insert(
            cached_ids.flatten().to_numpy(),
            insert_positions,
            miss_ids.flatten().to_numpy(),
        )
        offsets = (
            cached_offsets[words.offsets]
            + miss_offsets[np.searchsorted(misses, words.offsets)]
        )
        return TokenizedTexts(
            words.offsets, hashes, counts, offsets, ids.astype(np.int64)
        )
