"""Tokenise text on ASCII whitespace, using Spark expressions or NumPy arrays within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.llm import arrays

# In Spark's regular expressions, whitespace is exactly U+0020 and U+0009 to U+000D.
WORD_PATTERN = r"\S+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\s\s+|[\t-\r]", " "))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in `data`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = lanes[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return arrays.mix64(content + remaining.astype(np.uint64) * arrays.GOLDEN_GAMMA)

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_lanes)
    lane_offsets = 8 * arrays.concat_ranges(1, n_extra_lanes)
    tail_hashes = hash_lanes(
        starts[span_idx] + lane_offsets, lengths[span_idx] - lane_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, arrays.lengths_to_offsets(n_extra_lanes)[:-1]
    )
    return hashes


def extend_window_hashes(hashes: np.ndarray, extra_words: int) -> np.ndarray:
    """Combine fixed-length window hashes into hashes of windows that are `extra_words` longer."""
    return (
        arrays.mix64(hashes[:-extra_words] * arrays.GOLDEN_GAMMA + hashes[extra_words:])
        if extra_words
        else hashes
    )


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine consecutive word hashes into a hash for each sliding window of `length` words."""
    if length == 1:
        return hashes
    return extend_window_hashes(hash_windows(hashes, length - length // 2), length // 2)


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    `data` holds the bytes of the newline-terminated texts, and `bounds` their starting offsets.
    Word i is `data[starts[i]:ends[i]]`. Text j has `counts[j]` words, starting at `offsets[j]`.
    """

    def __init__(self, texts: pa.Array, is_separator=is_space):
        bounds, data = arrays.get_string_buffers(texts)
        self.data = np.insert(data, bounds[1:], ord("\n"))
        self.bounds = bounds + np.arange(len(bounds))
        self._inside = ~is_separator(self.data)
        self.starts, self.ends = arrays.find_true_runs(self._inside)
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        return arrays.binary_array(offsets, self.data[self._inside])

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of `length`-word windows in each text."""
        return np.maximum(self.counts - length + 1, 0)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word in `word_idx`."""
        return np.searchsorted(self.offsets, word_idx, side="right") - 1
