"""Remove repeated substrings from a corpus by iteratively doubling the window length.

A window can only repeat if the shorter windows inside it do. The search therefore counts short
windows first and doubles the length only for the text segments where they repeat. It stops when no
candidates remain or the full length is reached; longer repeats are unions of full windows.

Below the full length, it is enough to count one *anchor* (minimiser) per full window: its
sub-window with the smallest hash. Identical windows have identical anchors, so no repeat is missed.
Adjacent windows usually share an anchor, so the first level shuffles about one row per 14 words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm import arrays
from fraudlens.llm.frames import (
    left_join_as_struct,
    flat_map,
    alias_columns,
    apply_kernel,
    row_key,
    text_or_empty,
)
from fraudlens.llm.words import Words, extend_window_hashes, hash_windows
from fraudlens.runtime import unique_column_name
from fraudlens.sources.scratch import materialise, release_shuffles

# Key of a text segment (stretch): the document's row key and the segment's starting word index.
_STRETCH = ("row_hash", "row_bytes", "start")
_STRETCH_FIELDS = "row_hash long, row_bytes int, start int"
_SPANS = "array<struct<start: int, end: int>>"


def level_lengths(window: int, shortest: int) -> list[int]:
    """Return lengths from at least `shortest` to `window`, where 2n or 2n - 1 follows n."""
    half = window - window // 2
    return (
        [*level_lengths(half, shortest), window]
        if shortest <= half < window
        else [window]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes."""
    keys = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        keys = np.minimum(keys[:-step], keys[step:])
        covered_width = covered_width + step
    return keys.astype(np.uint32)


def _anchors(length: int, window: int, texts: pa.Array, *stretch: pa.Array) -> dict:
    """Return the 96-bit hash of each `length`-word anchor and the full windows that select it."""
    words = Words(texts)
    half_hashes = hash_windows(words.hashes(), length - length // 2)
    hashes = extend_window_hashes(half_hashes, length // 2)
    window_starts = arrays.concat_ranges(
        words.offsets[:-1], words.window_counts(window)
    )
    anchor_idx = _sliding_argmin(hashes, window - length + 1)[window_starts]
    run_starts = arrays.find_run_starts(anchor_idx)
    text_idx = words.text_of(window_starts[run_starts])
    return {
        "hash": hashes[anchor_idx[run_starts]].view(np.int64),
        "half_hash": half_hashes[anchor_idx[run_starts]].astype(np.int32),
        **{name: column.take(text_idx) for name, column in zip(_STRETCH, stretch)},
        "first": window_starts[run_starts] - words.offsets[text_idx],
        "windows": np.diff(run_starts, append=len(window_starts)),
    }


def _unique_windows(stretches: DataFrame, length: int, window: int) -> DataFrame:
    """Return each segment's spans of full windows whose anchor occurs exactly once.

    A unique anchor has a single location, which is carried through the aggregation. This avoids a
    join back on the anchor, and even a very frequent passage shuffles only one row per task.
    """
    schema = f"hash long, half_hash int, {_STRETCH_FIELDS}, first int, windows int"
    segments_df = stretches.select("text", *_STRETCH)
    anchors_df = flat_map(segments_df, partial(_anchors, length, window), schema)
    location_aggs = [
        F.min(name).alias(name) for name in (*_STRETCH, "first", "windows")
    ]
    counts_df = anchors_df.groupBy("hash", "half_hash").agg(
        F.count("*").alias("seen"), *location_aggs
    )
    span = F.struct(
        F.col("first").alias("start"), F.expr("first + windows").alias("end")
    )
    return (
        counts_df.filter("seen = 1")
        .groupBy(*_STRETCH)
        .agg(F.collect_list(span).alias("spans"))
    )


def _in_spans(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words covered by their text's spans."""
    text_offsets = np.repeat(words.offsets[:-1], np.diff(arrays.list_offsets(spans)))
    starts, ends = (
        text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return arrays.spans_to_mask(len(words), starts, ends)


def _extract_candidate_segments(
    window: int, texts: pa.Array, unique: pa.ListArray, *stretch: pa.Array
) -> dict:
    """Return one segment per run of full windows not known to be `unique`."""
    words = Words(texts)
    text_starts = words.offsets[:-1]
    is_window_start = arrays.spans_to_mask(
        len(words), text_starts, text_starts + words.window_counts(window)
    )
    start, run_end = arrays.find_true_runs(is_window_start & ~_in_spans(words, unique))
    end = run_end + window - 1
    text_idx = words.text_of(start)
    row_hash, row_bytes, parent_start = (column.take(text_idx) for column in stretch)
    shift = parent_start.to_numpy() - words.offsets[text_idx]
    byte_ranges = zip(words.starts[start].tolist(), words.ends[end - 1].tolist())
    return {
        "row_hash": row_hash,
        "row_bytes": row_bytes,
        "start": start + shift,
        "end": end + shift,
        "text": [words.data[left:right].tobytes() for left, right in byte_ranges],
    }


def _find_repeated_segments(
    stretches: DataFrame, window: int, shortest: int
) -> DataFrame:
    """Iteratively prune `stretches` to the segments in which every full window repeats."""
    for length in level_lengths(window, shortest):
        unique_df = _unique_windows(stretches, length, window).hint("shuffle_hash")
        joined_df = stretches.join(unique_df, list(_STRETCH), "left").select(
            "text", "spans", *_STRETCH
        )
        schema = f"{_STRETCH_FIELDS}, end int, text binary"
        candidates_df = flat_map(
            joined_df, partial(_extract_candidate_segments, window), schema
        )
        stretches = materialise(
            candidates_df if length < window else candidates_df.drop("text"), "repeats"
        )
        release_shuffles(stretches.sparkSession)
        if stretches.isEmpty():
            break
    return stretches


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    """Remove the words in `spans` from `texts`, including their trailing whitespace."""
    words = Words(texts)
    is_removed = _in_spans(words, spans)
    # Insert a sentinel after each text so that runs cannot cross text boundaries.
    sentinel_idx = words.offsets[1:] + np.arange(len(texts))
    start, end = arrays.find_true_runs(np.insert(is_removed, words.offsets[1:], False))
    text_idx = np.searchsorted(sentinel_idx, start)
    start, end = start - text_idx, end - text_idx

    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.bounds[text_idx + 1] - 1
    )
    lengths = byte_ends - words.starts[start]
    bounds, data = arrays.get_string_buffers(texts)
    remaining_bytes = np.delete(
        data, arrays.concat_ranges(words.starts[start] - text_idx, lengths)
    )
    run_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    merged_spans = arrays.struct_array(
        start=start - words.offsets[text_idx], end=end - words.offsets[text_idx]
    )
    return {
        "text": arrays.binary_array(
            bounds - arrays.lengths_to_offsets(lengths)[run_offsets], remaining_bytes
        ),
        "n_words": words.counts,
        "n_removed": np.diff(arrays.lengths_to_offsets(end - start)[run_offsets]),
        "removed_spans": arrays.list_array(run_offsets, merged_spans),
    }


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 35,
    *,
    shortest: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    Repeats are detected on the original input, and all occurrences are removed, including those
    within one document. `shortest` bounds the first level's length and affects performance only.

    Returns every row of `docs` with its remaining text, `n_words` (before removal), `n_removed` and
    `removed_spans` (zero-based word indices, end-exclusive), overwriting columns with those names.
    Texts are never truncated. A null text stays null and has no words. IDs may be null or
    duplicated: each row is a separate document, so duplicate rows count as repeats of each other.
    Empty input gives empty output.
    """
    if window < 2:
        raise ValueError(f"A window needs at least two words, not {window}")
    key = row_key(id_col, text_col)
    text = text_or_empty(text_col)
    segments_df = docs.select(
        text.alias("text"), *alias_columns(key), F.lit(0).alias("start")
    )
    repeated_df = _find_repeated_segments(segments_df, window, shortest)
    spans_df = repeated_df.groupBy(*key).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    temp_col = unique_column_name(docs, "repeats")
    schema = f"text binary, n_words long, n_removed long, removed_spans {_SPANS}"
    cleaned = apply_kernel(_remove_spans, schema, text, F.col(temp_col)["spans"])
    output_cols = {
        field: F.col(temp_col)[field]
        for field in ("n_words", "n_removed", "removed_spans")
    }
    output_cols[text_col] = F.when(
        F.col(text_col).isNotNull(), F.col(temp_col)["text"].cast("string")
    )
    return (
        left_join_as_struct(docs, key, spans_df, temp_col)
        .withColumn(temp_col, cleaned)
        .withColumns(output_cols)
        .drop(temp_col)
    )
