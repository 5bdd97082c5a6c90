"""Quality filtering: remove per-host boilerplate lines and flag documents with too little text left.

Implemented entirely with built-in Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.frames import (
    left_join_as_struct,
    alias_columns,
    row_key,
    text_or_empty,
)
from fraudlens.llm.words import WORD_PATTERN, normalise_whitespace, split_words
from fraudlens.operators.joins import lookup_join, salted_join
from fraudlens.runtime import unique_column_name
from fraudlens.sources.scratch import materialise, release_shuffles

_SYMBOL = "[#*$%&|<>]"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words fall within repeated n-grams of `repeat_window` words.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents and
    in more than `max_line_percent` of them. A document is also rejected if boilerplate removal
    leaves fewer than `min_words` words or less than `min_kept_percent` of its original words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: float = 30
    max_line_documents: int = 5
    max_line_percent: float = 1
    min_kept_percent: float = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if several lambdas in `body` use it."""
    return F.transform(F.array(value), body)[0]


def _ngram_keys(words: Column, n: int) -> Column:
    """Return a key for each word n-gram, shared only by identical n-grams."""
    if n == 1:
        return words
    step = n // 2

    def combine_halves(half_keys: Column) -> Column:
        count = F.greatest(F.size(half_keys) - step, F.lit(0))
        return F.transform(
            F.slice(half_keys, step + 1, count),
            lambda key, i: F.xxhash64(half_keys[i], key),
        )

    return _let(_ngram_keys(words, n - step), combine_halves)


def _count_duplicates(values: Column) -> Column:
    """Count the elements of `values` that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(n))
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(keys: Column) -> Column:
        ngrams = F.transform(
            keys, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = _let(
            _let(F.sort_array(ngrams), find_repeated_starts), count_covered_words
        )
        return F.when(_count_duplicates(keys) == 0, 0).otherwise(n_covered)

    return _let(_ngram_keys(words, n), count_repeated_words)


def _measures(text: Column, rules: QualityRules) -> Column:
    def compute_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            _let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            _count_repeated_ngram_words(words, rules.repeat_window),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(_METRIC_COLUMNS, values)
            ]
        )

    return _let(split_words(text), compute_metrics)


def _explode_lines(
    docs: DataFrame, doc_key: dict[str, Column], text: Column, host: str | Column
) -> DataFrame:
    """Return one narrow row per line containing a word; `line` hashes its host and normalised text."""
    key_cols = {**doc_key, "text_hash": F.xxhash64(text), "host": F.xxhash64(host)}
    keyed_df = docs.select(*alias_columns(key_cols), text.alias("text"))
    lines = keyed_df.select(
        *key_cols, F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    normalised = F.col("spaced")
    n_spaces = F.octet_length(normalised) - F.octet_length(
        F.replace(normalised, F.lit(" "))
    )
    return (
        lines.filter(F.col("raw").rlike(WORD_PATTERN))
        .withColumn("spaced", normalise_whitespace(F.col("raw")))
        .withColumn(
            "line",
            F.xxhash64("host", F.regexp_replace(F.lower(normalised), "[0-9]+", "0")),
        )
        .select(*key_cols, "number", "line", (n_spaces + 1).alias("words"))
    )


def _boilerplate(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines that exceed both boilerplate thresholds.

    The distinct counts also shuffle by text hash, so no single task receives all of a host's rows.
    """
    n_texts = F.count_distinct("text_hash")
    host_counts = lines.groupBy("host").agg(n_texts.alias("host_texts"))
    line_counts = lines.groupBy("host", "line").agg(n_texts.alias("texts"))
    repeated_lines = line_counts.filter(F.col("texts") > rules.max_line_documents)
    joined_df = salted_join(
        repeated_lines, host_counts, "host", spread_by=["line"], profile=lines
    )
    is_frequent = 100 * F.col("texts") > rules.max_line_percent * F.col("host_texts")
    return joined_df.filter(is_frequent).select("line")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        _let(F.split(text, "\n"), join_remaining_lines)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    host: str | Column = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute quality metrics for each document, remove boilerplate lines and set the `kept` flag.

    Line matching ignores case, spacing and numeric values. Exact duplicates of a text count as one
    document, so a duplicated page is not mistaken for boilerplate. `host` may be an expression,
    such as `parse_url(url, 'HOST')`; null is treated as a host of its own.

    All rows are returned with boilerplate removed. These columns are added or overwritten:

    - computed on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that
      duplicate an earlier one), `n_repeat_words` and `base_failed`;
    - `n_boilerplate_lines` and `n_boilerplate_words`: the number of lines and words removed;
    - `kept`: true if the document passes the base rules and retains enough words.

    Null text stays null, has no words and is rejected. Ids may be null or duplicated; identical rows
    get identical results. Empty input produces empty output.
    """
    text = text_or_empty(text_col)
    doc_key = row_key(id_col, text_col)
    doc_key["row_hash"] = F.xxhash64(doc_key["row_hash"], host)
    lines = materialise(_explode_lines(docs, doc_key, text, host), "lines")
    boilerplate = materialise(_boilerplate(lines, rules), "boilerplate")
    release_shuffles(docs.sparkSession)
    matched_lines = lookup_join(lines, boilerplate, "line", spread_by=["row_hash"])
    removed_by_doc = matched_lines.groupBy(*doc_key).agg(
        F.collect_set(F.struct("number", "words")).alias("lines")
    )

    metrics_col = unique_column_name(docs, "measures")
    removed_col = unique_column_name(docs, "boilerplate")
    # Emit the metrics through explode so that downstream filters do not recompute them.
    metrics_df = docs.withColumn(
        metrics_col, F.explode(F.array(_measures(text, rules)))
    )
    n_words = F.col(metrics_col)["n_words"]
    removed_lines = F.col(removed_col)["lines"]
    zero = F.lit(0).cast("long")
    n_removed_words = F.coalesce(
        F.aggregate(removed_lines["words"], zero, lambda acc, x: acc + x), zero
    )
    is_repetitive = (
        100 * F.col(metrics_col)["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_remaining = n_words - n_removed_words
    retention_failed = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_kept_percent * n_words
    )
    output_cols = {name: F.col(metrics_col)[name] for name in _METRIC_COLUMNS} | {
        "base_failed": base_failed,
        "kept": ~base_failed & ~retention_failed,
        "n_boilerplate_lines": F.coalesce(F.array_size(removed_lines), zero),
        "n_boilerplate_words": n_removed_words,
        text_col: _remove_lines(F.col(text_col), removed_lines["number"]),
    }
    return (
        left_join_as_struct(metrics_df, doc_key, removed_by_doc, removed_col)
        .withColumns(output_cols)
        .drop(metrics_col, removed_col)
    )
