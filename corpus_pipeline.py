"""Filter, deduplicate, mix and tokenise a corpus of raw documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the `documents` schema, with `n_chars` recomputed where the text changed; other
columns are ignored. See each operator for its handling of nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.bpe import encode, load_tokenizer
from fraudlens.llm.inputs import MIX_SETTINGS, read_table
from fraudlens.llm.jaccard_join import JaccardJoin
from fraudlens.llm.line_quality import evaluate_quality
from fraudlens.llm.mixing import plan_mix, replicate_rows
from fraudlens.llm.substring_dedup import remove_repeated_substrings
from fraudlens.sources.scratch import materialise, release_shuffles

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_updated_char_count(docs: DataFrame, changed_expr: str) -> DataFrame:
    n_chars = F.when(F.expr(changed_expr), F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or boilerplate-heavy documents."""
    return _with_updated_char_count(
        evaluate_quality(docs).filter("kept"), "n_boilerplate_lines > 0"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return JaccardJoin(docs.select(*DOCUMENT_COLUMNS)).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 words or more, and drop documents left empty as a result."""
    cleaned = remove_repeated_substrings(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _with_updated_char_count(cleaned, "n_removed > 0")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice yields two rows."""
    return replicate_rows(plan_mix(docs, **MIX_SETTINGS)).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether they decode back to the original text."""
    return encode(docs, load_tokenizer(), round_trip=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = coalesce(text, '') AS decodes_back",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materialising each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
        release_shuffles(spark)
    return docs
