"""Predefined queries that apply each operator to a full table in a data directory.

Each takes `(spark, data_dir)`. When an operator's output is large, such as texts or token ids, the
query returns counts and digests instead, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.bpe import encode, load_tokenizer
from fraudlens.llm.frames import text_or_empty
from fraudlens.llm.inputs import MIX_SETTINGS, read_table
from fraudlens.llm.jaccard_join import JaccardJoin
from fraudlens.llm.line_quality import evaluate_quality
from fraudlens.llm.lm_scoring import score_documents, train_language_model
from fraudlens.llm.mixing import plan_mix
from fraudlens.llm.neighbours import build_index, search
from fraudlens.llm.sharding import assign_shards, write_shards
from fraudlens.llm.substring_dedup import remove_repeated_substrings
from fraudlens.llm.toxicity import score_toxicity, train_toxicity
from fraudlens.llm.words import normalise_whitespace
from fraudlens.sources.scratch import scratch_path


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *more)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words; return word counts and a digest per document."""
    cleaned = remove_repeated_substrings(_read_documents(spark, data_dir), window=35)
    digest = F.sha2(normalise_whitespace(text_or_empty("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode(
        _read_documents(spark, data_dir), load_tokenizer(), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 7))
    return score_documents(
        docs, train_language_model(docs.filter("NOT held_out"), load_tokenizer())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    planned = plan_mix(_read_documents(spark, data_dir, "source"), **MIX_SETTINGS)
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.75."""
    join = JaccardJoin(
        _read_documents(spark, data_dir), threshold=0.75, shingle_words=5
    )
    return join.components().drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    return evaluate_quality(_read_documents(spark, data_dir, "source")).drop(
        "text", "source"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards in scratch space and read them back with their shard id."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), shards=64)
    return write_shards(sharded, scratch_path(spark, "shards"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and flagged sentences, training on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )
