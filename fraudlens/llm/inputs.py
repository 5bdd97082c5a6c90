"""Corpus table reader and settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

# Default data mix: source weights cycle through 3, 1, 2, with a budget of 150% of the corpus and
# at most two epochs per source.
MIX_SETTINGS = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
