"""Lookup joins match a plain join and salt hot keys when the dimension cannot be broadcast."""

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import joins
from fraudlens.operators.joins import (
    fits_broadcast,
    lookup_join,
    lookup_join_sql,
    filter_new_rows,
)
from fraudlens.sources.scratch import materialise
from tests.comparing import assert_same_rows, column, get_physical_plan

ROWS = 60_000


def make_facts_with_hot_key(spark, hot_key):
    uniform_key = (F.col("id") % 1100).cast("string")
    join_key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(uniform_key)
    return spark.range(ROWS).select(F.col("id").alias("txn_id"), join_key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(1000).selectExpr("string(id) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot", ["7", "unknown", None])
def test_salted_lookup_matches_plain_join(spark, dimension, no_broadcast, how, hot):
    facts = make_facts_with_hot_key(spark, hot).filter("txn_id < 6000")
    assert_same_rows(
        lookup_join(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize("hot", ["7", "unknown", None])
def test_hot_key_is_spread_across_partitions(
    spark, dimension, no_broadcast, configure, hot
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    joined = lookup_join(make_facts_with_hot_key(spark, hot), dimension, "key", "left")
    counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.sum("value")
    )
    assert max(partition.rows for partition in counts.collect()) < ROWS / 6


def test_lookup_join_sql_salts_hot_key(spark, dimension, no_broadcast, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    hot_key = "it's \\ é"
    facts = make_facts_with_hot_key(spark, hot_key)
    lookup_df = dimension.replace("7", hot_key)
    facts.createOrReplaceTempView("many")
    lookup_df.createOrReplaceTempView("few")
    join_clause = lookup_join_sql(spark, "many", "few", "key")
    joined = spark.sql(f"SELECT key, txn_id, value FROM {join_clause}")
    assert_same_rows(joined, facts.join(lookup_df, "key"))
    assert (
        column(joined.groupBy(F.spark_partition_id()).count(), "count")[-1] < ROWS / 6
    )
    assert get_physical_plan(joined).count("hashpartitioning") == 2


def test_lookup_join_sql_salts_all_hot_keys(spark, dimension, no_broadcast, configure):
    configure("spark.sql.shuffle.partitions", 500)
    spark.range(900_000).selectExpr("string(id % 300) AS key").createOrReplaceTempView(
        "many"
    )
    dimension.createOrReplaceTempView("few")
    assert lookup_join_sql(spark, "many", "few", "key").count("X'") == 2 * 300


def test_small_dimension_is_broadcast(spark, dimension):
    plan = get_physical_plan(
        lookup_join(make_facts_with_hot_key(spark, "7"), dimension, "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_fits_broadcast_uses_uncompressed_string_size(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000_000)
    df = spark.range(1000).select("id", F.lit("x" * 4000).alias("name"))
    stored_df = materialise(df, "long_names")
    assert fits_broadcast(stored_df.select("id"))
    assert not fits_broadcast(stored_df)


def test_filter_new_rows_pushes_down_incoming_key_range_on_large_table(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "scans_in_one_wave", lambda _: False)
    stored_df = materialise(spark.range(100), "keys")
    new_df = filter_new_rows(spark.range(97, 102), stored_df, "id")
    assert column(new_df, "id") == [
        100,
        101,
    ] and "GreaterThanOrEqual(id,97)" in get_physical_plan(new_df)
    assert filter_new_rows(spark.range(0), stored_df, "id").isEmpty()


def test_rejects_unsupported_join_type(spark, dimension):
    with pytest.raises(ValueError, match="'full'"):
        lookup_join(dimension, dimension, "key", "full")
