"""Running totals and top-k match window functions without sorting each group in a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens.operators.ordering import (
    take_ordered,
    running_totals,
    top_per_group,
    with_rank,
)
from tests.comparing import assert_same_rows, get_physical_plan


def make_skewed_df(spark, num_rows):
    """Generate rows with many tied timestamps; half share a hot key and a sixth have a null key."""
    return spark.range(num_rows).selectExpr(
        "id",
        """CASE WHEN id % 2 = 0 THEN 'h"ot' WHEN id % 3 != 0 THEN string(id % 40) END AS owner""",
        "timestamp_ntz'2024-03-10 02:30:00' + pmod(hash(id), 50) * INTERVAL 1 MICROSECOND AS paid",
        "pmod(hash(id, 1), 100) - 50 AS amount",
    )


@pytest.mark.parametrize("count", [0, 1, 20, 3000])
@pytest.mark.parametrize("within", [[], ["owner"]])
def test_running_totals_match_window_functions(spark, count, within):
    df = make_skewed_df(spark, count)
    amount = F.col("amount")
    window = Window.partitionBy(*within).orderBy("paid", F.desc("id"))
    expected = df.withColumns(
        {"sum": F.sum(amount).over(window), "lag": F.lag(amount).over(window)}
    )
    actual = running_totals(
        df, within, ["paid", -F.col("id")], {"sum": amount}, {"lag": amount}
    )
    assert_same_rows(actual, expected)


def test_with_rank_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    ranked_df = with_rank(
        make_skewed_df(spark, 60_000), "rank", ["paid", "id"], ["owner"]
    )
    counts = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count("rank").alias("rows")
    )
    assert max(partition.rows for partition in counts.collect()) < 10_000


def test_top_per_group_matches_row_number_window(spark):
    df = make_skewed_df(spark, 3000)
    order_by = [F.desc("amount"), F.asc("id")]
    row_number = F.row_number().over(Window.partitionBy("owner").orderBy(*order_by))
    expected = df.withColumn("place", row_number).filter("place <= 60")
    assert_same_rows(
        top_per_group(df, ["owner"], order_by, 60, spread_by="id"), expected
    )


def test_take_ordered_keeps_top_k_plan_after_projections(spark):
    top_df = take_ordered(make_skewed_df(spark, 3000), [F.desc("amount")], 5)
    result = top_df.withColumn("root", F.cbrt("amount")).withColumn(
        "square", F.expr("root * root")
    )
    assert "TakeOrderedAndProject" in get_physical_plan(result)
    assert "rangepartitioning" not in get_physical_plan(result)


def test_take_ordered_tree_merge_matches_global_sort(spark, configure):
    df = make_skewed_df(spark, 3000)
    order_by = [F.desc("amount"), F.asc("id")]
    expected = df.orderBy(*order_by).take(40)
    configure("spark.sql.shuffle.partitions", 1000)
    assert take_ordered(df, order_by, 40).collect() == expected
