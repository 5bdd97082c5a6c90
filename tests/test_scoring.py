"""Tests for model scoring, the scores table and the random sampling rule."""

import math

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.rules import FraudRules
from fraudlens.ml.models import LogisticModel, score
from fraudlens.ml.preprocessing import Term
from fraudlens.queries import rules, rules_sql
from fraudlens.queries.inputs import stored_view
from fraudlens.sources.tables import DataFolder
from tests.comparing import column, run_sql_to_pandas


@pytest.fixture
def payments(spark, odd_dir):
    data_folder = DataFolder(spark, odd_dir)
    return data_folder.table("txns"), data_folder.table("merchants")


def test_scores_saturate_at_zero_or_one_for_extreme_log_odds(spark, odd_dir):
    model = LogisticModel("steep", (Term("hour", 11.5, 1.0),), (1e300,))
    assert set(column(score(stored_view(spark, odd_dir), model), "proba")) == {0.0, 1.0}


def test_web_sample_covers_all_risky_web_txns(spark, odd_dir):
    sample = rules.rule_web_sample(spark, odd_dir).toPandas()
    risky_txns = run_sql_to_pandas(
        f"SELECT txn_id FROM ({rules_sql.RULE_LABELS}) WHERE risky_web", odd_dir
    )
    assert sorted(sample.txn_id) == sorted(risky_txns.txn_id)
    assert abs(sample.labelled.sum() - 0.3 * len(sample)) <= 2 * math.sqrt(len(sample))


def test_sampling_is_deterministic_by_key_and_seed(spark):
    def get_sampled_ids(df, **rule_kwargs):
        keyed_df = df.withColumn("txn_id", F.col("id").cast("string"))
        return column(keyed_df.where(FraudRules(**rule_kwargs).web_draw()), "id")

    full_df = spark.range(40_000)
    sampled_ids = get_sampled_ids(full_df, web_rate=0.3)
    assert len(sampled_ids) == pytest.approx(12_000, abs=400)
    assert get_sampled_ids(spark.range(500).repartition(3), web_rate=0.3) == [
        i for i in sampled_ids if i < 500
    ]
    assert get_sampled_ids(full_df, web_rate=0.3, seed=43) != sampled_ids
    assert (
        len(get_sampled_ids(full_df, web_rate=0.0)),
        len(get_sampled_ids(full_df, web_rate=1.0)),
    ) == (0, 40_000)
