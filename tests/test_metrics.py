"""Metrics match known values, and approximations stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.ml import decisions, ranking
from fraudlens.plans.activity import record_activity
from fraudlens.queries import estimates, evaluation
from fraudlens.queries.inputs_sql import SCORED, VIEW, scores_sql
from fraudlens.runtime import create_small_df
from tests import brute_force
from tests.comparing import column, run_sql_to_pandas

LABELS_WITH_TIED_SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (0, 0.5),
    (1, 0.4),
    (0, 0.3),
    (0, 0.1),
    (0, 0.1),
]


def scored(spark, rows):
    return create_small_df(spark, rows, "label int, proba double")


def load_scores_by_model(data_dir):
    sql = f"SELECT model_name, is_fraud::INT AS label, proba FROM {scores_sql(VIEW, model=None)}"
    return dict(list(run_sql_to_pandas(sql, data_dir).groupby("model_name")))


def assert_approx_quantile(estimate, values, quantile):
    rank_tolerance = len(values) / 1000 + 1
    assert (values < estimate - 1e-12).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate + 1e-12).sum() >= quantile * len(values) - rank_tolerance


def test_metrics_with_tied_scores_and_inclusive_threshold(spark):
    scores = scored(spark, LABELS_WITH_TIED_SCORES)
    metrics = decisions.with_classification_report(ranking.evaluate(scores)).first()
    assert (metrics.roc_auc, metrics.average_precision) == pytest.approx(
        (5 / 6, 34 / 45)
    )
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (2, 2, 1, 3)
    assert decisions.mean_log_loss(scores).first().log_loss == pytest.approx(
        0.514347, abs=1e-6
    )
    assert [" ".join(line.split()) for line in metrics.report.splitlines()] == [
        "precision recall f1 support",
        "0 0.750 0.600 0.667 5",
        "1 0.500 0.667 0.571 3",
        "accuracy 0.625 0.625 0.625 8",
        "macro avg 0.625 0.633 0.619 8",
        "weighted avg 0.656 0.625 0.631 8",
    ]


def test_undefined_auc_metrics_are_null_for_single_class_groups(spark):
    scores = scored(spark, LABELS_WITH_TIED_SCORES).withColumn("kind", F.col("label"))
    metrics = ranking.evaluate(scores, ["kind"]).select(
        "kind", "roc_auc", "average_precision"
    )
    assert sorted(map(tuple, metrics.collect())) == [(0, None, None), (1, None, 1.0)]


def test_log_loss_is_finite_for_confident_wrong_predictions(spark):
    loss = decisions.mean_log_loss(scored(spark, [(1, 0.0), (0, 1.0)])).first().log_loss
    assert loss == pytest.approx(-np.log(1e-12))


def test_slider_buckets_scores_at_and_just_below_each_threshold(spark):
    at_threshold = [(1, pct / 100) for pct in range(101)]
    below_threshold = [(0, float(np.nextafter(pct / 100, 0))) for pct in range(1, 101)]
    counts = decisions.slider_counts(
        scored(spark, at_threshold + below_threshold).withColumn("amount", F.lit(1))
    )
    table = decisions.slider_table(counts).select("threshold_pct", "tp", "fp")
    assert sorted(map(tuple, table.collect())) == [
        (p, 101 - p, 100 - p) for p in range(101)
    ]


def test_evaluate_models_matches_reference_for_every_model(spark, odd_dir):
    scores_by_model = load_scores_by_model(odd_dir)
    for row in evaluation.evaluate_models(spark, odd_dir, threshold=0.7).collect():
        scores = scores_by_model.pop(row.model_name)
        assert row.roc_auc == pytest.approx(brute_force.roc_auc(scores))
        assert row.average_precision == pytest.approx(
            brute_force.average_precision(scores)
        )
        assert (
            f"{((scores.proba >= 0.7) == scores.label).mean():.3f}"
            in row.report.splitlines()[3]
        )
    assert not scores_by_model


def test_approx_auc_metrics_are_within_tolerance_for_saved_models(spark, odd_dir):
    scores_by_model = load_scores_by_model(odd_dir)
    for row in evaluation.approx_ranking_metrics(spark, odd_dir).collect():
        scores = scores_by_model.pop(row.model_name)
        assert (row.non_frauds, row.frauds) == tuple(np.bincount(scores.label))
        assert abs(row.roc_auc - brute_force.roc_auc(scores)) <= 0.002
        assert (
            abs(row.average_precision - brute_force.average_precision(scores)) <= 0.01
        )
    assert not scores_by_model


def test_approx_auc_metrics_are_within_tolerance_for_clustered_scores(spark):
    clustered_scores_expr = """stack(
        4, 'low', pow(x, 40), 'high', 1 - (1 - x) * 1e-9, 'middle', 0.6 + x * 1e-9, 'ends', rint(x)
    ) AS (model_name, proba)"""
    df = spark.range(2000).selectExpr(
        "id / 2000 AS x", "pmod(hash(id), 2000) / 2000 AS noise"
    )
    scores = df.selectExpr("int(noise < x * x) label", clustered_scores_expr)
    scores_by_model = dict(list(scores.toPandas().groupby("model_name")))
    result = ranking.estimate_auc_metrics(scores)
    assert column(result, "model_name") == sorted(scores_by_model)
    for name, _, _, roc_auc, average_precision in result.collect():
        assert abs(roc_auc - brute_force.roc_auc(scores_by_model[name])) <= 0.002
        assert (
            abs(
                average_precision - brute_force.average_precision(scores_by_model[name])
            )
            <= 0.01
        )


def test_approx_active_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql_to_pandas(
        f"""
        SELECT coalesce(month, '(all)') AS period, coalesce(category, '(all)') AS category_filter,
               count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles,
               count(DISTINCT merchant_id) AS merchants
        FROM (SELECT *, strftime(txn_ts, '%Y-%m') AS month FROM {VIEW})
        GROUP BY CUBE (month, category)
        """,
        data_dir,
    )
    merged = (
        estimates.approx_active_counts(spark, data_dir).toPandas().merge(exact, "outer")
    )
    assert list(merged.vehicle_count) == pytest.approx(
        list(merged.vehicles), rel=0.05, abs=2
    )
    assert list(merged.merchant_count) == pytest.approx(
        list(merged.merchants), rel=0.05, abs=2
    )


def test_activity_summaries_merge_idempotently_across_loads(spark, warehouse):
    def record_load(load_no, start_id, end_id):
        ids = spark.range(start_id, end_id).selectExpr(
            "string(id) vehicle_id", "'M' merchant_id"
        )
        txns = ids.selectExpr(
            "*", "timestamp_ntz'2024-01-31 23:59:59' txn_ts", "'Fuel' category"
        )
        return record_activity(txns, warehouse, load_no)

    record_load(1, 0, 150_000)
    record_load(2, 100_000, 200_000)
    counts = record_load(2, 100_000, 200_000).where("period = '2024-01'").first()
    assert (counts.row_count, counts.merchant_count) == (250_000, 1)
    assert counts.vehicle_count == pytest.approx(200_000, rel=0.05)


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    amounts = (
        run_sql_to_pandas(f"SELECT category, amount FROM {VIEW}", odd_dir)
        .groupby("category")
        .amount
    )
    result = estimates.approx_amount_quantiles(spark, odd_dir).collect()
    assert len(result) == 6 * amounts.ngroups
    for category, pct, row_count, amount in result:
        values = amounts.get_group(category)
        assert row_count == len(values) and amount in set(values)
        assert_approx_quantile(float(amount), values.astype(float), pct / 100)


def test_alert_thresholds_match_budget_quantiles(spark, odd_dir, empty_dir):
    scores = run_sql_to_pandas(f"SELECT proba FROM {SCORED}", odd_dir).proba
    result = estimates.approx_alert_threshold(spark, odd_dir)
    assert column(result, "budget_pct") == [1, 2, 5, 10]
    for budget_pct, row_count, threshold in result.collect():
        assert row_count == len(scores)
        assert_approx_quantile(threshold, scores, 1 - budget_pct / 100)
    assert estimates.approx_alert_threshold(spark, empty_dir).isEmpty()
