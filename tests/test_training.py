"""Test training jobs against brute-force fits and check that save/load preserves model scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.ml.models import LogisticModel, score
from fraudlens.ml.preprocessing import BIAS, Features, fit_scaling, fit_terms
from fraudlens.ml.store import load_model, save_model
from fraudlens.operators.enrichment import VIEW_NAME
from fraudlens.plans.full_run import run_full_pipeline
from fraudlens.plans.monthly_models import load_monthly_model, retrain_by_month
from fraudlens.plans.training import (
    VALIDATION_SCORES,
    compare,
    fit_on_full_dataset,
    train,
)
from fraudlens.queries import loading_sql, training
from fraudlens.queries.inputs import feed_view, load_saved_model, stored_view
from fraudlens.queries.inputs_sql import FEED_VIEW
from fraudlens.sources.tables import DataFolder
from fraudlens.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import (
    minimise_balanced_objective,
    design_matrix,
    predict_proba,
    load_training_rows,
)
from tests.comparing import assert_same_rows, run_sql_to_pandas
from tests.samples import RULES


def validate_and_join_features(result, data_dir):
    """Join training results to their features and check completeness, split and predictions."""
    rows = result.toPandas().merge(
        load_training_rows(data_dir), "outer", ["txn_id", "label"]
    )
    assert rows.txn_id.is_unique and not rows.isna().any(axis=None)
    assert (rows.split == "validation").sum() == math.ceil(len(rows) / 4)
    assert list(rows.pred) == list(rows.proba >= 0.5)
    return rows


def compute_exact_logistic_scores(rows):
    """Score all rows with the weights that minimise the balanced objective on the train split."""
    train_rows = rows[rows.split == "train"]
    weights = minimise_balanced_objective(
        design_matrix(train_rows, train_rows), train_rows.label.to_numpy()
    )
    return predict_proba(design_matrix(rows, train_rows), weights)


@pytest.fixture
def trial(spark, warehouse, monkeypatch):
    """Patch Warehouse.scratch so that queries write to the returned test warehouse."""
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    return warehouse


def test_balanced_logreg_matches_exact_solution(spark, odd_dir):
    rows = validate_and_join_features(training.train_logreg(spark, odd_dir), odd_dir)
    assert list(rows.proba) == pytest.approx(
        compute_exact_logistic_scores(rows), abs=1e-3
    )


def test_logreg_coefficients_minimise_objective(spark, data_dir):
    terms = training.logreg_coefficients(spark, data_dir).toPandas()
    rows = load_training_rows(data_dir)
    matrix = design_matrix(rows, rows)
    labels = rows.label.to_numpy()
    min_loss = brute_force.balanced_objective(
        matrix, labels, minimise_balanced_objective(matrix, labels)
    )
    actual_loss = brute_force.balanced_objective(
        matrix, labels, terms.weight.to_numpy()
    )
    assert actual_loss == pytest.approx(min_loss, rel=1e-6)
    assert list(terms.term[[0, 4, 7, 14]]) == [
        "log_amount",
        "channel=card_present",
        "category=CarWash",
        "bias",
    ]
    assert list(terms.scale) == pytest.approx(
        [*rows[brute_force.NUMERIC].std(ddof=0)] + [1] * 11
    )


def test_train_evaluates_gradient_descent_but_saves_balanced_refit(
    spark, odd_dir, tmp_path
):
    run = train(stored_view(spark, odd_dir), "logreg_scratch", save=str(tmp_path))
    rows = validate_and_join_features(run.scores(), odd_dir)
    train_rows = rows[rows.split == "train"]
    val_rows = rows[rows.split == "validation"]
    matrix = design_matrix(train_rows, train_rows)
    weights, _ = brute_force.run_gradient_descent(
        matrix, train_rows.label.to_numpy(), np.zeros(len(matrix.T))
    )
    expected = predict_proba(design_matrix(rows, train_rows), weights)
    assert list(rows.proba) == pytest.approx(expected, abs=0.005)

    assert run.fraud_rates == pytest.approx(dict(rows.groupby("split").label.mean()))
    assert run.roc_auc == pytest.approx(brute_force.roc_auc(val_rows))
    assert run.average_precision == pytest.approx(
        brute_force.average_precision(val_rows)
    )
    assert (
        f"{(val_rows.pred == val_rows.label).mean():.3f}" in run.report.splitlines()[3]
    )

    loaded_scores = load_model(spark, str(tmp_path)).with_proba(run.rows).toPandas()
    assert list(loaded_scores.proba) == pytest.approx(
        compute_exact_logistic_scores(loaded_scores), abs=1e-3
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_gradient_descent,
        training.train_random_forest,
        training.train_boosted_trees,
    ],
)
def test_validation_auc_is_comparable_to_logreg_baseline(spark, data_dir, query):
    rows = validate_and_join_features(query(spark, data_dir), data_dir)
    is_validation = rows.split == "validation"
    baseline_auc = brute_force.roc_auc(
        rows.assign(proba=compute_exact_logistic_scores(rows))[is_validation]
    )
    sampling_error = 1 / math.sqrt(rows.label[is_validation].sum())
    assert rows.proba.between(0, 1).all()
    assert brute_force.roc_auc(rows[is_validation]) > baseline_auc - sampling_error / 2


def test_comparison_metrics_match_saved_validation_scores(spark, odd_dir, trial):
    metrics = training.compare_models(spark, odd_dir).collect()
    saved_scores = trial.table(VALIDATION_SCORES).toPandas()
    assert set(saved_scores.txn_id.value_counts()) == {2} and len(metrics) == 2
    for model_metrics in metrics:
        scores = saved_scores[saved_scores.model_name == model_metrics.model_name]
        flagged = scores.proba >= 0.5
        assert tuple(model_metrics)[1:] == pytest.approx(
            (
                *(270, 90, scores.label.sum()),
                *(brute_force.roc_auc(scores), brute_force.average_precision(scores)),
                *(scores.label[flagged].mean(), flagged[scores.label == 1].mean()),
            )
        )


def test_logreg_save_load_preserves_feed_scores(spark, odd_dir):
    train_rows = load_training_rows(odd_dir)
    weights = minimise_balanced_objective(
        design_matrix(train_rows, train_rows), train_rows.label.to_numpy()
    )
    feed = run_sql_to_pandas(f"SELECT * FROM {FEED_VIEW} WHERE scorable", odd_dir)
    rows = (
        training.model_save_load(spark, odd_dir)
        .toPandas()
        .merge(feed, "outer", "txn_id")
    )
    expected = predict_proba(design_matrix(rows, train_rows), weights)
    assert len(rows) == len(feed) and list(rows.proba_loaded) == list(rows.proba_fitted)
    assert list(rows.proba_loaded) == pytest.approx(expected, abs=1e-3)


def test_load_model_returns_latest_complete_version(spark, odd_dir, tmp_path):
    model_dir = str(tmp_path)
    feed = feed_view(spark, odd_dir)
    constant_model = LogisticModel("constant", (BIAS,), (0.25,))
    forest = fit_on_full_dataset(
        stored_view(spark, odd_dir), "random_forest", trees=3, depth=2
    )
    first_version, _ = [
        save_model(spark, model, model_dir) for model in (constant_model, forest)
    ]
    (tmp_path / "3" / "terms" / "_temporary").mkdir(parents=True)

    assert_same_rows(score(feed, load_model(spark, model_dir)), score(feed, forest))
    assert load_model(spark, first_version) == constant_model
    with pytest.raises(FileNotFoundError):
        load_model(spark, f"{model_dir}/4")


def test_full_pipeline_matches_reference_and_is_reproducible(
    spark, data_dir, trial, tmp_path
):
    result = training.load_train_score(spark, data_dir).toArrow()
    rows = result.to_pandas().merge(trial.table(VIEW_NAME).toPandas(), on="txn_id")
    expected_txns = run_sql_to_pandas(loading_sql.LOAD_WITH_QUARANTINE, data_dir)
    assert sorted(zip(rows.txn_id, rows.label)) == sorted(
        zip(expected_txns.txn_id, expected_txns.is_fraud)
    )
    assert list(rows.proba) == pytest.approx(
        compute_exact_logistic_scores(rows), abs=1e-3
    )
    assert list(rows.listed) == list(rows.proba >= 0.5)

    rerun_result = run_full_pipeline(
        DataFolder(spark, data_dir).delivery(), trial, RULES, str(tmp_path)
    )
    assert_same_rows(rerun_result, result)


def test_seeded_random_forest_is_independent_of_partitioning(spark, odd_dir, configure):
    view = stored_view(spark, odd_dir)
    baseline_model = fit_on_full_dataset(view, "random_forest", trees=3, depth=3)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    repartitioned_model = fit_on_full_dataset(
        view.repartition(5, "amount"), "random_forest", trees=3, depth=3
    )
    assert_same_rows(score(view, baseline_model), score(view, repartitioned_model))


def test_loaded_model_with_custom_features_matches_exact_solution(spark, data_dir):
    rows = validate_and_join_features(
        training.train_chosen_features(spark, data_dir), data_dir
    )
    vehicles_sql = (
        "SELECT txn_id, make, model_year FROM txns JOIN vehicles USING (vehicle_id)"
    )
    rows = rows.merge(run_sql_to_pandas(vehicles_sql, data_dir))
    train_rows = rows[rows.split == "train"]
    feature_lists = [*brute_force.NUMERIC, "model_year"], [
        *brute_force.CATEGORICAL,
        "make",
    ]
    matrix = design_matrix(rows, train_rows, *feature_lists)
    weights = minimise_balanced_objective(
        matrix[rows.split == "train"], train_rows.label.to_numpy()
    )
    assert list(rows.proba) == pytest.approx(predict_proba(matrix, weights), abs=2e-3)


def test_levels_are_counted_by_column_and_not_by_combination(spark):
    df = spark.range(40_000).selectExpr("id % 200 AS a", "id DIV 200 AS b")
    assert len(fit_terms(df, Features((), ("a", "b"), max_levels=400))) == 400
    with pytest.raises(ValueError, match="max_levels"):
        fit_terms(df, Features((), ("a", "b"), max_levels=399))
    with pytest.raises(ValueError, match="not key or label"):
        Features(("amount", "is_fraud"))


def test_each_month_is_scored_by_model_trained_on_prior_months(
    spark, data_dir, tmp_path
):
    view = stored_view(spark, data_dir).where("txn_ts < timestamp_ntz'2024-01-01'")
    run = retrain_by_month(view, str(tmp_path))
    rows = run.scores.toPandas().merge(load_training_rows(data_dir))
    assert len(rows) == view.count() and rows.proba.isna().equals(
        rows.month == "2023-10"
    )
    for month, roc_auc, *_ in (metrics := sorted(run.metrics.collect())):
        month_rows = rows[rows.month == month]
        train_rows = rows[rows.month < month]
        weights = minimise_balanced_objective(
            design_matrix(train_rows, train_rows), train_rows.label.to_numpy()
        )
        expected = predict_proba(design_matrix(month_rows, train_rows), weights)
        assert list(month_rows.proba) == pytest.approx(expected, abs=2e-3)
        assert set(month_rows.train_rows) == {len(train_rows)}
        assert roc_auc == pytest.approx(brute_force.roc_auc(month_rows))
        loaded_scores = score(view, load_monthly_model(spark, str(tmp_path), month))
        assert len(
            month_rows.merge(loaded_scores.select("txn_id", "proba").toPandas())
        ) == len(month_rows)
    assert [row.month for row in metrics] == ["2023-11", "2023-12"]


def test_monthly_retraining_handles_empty_input(spark, empty_dir):
    assert training.retrain_monthly(spark, empty_dir).isEmpty()


def test_constant_feature_has_unit_scale(spark, odd_dir):
    df = stored_view(spark, odd_dir).withColumn("geo_delta", F.lit(0.1)).repartition(7)
    assert fit_scaling(df)[3].scale == 1.0


def test_rejects_unknown_models_and_single_class_data(spark, odd_dir, warehouse):
    view = stored_view(spark, odd_dir)
    with pytest.raises(ValueError, match="Unknown model 'svm'"):
        train(view, "svm")
    with pytest.raises(ValueError, match="Unknown model 'svm'"):
        compare(view, ["logreg", "svm"], warehouse)
    with pytest.raises(ValueError, match="no saved model 'svm'"):
        load_saved_model(spark, odd_dir, "svm")
    with pytest.raises(ValueError, match="both fraud and ordinary"):
        fit_on_full_dataset(view.where("is_fraud"))
