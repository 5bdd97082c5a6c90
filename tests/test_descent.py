"""Gradient descent with multiple epochs per data pass matches an epoch-by-epoch reference."""

import logging
import math

import numpy as np
import pytest

from fraudlens.ml.descent import GradientDescent, TrainingState
from fraudlens.ml.preprocessing import BIAS, fit_preprocessing, fit_terms
from fraudlens.ml.store import load_model
from fraudlens.plans.training import DESCENT_PROGRESS, resume_gradient_descent
from fraudlens.queries.inputs import load_saved_model, stored_view
from fraudlens.queries.preparation import training_frame
from fraudlens.queries.training import descent_loss_history, descent_resume
from tests.brute_force import run_gradient_descent, design_matrix, load_training_rows


@pytest.fixture(scope="module")
def rows(odd_dir):
    return load_training_rows(odd_dir)


def compute_uninterrupted_run_weights(rows):
    """Return the expected weights by term after 100 epochs on the edge-case dataset."""
    features = {
        "bias": np.ones(len(rows)),
        "channel=in_app": rows.channel == "in_app",
        "geo_delta": (rows.geo_delta - 0.1) / 0.4,
    }
    matrix = np.column_stack(list(features.values()))
    initial_weights = np.array([-1.9, -0.9, 0.8])
    weights, _ = run_gradient_descent(
        matrix, rows.label.to_numpy(), initial_weights, epochs=100
    )
    return pytest.approx(dict(zip(features, weights)), abs=1e-10)


def test_loss_history_matches_reference(spark, odd_dir, rows):
    matrix = design_matrix(rows, rows)
    _, losses = run_gradient_descent(
        matrix, rows.label.to_numpy(), np.zeros(matrix.shape[1])
    )
    history = dict(descent_loss_history(spark, odd_dir).collect())
    assert history == pytest.approx(dict(enumerate(losses)), abs=1e-10)
    assert history[0] == pytest.approx(math.log(2))


@pytest.mark.parametrize(
    "rate, epochs, tolerance, most_passes",
    [
        (0.1, 1000, 1e-3, 12),
        (0.1, 1500, 0.0, 20),
        (20.0, 12, 1e-6, 12),
        (0.1, 1, 1e-6, 1),
    ],
    ids=["stops early", "beyond one forecast", "overshoots", "one epoch"],
)
def test_weights_and_epoch_count_match_reference(
    spark, odd_dir, rows, rate, epochs, tolerance, most_passes
):
    df = training_frame(spark, odd_dir)
    matrix = design_matrix(rows, rows)
    initial_weights = np.linspace(-0.1, 0.1, matrix.shape[1])
    weights, losses = run_gradient_descent(
        matrix, rows.label.to_numpy(), initial_weights, rate, epochs, tolerance
    )

    optimizer = GradientDescent(learning_rate=rate, epochs=epochs, tolerance=tolerance)
    passes = list(
        optimizer.passes(
            df, (*fit_terms(df), BIAS), TrainingState(tuple(initial_weights))
        )
    )
    assert passes[-1][-1].epochs_run == len(losses)
    assert passes[-1][-1].weights == pytest.approx(weights, abs=1e-9)
    assert len(passes) <= most_passes


def test_fit_logs_loss_when_verbose(spark, odd_dir, caplog):
    df = training_frame(spark, odd_dir)
    with caplog.at_level(logging.INFO, logger="fraudlens"):
        GradientDescent(epochs=150, verbose=True).fit(df, *fit_preprocessing(df))
    assert [record.args[0] for record in caplog.records] == [0, 100, 149]


def test_fit_rejects_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows"):
        GradientDescent().fit(training_frame(spark, empty_dir), [], {})


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, rows):
    result = descent_resume(spark, odd_dir).collect()
    assert {
        row.term: row.weight for row in result
    } == compute_uninterrupted_run_weights(rows)
    assert {row.epochs_run for row in result} == {100}


def test_killed_run_resumes_from_checkpoint(
    spark, odd_dir, rows, warehouse, stop_at, tmp_path
):
    view_df = stored_view(spark, odd_dir)
    initial_model = load_saved_model(spark, odd_dir, "logreg_scratch")
    job_args = (
        view_df,
        initial_model,
        GradientDescent(epochs=100),
        warehouse,
        str(tmp_path),
    )
    stop_at("publish", after=True)
    with pytest.raises(InterruptedError):
        resume_gradient_descent(*job_args)
    assert 0 < warehouse.table(DESCENT_PROGRESS).first().epochs_run < 100

    resume_gradient_descent(*job_args)
    final_model = load_model(spark, str(tmp_path))
    weights = {
        term.name: weight
        for term, weight in zip(final_model.terms, final_model.weights)
    }
    assert weights == compute_uninterrupted_run_weights(rows)
