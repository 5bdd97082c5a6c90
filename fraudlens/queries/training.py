"""Trial runs of the training jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.ml.descent import GradientDescent, compute_gradient_step
from fraudlens.ml.models import score
from fraudlens.ml.preprocessing import STANDARD_FEATURES, Features, model_inputs
from fraudlens.ml.store import load_model, save_model, build_terms_table
from fraudlens.operators.enrichment import with_vehicles
from fraudlens.plans import training
from fraudlens.plans.full_run import run_full_pipeline
from fraudlens.plans.monthly_models import retrain_by_month
from fraudlens.queries.inputs import (
    COLUMN_RULES,
    feed_view,
    load_saved_model,
    stored_view,
)
from fraudlens.sources.scratch import scratch_path
from fraudlens.sources.tables import DataFolder
from fraudlens.sources.warehouse import Warehouse

FEATURES_WITH_VEHICLE = Features(
    (*STANDARD_FEATURES.numeric, "model_year"), (*STANDARD_FEATURES.categorical, "make")
)


def _train(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    enriched_df = stored_view(spark, data_dir)
    return training.train(
        enriched_df, model_name, save=scratch_path(spark, model_name)
    ).scores()


def train_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-balanced logistic regression and return each transaction's split and score."""
    return _train(spark, data_dir, "logreg")


def train_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-descent logistic regression and return each transaction's split and score."""
    return _train(spark, data_dir, "logreg_scratch")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return each transaction's split and score."""
    return _train(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return each transaction's split and score."""
    return _train(spark, data_dir, "boosted_trees")


def train_chosen_features(
    spark: SparkSession, data_dir: str, features: Features = FEATURES_WITH_VEHICLE
) -> DataFrame:
    """Train, save and reload a model on `features`; return each transaction's split and score.

    The default feature set includes the vehicle's make and model year.
    """
    data_folder = DataFolder(spark, data_dir)
    model_dir = scratch_path(spark, "model")
    enriched_df = with_vehicles(
        stored_view(spark, data_dir),
        data_folder.table("vehicles"),
        data_folder.table("txns"),
    )
    run = training.train(enriched_df, features=features, save=model_dir)
    return replace(run, model=load_model(spark, model_dir)).scores()


def retrain_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction with a model trained on all preceding months."""
    return retrain_by_month(
        stored_view(spark, data_dir), scratch_path(spark, "models")
    ).scores


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for both logistic regression models, trained on the same split."""
    enriched_df = stored_view(spark, data_dir)
    return training.compare(
        enriched_df, ["logreg", "logreg_scratch"], Warehouse.scratch(spark)
    )


def load_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return each transaction's split, score and dashboard listing."""
    raw_tables = DataFolder(spark, data_dir).delivery()
    warehouse = Warehouse.scratch(spark)
    return run_full_pipeline(
        raw_tables, warehouse, COLUMN_RULES, scratch_path(spark, "model")
    )


def logreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression on all history and return its scaling and weights."""
    model = training.fit_on_full_dataset(stored_view(spark, data_dir))
    return build_terms_table(spark, model).select("term", "mean", "scale", "weight")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with a fitted model before and after a save/load round trip."""
    fitted_model = training.fit_on_full_dataset(stored_view(spark, data_dir))
    model_dir = scratch_path(spark, "model")
    save_model(spark, fitted_model, model_dir)
    feed_df = fitted_model.with_proba(feed_view(spark, data_dir))
    scored_df = score(
        feed_df.withColumnRenamed("proba", "proba_fitted"), load_model(spark, model_dir)
    )
    return scored_df.select(
        "txn_id", "proba_fitted", F.col("proba").alias("proba_loaded"), "pred"
    )


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one full-batch gradient step for each term of the saved gradient-descent model."""
    inputs_df = model_inputs(stored_view(spark, data_dir))
    return compute_gradient_step(
        inputs_df, load_saved_model(spark, data_dir, GradientDescent.name)
    )


def descent_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent from zero weights and return the training loss for each epoch."""
    return training.compute_loss_history(
        stored_view(spark, data_dir), GradientDescent()
    )


def descent_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved gradient-descent model's weights after 100 more epochs across two runs."""
    enriched_df = stored_view(spark, data_dir)
    initial_model = load_saved_model(spark, data_dir, GradientDescent.name)
    warehouse = Warehouse.scratch(spark)
    model_dir = scratch_path(spark, "model")
    training.resume_gradient_descent(
        enriched_df, initial_model, GradientDescent(epochs=50), warehouse
    )
    state_df = training.resume_gradient_descent(
        enriched_df, initial_model, GradientDescent(epochs=100), warehouse, model_dir
    )
    return state_df.select("term", "weight", "epochs_run")
