"""Training jobs: split, preprocess, fit, evaluate on the validation set and save."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.ml.classifiers import BalancedLogistic, Classifier, make_classifier
from fraudlens.ml.decisions import with_classification_report
from fraudlens.ml.descent import GradientDescent, TrainingState
from fraudlens.ml.models import DEFAULT_THRESHOLD, FraudModel, LogisticModel, with_pred
from fraudlens.ml.preprocessing import (
    BIAS,
    STANDARD_FEATURES,
    ClassSizes,
    Features,
    fit_preprocessing,
    fit_terms,
    model_inputs,
)
from fraudlens.ml.ranking import evaluate
from fraudlens.ml.split import TRAIN, VALIDATION, with_split
from fraudlens.ml.store import read_model, save_model, build_terms_table
from fraudlens.runtime import map_concurrently, create_small_df, union_all
from fraudlens.sources.scratch import materialise
from fraudlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

VALIDATION_SCORES = "validation_scores"
DESCENT_PROGRESS = "descent_progress"

_COUNTERS = ("epochs_run", "loss", "converged")


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its input `rows` with their `split` column, and its validation metrics."""

    model: FraudModel
    threshold: float
    rows: DataFrame
    fraud_rates: dict[str, float]
    roc_auc: float | None
    average_precision: float | None
    report: str

    def scores(self) -> DataFrame:
        """Return the label, split, fraud probability and prediction for each row."""
        scored_df = with_pred(self.model.with_proba(self.rows), self.threshold)
        return scored_df.select("txn_id", "label", "split", "proba", "pred")


def _materialise_inputs(
    view_df: DataFrame, features: Features = STANDARD_FEATURES
) -> DataFrame:
    """Materialise the model inputs so repeated training reads do not rerun the upstream join."""
    return materialise(model_inputs(view_df, features), "model_inputs")


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def _fit_classifiers(
    classifiers: Sequence[Classifier], train_df: DataFrame, features: Features
) -> tuple[dict[Classifier, FraudModel], ClassSizes]:
    """Fit the preprocessing once and reuse it to fit each distinct classifier."""
    terms, class_sizes = fit_preprocessing(train_df, features)
    spark = train_df.sparkSession
    unique_classifiers = set(classifiers)
    return (
        map_concurrently(
            spark, lambda clf: clf.fit(train_df, terms, class_sizes), unique_classifiers
        ),
        class_sizes,
    )


def train(
    view_df: DataFrame,
    model: str = "logreg",
    test_size: float = 0.25,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = 123,
    save: str | None = None,
    refit_on_save: bool = True,
    features: Features = STANDARD_FEATURES,
    **hyperparams: Any,
) -> TrainingRun:
    """Train the classifier named `model` on a stratified split of the view and evaluate it.

    The preprocessing and model are fitted on the training split only. `hyperparams` are passed to
    the classifier, and `save` is the model output directory. Gradient descent ignores class
    imbalance, so it flags few rows at the default threshold; with `refit_on_save`, a
    class-balanced model fitted on the same rows is saved instead. `features` may name any columns
    of `view_df`; they are stored on the model and persisted with it.
    """
    spark = view_df.sparkSession
    classifier = make_classifier(model, seed=seed, **hyperparams)
    should_refit = save and refit_on_save and isinstance(classifier, GradientDescent)
    classifier_to_save = BalancedLogistic() if should_refit else classifier
    inputs_df = with_split(_materialise_inputs(view_df, features), test_size, seed)
    fitted_models, class_sizes = _fit_classifiers(
        [classifier, classifier_to_save], _filter_split(inputs_df, TRAIN), features
    )

    validation_df = fitted_models[classifier].with_proba(
        _filter_split(inputs_df, VALIDATION)
    )
    metrics = with_classification_report(
        evaluate(validation_df, threshold=threshold)
    ).first()
    train_fraud_rate = class_sizes.get(1, 0) / sum(class_sizes.values())
    fraud_rates = {
        TRAIN: train_fraud_rate,
        VALIDATION: metrics.frauds / metrics.row_count,
    }
    val_metrics = (metrics.roc_auc, metrics.average_precision, metrics.report)
    logger.info("Fraud rate by split: %s", fraud_rates)
    logger.info(
        "%s on validation rows: ROC AUC %s, average precision %s\n%s",
        model,
        *val_metrics,
    )
    if save:
        path = save_model(spark, fitted_models[classifier_to_save], save)
        logger.info("Saved %s as %s", classifier_to_save.name, path)
    return TrainingRun(
        fitted_models[classifier], threshold, inputs_df, fraud_rates, *val_metrics
    )


def fit_on_full_dataset(
    view_df: DataFrame,
    model: str = "logreg",
    features: Features = STANDARD_FEATURES,
    **hyperparams: Any,
) -> FraudModel:
    """Fit the classifier named `model` on all scorable rows, with no validation split."""
    classifier = make_classifier(model, **hyperparams)
    inputs_df = _materialise_inputs(view_df, features)
    return classifier.fit(inputs_df, *fit_preprocessing(inputs_df, features))


def compare(
    view_df: DataFrame,
    model_names: Sequence[str],
    warehouse: Warehouse,
    test_size: float = 0.25,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = 123,
    features: Features = STANDARD_FEATURES,
) -> DataFrame:
    """Train models on a shared split and preprocessing, and return validation metrics per model.

    Writes the `validation_scores` table and computes the metrics from it.
    """
    classifiers = [make_classifier(name, seed=seed) for name in model_names]
    inputs_df = with_split(_materialise_inputs(view_df, features), test_size, seed)
    fitted_models, class_sizes = _fit_classifiers(
        classifiers, _filter_split(inputs_df, TRAIN), features
    )
    scores_df = union_all(
        model.with_proba(_filter_split(inputs_df, VALIDATION)).withColumn(
            "model_name", F.lit(model.name)
        )
        for model in fitted_models.values()
    )
    warehouse.replace(
        {VALIDATION_SCORES: scores_df.select("model_name", "txn_id", "label", "proba")}
    )
    return evaluate(
        warehouse.table(VALIDATION_SCORES), ["model_name"], threshold
    ).select(
        "model_name",
        F.lit(sum(class_sizes.values())).cast("bigint").alias("train_rows"),
        F.col("row_count").alias("validation_rows"),
        F.col("frauds").alias("validation_frauds"),
        "roc_auc",
        "average_precision",
        "precision",
        "recall",
    )


def compute_loss_history(view_df: DataFrame, optimiser: GradientDescent) -> DataFrame:
    """Run gradient descent from zero weights on all scorable rows and return `loss` per `epoch`."""
    inputs_df = _materialise_inputs(view_df)
    terms = (*fit_terms(inputs_df), BIAS)
    passes = optimiser.passes(inputs_df, terms, TrainingState((0.0,) * len(terms)))
    history = [
        (state.epochs_run - 1, state.loss)
        for epoch_states in passes
        for state in epoch_states
    ]
    return create_small_df(view_df.sparkSession, history, "epoch int, loss double")


def resume_gradient_descent(
    view_df: DataFrame,
    initial_model: LogisticModel,
    optimiser: GradientDescent,
    warehouse: Warehouse,
    save: str | None = None,
    state_table: str = DESCENT_PROGRESS,
) -> DataFrame:
    """Run gradient descent from the last checkpoint, or from `initial_model` if there is none.

    The model's terms are not refitted. Weights, epoch count and latest loss are checkpointed to
    `state_table` after each pass over the data, so a restart does not repeat epochs.
    `optimiser.epochs` is the total across all runs. Returns the training state and, if `save` is
    set, saves the final model to that directory.
    """
    spark = warehouse.spark
    model, state = initial_model, TrainingState(initial_model.weights)
    if warehouse.exists(state_table):
        checkpoint_df = warehouse.table(state_table)
        model = read_model(checkpoint_df, initial_model.name)
        state = TrainingState(model.weights, *checkpoint_df.select(*_COUNTERS).first())

    def build_state_df() -> DataFrame:
        counters = {name: F.lit(getattr(state, name)) for name in _COUNTERS}
        return build_terms_table(spark, model).withColumns(counters)

    for epoch_states in optimiser.passes(
        _materialise_inputs(view_df), model.terms, state
    ):
        state = epoch_states[-1]
        model = replace(model, weights=state.weights)
        warehouse.replace({state_table: build_state_df()})
    if save:
        save_model(spark, model, save)
    return build_state_df()
