"""Single-machine reference implementations of the models and metrics, to verify the Spark jobs."""

import numpy as np
import pandas as pd

from fraudlens.queries.preparation_sql import TRAINING_FRAME
from tests.comparing import run_sql_to_pandas

NUMERIC = ["log_amount", "hour", "dow", "geo_delta"]
CATEGORICAL = ["channel", "category"]


def load_training_rows(data_dir: str) -> pd.DataFrame:
    return run_sql_to_pandas(TRAINING_FRAME, data_dir)


def design_matrix(
    df: pd.DataFrame, train_df: pd.DataFrame, numeric=NUMERIC, categorical=CATEGORICAL
) -> np.ndarray:
    """Build standardised, one-hot and intercept columns using `train_df` statistics and levels."""
    stddevs = train_df[numeric].std(ddof=0).replace(0, 1)
    one_hot = [
        df[feature] == level
        for feature in categorical
        for level in sorted(set(train_df[feature]))
    ]
    scaled = (df[numeric] - train_df[numeric].mean()) / stddevs
    return np.column_stack([scaled, *one_hot, np.ones(len(df))])


def predict_proba(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(features @ weights / 2)) / 2


def _balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def balanced_objective(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    losses = np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    return _balanced_sample_weights(labels) @ losses + weights[:-1] @ weights[:-1] / 2


def minimise_balanced_objective(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights that minimise `balanced_objective`, using Newton's method."""
    weights = np.zeros(features.shape[1])
    sample_weights = _balanced_sample_weights(labels)
    penalty = np.diag([1.0] * (len(weights) - 1) + [0.0])
    for _ in range(50):
        proba = predict_proba(features, weights)
        hessian = (
            features.T * (sample_weights * proba * (1 - proba)) @ features + penalty
        )
        gradient = (sample_weights * (proba - labels)) @ features + penalty @ weights
        weights = weights - np.linalg.solve(hessian, gradient)
    return weights


def run_gradient_descent(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    learning_rate: float = 0.1,
    epochs: int = 1000,
    tolerance: float = 1e-6,
) -> tuple[np.ndarray, list[float]]:
    """Run full-batch gradient descent and return the final weights and per-epoch losses."""
    losses = []
    while len(losses) < epochs and not (np.abs(np.diff(losses[-2:])) < tolerance).any():
        proba = predict_proba(features, weights)
        losses.append(-np.mean(np.log(np.where(labels, proba, 1 - proba) + 1e-12)))
        weights = weights - learning_rate * np.mean(
            (proba - labels)[:, None] * features, axis=0
        )
    return weights, losses


def roc_auc(scored_df: pd.DataFrame) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    positives, negatives = (
        scored_df.proba[scored_df.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def average_precision(scored_df: pd.DataFrame) -> float:
    thresholds = scored_df.proba[scored_df.label == 1]
    return np.mean(
        [
            scored_df.label[scored_df.proba >= threshold].mean()
            for threshold in thresholds
        ]
    )
