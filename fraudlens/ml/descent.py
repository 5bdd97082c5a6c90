"""Logistic regression by full-batch gradient descent, running many epochs per pass over the data.

One Spark job per epoch would scan the data a thousand times. Instead, each pass evaluates the loss
and gradient along a forecast of the upcoming epochs' weights, then replays the update rule with
those results to correct the forecast (Newton's method on the whole trajectory). An epoch is
accepted only once its gradient has been evaluated on all rows at the weights that the preceding
epochs actually produce. The result matches epoch-by-epoch descent and takes about ten passes.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.ml.loss_surface import compute_loss_surface
from fraudlens.ml.models import LogisticModel
from fraudlens.ml.preprocessing import BIAS, ClassSizes, Term, repartition_for_training

logger = logging.getLogger(__name__)

_MAX_FORECAST = 1000
# Maximum number of anchors: forecast epochs at which the Hessian is also evaluated.
_ANCHORS = 128
# While a pass changes the forecast by more than this, evaluating only the anchors is enough.
_COARSE_TOLERANCE = 1e-2
# Accept an evaluation this close to an epoch's true weights, after a first-order correction.
_CONVERGENCE_TOLERANCE = 1e-7
# Beyond this distance from an evaluated point the approximation is unreliable, so the forecast
# is truncated.
_TRUST_RADIUS = 2.0
_REPORT_EVERY = 100


@dataclass(frozen=True)
class TrainingState:
    """State after `epochs_run` epochs. `loss` is the last epoch's loss before its weight update."""

    weights: tuple[float, ...]
    epochs_run: int = 0
    loss: float = math.inf
    converged: bool = False


class _MeasuredForecast:
    """Forecast weights for upcoming epochs, with the loss surface evaluated along them."""

    def __init__(self, design_df: DataFrame, forecast: np.ndarray, every_epoch: bool):
        # Weights change fastest in early epochs, so anchors are densest there.
        self._anchors = (
            np.unique(np.geomspace(1, len(forecast), _ANCHORS).round().astype(int)) - 1
        )
        self._epochs = np.arange(len(forecast)) if every_epoch else self._anchors
        self._probes = forecast[self._epochs]
        hessian_indices = np.searchsorted(self._epochs, self._anchors)
        self._surface = compute_loss_surface(design_df, self._probes, hessian_indices)

    def at(
        self, epoch_offset: int, weights: np.ndarray
    ) -> tuple[float, np.ndarray, float]:
        """Approximate the loss and gradient at `weights`, `epoch_offset` epochs into the forecast.

        Also returns the max-norm distance between `weights` and the evaluated point used.
        """
        probe_index = np.abs(self._epochs - epoch_offset).argmin()
        hessian = self._surface.hessians[np.abs(self._anchors - epoch_offset).argmin()]
        gradient = self._surface.gradients[probe_index]
        weight_delta = weights - self._probes[probe_index]
        loss = float(self._surface.losses[probe_index] + gradient @ weight_delta)
        return loss, gradient + hessian @ weight_delta, np.abs(weight_delta).max()


@dataclass(frozen=True)
class GradientDescent:
    """Logistic regression without class weights or regularisation.

    Training stops after `epochs` epochs, or after the update of the first epoch whose loss changed
    by less than `tolerance`. With `verbose`, the loss is logged every 100 epochs.
    """

    name: ClassVar[str] = "logreg_scratch"

    seed: int = 123
    learning_rate: float = 0.1
    epochs: int = 1000
    tolerance: float = 1e-6
    verbose: bool = False

    def fit(
        self, df: DataFrame, terms: Sequence[Term], class_sizes: ClassSizes
    ) -> LogisticModel:
        """Fit the model by gradient descent from small random initial weights."""
        model_terms = (*terms, BIAS)
        initial_weights = np.random.default_rng(self.seed).normal(
            0.0, 0.01, len(model_terms)
        )
        state = TrainingState(tuple(initial_weights.tolist()))
        for completed in self.passes(df, model_terms, state, sum(class_sizes.values())):
            state = completed[-1]
        return LogisticModel(self.name, model_terms, state.weights)

    def is_finished(self, state: TrainingState) -> bool:
        return state.converged or state.epochs_run >= self.epochs

    def passes(
        self,
        df: DataFrame,
        terms: Sequence[Term],
        state: TrainingState,
        row_count: int = 0,
    ) -> Iterator[list[TrainingState]]:
        """Resume training from `state`, yielding the epochs completed by each pass."""
        feature_cols = [term.value().alias(f"x{i}") for i, term in enumerate(terms)]
        train_df = repartition_for_training(df, row_count or df.count()).persist()
        design_df = train_df.select(*feature_cols, F.col("label").cast("double"))
        forecast = np.array([state.weights])
        horizon = _MAX_FORECAST
        prev_change = math.inf
        try:
            while not self.is_finished(state):
                measured_forecast = _MeasuredForecast(
                    design_df, forecast, every_epoch=prev_change < _COARSE_TOLERANCE
                )
                completed, next_forecast = self._replay(
                    measured_forecast, state, horizon
                )
                yield completed
                overlap = zip(forecast[len(completed) :], next_forecast)
                change = max(
                    (np.abs(new - old).max() for old, new in overlap), default=math.inf
                )
                if len(completed) == horizon:
                    horizon = min(horizon * 2, _MAX_FORECAST)
                elif prev_change < change < math.inf:
                    # The forecast is diverging, e.g. because a large learning rate overshoots.
                    horizon = max(horizon // 2, 1)
                state, forecast, prev_change = completed[-1], next_forecast, change
        finally:
            train_df.unpersist()

    def _replay(
        self, measured_forecast: _MeasuredForecast, state: TrainingState, horizon: int
    ) -> tuple[list[TrainingState], np.ndarray]:
        """Replay the updates and return the completed epochs (at least one) and a new forecast."""
        weights = np.array(state.weights)
        completed, forecast = [], []
        for epoch_offset in range(min(horizon, self.epochs - state.epochs_run)):
            loss, gradient, distance = measured_forecast.at(epoch_offset, weights)
            new_weights = weights - self.learning_rate * gradient
            if forecast or distance > _CONVERGENCE_TOLERANCE:
                forecast.append(weights)
            else:
                state = self._complete_epoch(state, new_weights, loss)
                completed.append(state)
            if state.converged or distance > _TRUST_RADIUS:
                break
            weights = new_weights
        return completed, np.array(forecast or [state.weights])

    def _complete_epoch(
        self, prev_state: TrainingState, weights: np.ndarray, loss: float
    ) -> TrainingState:
        converged = abs(loss - prev_state.loss) < self.tolerance
        new_state = TrainingState(
            tuple(weights.tolist()), prev_state.epochs_run + 1, loss, converged
        )
        if self.verbose and (
            prev_state.epochs_run % _REPORT_EVERY == 0 or self.is_finished(new_state)
        ):
            logger.info("Epoch %d: loss %.6f", prev_state.epochs_run, loss)
        return new_state


def compute_gradient_step(
    df: DataFrame,
    model: LogisticModel,
    learning_rate: float = GradientDescent.learning_rate,
) -> DataFrame:
    """Compute each term's `weight`, `gradient` and `new_weight` for an epoch in one aggregation."""
    error = F.col("proba") - F.col("label")
    gradients = [F.avg(error * term.value()) for term in model.terms]
    term_structs = F.arrays_zip(
        F.lit([term.name for term in model.terms]).alias("term"),
        F.lit(list(model.weights)).alias("weight"),
        "gradient",
    )
    gradients_df = model.with_proba(df).agg(F.array(*gradients).alias("gradient"))
    terms_df = gradients_df.select(F.inline(term_structs)).dropna(subset="gradient")
    return terms_df.withColumn(
        "new_weight", F.col("weight") - learning_rate * F.col("gradient")
    )
