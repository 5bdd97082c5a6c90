"""Fitted models, bundled with their preprocessing, and scoring functions."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import map_to_number, sigmoid
from fraudlens.ml.preprocessing import Term, feature_vector, filter_valid_features
from fraudlens.operators.enrichment import filter_scorable

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model. It compiles to one column expression, so scoring stays in codegen."""

    name: str
    terms: tuple[Term, ...]
    weights: tuple[float, ...]

    def proba(self) -> Column:
        """Return the fraud probability as a column expression.

        Terms are summed in name order, so their stored order does not affect the result. Each
        feature's one-hot terms are combined into one map lookup to keep the generated code small.
        """
        term_weights = sorted(
            zip(self.terms, self.weights, strict=True), key=lambda pair: pair[0].name
        )
        log_odds = F.lit(
            math.fsum(w * t.resting_value for t, w in term_weights if not t.is_numeric)
        )
        categorical_weights = defaultdict(dict)
        for term, weight in term_weights:
            if term.is_numeric:
                log_odds += term.value() * weight
            elif term.feature:
                categorical_weights[term.feature][term.level] = weight / term.scale
        for feature, level_weights in categorical_weights.items():
            log_odds += F.coalesce(
                map_to_number(level_weights, F.col(feature).cast("string")), F.lit(0.0)
            )
        return sigmoid(log_odds)

    def with_proba(self, df: DataFrame) -> DataFrame:
        return df.withColumn("proba", self.proba())


@dataclass(frozen=True)
class TreeModel:
    """An MLlib tree ensemble that uses the values of `terms` as features."""

    name: str
    terms: tuple[Term, ...]
    trees: PipelineModel

    def with_proba(self, df: DataFrame) -> DataFrame:
        predictions_df = self.trees.transform(
            df.withColumn("features", feature_vector(self.terms))
        )
        return predictions_df.select(
            *df.columns, vector_to_array("probability")[1].alias("proba")
        )


FraudModel = LogisticModel | TreeModel


def with_pred(scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add `pred`: 1 where `proba` is at least `threshold`, else 0."""
    return scored_df.withColumn("pred", (F.col("proba") >= threshold).cast("int"))


def score(
    df: DataFrame, model: FraudModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter a batch or streaming DataFrame to scorable rows and add `proba` and `pred`."""
    valid_df = filter_valid_features(
        df, [term.feature for term in model.terms if term.is_numeric]
    )
    return with_pred(model.with_proba(valid_df), threshold)


def score_with_models(df: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Return each scorable row once per model, with `model_name` and `proba`, in a single scan."""
    scores = F.array(*[F.struct(F.lit(model.name), model.proba()) for model in models])
    typed_scores = scores.cast("array<struct<model_name string, proba double>>")
    return filter_scorable(df).select("*", F.inline(typed_scores))
