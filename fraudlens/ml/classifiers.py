"""Classifiers that the training job can select by name. Each fits a model on the given terms."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Protocol

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.ml.descent import GradientDescent
from fraudlens.ml.models import FraudModel, LogisticModel, TreeModel
from fraudlens.ml.preprocessing import (
    BIAS,
    ClassSizes,
    Term,
    feature_vector,
    repartition_for_training,
)

# Fraud is concentrated in the tails of amount and distance, where MLlib's default of 32 bins is
# too coarse.
_TREE_BINS = 128


class Classifier(Protocol):
    """Classifier interface used by the training job."""

    name: ClassVar[str]

    def fit(
        self, df: DataFrame, terms: Sequence[Term], class_sizes: ClassSizes
    ) -> FraudModel:
        """Fit on the features and 0/1 `label` of `df`, using the output of `fit_preprocessing`."""


def _prepare_training_data(
    df: DataFrame, terms: Sequence[Term], class_sizes: ClassSizes
) -> DataFrame:
    """Build the `features`, `label` and balanced class `weight` columns that MLlib expects."""
    if len(class_sizes) < 2:
        raise ValueError("Training needs both fraud and ordinary payments")
    mean_class_size = sum(class_sizes.values()) / 2
    weight = F.when(F.col("label") == 1, mean_class_size / class_sizes[1]).otherwise(
        mean_class_size / class_sizes[0]
    )
    return df.select(
        feature_vector(terms).alias("features"), "label", weight.alias("weight")
    )


def _fit_trees(
    classifier: "RandomForest | BoostedTrees",
    estimator: Estimator,
    df: DataFrame,
    terms: Sequence[Term],
    class_sizes: ClassSizes,
) -> TreeModel:
    train_df = _prepare_training_data(
        repartition_for_training(df, sum(class_sizes.values()), classifier.partitions),
        terms,
        class_sizes,
    )
    return TreeModel(
        classifier.name, tuple(terms), Pipeline(stages=[estimator]).fit(train_df)
    )


@dataclass(frozen=True)
class BalancedLogistic:
    """Logistic regression with balanced class weights, fitted by L-BFGS, which needs no seed.

    Minimises the summed weighted log loss plus an L2 penalty of `penalty` / 2 times the squared
    weights. The bias is not regularised.
    """

    name: ClassVar[str] = "logreg"

    seed: int = 123
    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-7

    def fit(
        self, df: DataFrame, terms: Sequence[Term], class_sizes: ClassSizes
    ) -> LogisticModel:
        train_df = _prepare_training_data(df, terms, class_sizes)
        # MLlib averages the loss, and by default it rescales the penalty of each feature.
        mllib_model = LogisticRegression(
            weightCol="weight",
            regParam=self.penalty / sum(class_sizes.values()),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(train_df)
        weights = (*mllib_model.coefficients.toArray().tolist(), mllib_model.intercept)
        return LogisticModel(self.name, (*terms, BIAS), weights)


@dataclass(frozen=True)
class RandomForest:
    """Random forest with balanced class weights.

    `partitions` is passed to `repartition_for_training`.
    """

    name: ClassVar[str] = "random_forest"

    seed: int = 123
    trees: int = 30
    depth: int = 6
    partitions: int | None = None

    def fit(
        self, df: DataFrame, terms: Sequence[Term], class_sizes: ClassSizes
    ) -> TreeModel:
        estimator = RandomForestClassifier(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=_TREE_BINS,
            seed=self.seed,
        )
        return _fit_trees(self, estimator, df, terms, class_sizes)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with balanced class weights.

    `partitions` is passed to `repartition_for_training`.
    """

    name: ClassVar[str] = "boosted_trees"

    seed: int = 123
    trees: int = 12
    depth: int = 4
    learning_rate: float = 0.2
    partitions: int | None = None

    def fit(
        self, df: DataFrame, terms: Sequence[Term], class_sizes: ClassSizes
    ) -> TreeModel:
        estimator = GBTClassifier(
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            maxBins=_TREE_BINS,
            seed=self.seed,
        )
        return _fit_trees(self, estimator, df, terms, class_sizes)


CLASSIFIERS = {
    cls.name: cls
    for cls in (BalancedLogistic, GradientDescent, RandomForest, BoostedTrees)
}


def make_classifier(name: str, **params: Any) -> Classifier:
    """Create the classifier registered as `name`, overriding its defaults with `params`."""
    if name not in CLASSIFIERS:
        raise ValueError(
            f"Unknown model {name!r}; choose one of {', '.join(CLASSIFIERS)}"
        )
    return CLASSIFIERS[name](**params)
