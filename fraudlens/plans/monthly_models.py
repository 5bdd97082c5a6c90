"""Walk-forward validation: for each month, train on all prior months and evaluate on that month."""

import logging
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.numeric import map_to_number
from fraudlens.ml.classifiers import BalancedLogistic
from fraudlens.ml.decisions import class_counts, with_classification_report
from fraudlens.ml.models import DEFAULT_THRESHOLD, LogisticModel, with_pred
from fraudlens.ml.preprocessing import (
    STANDARD_FEATURES,
    Features,
    fit_preprocessing,
    model_inputs,
)
from fraudlens.ml.ranking import evaluate
from fraudlens.ml.store import load_model, save_model
from fraudlens.runtime import map_concurrently, union_all
from fraudlens.sources.scratch import materialise

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlyRun:
    """Row-level scores and evaluation metrics from each month's model version."""

    scores: DataFrame
    metrics: DataFrame


def _version_folder(model_dir: str, month: str) -> str:
    return f"{model_dir}/month={month}"


def load_monthly_model(
    spark: SparkSession, model_dir: str, month: str
) -> LogisticModel:
    """Load the model version saved by `retrain_by_month` for `month`, e.g. '2024-03'."""
    return load_model(spark, _version_folder(model_dir, month))


def retrain_by_month(
    view_df: DataFrame,
    model_dir: str,
    features: Features = STANDARD_FEATURES,
    threshold: float = DEFAULT_THRESHOLD,
) -> MonthlyRun:
    """Fit a class-balanced logistic model for each month and save it by month in `model_dir`.

    Each model is trained only on prior months, whose row count is reported as `train_rows`. If
    those rows are missing a class, the month gets no model and its scores are null. Inputs are
    partitioned by month so that fitting and scoring read only the partitions they need.
    """
    spark = view_df.sparkSession
    month_col = F.col("month")
    txn_month = F.substring(F.col("txn_ts").cast("string"), 1, 7).alias("month")
    inputs_df = materialise(
        model_inputs(view_df, features, txn_month), "monthly_inputs", ["month"]
    )
    counts = sorted(inputs_df.groupBy("month").agg(*class_counts()).collect())
    prior_frauds = accumulate((row.frauds for row in counts), initial=0)
    prior_non_frauds = accumulate((row.non_frauds for row in counts), initial=0)
    prior_sizes = {
        row.month: sizes
        for row, sizes in zip(counts, zip(prior_frauds, prior_non_frauds))
    }

    def train_and_score(month: str) -> DataFrame:
        train_df = inputs_df.filter(month_col < month)
        model = BalancedLogistic().fit(train_df, *fit_preprocessing(train_df, features))
        save_model(spark, model, _version_folder(model_dir, month))
        return model.with_proba(inputs_df.filter(month_col == month))

    scores_by_month = map_concurrently(
        spark,
        train_and_score,
        [month for month in prior_sizes if all(prior_sizes[month])],
    )
    unscored_df = inputs_df.filter(~month_col.isin(*scores_by_month)).withColumn(
        "proba", F.lit(None).cast("double")
    )
    train_rows = map_to_number(
        {month: sum(sizes) for month, sizes in prior_sizes.items()}, "month"
    )
    scores_df = with_pred(
        union_all([unscored_df, *scores_by_month.values()]), threshold
    ).select(
        "txn_id",
        "month",
        train_rows.cast("bigint").alias("train_rows"),
        "label",
        "proba",
        "pred",
    )
    reports_df = with_classification_report(
        evaluate(
            scores_df.filter(month_col.isin(*scores_by_month)), ["month"], threshold
        )
    )
    metrics_df = materialise(
        reports_df.select("month", "roc_auc", "average_precision", "report"), "months"
    )
    for metrics_row in sorted(metrics_df.collect()):
        logger.info(
            "Version %s on its month: ROC AUC %s, average precision %s\n%s",
            *metrics_row,
        )
    return MonthlyRun(scores_df, metrics_df)
