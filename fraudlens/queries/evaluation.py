"""Queries that evaluate the saved models against the stored labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.ml import decisions, ranking
from fraudlens.ml.models import DEFAULT_THRESHOLD, score_with_models
from fraudlens.ml.preprocessing import with_label
from fraudlens.ml.store import read_models
from fraudlens.queries.inputs import scored_view, stored_view
from fraudlens.sources.scratch import materialise, scratch_path
from fraudlens.sources.tables import DataFolder

_BY_MODEL = ["model_name"]
_GROUP_METRICS = (
    "row_count",
    "frauds",
    "roc_auc",
    "average_precision",
    "precision",
    "recall",
)


def _score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    models = read_models(DataFolder(spark, data_dir).table("model_terms"))
    return score_with_models(with_label(stored_view(spark, data_dir)), models)


def _score_with_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(scored_view(spark, data_dir))


def _fill_missing_models(data_dir: str, metrics_df: DataFrame) -> DataFrame:
    """Ensure each saved model has a metrics row, with zero counts if no rows were scorable."""
    model_names_df = (
        DataFolder(metrics_df.sparkSession, data_dir)
        .table("model_terms")
        .select(_BY_MODEL)
    )
    count_cols = [
        name for name, column_type in metrics_df.dtypes if column_type == "bigint"
    ]
    return (
        model_names_df.distinct()
        .join(metrics_df, _BY_MODEL, "left")
        .fillna(0, count_cols)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved model over the full history."""
    metrics_df = ranking.evaluate(_score_with_all_models(spark, data_dir), _BY_MODEL)
    return _fill_missing_models(data_dir, metrics_df).select(
        *_BY_MODEL, "frauds", "non_frauds", "roc_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision (step-wise PR AUC) of each saved model."""
    metrics_df = ranking.evaluate(_score_with_all_models(spark, data_dir), _BY_MODEL)
    return _fill_missing_models(data_dir, metrics_df).select(
        *_BY_MODEL, "frauds", "average_precision"
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy of each saved model."""
    losses_df = decisions.mean_log_loss(
        _score_with_all_models(spark, data_dir), _BY_MODEL
    )
    return _fill_missing_models(data_dir, losses_df)


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-class and averaged precision, recall, F1 and support for each saved model.

    Each report is also written as text under `output_dir`, which must not already exist and
    defaults to a scratch path.
    """
    counts_df = decisions.confusion_counts(
        _score_with_all_models(spark, data_dir), _BY_MODEL
    )
    reports_df = decisions.with_classification_report(
        materialise(_fill_missing_models(data_dir, counts_df), "confusion")
    )
    writer = reports_df.select(*_BY_MODEL, "report").write.partitionBy(_BY_MODEL)
    writer.text(output_dir or scratch_path(spark, "reports"))
    return reports_df.select(*_BY_MODEL, F.inline("lines"))


def evaluate_models(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the exact ROC AUC, average precision and classification report of each saved model.

    All three are derived from a single ranking of the scores.
    """
    metrics_df = ranking.evaluate(
        _score_with_all_models(spark, data_dir), _BY_MODEL, threshold
    )
    reports_df = decisions.with_classification_report(
        _fill_missing_models(data_dir, metrics_df)
    )
    return reports_df.select(
        *_BY_MODEL, "row_count", "roc_auc", "average_precision", "report"
    )


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model's confusion counts, metrics and amounts at each slider threshold."""
    counts = decisions.slider_counts(_score_with_active_model(spark, data_dir))
    return decisions.slider_table(counts).select(
        *("threshold_pct", "tp", "fp", "fn", "tn", "precision", "recall"),
        *("flagged_amount", "missed_amount"),
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises fraud-class F1 for each saved model."""
    return ranking.find_best_f1_threshold(_score_with_all_models(spark, data_dir))


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's ROC and precision-recall curves at threshold steps of 1e-6."""
    points_df = ranking.compute_curve_points(_score_with_active_model(spark, data_dir))
    return points_df.select(
        "cut", "tp", "fp", "recall", "false_positive_rate", "precision"
    )


def evaluate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the active model by category and channel."""
    segment_cols = ["category", "channel"]
    metrics_df = ranking.evaluate(
        _score_with_active_model(spark, data_dir), segment_cols
    )
    return metrics_df.select(*segment_cols, *_GROUP_METRICS)


def evaluate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the active model by calendar day."""
    scores_df = _score_with_active_model(spark, data_dir).withColumn(
        "date", F.to_date("txn_ts")
    )
    return ranking.evaluate(scores_df, ["date"]).select("date", *_GROUP_METRICS)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC and average precision of each saved model in a single scan.

    ROC AUC is accurate to within 0.002 and average precision to within 0.01.
    """
    estimates_df = ranking.estimate_auc_metrics(_score_with_all_models(spark, data_dir))
    return _fill_missing_models(data_dir, estimates_df)
