"""Ranking metrics: ROC AUC, average precision, their curves and the best F1 threshold.

Input rows have a 0/1 `label` and a `proba`. They are pre-aggregated by distinct score, which
handles ties and reduces skew from repeated scores before the shuffle. MLlib's evaluator is not
used because it bins scores, interpolates the precision-recall curve and does not support grouping.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numeric import safe_divide, total
from fraudlens.ml.decisions import class_counts, confusion, classification_metrics
from fraudlens.ml.models import DEFAULT_THRESHOLD
from fraudlens.operators.ordering import running_totals
from fraudlens.runtime import create_small_df
from fraudlens.sources.scratch import materialise

_BINS_PER_LOG_ODDS = 256
# Exceeds the absolute log-odds of any double strictly between 0 and 1.
_MAX_LOG_ODDS = 800.0


def _counts_by_score(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    return materialise(
        scored_df.groupBy(*group_cols, score_col).agg(*class_counts()), "score_counts"
    )


def _with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Add cumulative true (`caught`) and false (`false_alarms`) positives by descending score."""
    sum_cols = {"caught": F.col("frauds"), "false_alarms": F.col("non_frauds")}
    return running_totals(counts_df, group_cols, [-F.col(score_col)], sum_cols)


def _auc_aggregates() -> list[Column]:
    """Return class size and AUC aggregate expressions over `_with_cumulative_counts` output.

    Pairs are counted as doubles because longs would overflow.
    """
    frauds = F.col("frauds")
    non_frauds = F.col("non_frauds")
    tp = F.col("caught")
    concordant_pairs = non_frauds * (tp - frauds / 2)
    precision = tp / (tp + F.col("false_alarms"))
    total_pairs = F.sum(frauds).cast("double") * F.sum(non_frauds)
    return [
        total(frauds).alias("frauds"),
        total(non_frauds).alias("non_frauds"),
        F.try_divide(F.sum(concordant_pairs), total_pairs).alias("roc_auc"),
        F.try_divide(F.sum(frauds * precision), F.sum(frauds)).alias(
            "average_precision"
        ),
    ]


def evaluate(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each group's class sizes, exact AUC metrics, and counts and rates at `threshold`.

    Tied pairs count as half in `roc_auc`, which is null unless both classes are present.
    `average_precision` is step-wise, and null if there are no frauds.
    """
    cumulative_df = _with_cumulative_counts(
        _counts_by_score(scored_df, group_cols, "proba"), group_cols, "proba"
    )
    metrics_df = cumulative_df.groupBy(*group_cols).agg(
        *_auc_aggregates(), *confusion(F.col("proba") >= threshold)
    )
    return metrics_df.withColumns(
        {"row_count": F.col("frauds") + F.col("non_frauds"), **classification_metrics()}
    )


def find_best_f1_threshold(scored_df: DataFrame) -> DataFrame:
    """Find the score threshold that maximises fraud F1 for each `model_name`.

    Ties are broken in favour of the highest threshold.
    """
    group_cols = ["model_name"]
    counts_df = _counts_by_score(scored_df, group_cols, "proba")
    fraud_totals_df = counts_df.groupBy(group_cols).agg(
        F.sum("frauds").alias("all_frauds")
    )
    candidates_df = _with_cumulative_counts(counts_df, group_cols, "proba").join(
        F.broadcast(fraud_totals_df), group_cols
    )
    tp = F.col("caught")
    fp = F.col("false_alarms")
    total_frauds = F.col("all_frauds")
    threshold_metrics = F.struct(
        (2 * tp / (tp + fp + total_frauds)).alias("f1"),
        F.col("proba").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (total_frauds - tp).alias("fn"),
    )
    best_df = candidates_df.groupBy(group_cols).agg(
        F.max(threshold_metrics).alias("best")
    )
    return best_df.select(
        *group_cols, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"
    )


def compute_curve_points(
    scored_df: DataFrame, resolution: int = 1_000_000
) -> DataFrame:
    """Compute a point on the ROC and precision-recall curves for each distinct `cut`.

    `cut` is a row's score bin: its score times `resolution`, rounded down.
    """
    score_bin = F.floor(F.col("proba") * resolution).cast("int")
    counts_df = _counts_by_score(scored_df.withColumn("cut", score_bin), [], "cut")
    total_frauds, total_non_frauds = (
        counts_df.agg(F.sum(name)).scalar() for name in ("frauds", "non_frauds")
    )
    points_df = _with_cumulative_counts(counts_df, [], "cut").select(
        "cut",
        F.col("caught").alias("tp"),
        F.col("false_alarms").alias("fp"),
        (total_frauds - F.col("caught")).alias("fn"),
        (total_non_frauds - F.col("false_alarms")).alias("tn"),
    )
    return points_df.withColumns(classification_metrics())


def _binning_error_bounds() -> tuple[Column, Column]:
    """Return aggregate expressions bounding the binning error of ROC AUC and average precision."""
    frauds = F.col("frauds").cast("double")
    non_frauds = F.col("non_frauds")
    tp, fp = F.col("caught"), F.col("false_alarms")
    max_precision = safe_divide(tp, tp + fp - non_frauds)
    min_precision = (tp - frauds + 1) / (tp - frauds + 1 + fp)
    ambiguous_pairs = F.when(F.col("mixed"), frauds * non_frauds)
    precision_spread = F.when(F.col("mixed"), frauds * (max_precision - min_precision))
    return (
        safe_divide(F.sum(ambiguous_pairs) / 2, F.sum(frauds) * F.sum(non_frauds)),
        safe_divide(F.sum(precision_spread), F.sum(frauds)),
    )


def estimate_auc_metrics(
    scored_df: DataFrame,
    auc_tolerance: float = 0.002,
    precision_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision for each `model_name`.

    Uses one scan that shuffles only a histogram. Bins have equal width in log-odds, so they are
    finer where scores cluster near 0 or 1, and their number is fixed. The histogram also provides
    error bounds; models whose bounds exceed the tolerances fall back to exact evaluation.
    """
    proba = F.col("proba")
    log_odds = F.coalesce(
        F.log(proba) - F.log1p(-proba), (2 * proba - 1) * _MAX_LOG_ODDS
    )
    bins = scored_df.groupBy(
        "model_name", F.floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin")
    )
    histogram_df = bins.agg(
        *class_counts(), (F.min(proba) < F.max(proba)).alias("mixed")
    )
    cumulative_window = Window.partitionBy("model_name").orderBy(F.desc("bin"))
    cumulative_df = histogram_df.withColumns(
        {
            "caught": F.sum("frauds").over(cumulative_window),
            "false_alarms": F.sum("non_frauds").over(cumulative_window),
        }
    )
    auc_error, precision_error = _binning_error_bounds()
    within_tolerance = (auc_error <= auc_tolerance) & (
        precision_error <= precision_tolerance
    )
    estimates_df = cumulative_df.groupBy("model_name").agg(
        *_auc_aggregates(), within_tolerance.alias("close_enough")
    )

    estimate_rows = estimates_df.collect()
    accepted_rows = [row[:-1] for row in estimate_rows if row.close_enough]
    result_df = create_small_df(
        scored_df.sparkSession, accepted_rows, estimates_df.drop("close_enough").schema
    )
    if fallback_models := [
        row.model_name for row in estimate_rows if not row.close_enough
    ]:
        exact_df = evaluate(
            scored_df.filter(F.col("model_name").isin(fallback_models)), ["model_name"]
        )
        result_df = result_df.unionByName(exact_df.select(result_df.columns))
    return result_df
