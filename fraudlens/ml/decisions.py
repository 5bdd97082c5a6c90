"""Threshold-based metrics: confusion matrix counts, rates and the classification report.

Input rows have a 0/1 `label` and a `proba`. A rate is 0 when its denominator is zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import cross_entropy, safe_divide, total, sum_amounts
from fraudlens.ml.models import DEFAULT_THRESHOLD, with_pred
from fraudlens.runtime import create_small_df

SLIDER_STEPS = 100

_METRIC_NAMES = ("precision", "recall", "f1")


def class_counts() -> list[Column]:
    """Return aggregate expressions that count `frauds` and `non_frauds`."""
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("frauds"),
        F.count_if(label == 0).alias("non_frauds"),
    ]


def confusion(is_flagged: Column) -> list[Column]:
    """Return aggregate expressions for `tp`, `fp`, `fn` and `tn` over `class_counts` output."""
    frauds = F.col("frauds")
    non_frauds = F.col("non_frauds")
    return [
        total(F.when(is_flagged, frauds)).alias("tp"),
        total(F.when(is_flagged, non_frauds)).alias("fp"),
        total(F.when(~is_flagged, frauds)).alias("fn"),
        total(F.when(~is_flagged, non_frauds)).alias("tn"),
    ]


def classification_metrics() -> dict[str, Column]:
    """Return fraud precision, recall and false positive rate from the `confusion` counts."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "false_positive_rate": safe_divide(fp, fp + tn),
    }


def confusion_counts(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute `tp`, `fp`, `fn` and `tn` for each group."""
    pred_counts_df = (
        with_pred(scored_df, threshold)
        .groupBy(*group_cols, "pred")
        .agg(*class_counts())
    )
    return pred_counts_df.groupBy(*group_cols).agg(*confusion(F.col("pred") == 1))


def mean_log_loss(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count` and mean `log_loss` for each group."""
    loss = cross_entropy(F.col("label"), F.col("proba"))
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), F.avg(loss).alias("log_loss")
    )


def _report_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
    metric_cols = [
        value.alias(metric_name) for metric_name, value in zip(_METRIC_NAMES, metrics)
    ]
    return F.struct(F.lit(name).alias("line"), *metric_cols, support.alias("support"))


def _class_report_row(name: str, tp: Column, fp: Column, fn: Column) -> Column:
    predicted, support = tp + fp, tp + fn
    f1 = safe_divide(2 * tp, predicted + support)
    return _report_row(
        name, [safe_divide(tp, predicted), safe_divide(tp, support), f1], support
    )


def with_classification_report(counts: DataFrame) -> DataFrame:
    """Add the classification report to the output of `confusion_counts`.

    `lines` holds the five report rows as structs, and `report` holds the formatted text.
    """
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    row_count = tp + fp + fn + tn
    class_rows = {
        "ordinary": _class_report_row("0", tn, fn, fp),
        "fraud": _class_report_row("1", tp, fp, fn),
    }
    macro_avg = [F.expr(f"(ordinary.{m} + fraud.{m}) / 2") for m in _METRIC_NAMES]
    weighted_avg = [
        safe_divide(
            F.expr(f"ordinary.{m} * ordinary.support + fraud.{m} * fraud.support"),
            row_count,
        )
        for m in _METRIC_NAMES
    ]
    lines = F.array(
        *class_rows,
        _report_row(
            "accuracy",
            [safe_divide(tp + tn, row_count)] * len(_METRIC_NAMES),
            row_count,
        ),
        _report_row("macro avg", macro_avg, row_count),
        _report_row("weighted avg", weighted_avg, row_count),
    )

    def format_line(line: Column) -> Column:
        cells = [line[name] for name in ("line", *_METRIC_NAMES, "support")]
        return F.format_string("%-12s %10.3f %10.3f %10.3f %14d", *cells)

    header = f"{'':12} {'precision':>10} {'recall':>10} {'f1':>10} {'support':>14}"
    report_text = F.concat_ws("\n", F.lit(header), F.transform("lines", format_line))
    report_df = (
        counts.withColumns(class_rows).withColumn("lines", lines).drop(*class_rows)
    )
    return report_df.withColumn("report", report_text)


def slider_counts(scored_df: DataFrame) -> DataFrame:
    """Aggregate class counts and amounts by `reach`, the highest slider position that flags a row.

    Supports batch and streaming DataFrames.
    """
    # Flooring `proba * 100` would put scores such as 0.29 in the wrong bucket because of
    # floating-point error, so compare against the nearest threshold instead.
    nearest_step = F.rint(F.col("proba") * SLIDER_STEPS).cast("int")
    max_flagged_step = nearest_step - (
        F.col("proba") < nearest_step / SLIDER_STEPS
    ).cast("int")
    return scored_df.groupBy(max_flagged_step.alias("reach")).agg(
        *class_counts(),
        sum_amounts("amount").alias("amount"),
        sum_amounts(F.when(F.col("label") == 1, F.col("amount"))).alias("fraud_amount"),
    )


def slider_table(counts: DataFrame) -> DataFrame:
    """Compute counts, rates and amounts at all 101 slider thresholds from `slider_counts`."""
    thresholds = F.explode(F.sequence(F.lit(0), F.lit(SLIDER_STEPS)))
    # A null placeholder row keeps every threshold in the output when the input is empty.
    placeholder_df = create_small_df(counts.sparkSession, [(None,)], "reach int")
    is_flagged = F.col("reach") >= F.col("threshold_pct")
    return (
        counts.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("threshold_pct", thresholds)
        .groupBy("threshold_pct")
        .agg(
            *confusion(is_flagged),
            sum_amounts(F.when(is_flagged, F.col("amount"))).alias("flagged_amount"),
            sum_amounts(F.when(~is_flagged, F.col("fraud_amount"))).alias(
                "missed_amount"
            ),
        )
        .withColumns(classification_metrics())
    )
