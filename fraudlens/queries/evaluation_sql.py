"""DuckDB reference SQL for the expected results of the evaluation queries."""

from fraudlens.queries.inputs_sql import SCORED, VIEW, scores_sql

_ALL_SCORES = f"""(
    FROM (SELECT DISTINCT model_name FROM model_terms)
    LEFT JOIN {scores_sql(VIEW, model=None)} USING (model_name)
)"""


def _metrics_sql(scores: str, group_cols: str) -> str:
    """Build a subquery for per-group metrics, deriving ROC AUC from the mean rank of fraud rows."""
    return f"""(
        SELECT {group_cols}, count(proba) AS row_count, count(*) FILTER (is_fraud) AS frauds,
               row_count - frauds AS non_frauds,
               (avg(mid_rank) FILTER (is_fraud) - (frauds + 1) / 2) / nullif(non_frauds, 0)
                   AS roc_auc,
               avg(fraud_share) FILTER (is_fraud) AS average_precision,
               coalesce(avg(is_fraud::INT) FILTER (pred = 1), 0) AS precision,
               coalesce(avg(pred) FILTER (is_fraud), 0) AS recall
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                   avg(is_fraud::INT) OVER (PARTITION BY {group_cols} ORDER BY proba DESC) AS fraud_share
            FROM {scores} WINDOW rising AS (PARTITION BY {group_cols} ORDER BY proba)
        )
        GROUP BY {group_cols}
    )"""


def threshold_sweep_sql(scores: str) -> str:
    """Build a subquery for the confusion counts and metrics of `scores` at all 101 thresholds."""
    return f"""(
        SELECT threshold_pct::INT AS threshold_pct,
               count(*) FILTER (flagged AND is_fraud) AS tp,
               count(*) FILTER (flagged AND NOT is_fraud) AS fp,
               count(*) FILTER (NOT flagged AND is_fraud) AS fn,
               count(*) FILTER (NOT flagged AND NOT is_fraud) AS tn,
               tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
               fp / greatest(fp + tn, 1) AS false_positive_rate,
               sum(if(flagged, amount, 0))::DECIMAL(20,2) AS flagged_amount,
               sum(if(NOT flagged AND is_fraud, amount, 0))::DECIMAL(20,2) AS missed_amount
        FROM (
            SELECT *, proba >= threshold_pct / 100 AS flagged
            FROM range(101) slider(threshold_pct) LEFT JOIN {scores} ON true
        )
        GROUP BY threshold_pct
    )"""


_GROUP_METRICS = "row_count, frauds, roc_auc, average_precision, precision, recall"

ROC_AUC = f"""
    SELECT model_name, frauds, non_frauds, roc_auc FROM {_metrics_sql(_ALL_SCORES, "model_name")}
"""

AVERAGE_PRECISION = f"""
    SELECT model_name, frauds, average_precision FROM {_metrics_sql(_ALL_SCORES, "model_name")}
"""

LOG_LOSS = f"""
    SELECT model_name, count(proba) AS row_count,
           avg(-ln(if(is_fraud, proba, 1 - proba) + 1e-12)) AS log_loss
    FROM {_ALL_SCORES} GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model_name, class::VARCHAR AS line,
               count(*) FILTER (pred = class AND is_fraud::INT = class) AS correct,
               count(*) FILTER (is_fraud::INT = class) AS size,
               correct / greatest(count(*) FILTER (pred = class), 1) AS p,
               correct / greatest(size, 1) AS r,
               if(correct = 0, 0, 2 * p * r / (p + r)) AS f
        FROM {_ALL_SCORES}, range(2) labels(class) GROUP BY model_name, class
    ), shares AS (
        SELECT *, size / greatest(sum(size) OVER (PARTITION BY model_name), 1) AS w FROM classes
    )
    SELECT model_name, line, p AS precision, r AS recall, f AS f1, size AS support FROM classes
    UNION ALL
    SELECT model_name, 'accuracy', sum(w * r), sum(w * r), sum(w * r), sum(size)::BIGINT
    FROM shares GROUP BY model_name
    UNION ALL
    SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(size)::BIGINT
    FROM shares GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted avg', sum(w * p), sum(w * r), sum(w * f), sum(size)::BIGINT
    FROM shares GROUP BY model_name
"""

THRESHOLD_WHAT_IF = (
    f"SELECT * EXCLUDE (false_positive_rate) FROM {threshold_sweep_sql(SCORED)}"
)

BEST_THRESHOLD = f"""
    SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1
    FROM (
        SELECT DISTINCT model_name, proba AS threshold,
               count(*) FILTER (is_fraud) OVER falling AS tp,
               count(*) FILTER (NOT is_fraud) OVER falling AS fp,
               count(*) FILTER (is_fraud) OVER (PARTITION BY model_name) - tp AS fn
        FROM {scores_sql(VIEW, model=None)}
        WINDOW falling AS (PARTITION BY model_name ORDER BY proba DESC)
    )
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

ROC_PR_CURVE = f"""
    SELECT DISTINCT cut,
           count(*) FILTER (is_fraud) OVER (ORDER BY cut DESC) AS tp,
           count(*) FILTER (NOT is_fraud) OVER (ORDER BY cut DESC) AS fp,
           tp / greatest(count(*) FILTER (is_fraud) OVER (), 1) AS recall,
           fp / greatest(count(*) FILTER (NOT is_fraud) OVER (), 1) AS false_positive_rate,
           tp / (tp + fp) AS precision
    FROM (SELECT floor(proba * 1000000)::INT AS cut, is_fraud FROM {SCORED})
"""

EVALUATE_BY_SEGMENT = f"""
    SELECT category, channel, {_GROUP_METRICS} FROM {_metrics_sql(SCORED, "category, channel")}
"""

EVALUATE_BY_DAY = f"""
    SELECT date, {_GROUP_METRICS}
    FROM {_metrics_sql(f"(SELECT *, txn_ts::DATE AS date FROM {SCORED})", "date")}
"""
