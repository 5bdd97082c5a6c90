"""DuckDB SQL defining the expected results of the scoring queries."""

from fraudlens.queries.inputs_sql import (
    DISPLAY_COLUMNS,
    NEWEST_FIRST,
    SCORED,
    SCORED_FEED,
    VIEW,
    has_parents,
    scores_sql,
    enriched_view_sql,
)
from fraudlens.queries.loading_sql import upsert_sql

SCORE_TXNS = f"SELECT {DISPLAY_COLUMNS}, proba, pred FROM {SCORED}"

SCORE_UNSCORED = f"""
    SELECT txn_id, proba, pred, 1 AS run_no FROM {SCORED}
    UNION ALL
    SELECT txn_id, proba, pred, 2 FROM {SCORED_FEED} ANTI JOIN txns USING (txn_id)
"""

RESCORE_NEW_VERSION = f"""
    SELECT txn_id, earlier.proba AS old_proba, later.proba AS new_proba,
           if(later.pred = 1, 'newly_flagged', 'cleared') AS change
    FROM {scores_sql(VIEW, "logreg_prev")} earlier JOIN {SCORED} later USING (txn_id)
    WHERE earlier.pred != later.pred
"""

_INPUTS = "(txn_ts, amount, channel, category, t_lat, t_lon, m_lat, m_lon)"

RESCORE_CORRECTIONS = f"""
    WITH places AS MATERIALIZED ({upsert_sql("merchants")}),
    paid AS MATERIALIZED ({upsert_sql("txns", has_parents(merchants="places"))}),
    earlier AS (SELECT txn_id, proba AS old_proba, {_INPUTS} AS inputs FROM {SCORED})
    SELECT txn_id,
           CASE WHEN old_proba IS NULL THEN 'new' WHEN inputs = {_INPUTS} THEN 'kept'
                ELSE 'rescored' END AS action,
           old_proba, proba, pred
    FROM {scores_sql(enriched_view_sql("paid", "places"))} LEFT JOIN earlier USING (txn_id)
"""

MERCHANT_RISK = f"""
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY flagged DESC, merchant_id) AS place
    FROM (
        SELECT merchant_id, m.category, count(txn_id) AS row_count,
               coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_spent,
               count(*) FILTER (is_fraud) AS frauds, count(*) FILTER (pred = 1) AS flagged,
               avg(proba) AS mean_proba
        FROM merchants m LEFT JOIN {SCORED} USING (merchant_id) GROUP BY ALL
    )
"""

VEHICLE_RISK = f"""
    SELECT vehicle_id, make, model_year, count(txn_id) AS row_count,
           coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_spent,
           count(*) FILTER (pred = 1) AS flagged,
           sum(if(pred = 1, amount, 0))::DECIMAL(20,2) AS flagged_amount,
           first(txn_id ORDER BY proba DESC, {NEWEST_FIRST}) AS top_txn_id, max(proba) AS top_proba
    FROM vehicles LEFT JOIN {SCORED} USING (vehicle_id) GROUP BY ALL
"""

FRAUD_BY_WEEKDAY_HOUR = f"""
    SELECT dow, hour, channel, count(*) AS row_count, count(*) FILTER (is_fraud) AS frauds,
           avg(is_fraud::INT) AS fraud_rate
    FROM {VIEW} GROUP BY ALL
"""
