"""DuckDB SQL defining the expected final results of the streaming queries."""

from fraudlens.queries.evaluation_sql import threshold_sweep_sql
from fraudlens.queries.inputs_sql import (
    DISPLAY_COLUMNS,
    FEED,
    FEED_VIEW,
    VALID_ROW_CONDITIONS,
    NEWEST_FIRST,
    SCORED_FEED,
    has_parents,
)
from fraudlens.queries.rules_sql import RULE_HITS

STREAM_INGEST = f"""
    SELECT txn_id,
           CASE WHEN txn_id IN (SELECT txn_id FROM txns) THEN 'already_stored'
                WHEN NOT {VALID_ROW_CONDITIONS["txns"]} THEN 'invalid'
                WHEN NOT {has_parents()} THEN 'unknown_parent'
                ELSE 'appended' END AS outcome,
           is_fraud
    FROM {FEED}
"""

STREAM_ENRICH = f"SELECT {DISPLAY_COLUMNS}, is_fraud FROM {FEED_VIEW}"

STREAM_SCORER = f"""
    SELECT txn_id,
           CASE WHEN proba IS NOT NULL THEN 'scored'
                WHEN f.merchant_id IN (SELECT merchant_id FROM merchants) THEN 'unscorable'
                ELSE 'unknown_merchant' END AS status,
           proba, pred
    FROM {FEED} f LEFT JOIN {SCORED_FEED} USING (txn_id)
"""

STREAM_RULE_ALERTS = f"""
    SELECT txn_id, rule, vehicle_id, txn_ts
    FROM (SELECT txn_id, vehicle_id, txn_ts, {RULE_HITS} FROM {FEED_VIEW})
    UNPIVOT (hit FOR rule IN (high_amount, far, risky_web))
    WHERE hit
"""

STREAM_DAILY_SPEND = f"""
    SELECT txn_ts::DATE AS date, category, count(*) AS row_count,
           sum(amount)::DECIMAL(20,2) AS amount_spent
    FROM {FEED_VIEW} WHERE txn_ts IS NOT NULL AND amount > 0 GROUP BY ALL
"""

STREAM_HOURLY_FLAGS = f"""
    SELECT date_trunc('hour', txn_ts) AS hour_start, count(*) FILTER (NOT late) AS row_count,
           count(*) FILTER (NOT late AND pred = 1) AS flagged,
           100 * flagged / nullif(row_count, 0) AS flag_rate_pct,
           count(*) FILTER (late) AS late_rows
    FROM (SELECT *, received_at > txn_ts + INTERVAL 24 HOURS AS late FROM {SCORED_FEED})
    GROUP BY hour_start
"""

STREAM_LIVE_METRICS = f"""
    SELECT * EXCLUDE (flagged_amount, missed_amount) FROM {threshold_sweep_sql(SCORED_FEED)}
"""

STREAM_RECENT_SCORED = f"""
    SELECT txn_id, txn_ts, merchant_name, category, channel, amount, proba, pred,
           row_number() OVER (ORDER BY {NEWEST_FIRST})::INT AS place
    FROM {SCORED_FEED} QUALIFY place <= 6000
"""

STREAM_VEHICLE_STATE = f"""
    SELECT vehicle_id, count(*) AS row_count,
           sum(if(amount > 0, amount, 0))::DECIMAL(20,2) AS amount_spent,
           min(txn_ts) AS first_ts, max(txn_ts) AS last_ts,
           first(txn_id ORDER BY {NEWEST_FIRST}) AS last_txn_id,
           first(merchant_id ORDER BY {NEWEST_FIRST}) AS last_merchant_id
    FROM {FEED} WHERE vehicle_id IS NOT NULL AND txn_ts IS NOT NULL GROUP BY vehicle_id
"""
