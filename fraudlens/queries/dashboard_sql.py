"""DuckDB reference SQL for the expected results of the dashboard queries."""

from fraudlens.queries.inputs_sql import (
    DISPLAY_COLUMNS,
    FEED_VIEW,
    NEWEST_FIRST,
    SCORED,
    VIEW,
)

_SLICE = f"(SELECT * FROM {SCORED} ORDER BY {NEWEST_FIRST} LIMIT 6000)"
_FILTER_COMBINATIONS = """
    unnest([category, '(all)']) categories(category_filter),
    unnest([channel, '(all)']) channels(channel_filter)
"""
_FLAGGED_COLUMNS = "txn_ts, txn_id, merchant_name, category, channel, amount, proba"

ENRICHED_VIEW = f"SELECT {DISPLAY_COLUMNS}, is_fraud FROM {VIEW}"

FILTER_PAIRS = f"SELECT DISTINCT category, channel FROM {VIEW}"

FILTER_OPTIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS filter_name, 0 AS place, '(all)' AS option
    UNION ALL
    SELECT '{name}', row_number() OVER (ORDER BY {name})::INT, {name}
    FROM (SELECT DISTINCT {name} FROM {VIEW})
    """ for name in ("category", "channel"))

LATEST_TXNS = f"""
    SELECT {DISPLAY_COLUMNS}, row_number() OVER (ORDER BY {NEWEST_FIRST})::INT AS place
    FROM {VIEW} QUALIFY place <= 2000
"""

FILTERED_TXNS = " UNION ALL ".join(
    f"""(
        SELECT {request_no} AS request_no, {DISPLAY_COLUMNS} FROM {VIEW}
        WHERE {condition} ORDER BY {NEWEST_FIRST} LIMIT {limit}
    )"""
    for request_no, condition, limit in (
        (1, "category = 'Fuel' AND channel = 'web'", 6000),
        (2, "category = 'Tolls'", 10_000),
        (3, "channel = 'in_app'", 100),
        (4, "category = 'fuel'", 2000),
        (5, "category = 'Fuel'' OR ''1''=''1'", 2000),
    )
)

SLICE_DAILY_SPEND = f"""
    SELECT txn_ts::DATE AS date, sum(amount)::DECIMAL(20,2) AS amount_spent
    FROM (SELECT * FROM {VIEW} WHERE category = 'Fuel' ORDER BY {NEWEST_FIRST} LIMIT 6000)
    GROUP BY ALL
"""

FLAGGED_TXNS = f"""
    SELECT {_FLAGGED_COLUMNS}, row_number() OVER (ORDER BY proba DESC, {NEWEST_FIRST})::INT AS place
    FROM {_SLICE} WHERE pred = 1 QUALIFY place <= 500
"""

DASHBOARD_REFRESH = f"""
    SELECT count(*) AS row_count, sum(pred)::BIGINT AS flagged,
           100 * flagged / row_count AS flag_rate_pct,
           count(DISTINCT category) AS categories, count(DISTINCT channel) AS channels,
           count(DISTINCT txn_ts::DATE) AS days, sum(amount)::DECIMAL(20,2) AS amount_spent,
           least(flagged, 500) AS listed, format('{{:,}}', row_count) AS rows_label,
           ((20000 * flagged + row_count) // (2 * row_count) * 0.01) || '%' AS flag_rate_label
    FROM {_SLICE} HAVING count(*) > 0
"""

KPIS_BY_FILTER = f"""
    SELECT category_filter, channel_filter, count(*) AS row_count, 100 * avg(pred) AS flag_rate_pct,
           count(DISTINCT category) AS categories, count(DISTINCT channel) AS channels,
           min(txn_ts) AS oldest_ts
    FROM (
        SELECT * FROM {SCORED}, {_FILTER_COMBINATIONS}
        QUALIFY row_number() OVER (
            PARTITION BY category_filter, channel_filter ORDER BY {NEWEST_FIRST}
        ) <= 6000
    )
    GROUP BY ALL
"""

DAILY_SPEND_BY_FILTER = f"""
    SELECT category_filter, channel_filter, txn_ts::DATE AS date, count(*) AS row_count,
           sum(amount)::DECIMAL(20,2) AS amount_spent
    FROM {VIEW}, {_FILTER_COMBINATIONS} GROUP BY ALL
"""

FLAGGED_BY_FILTER = f"""
    SELECT category_filter, channel_filter, {_FLAGGED_COLUMNS}, row_number() OVER (
               PARTITION BY category_filter, channel_filter ORDER BY proba DESC, {NEWEST_FIRST}
           )::INT AS place
    FROM {SCORED}, {_FILTER_COMBINATIONS} WHERE pred = 1 QUALIFY place <= 500
"""

DAILY_SPEND_REFRESH = f"""
    SELECT txn_ts::DATE AS date, category, count(*) AS row_count,
           sum(amount)::DECIMAL(20,2) AS amount_spent, count(*) FILTER (added) AS rows_added
    FROM (
        SELECT txn_ts, category, amount, false AS added FROM {VIEW}
        UNION ALL
        SELECT txn_ts, category, amount, true FROM {FEED_VIEW} ANTI JOIN txns USING (txn_id)
        WHERE txn_ts IS NOT NULL AND amount > 0
    )
    GROUP BY ALL
"""
