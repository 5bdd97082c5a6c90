"""DuckDB SQL defining the expected results of the preprocessing queries."""

from fraudlens.queries.inputs_sql import FEED_VIEW, SCORABLE, VIEW

_NUMERIC = ("log_amount", "hour", "dow", "geo_delta")


def _scale_sql(feature: str) -> str:
    return f"if(count(DISTINCT {feature}) = 1, 1, stddev_pop({feature}))"


def _standardise_sql(feature: str) -> str:
    mean = f"(SELECT avg({feature}) FROM fitted)"
    return f"({feature} - {mean}) / (SELECT {_scale_sql(feature)} FROM fitted)"


_LEVELS = """(
    SELECT list_sort(list(DISTINCT channel)) AS channels,
           list_sort(list(DISTINCT category)) AS categories
    FROM fitted
)"""
_CHANNEL_ONE_HOT = "[if(level = channel, 1, 0) FOR level IN channels]"
_CATEGORY_ONE_HOT = "[if(level = category, 1, 0) FOR level IN categories]"

TRAINING_FRAME = f"""
    SELECT txn_id, log_amount, hour, dow, geo_delta, channel, category, is_fraud::INT AS label
    FROM {SCORABLE}
"""

SPLIT_FRAUD_RATES = f"""
    WITH sizes AS (
        SELECT count(*) AS n, count(*) FILTER (is_fraud) AS f, (n + 3) // 4 AS v,
               v * f // n + if(v * f % n > v * (n - f) % n, 1, 0) AS held_out
        FROM {SCORABLE}
    )
    SELECT *, frauds / row_count AS fraud_rate
    FROM (
        SELECT 'validation' AS split, v AS row_count, held_out AS frauds FROM sizes
        UNION ALL
        SELECT 'train', n - v, f - held_out FROM sizes
    )
"""

SCALER_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{feature}' AS feature, count(*) AS row_count, avg({feature}) AS mean,
           {_scale_sql(feature)} AS scale
    FROM {SCORABLE} HAVING count(*) > 0
    """ for feature in _NUMERIC)

STANDARDISE_FEED = f"""
    WITH fitted AS {SCORABLE}
    SELECT txn_id, {", ".join(f"{_standardise_sql(name)} AS z_{name}" for name in _NUMERIC)}
    FROM {FEED_VIEW} WHERE scorable
"""

ONE_HOT_FEED = f"""
    WITH fitted AS {VIEW}
    SELECT txn_id, coalesce({_CHANNEL_ONE_HOT}, []) AS channel_code,
           coalesce({_CATEGORY_ONE_HOT}, []) AS category_code
    FROM {FEED_VIEW}, {_LEVELS}
"""

FEATURE_MATRIX = f"""
    WITH fitted AS {SCORABLE}
    SELECT txn_id,
           [{", ".join(map(_standardise_sql, _NUMERIC))}] || {_CHANNEL_ONE_HOT} || {_CATEGORY_ONE_HOT}
               AS features,
           is_fraud::INT AS label
    FROM fitted, {_LEVELS}
"""

CLASS_WEIGHTS = f"""
    SELECT *, sum(row_count) OVER () / (count(*) OVER () * row_count) AS weight
    FROM (SELECT is_fraud::INT AS label, count(*) AS row_count FROM {SCORABLE} GROUP BY ALL)
"""

BASIC_FEATURES = """
    SELECT txn_id, amount, t.latitude AS t_lat, t.longitude AS t_lon,
           m.latitude AS m_lat, m.longitude AS m_lon,
           ln(CASE WHEN amount > -1 THEN 1 + amount END) AS log_amount,
           sqrt((t_lat - m_lat) * (t_lat - m_lat) + (t_lon - m_lon) * (t_lon - m_lon)) AS geo_delta
    FROM txn_feed t LEFT JOIN merchants m USING (merchant_id)
"""
