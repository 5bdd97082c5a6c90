"""Shared DuckDB SQL fragments used to define the expected query results."""


def enriched_view_sql(txns: str, merchants: str = "merchants") -> str:
    """Build a subquery enriching `txns` with merchant details, features and a `scorable` flag."""
    return f"""(
        SELECT t.* EXCLUDE (latitude, longitude), m.merchant_name, m.category,
               t.latitude AS t_lat, t.longitude AS t_lon,
               m.latitude AS m_lat, m.longitude AS m_lon,
               hour(txn_ts)::INT AS hour, dayofweek(txn_ts)::INT AS dow,
               ln(CASE WHEN amount > -1 THEN 1 + amount END) AS log_amount,
               sqrt((t_lat - m_lat) * (t_lat - m_lat) + (t_lon - m_lon) * (t_lon - m_lon))
                   AS geo_delta,
               coalesce(isfinite(hour + log_amount + geo_delta), false) AS scorable
        FROM {txns} t JOIN {merchants} m ON t.merchant_id = m.merchant_id
    )"""


TERM_INPUT = """(
    CASE term
        WHEN 'log_amount' THEN log_amount
        WHEN 'hour' THEN hour
        WHEN 'dow' THEN dow
        WHEN 'geo_delta' THEN geo_delta
        WHEN 'bias' THEN 1
        WHEN 'channel=' || channel THEN 1
        WHEN 'category=' || category THEN 1
        ELSE 0
    END - mean
) / scale"""


def scores_sql(view: str, model: str | None = "logreg") -> str:
    """Build a subquery scoring the scorable rows of `view` with `model`, or all models if None."""
    model_filter = f"AND model_name = '{model}'" if model else ""
    return f"""(
        SELECT v.*, model_name, 1 / (1 + exp(-z)) AS proba, (proba >= 0.5)::INT AS pred
        FROM {view} v JOIN (
            SELECT txn_id, model_name, list_sum(list(weight * {TERM_INPUT} ORDER BY term)) AS z
            FROM {view}, model_terms WHERE scorable {model_filter} GROUP BY ALL
        ) USING (txn_id)
    )"""


FEED = (
    "(SELECT DISTINCT * REPLACE (coalesce(is_fraud, false) AS is_fraud) FROM txn_feed)"
)
VIEW = enriched_view_sql("txns")
FEED_VIEW = enriched_view_sql(FEED)
SCORABLE = f"(SELECT * FROM {VIEW} WHERE scorable)"
SCORED = scores_sql(VIEW)
SCORED_FEED = scores_sql(FEED_VIEW)

DISPLAY_COLUMNS = """txn_id, txn_ts, vehicle_id, merchant_id, merchant_name, category, channel, amount,
    t_lat, t_lon, m_lat, m_lon, hour, dow, log_amount, geo_delta"""
NEWEST_FIRST = "txn_ts DESC, txn_id DESC"

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TIMESTAMP_PATTERN = (
    r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *"
)


def number(column: str, sql_type: str = "DOUBLE") -> str:
    """Build an expression casting the raw string `column` to a finite number (null if invalid)."""
    return f"""CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}')
                     AND isfinite(try_cast({column} AS DOUBLE))
                    THEN try_cast(trim({column}) AS {sql_type}) END"""


def _cast_errors_sql(**column_mapping: str) -> str:
    checks = [
        f"CASE WHEN r.{raw_col} != '' AND typed.{typed_col} IS NULL THEN '{typed_col}' END"
        for raw_col, typed_col in column_mapping.items()
    ]
    return f"concat_ws(',', {', '.join(checks)}) AS unreadable"


def typed_txns_sql(raw_relation: str) -> str:
    """Build a subquery that casts raw transactions to the target schema.

    `unreadable` lists the columns that failed to cast and `raw` holds the source row.
    Empty strings in `raw_relation` must already have been converted to null.
    """
    cast_errors = _cast_errors_sql(
        **{
            name: name
            for name in ("txn_ts", "amount", "latitude", "longitude", "is_fraud")
        }
    )
    return f"""(
        SELECT typed.*, {cast_errors}, r AS raw
        FROM {raw_relation} r, LATERAL (
            SELECT r.txn_id, r.vehicle_id, r.merchant_id,
                   CASE WHEN regexp_full_match(r.txn_ts, '{_TIMESTAMP_PATTERN}') AND trim(r.txn_ts) >= '0001'
                        THEN try_cast(trim(r.txn_ts) AS TIMESTAMP) END AS txn_ts,
                   {number("r.amount", "DECIMAL(10,2)")} AS amount,
                   {number("r.latitude")} AS latitude,
                   {number("r.longitude")} AS longitude,
                   r.channel,
                   CASE WHEN regexp_full_match(r.is_fraud, '(?i) *(true|1) *') THEN true
                        WHEN regexp_full_match(coalesce(r.is_fraud, '0'), '(?i) *(false|0) *')
                        THEN false END AS is_fraud
        ) typed
    )"""


KEYS = {"vehicles": "vehicle_id", "merchants": "merchant_id", "txns": "txn_id"}
RAW = {table: f"(SELECT nullif(COLUMNS(*), '') FROM raw_{table})" for table in KEYS}
TYPED = {
    "vehicles": f"""(
        SELECT typed.*, {_cast_errors_sql(year="model_year")}, r AS raw
        FROM {RAW["vehicles"]} r, LATERAL (
            SELECT r.vehicle_id, r.make, r.model,
                   CASE WHEN {number("r.year")} % 1 = 0
                        THEN try_cast({number("r.year")} AS INT) END AS model_year
        ) typed
    )""",
    "merchants": f"""(
        SELECT typed.*, {_cast_errors_sql(latitude="latitude", longitude="longitude")}, r AS raw
        FROM {RAW["merchants"]} r, LATERAL (
            SELECT r.merchant_id, r.name AS merchant_name, r.category,
                   {number("r.latitude")} AS latitude, {number("r.longitude")} AS longitude
        ) typed
    )""",
    "txns": typed_txns_sql(RAW["txns"]),
}

CATEGORIES = (
    "('CarWash', 'Food', 'Fuel', 'Groceries', 'Maintenance', 'Parking', 'Tolls')"
)
CHANNELS = "('card_present', 'in_app', 'web')"
VALID_ROW_CONDITIONS = {
    "vehicles": """coalesce(length(vehicle_id) <= 10 AND make IS NOT NULL AND model IS NOT NULL
        AND model_year BETWEEN 1900 AND 2025, false)""",
    "merchants": f"""coalesce(length(merchant_id) <= 10 AND merchant_name IS NOT NULL
        AND category IN {CATEGORIES} AND isfinite(latitude) AND isfinite(longitude), false)""",
    "txns": f"""coalesce(length(txn_id) <= 12 AND length(vehicle_id) <= 10
        AND length(merchant_id) <= 10 AND txn_ts IS NOT NULL AND amount > 0
        AND isfinite(latitude) AND isfinite(longitude) AND channel IN {CHANNELS}
        AND is_fraud IS NOT NULL, false)""",
}


def has_parents(vehicles: str = "vehicles", merchants: str = "merchants") -> str:
    """Build a predicate checking a transaction's vehicle and merchant foreign keys."""
    return f"""coalesce(vehicle_id IN (SELECT vehicle_id FROM {vehicles})
        AND merchant_id IN (SELECT merchant_id FROM {merchants}), false)"""


def union_over_tables(template: str, **fragments: dict[str, str]) -> str:
    """Render `template` with each table's `fragments` and combine the queries with UNION ALL."""
    fragments |= {
        "key": KEYS,
        "raw": RAW,
        "typed": TYPED,
        "keeps_rules": VALID_ROW_CONDITIONS,
    }
    return " UNION ALL ".join(
        f"({template.format(table=table, **{name: by_table[table] for name, by_table in fragments.items()})})"
        for table in KEYS
    )
