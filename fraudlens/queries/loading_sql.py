"""DuckDB SQL defining the expected results of the loading queries."""

from fraudlens.queries.inputs_sql import (
    VALID_ROW_CONDITIONS,
    KEYS,
    TYPED,
    union_over_tables,
    has_parents,
    typed_txns_sql,
)
from fraudlens.queries.parsing_sql import PARSE_CSV_LINES


def _validated_rows_sql(table: str) -> str:
    """Build a subquery of distinct source rows; `sound` flags valid rows with a unique key."""
    return f"""(
        SELECT *, {VALID_ROW_CONDITIONS[table]} AND count(*) OVER (PARTITION BY {KEYS[table]}) = 1 AS sound
        FROM (SELECT DISTINCT * FROM {TYPED[table]})
    )"""


def _valid_rows_sql(table: str) -> str:
    return f"(SELECT * EXCLUDE (raw, unreadable, sound) FROM {_validated_rows_sql(table)} WHERE sound)"


def _keys_after_append_sql(table: str) -> str:
    return f"(SELECT {KEYS[table]} FROM {table} UNION SELECT {KEYS[table]} FROM {_valid_rows_sql(table)})"


def upsert_sql(table: str, condition: str = "true") -> str:
    """Build a query for `table` after upserting the valid source rows that match `condition`.

    The `action` column marks each row as inserted, updated or unchanged.
    """
    key = KEYS[table]
    return f"""
        WITH changes AS (SELECT * FROM {_valid_rows_sql(table)} WHERE {condition} EXCEPT FROM {table})
        SELECT *, if({key} IN (SELECT {key} FROM {table}), 'updated', 'inserted') AS action
        FROM changes
        UNION ALL
        SELECT *, 'unchanged' FROM {table} ANTI JOIN changes USING ({key})
    """


EXPORT_AND_RELOAD = f"""
    SELECT txn_id, txn_ts, amount, t.latitude AS t_lat, t.longitude AS t_lon, channel, is_fraud,
           vehicle_id, make, model, model_year,
           merchant_id, merchant_name, category, m.latitude AS m_lat, m.longitude AS m_lon
    FROM txns t JOIN vehicles USING (vehicle_id) JOIN merchants m USING (merchant_id)
    WHERE NOT EXISTS ({union_over_tables("SELECT 1 FROM {table} WHERE NOT {keeps_rules}")})
      AND NOT EXISTS (FROM vehicles WHERE '' IN (vehicle_id, make, model))
      AND NOT EXISTS (FROM merchants WHERE '' IN (merchant_id, merchant_name))
      AND NOT EXISTS (FROM txns WHERE txn_id = '')
"""

LOAD_WITH_QUARANTINE = f"""
    SELECT * FROM {_valid_rows_sql("txns")} WHERE {has_parents(_valid_rows_sql("vehicles"), _valid_rows_sql("merchants"))}
"""

APPEND_LOAD = union_over_tables(
    """
    SELECT *, rows_before + inserted AS rows_after
    FROM (
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
               count(*) FILTER (taken) AS already_stored,
               count(*) FILTER (NOT taken AND NOT fit) AS rejected,
               count(*) FILTER (NOT taken AND fit) AS inserted
        FROM (
            SELECT coalesce({key} IN (SELECT {key} FROM {table}), false) AS taken,
                   sound AND {has_parents} AS fit
            FROM {judged}
        )
    )
    """,
    judged={table: _validated_rows_sql(table) for table in KEYS},
    has_parents={
        "vehicles": "true",
        "merchants": "true",
        "txns": has_parents(
            _keys_after_append_sql("vehicles"), _keys_after_append_sql("merchants")
        ),
    },
)

APPEND_CSV_FILES = f"""
    WITH records AS ({PARSE_CSV_LINES}),
    judged AS (
        SELECT raw.file_id AS file_id, raw.line_no AS line_no, amount,
               NOT ({VALID_ROW_CONDITIONS["txns"]} AND {has_parents()}
                    AND txn_id NOT IN (SELECT txn_id FROM txns)
                    AND row_number() OVER (PARTITION BY txn_id ORDER BY file_id, line_no) = 1
               ) AS bad
        FROM {typed_txns_sql("records")}
    )
    SELECT file_id, count(line_no) AS records, count(*) FILTER (bad) AS bad_records,
           min(line_no) FILTER (bad) AS first_bad_line, bad_records = 0 AS accepted,
           if(accepted, count(line_no), 0) AS rows_appended,
           if(accepted, coalesce(sum(amount), 0), 0)::DECIMAL(20,2) AS amount_appended
    FROM (SELECT DISTINCT file_id FROM txn_csv_lines) LEFT JOIN judged USING (file_id)
    GROUP BY file_id
"""

UPSERT_MERCHANTS = upsert_sql("merchants")

UPSERT_TXNS = upsert_sql("txns", has_parents())
