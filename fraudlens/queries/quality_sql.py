"""DuckDB SQL defining the expected results of the data quality queries."""

from fraudlens.queries.inputs_sql import (
    CATEGORIES,
    CHANNELS,
    RAW,
    TYPED,
    union_over_tables,
)
from fraudlens.schema import STORED_TABLES, Table

_VIOLATION_CONDITIONS = {
    "txn_id": {"key_length": "length(txn_id) > 12"},
    "vehicle_id": {"key_length": "length(vehicle_id) > 10"},
    "merchant_id": {"key_length": "length(merchant_id) > 10"},
    "model_year": {"year_range": "model_year NOT BETWEEN 1900 AND 2025"},
    "category": {"allowed_value": f"category NOT IN {CATEGORIES}"},
    "channel": {"allowed_value": f"channel NOT IN {CHANNELS}"},
    "amount": {"positive_amount": "amount <= 0"},
}


def _constraint_checks_sql(table: Table) -> str:
    """Build a SQL struct of rule, column and violation flag for each constraint on `table`."""
    checks = [("duplicate_key", table.key, "uses > 1")]
    for field in table.fields:
        name = field.name
        checks += [
            (rule, name, expr)
            for rule, expr in _VIOLATION_CONDITIONS.get(name, {}).items()
        ]
        checks.append(
            ("unreadable", name, f"list_contains(split(unreadable, ','), '{name}')")
        )
        if name != "is_fraud":
            checks.append(("required", name, f"raw.{field.raw_name} IS NULL"))
    for parent in table.parents:
        parent_keys = (
            f"SELECT {parent.key} FROM {parent.raw_name} WHERE {parent.key} IS NOT NULL"
        )
        is_orphan = f"{parent.key} IS NOT NULL AND {parent.key} NOT IN ({parent_keys})"
        checks.append(("unknown_parent", parent.key, is_orphan))
    return ", ".join(
        f"{{rule: '{rule}', col: '{col}', broken: {expr}}}"
        for rule, col, expr in checks
    )


CONSTRAINT_VIOLATIONS = union_over_tables(
    """
    SELECT '{table}' AS table_name, row_key, test.rule AS rule, test.col AS column_name,
           count(*) AS row_count
    FROM (
        SELECT coalesce({key}, '') AS row_key, unnest([{tests}]) AS test
        FROM (SELECT *, count({key}) OVER (PARTITION BY {key}) AS uses FROM {typed})
    )
    WHERE test.broken GROUP BY ALL
    """,
    tests={table.name: _constraint_checks_sql(table) for table in STORED_TABLES},
)

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table.raw_name}' AS table_name, '{field.raw_name}' AS column_name,
           count(*) AS row_count, count(*) - count(raw.{field.raw_name}) AS missing,
           count(*) FILTER (list_contains(split(t.unreadable, ','), '{field.name}')) AS unreadable,
           count(DISTINCT raw.{field.raw_name}) AS distinct_values,
           coalesce(max(length(raw.{field.raw_name})), 0)::INT AS max_length
    FROM {TYPED[table.name]} t
    """ for table in STORED_TABLES for field in table.fields)

DUPLICATE_KEYS = union_over_tables("""
    SELECT '{table}' AS table_name, *, row_key IN (SELECT {key} FROM {table}) AS already_stored
    FROM (
        SELECT {key} AS row_key, count(*) AS copies, count(DISTINCT r) AS versions
        FROM {raw} r WHERE {key} IS NOT NULL GROUP BY ALL
    )
    WHERE copies > 1 OR row_key IN (SELECT {key} FROM {table})
    """)

ORPHAN_REFERENCES = " UNION ALL ".join(f"""
    SELECT '{key}' AS column_name, *, parent_key IN (SELECT {key} FROM {table}) AS already_stored
    FROM (
        SELECT {key} AS parent_key, count(*) AS row_count, min(txn_id) AS first_txn_id
        FROM {RAW["txns"]} ANTI JOIN raw_{table} USING ({key})
        WHERE {key} IS NOT NULL GROUP BY ALL
    )
    """ for table, key in (("vehicles", "vehicle_id"), ("merchants", "merchant_id")))

DELIVERY_DIFF = union_over_tables("""
    WITH delivered AS (SELECT DISTINCT {key} AS key FROM {raw} WHERE {key} IS NOT NULL),
    differing AS (
        SELECT DISTINCT {key} AS key
        FROM (SELECT * EXCLUDE (raw, unreadable) FROM {typed} EXCEPT SELECT * FROM {table})
    )
    SELECT '{table}' AS table_name,
           count(*) FILTER (s.{key} IS NULL) AS added,
           count(*) FILTER (d.key IS NULL) AS dropped,
           count(*) FILTER (d.key = s.{key} AND x.key IS NULL) AS same,
           count(*) FILTER (x.key = s.{key}) AS changed
    FROM delivered d LEFT JOIN differing x ON d.key = x.key FULL JOIN {table} s ON d.key = s.{key}
    """)

LOAD_SANITY_REPORT = """
    SELECT (SELECT count(*) FROM vehicles) AS vehicle_count,
           (SELECT count(*) FROM merchants) AS merchant_count,
           count(*) AS txn_count, avg(is_fraud::INT) AS fraud_rate
    FROM txns
"""

TABLE_PREVIEW = "SELECT * FROM vehicles ORDER BY vehicle_id LIMIT 3"

DELIVERY_PREVIEW = union_over_tables(
    """
    SELECT '{table}' AS table_name, place, column_name, raw_value
    FROM (SELECT *, row_number() OVER (ORDER BY {names})::INT AS place FROM {raw})
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({names}))
    WHERE place <= 3
    """,
    names={table.name: ", ".join(table.raw_columns) for table in STORED_TABLES},
)
