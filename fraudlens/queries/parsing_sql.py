"""DuckDB SQL defining the expected results of the parsing queries."""

from fraudlens.queries.inputs_sql import TYPED, number
from fraudlens.schema import TXNS

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_NAMED_FIELDS = ", ".join(
    f"CASE WHEN NOT malformed THEN nullif(r.fields[list_position(h.fields, '{name}')], '') END"
    f" AS {name}"
    for name in TXNS.columns
)

PARSE_CSV_LINES = rf"""
    WITH texts AS (
        SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
               if(is_header, regexp_replace(line, '^\x{{FEFF}}', ''), line) AS text
        FROM txn_csv_lines
    ), split AS (
        SELECT *, regexp_full_match(text, '({_FIELD})(,({_FIELD}))*') AS well_quoted,
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(text || ',', '({_FIELD}),', 1)] AS fields
        FROM texts
    )
    SELECT file_id, r.line_no,
           NOT (r.well_quoted AND h.well_quoted AND len(r.fields) <= len(h.fields)) AS malformed,
           {_NAMED_FIELDS}
    FROM split r JOIN split h USING (file_id)
    WHERE h.is_header AND NOT r.is_header AND r.text != ''
"""

COERCE_VEHICLES = f"""
    SELECT * EXCLUDE (raw, unreadable), unreadable != '' AS year_unreadable
    FROM {TYPED["vehicles"]}
"""

COERCE_MERCHANTS = f"SELECT * EXCLUDE (raw) FROM {TYPED['merchants']}"

COERCE_TXNS = f"SELECT * EXCLUDE (raw) FROM {TYPED['txns']}"

NORMALISE_AMOUNTS = f"""
    SELECT txn_id, raw_amount, if(exact < 1, 1, cents)::DECIMAL(10,2) AS amount,
           CASE WHEN amount IS NOT NULL THEN exact < 1 END AS raised
    FROM (
        SELECT txn_id, amount AS raw_amount, {number("amount")} AS exact,
               {number("amount", "DECIMAL(10,2)")} AS cents
        FROM raw_txns
    )
"""
