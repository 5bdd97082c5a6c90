"""DuckDB reference SQL for the expected results of the history queries."""

VEHICLE_HISTORY = """
    SELECT txn_id, vehicle_id, txn_ts, amount, row_number() OVER timeline AS seq,
           epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER timeline) AS gap_micros,
           (sum(amount) OVER timeline)::DECIMAL(20,2) AS running_spend
    FROM txns
    WINDOW timeline AS (PARTITION BY vehicle_id ORDER BY txn_ts, txn_id)
"""

VEHICLE_LOOKUP = """
    SELECT *, row_number() OVER (ORDER BY txn_ts, txn_id) AS seq
    FROM txns
    WHERE vehicle_id = (
        SELECT vehicle_id FROM txns GROUP BY vehicle_id ORDER BY count(*) DESC, vehicle_id LIMIT 1
    )
"""

RENUMBER_TXNS = """
    SELECT txn_id, printf('T%06d', row_number() OVER (ORDER BY txn_ts, txn_id) - 1) AS new_txn_id,
           printf('V%04d', v.rank - 1) AS new_vehicle_id,
           printf('M%04d', m.rank - 1) AS new_merchant_id
    FROM txns
    LEFT JOIN (SELECT *, row_number() OVER (ORDER BY vehicle_id) AS rank FROM vehicles) v
        USING (vehicle_id)
    LEFT JOIN (SELECT *, row_number() OVER (ORDER BY merchant_id) AS rank FROM merchants) m
        USING (merchant_id)
"""
