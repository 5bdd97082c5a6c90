"""DuckDB SQL defining the expected results of the rule queries."""

from fraudlens.queries.inputs_sql import SCORED, VIEW

# Typical transaction amount for each merchant category.
_BASELINE = """CASE category
    WHEN 'Fuel' THEN 55 WHEN 'Parking' THEN 18 WHEN 'Maintenance' THEN 250 WHEN 'Tolls' THEN 6
    WHEN 'CarWash' THEN 14 WHEN 'Food' THEN 22 WHEN 'Groceries' THEN 80
END"""

RULE_HITS = f"""
    coalesce(amount > 3 * {_BASELINE}, false) AS high_amount,
    coalesce(isfinite(geo_delta) AND geo_delta > 1, false) AS far,
    coalesce(channel = 'web' AND category IN ('Fuel', 'CarWash'), false) AS risky_web
"""

RULE_HIGH_AMOUNT = f"""
    SELECT txn_id, category, amount, {_BASELINE} AS baseline, amount / baseline AS ratio
    FROM {VIEW} WHERE amount > 3 * baseline
"""

RULE_FAR_FROM_MERCHANT = f"""
    SELECT txn_id, vehicle_id, merchant_id, geo_delta
    FROM {VIEW} WHERE isfinite(geo_delta) AND geo_delta > 1
"""

RULE_LABELS = f"""
    SELECT txn_id, {RULE_HITS}, high_amount OR far OR risky_web AS rule_fraud FROM {VIEW}
"""

RULE_QUALITY = f"""
    SELECT rule, count(*) FILTER (hit) AS hits, count(*) FILTER (hit AND is_fraud) AS fraud_hits,
           fraud_hits / greatest(hits, 1) AS precision,
           fraud_hits / greatest(count(*) FILTER (is_fraud), 1) AS recall
    FROM (SELECT is_fraud, {RULE_HITS}, high_amount OR far OR risky_web AS "any" FROM {VIEW})
    UNPIVOT (hit FOR rule IN (high_amount, far, risky_web, "any"))
    GROUP BY rule
"""

RULE_MODEL_OVERLAP = f"""
    SELECT {RULE_HITS}, pred, count(*) AS row_count, count(*) FILTER (is_fraud) AS frauds,
           sum(if(is_fraud, amount, 0))::DECIMAL(20,2) AS fraud_amount
    FROM {SCORED} GROUP BY ALL
"""
