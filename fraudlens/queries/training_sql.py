"""DuckDB SQL defining the expected result of one gradient step.

Queries that fit a full model have no SQL equivalent.
"""

from fraudlens.queries.inputs_sql import TERM_INPUT, VIEW, scores_sql

GRADIENT_STEP = f"""
    SELECT term, weight, avg((proba - is_fraud::INT) * {TERM_INPUT}) AS gradient,
           weight - 0.1 * gradient AS new_weight
    FROM {scores_sql(VIEW, "logreg_scratch")} JOIN model_terms USING (model_name)
    GROUP BY term, weight
"""
