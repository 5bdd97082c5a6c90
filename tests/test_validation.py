"""Test that constraint violations in synthetic invalid rows are detected and reported by name."""

import pytest
from fraudlens.queries import quality, quality_sql
from tests.comparing import assert_same_rows, column, run_sql


def test_constraint_violations_match_reference_without_broadcast(
    spark, odd_dir, no_broadcast
):
    expected = run_sql(quality_sql.CONSTRAINT_VIOLATIONS, odd_dir)
    assert_same_rows(quality.constraint_violations(spark, odd_dir), expected)
