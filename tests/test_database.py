"""Tests for publishing to and reading from a database, using Derby embedded in the Spark JVM."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fraudlens.operators.enrichment import VIEW_NAME, enrich
from fraudlens.schema import MERCHANTS, STORED_TABLES, TXNS, VEHICLES, ColumnRules
from fraudlens.sources.database import Database, publish, read_view, row_counts
from tests import samples
from tests.comparing import assert_same_rows, column

EXPECTED_ROW_COUNTS = {"vehicles": 6, "merchants": 8, "txns": 360}


@pytest.fixture(scope="module")
def stored(spark):
    rows = samples.build_stored_tables()
    return {
        table: samples.create_input_df(spark, table.name, rows[table.name])
        for table in STORED_TABLES
    }


@pytest.fixture(scope="module")
def database(spark, stored):
    db = Database.scratch(spark)
    publish(db, stored, samples.RULES)
    return db


def test_read_view_returns_exact_rows_in_balanced_partitions(database, stored):
    view_df = read_view(database)
    assert_same_rows(view_df, enrich(stored[TXNS], stored[MERCHANTS]))
    counts = column(view_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        len(counts) == database.connections
        and counts[-1] <= 360 / database.connections + 1
    )


def test_database_view_exposes_feature_columns(database, stored):
    feature_cols = ["hour", "dow", "log_amount", "geo_delta"]
    quoted_cols = ", ".join(f'"{name}"' for name in feature_cols)
    actual = database.read(
        f"SELECT txn_id, {quoted_cols} FROM {database.qualified(VIEW_NAME)}"
    )
    expected = enrich(stored[TXNS], stored[MERCHANTS]).select("txn_id", *feature_cols)
    assert_same_rows(actual.toDF(*expected.columns), expected)


def test_publish_deduplicates_rows_staged_by_task_retries(
    database, stored, monkeypatch
):
    write = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: [write(*args), write(*args)]
    )
    assert (
        dict(publish(database, stored, samples.RULES).collect()) == EXPECTED_ROW_COUNTS
    )


def test_publish_rejects_duplicate_keys_even_for_identical_rows(database, stored):
    with pytest.raises(ValueError, match="key constraint"):
        publish(
            database, stored | {TXNS: stored[TXNS].union(stored[TXNS])}, samples.RULES
        )
    assert dict(row_counts(database).collect()) == EXPECTED_ROW_COUNTS


@pytest.mark.parametrize("fault", [{"amount": 0}, {"merchant_id": "M9"}])
def test_publish_rolls_back_on_constraint_violation(database, stored, fault):
    invalid_txns = stored[TXNS].withColumns(
        {name: F.lit(value) for name, value in fault.items()}
    )
    vehicle_subset = stored[VEHICLES].join(stored[TXNS], "vehicle_id", "left_semi")
    with pytest.raises(Py4JJavaError, match="constraint"):
        publish(
            database,
            stored | {VEHICLES: vehicle_subset, TXNS: invalid_txns},
            samples.RULES,
        )
    assert dict(row_counts(database).collect()) == EXPECTED_ROW_COUNTS


def test_model_year_constraint_depends_on_load_date(database, stored):
    tables = stored | {VEHICLES: stored[VEHICLES].withColumn("model_year", F.lit(2026))}
    with pytest.raises(Py4JJavaError, match="(?i)model_year_rule"):
        publish(database, tables, samples.RULES)
    next_year_rules = ColumnRules(load_date=date(2025, 6, 1))
    assert (
        dict(publish(database, tables, next_year_rules).collect())
        == EXPECTED_ROW_COUNTS
    )
