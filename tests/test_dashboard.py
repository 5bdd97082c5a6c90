"""Dashboard tables are mutually consistent, and optimizations do not change results."""

import shutil
from pathlib import Path

import pytest
from fraudlens.plans import dashboard
from fraudlens.plans.spend_table import (
    DAILY_SPEND,
    build_spend_table,
    refresh_spend_table,
)
from fraudlens.queries import dashboard_sql
from fraudlens.queries.dashboard import enriched_view, filtered_txns
from fraudlens.queries.inputs import load_saved_model
from fraudlens.sources.tables import DataFolder
from fraudlens.streaming.feed import union_new_payments
from tests.comparing import assert_same_rows, column, run_sql

FILTERED_QUERIES = [
    "filtered_txns",
    "flagged_txns",
    "kpis_by_filter",
    "slice_daily_spend",
]


def run_dashboard_refresh(spark, data_dir, warehouse, request, threshold=0.5):
    data_folder = DataFolder(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    tables = data_folder.table("txns"), data_folder.table("merchants")
    return dashboard.refresh_dashboard(*tables, model, warehouse, request, threshold)


def test_registered_view_includes_newly_added_files(spark, odd_dir, tmp_path):
    shutil.copy(Path(odd_dir, "merchants.parquet"), tmp_path)
    txns = DataFolder(spark, odd_dir).table("txns")
    txns.limit(10).write.parquet(str(tmp_path / "txns.parquet"))
    assert enriched_view(spark, str(tmp_path)).count() == 10
    shutil.copy(
        Path(odd_dir, "txns.parquet"), tmp_path / "txns.parquet" / "more.parquet"
    )
    assert spark.table("enriched_txns").count() == 10 + txns.count()


def test_incremental_spend_refresh_counts_each_txn_exactly_once(
    spark, odd_dir, warehouse, stop_at
):
    data_folder = DataFolder(spark, odd_dir)
    feed, txns, merchants = map(data_folder.table, ("txn_feed", "txns", "merchants"))
    expected = run_sql(dashboard_sql.DAILY_SPEND_REFRESH, odd_dir)
    build_spend_table(txns, merchants, warehouse)
    stop_at("publish")
    with pytest.raises(InterruptedError):
        refresh_spend_table(feed.filter("txn_id < 'L050'"), txns, merchants, warehouse)
    for batch_filter in ("txn_id < 'L050'", "txn_id > 'L040'"):
        refresh_spend_table(feed.filter(batch_filter), txns, merchants, warehouse)
    assert_same_rows(warehouse.table(DAILY_SPEND), expected)

    updated_txns = union_new_payments(
        txns, feed.filter("txn_id BETWEEN 'L030' AND 'L060'")
    )
    refresh_spend_table(feed, updated_txns, merchants, warehouse)
    totals = warehouse.table(DAILY_SPEND).drop("rows_added")
    assert_same_rows(totals, expected.drop_columns("rows_added"))
