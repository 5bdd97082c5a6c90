"""Streaming results are independent of batch boundaries, arrival order, restarts and replays."""

import os
import random
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from fraudlens.queries import get_module_queries, streams
from fraudlens.queries.inputs import load_saved_model, trial_warehouse
from fraudlens.schema import STORED_TABLES
from fraudlens.sources.tables import DataFolder
from fraudlens.sources.warehouse import Warehouse
from fraudlens.streaming import monitors, payments
from fraudlens.streaming.feed import Feed
from fraudlens.streaming.sinks import await_queries
from tests import samples
from tests.comparing import column, get_physical_plan

QUERIES = get_module_queries(streams)


class MicroBatchFeed:
    """The edge-case feed, randomly split into three files written on demand, one per micro-batch."""

    def __init__(self, spark, folder):
        rows = samples.build_edge_case_tables()["txn_feed"]
        random.Random(3).shuffle(rows)
        self.parts = [rows[offset::3] for offset in range(3)]
        self.folder = folder
        self.feed = Feed(spark, str(folder), batch_bytes=1)

    def land(self, *batch_ids):
        for batch_id in batch_ids:
            path = self.folder / f"{batch_id}.parquet"
            pq.write_table(
                samples.create_arrow_table("txn_feed", self.parts[batch_id]), path
            )
            # Backdate each file's modification time to a month before the previous file's.
            age_seconds = batch_id * 30 * 86_400
            os.utime(path, (0, path.stat().st_mtime - age_seconds))


@pytest.fixture
def arrivals(spark, tmp_path):
    return MicroBatchFeed(spark, tmp_path)


@pytest.fixture
def restartable(spark, odd_dir, arrivals, monkeypatch):
    """Share one warehouse and feed so that each call to a streaming query restarts the same job."""
    warehouse = trial_warehouse(DataFolder(spark, odd_dir), *STORED_TABLES)
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    monkeypatch.setattr(streams, "trial_warehouse", lambda *_: warehouse)
    monkeypatch.setattr(streams, "_feed", lambda *_: arrivals.feed)


def test_new_model_scores_only_new_txns(spark, odd_dir, arrivals, warehouse):
    merchants = DataFolder(spark, odd_dir).table("merchants")
    for batch_id, model_name in enumerate(["logreg_prev", "logreg"]):
        arrivals.land(batch_id)
        model = load_saved_model(spark, odd_dir, model_name)
        await_queries(payments.score_live(arrivals.feed, merchants, warehouse, model))
    scores = warehouse.table(payments.SCORES).toPandas()
    in_first_batch = scores.txn_id.isin([row[0] for row in arrivals.parts[0]])
    assert scores.txn_id.is_unique and 0 < in_first_batch.sum() < len(scores)
    assert list(scores.model_name == "logreg_prev") == list(in_first_batch)


def test_bulk_duplicates_are_dropped_before_stateful_deduplication(
    spark, tmp_path, warehouse
):
    txn = samples.build_edge_case_tables()["txn_feed"][30]
    pq.write_table(
        samples.create_arrow_table("txn_feed", [txn] * 30_000), tmp_path / "0.parquet"
    )
    query = monitors.track_vehicles(Feed(spark, str(tmp_path)), warehouse)
    await_queries(query)
    assert column(warehouse.table(monitors.VEHICLE_STATE), "row_count") == [1]
    (dedupe_op,) = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedupe_op.customMetrics["numDroppedDuplicateRows"] < 10


def test_batches_write_only_changed_vehicles_until_compaction(
    spark, tmp_path, warehouse
):
    txn = samples.build_edge_case_tables()["txn_feed"][30]
    row_counts = []
    for batch_id, vehicle_ids in enumerate(["ABC", "A", "B"]):
        rows = [
            (f"T{batch_id}{vehicle_id}", vehicle_id, *txn[2:])
            for vehicle_id in vehicle_ids
        ]
        pq.write_table(
            samples.create_arrow_table("txn_feed", rows),
            tmp_path / f"{batch_id}.parquet",
        )
        await_queries(
            monitors.track_vehicles(
                Feed(spark, str(tmp_path)), warehouse, compact_every=3
            )
        )
        row_counts.append(warehouse.table(monitors.VEHICLE_CHANGES).count())
    assert row_counts == [3, 4, 3]
    assert column(warehouse.table(monitors.VEHICLE_STATE), "row_count") == [1, 2, 2]


def test_stream_prunes_columns_and_uses_isolated_session(spark, arrivals):
    stream = arrivals.feed.deliveries("amount", where="amount > 0")
    assert stream.sparkSession is not spark and len(stream.columns) == 10
    assert re.search(r"MapInArrow\s+Input \[2\]", get_physical_plan(stream))


def test_empty_feed_detects_hot_merchant_from_history(
    spark, odd_dir, tmp_path, no_broadcast
):
    merchants = DataFolder(spark, odd_dir).table("merchants")
    history_df = spark.range(5000).selectExpr("'M2' AS merchant_id")
    feeds = [
        Feed(spark, str(tmp_path), history=history) for history in (None, history_df)
    ]
    assert [
        "BroadcastHashJoin" in get_physical_plan(feed.view(merchants)) for feed in feeds
    ] == [False, True]


def test_late_payments_are_written_to_separate_table(
    spark, odd_dir, arrivals, warehouse
):
    merchants = DataFolder(spark, odd_dir).table("merchants")
    model = load_saved_model(spark, odd_dir)
    arrivals.land(0, 1)
    await_queries(
        *monitors.track_hourly_flags(arrivals.feed, merchants, warehouse, model)
    )
    late_txns = warehouse.table(monitors.LATE_PAYMENTS).toPandas()
    assert (
        len(late_txns)
        == sum(column(warehouse.table(monitors.HOURLY_FLAGS), "late_rows"))
        > 0
    )
    assert (
        late_txns.txn_id.is_unique
        and (late_txns.received_at - late_txns.txn_ts > timedelta(days=1)).all()
    )


def test_running_query_ingests_new_files_without_changing_session_conf(
    spark, arrivals, warehouse
):
    original_conf = spark.conf.getAll
    query = monitors.track_vehicles(
        Feed(spark, arrivals.feed.path, every="1 second"), warehouse
    )
    try:
        assert warehouse.table(monitors.VEHICLE_STATE).isEmpty()
        arrivals.land(0)
        query.processAllAvailable()
    finally:
        query.stop()
    expected_ids = {
        vehicle for _, vehicle, _, txn_ts, *_ in arrivals.parts[0] if txn_ts
    } - {None}
    assert column(warehouse.table(monitors.VEHICLE_STATE), "vehicle_id") == sorted(
        expected_ids
    )
    assert spark.conf.getAll == original_conf
