"""Tests for the consistent hashing lookup table and shard assignment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudlens.llm import sharding
from fraudlens.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.comparing import get_physical_plan
from tests.llm import samples


def test_assigns_slots_round_robin_by_shard_preference(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert build_lookup_table(3, 7) == [1, 0, 1, 0, 2, 2, 0]


def test_slot_counts_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(64)).values()) == {1024, 1025}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table([n for n in range(50) if n != 7])
    assert sum(old not in (new, 7) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [(4, 100), (0, 101), (200, 101), (4, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_assigned_without_shuffle_and_preserved_on_write(
    spark, tmp_path
):
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, samples.edge_case_rows())
    )
    sharded_df = assign_shards(docs_df, 5, slots=503)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("hashpartitioning", "Python", "Arrow")
    )

    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    rows = written_df.withColumn(
        "slot", F.pmod(F.xxhash64("doc_id"), F.lit(503))
    ).collect()
    actual = Counter((row.doc_id, row.text, row.source) for row in rows)
    assert actual == Counter(samples.edge_case_rows())
    assert all(row.shard == build_lookup_table(5, 503)[row.slot] for row in rows)
    partition_dirs = {path.name for path in tmp_path.glob("shards/shard=*")}
    assert partition_dirs == {f"shard={row.shard}" for row in rows}
    samples.assert_extra_columns_preserved(rows, "shard")


def test_handles_empty_input(spark, tmp_path):
    sharded_df = assign_shards(samples.documents(spark, []), 5)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
