"""Test that table replacement is atomic and that a run only deletes directories it created."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fraudlens.sources import scratch
from fraudlens.sources.filesystem import Location, ManagedFolder
from fraudlens.sources.warehouse import RETAINED_VERSIONS, Warehouse
from tests.comparing import column


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.append("numbers", spark.range(2))
    warehouse.replace(
        {"numbers": warehouse.table("numbers").selectExpr("id + 10 AS id")}
    )
    assert column(warehouse.table("numbers"), "id") == [10, 11]


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace({"first": spark.range(1), "second": spark.range(1)})
    failing_df = spark.range(5).filter(
        F.assert_true(F.col("id") < 4, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace({"first": spark.range(5), "second": failing_df})
    assert warehouse.table("first").count() == warehouse.table("second").count() == 1


def test_replace_rejects_schema_mismatch(spark, warehouse):
    warehouse.create("numbers", "id int")
    with pytest.raises(ValueError, match="columns"):
        warehouse.replace({"numbers": spark.range(1)})


def test_append_resolves_columns_by_name(spark, warehouse):
    warehouse.create("pairs", "a int, b int")
    warehouse.append("pairs", spark.sql("SELECT 2 AS b, 1 AS a"))
    assert warehouse.table("pairs").first().asDict() == {"a": 1, "b": 2}


def test_put_batch_overwrites_only_matching_batch_id(spark, warehouse):
    assert not warehouse.has_batch("batches", 0)
    for batch_id, id_range in [(0, (0, 2)), (1, (5, 9)), (1, (2, 3)), (2, (0, 0))]:
        warehouse.put_batch("batches", batch_id, spark.range(*id_range))
    assert column(warehouse.table("batches"), "id") == [0, 1, 2]
    assert warehouse.has_batch("batches", 2) and not warehouse.has_batch("batches", 3)


def test_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    root = tmp_path / "it's a root"
    previous_run = Warehouse(spark, "kept", str(root))
    previous_run.replace({"numbers": spark.range(1)})
    (previous_version,) = root.glob("kept-*/numbers/*")

    current_run = Warehouse(spark, "kept")
    assert current_run.checkpoint_path("feed") == previous_run.checkpoint_path("feed")
    for _ in range(RETAINED_VERSIONS + 2):
        current_run.replace({"numbers": spark.range(2)})
    superseded = [
        Path(urlparse(uri).path) for uri in current_run.superseded_folders("numbers")
    ]
    assert len(superseded) == RETAINED_VERSIONS and superseded[0] == previous_version

    current_run.recreate()
    assert not current_run.exists("numbers") and previous_version.exists()
    assert current_run.checkpoint_path("feed") != previous_run.checkpoint_path("feed")
    assert str(root) in current_run.checkpoint_path("feed")


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


# These unsafe names are synthetic test inputs.
@pytest.mark.parametrize("name", ["", "a.b", "../up", "x; DROP TABLE y"])
def test_rejects_unsafe_names(spark, name):
    with pytest.raises(ValueError, match="not a name"):
        Warehouse(spark, name)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = urlparse(
        Location(spark, scratch.get_checkpoint_dir(spark)).uri
    ).path
    with scratch.briefly_materialised(spark, spark.range(3)) as scratch_df:
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        assert scratch_df.count() == 3 and all(
            file.is_relative_to(checkpoint_dir) for file in files
        )
    assert not any(file.exists() for file in files)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
