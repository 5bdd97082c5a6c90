"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Data written here survives executor loss. Each run uses its own subfolder, which is deleted when
the application exits.
"""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import cache
from pathlib import Path
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from fraudlens.runtime import is_local
from fraudlens.sources.filesystem import ManagedFolder

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()


@cache
def _local_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="fraudlens-")).as_uri()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's subfolder of the checkpoint directory."""
    with _run_folders_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _run_folders:
            run_folder = ManagedFolder(
                spark, f"{checkpoint_dir}/fraudlens-{uuid4().hex}"
            )
            run_folder.remove_at_exit()
            _run_folders[checkpoint_dir] = run_folder.uri
    return f"{_run_folders[checkpoint_dir]}/{prefix}-{uuid4().hex[:12]}"


def materialise(
    frame: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` to scratch storage as Parquet and read it back.

    This truncates the lineage and gives later steps column pruning and accurate size statistics.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, prefix)
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of finished steps' shuffle files ahead of Spark's 30-minute periodic GC.

    Spark deletes the files once their plans are garbage collected. The listener bus holds the
    latest plan until another event is processed, so an empty query is run first.
    """
    spark.range(0).collect()
    # The wait may time out on a busy application; a later call then cleans up the files.
    with suppress(Py4JJavaError):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
    spark._jvm.System.gc()


@contextmanager
def briefly_materialised(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialise `frame`, read it via `spark`, and delete the files on exit. For repeated work."""
    folder = ManagedFolder(spark, scratch_path(spark, "batch"))
    try:
        frame.write.parquet(folder.uri, mode="append")
        yield spark.read.schema(frame.schema).parquet(folder.uri)
    finally:
        folder.remove()
