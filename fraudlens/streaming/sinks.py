"""Exactly-once streaming sinks for warehouse tables.

Each query stores a checkpoint in the warehouse under its own name and resumes from it on
restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fraudlens.runtime import create_small_df
from fraudlens.sources.scratch import briefly_materialised
from fraudlens.sources.warehouse import Warehouse
from fraudlens.streaming.feed import Feed

BatchWriter = Callable[[DataFrame, int], None]


def _create_stream_writer(
    df: DataFrame, feed: Feed, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    writer = df.writeStream.queryName(warehouse.qualified(name)).trigger(**feed.trigger)
    return writer.option("checkpointLocation", warehouse.checkpoint_path(name))


def append_to_table(
    df: DataFrame, feed: Feed, warehouse: Warehouse, name: str
) -> StreamingQuery:
    """Append `df` to table `name`. The file sink's metadata log hides uncommitted files."""
    warehouse.create(name, df.schema)
    return (
        _create_stream_writer(df, feed, warehouse, name)
        .format("parquet")
        .toTable(warehouse.qualified(name))
    )


def for_each_batch(
    df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    name: str,
    write_batch: BatchWriter,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `write_batch`, which must read it exactly once and be idempotent."""
    return (
        _create_stream_writer(df, feed, warehouse, name)
        .outputMode(mode)
        .foreachBatch(write_batch)
        .start()
    )


def with_materialised_batch(
    spark: SparkSession, write_batch: BatchWriter
) -> BatchWriter:
    """Wrap `write_batch` so it can reread a micro-batch without rerunning stateful operators.

    It receives a materialised copy in the `spark` session, where size statistics are available
    and adaptive query execution is enabled, unlike in a stateful query's own session.
    """

    def write_materialised(batch_df: DataFrame, batch_id: int) -> None:
        with briefly_materialised(spark, batch_df) as materialised_df:
            write_batch(materialised_df, batch_id)

    return write_materialised


def maintain_summary_table(
    agg_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    name: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Sync table `name` with `finish` applied to a low-cardinality aggregation, e.g. by day."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.replace({name: finish(batch_df).repartition(1)})

    empty_df = create_small_df(feed.spark, [], agg_df.schema)
    warehouse.create(name, finish(empty_df).schema)
    return for_each_batch(agg_df, feed, warehouse, name, write_batch, mode="complete")


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all `queries` terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
