"""Streaming source for the live feed: Parquet files of typed but unvalidated payments."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from fraudlens.operators.enrichment import enrich
from fraudlens.operators.joins import filter_new_rows
from fraudlens.runtime import is_local
from fraudlens.schema import FEED_DDL
from fraudlens.sources.filesystem import Location
from fraudlens.sources.scratch import materialise

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Deduplication state outgrows the heap, so keep it in RocksDB and upload only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate `stream` by `txn_id` within each Arrow batch.

    Unlike its batch counterpart, streaming `dropDuplicates` has no map-side deduplication, so a
    producer that keeps resending one payment would skew one task. No stateless built-in does this.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("txn_id")
            yield batch.take(pc.index_in(ids.unique(), ids))

    return stream.mapInArrow(deduplicate, stream.schema)


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming payments by `txn_id`, defaulting null `is_fraud` to false.

    Duplicates can arrive at any time and late payments must never be dropped, so streams use
    no watermark and keep every `txn_id` in the state store.
    """
    return payments.dropDuplicates(["txn_id"]).fillna({"is_fraud": False})


def union_new_payments(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the stored transactions with deduplicated feed payments that are not yet stored."""
    new_payments = filter_new_rows(deduplicate_payments(feed), txns, "txn_id").select(
        txns.columns
    )
    return txns.unionByName(materialise(new_payments, "arrivals"))


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session with the caller's config and streaming defaults for unset keys."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each partition has its own state store, so the default 200 is mostly overhead locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (defaults | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class Feed:
    """A streaming file source at `path`, which may be a directory, a glob or a single file.

    `every` is the trigger interval, such as '30 seconds'. If unset, a job processes the available
    files and stops. `batch_bytes` limits the size of a micro-batch. `history` holds earlier
    payments, used to detect hot merchant keys even while the feed is still empty.
    """

    spark: SparkSession
    path: str
    every: str | None = None
    batch_bytes: int = 16 * 2**30
    history: DataFrame | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}

    def deliveries(self, *columns: str, where: Column | str = "true") -> DataFrame:
        """Read the feed as a stateless stream, deduplicated only within each Arrow batch.

        Only rows matching `where` are read. If `columns` are given, all others except `txn_id`
        are pruned from the scan and returned as null.
        """
        reader = _create_stream_session(self.spark).readStream.schema(FEED_DDL)
        # The default maxFileAge would skip files over a week older than the newest one.
        options = {"maxBytesPerTrigger": self.batch_bytes, "maxFileAge": "36500d"}
        raw_df = reader.options(**options).parquet(self._streamable_path())
        pruned_df = raw_df.filter(where).select(
            ["txn_id", *columns] if columns else raw_df.columns
        )
        return _deduplicate_within_batches(pruned_df).to(raw_df.schema)

    def _streamable_path(self) -> str:
        """Convert a single-file path to a glob, as Spark streams only from directories or globs."""
        location = Location(self.spark, self.path)
        folder, _, name = location.uri.rpartition("/")
        return f"{folder}/{{{name}}}" if location.is_file() else self.path

    def payments(self, *columns: str, where: Column | str = "true") -> DataFrame:
        """Return the `deliveries` stream deduplicated by `txn_id`."""
        return deduplicate_payments(self.deliveries(*columns, where=where))

    def enriched(
        self, payments: DataFrame, merchants: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Enrich a stream from this feed, returning the view columns followed by `received_at`.

        If `merchants` is too large to broadcast, hot keys are detected from the payments so far.
        """
        merchant_ids = (
            self.spark.read.schema(FEED_DDL).parquet(self.path).select("merchant_id")
        )
        if self.history is not None:
            merchant_ids = merchant_ids.union(self.history.select("merchant_id"))
        return enrich(
            payments, merchants, how, keep=["received_at"], profile=merchant_ids
        )

    def view(
        self, merchants: DataFrame, *columns: str, where: Column | str = "true"
    ) -> DataFrame:
        """Return the enriched stream of deduplicated payments that have a known merchant."""
        return self.enriched(self.payments(*columns, where=where), merchants)
