"""A namespace of Parquet tables in the Spark catalog that stores job output.

Tables are never overwritten in place. Each new version is written to a new directory and the
table location is then updated, so readers see either the old or the new version in full and a
failed job loses no data. Each table assumes a single writer at a time. The transactions table
can also be replaced day by day; see `history_table`.
"""

import re
from collections import defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudlens.runtime import map_concurrently
from fraudlens.schema import STORED_TABLES, TXNS
from fraudlens.sources.filesystem import Location, ManagedFolder, generate_folder_name
from fraudlens.sources.history_table import HistoryTable, StagedPeriods
from fraudlens.sources.scratch import scratch_path
from fraudlens.sources.tables import Tables

# Versions retained for in-flight readers when a run replaces the same table repeatedly.
RETAINED_VERSIONS = 3


def validate_identifier(name: str) -> str:
    """Return `name` if it is safe to use in SQL and paths; otherwise raise `ValueError`."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name


@dataclass(frozen=True)
class StagedVersion:
    """A new version of table `name` that is written and readable as `rows`, but unpublished."""

    name: str
    folder: ManagedFolder
    rows: DataFrame


class Warehouse:
    """Manages the tables in `namespace`.

    A new namespace is created under `root`, which defaults to `spark.sql.warehouse.dir`. An
    existing one keeps its catalog location. A new transactions table is partitioned by
    `period`: 'day', or 'month' when daily partitions would produce small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        root: str | None = None,
        period: str = "day",
    ):
        self.spark = spark
        self._period = period
        self.namespace = validate_identifier(namespace)
        self._published: dict[str, deque[ManagedFolder]] = defaultdict(deque)
        if spark.catalog.databaseExists(namespace):
            location = unquote(spark.catalog.getDatabase(namespace).locationUri)
            self._home = location.removesuffix(".db")
        else:
            self._create_namespace(root or spark.conf.get("spark.sql.warehouse.dir"))

    @classmethod
    def scratch(cls, spark: SparkSession, period: str = "month") -> "Warehouse":
        """Create an empty warehouse in scratch space to isolate trial runs from real tables."""
        namespace = f"fraudlens_scratch_{uuid4().hex[:12]}"
        return cls(spark, namespace, scratch_path(spark, "warehouse"), period)

    def _create_namespace(self, root: str) -> None:
        # Store data next to the database directory, which Spark deletes on DROP DATABASE.
        self._home = Location(
            self.spark, f"{root}/{self.namespace}-{generate_folder_name()}"
        ).uri
        self.spark.sql(
            f"CREATE DATABASE {self.namespace} LOCATION :path",
            args={"path": f"{self._home}.db"},
        )

    def recreate(self) -> None:
        """Drop the namespace with its tables and views, and recreate it in a new directory.

        Streams restart with new checkpoints. The tables are external, so their files are kept.
        """
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.namespace} CASCADE")
        self._create_namespace(root=self._home.rpartition("/")[0])

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{validate_identifier(name)}"

    def checkpoint_path(self, query_name: str) -> str:
        """Return the checkpoint location of a streaming query that writes to this warehouse."""
        return f"{self._home}/_checkpoints/{validate_identifier(query_name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read the current rows of a table or view, including writes from other sessions."""
        if name == TXNS.name:
            return self.history.rows().select(TXNS.columns)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    @property
    def history(self) -> HistoryTable:
        """The partitioned transactions table, for jobs that read or replace specific days."""
        return HistoryTable(self.spark, self.namespace, f"{self._home}/{TXNS.name}")

    def stored(self) -> Tables:
        """Return the vehicles, merchants and transactions tables."""
        return {table: self.table(table.name) for table in STORED_TABLES}

    def create(
        self, name: str, schema: str | StructType, by_batch: bool = False
    ) -> None:
        """Create a table if it does not exist. `by_batch` partitions it for `put_batch`."""
        if name == TXNS.name:
            self.history.create(self._period)
        elif not self.exists(name):
            partition_clause = "PARTITIONED BY (batch_id bigint)" if by_batch else ""
            self._register(name, schema, self._new_folder(name), partition_clause)

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table, matching columns by name and creating the table if needed."""
        self.create(name, df.schema)
        if name == TXNS.name:
            self.history.append(df)
        else:
            df.select(self.table(name).columns).write.insertInto(self.qualified(name))

    def stage(self, name: str, df: DataFrame) -> StagedVersion | StagedPeriods:
        """Write a new, unpublished table version. `df` may be derived from the current one."""
        if self.exists(name) and dict(df.dtypes) != dict(self.table(name).dtypes):
            raise ValueError(
                f"The new rows do not have the columns of {self.qualified(name)}"
            )
        if name == TXNS.name:
            self.create(name, df.schema)
            return self.history.stage(df)
        folder = self._new_folder(name)
        df.write.parquet(folder.uri, mode="append")
        return StagedVersion(
            name, folder, self.spark.read.schema(df.schema).parquet(folder.uri)
        )

    def publish(self, *versions: StagedVersion | StagedPeriods) -> None:
        """Point each table at its staged version, in the order given."""
        for version in versions:
            if isinstance(version, StagedPeriods):
                self.history.publish(version)
                continue
            if self.exists(version.name):
                self._alter(version.name, "SET", version.folder)
            else:
                self._register(version.name, version.rows.schema, version.folder)
            published_folders = self._published[version.name]
            published_folders.append(version.folder)
            if len(published_folders) > RETAINED_VERSIONS:
                published_folders.popleft().remove()

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the contents of `tables`, publishing them in order once all are staged."""
        staged = map_concurrently(
            self.spark, lambda name: self.stage(name, tables[name]), tables
        )
        self.publish(*staged.values())

    def put_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write `df` to the partition for `batch_id`, replacing any earlier attempt."""
        self.create(name, df.schema, by_batch=True)
        folder = ManagedFolder(
            self.spark, f"{self._home}/{name}.batches/{generate_folder_name()}"
        )
        df.write.parquet(folder.uri, mode="append")
        partition = f"PARTITION (batch_id = {batch_id:d})"
        action = (
            f"{partition} SET" if self.has_batch(name, batch_id) else f"ADD {partition}"
        )
        self._alter(name, action, folder)

    def batch(self, name: str, batch_id: int) -> DataFrame:
        """Read the rows that `put_batch` wrote for `batch_id`."""
        return self.table(name).filter(f"batch_id = {batch_id:d}").drop("batch_id")

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Return whether `put_batch` has committed this batch, even if it was empty."""
        query = f"SHOW PARTITIONS {self.qualified(name)} PARTITION (batch_id = {batch_id:d})"
        return self.exists(name) and not self.spark.sql(query).isEmpty()

    def superseded_folders(self, name: str) -> list[str]:
        """List the directories of earlier table versions, oldest first, for a retention policy."""
        if name == TXNS.name:
            return self.history.superseded_folders()
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)}")
        location = details.filter("col_name = 'Location'").first().data_type
        versions = Location(self.spark, f"{self._home}/{name}")
        current = location.rsplit("/", 1)[-1]
        return [
            f"{versions.uri}/{version}"
            for version in versions.names()
            if version < current
        ]

    def _new_folder(self, name: str) -> ManagedFolder:
        return ManagedFolder(
            self.spark,
            f"{self._home}/{validate_identifier(name)}/{generate_folder_name()}",
        )

    def _alter(self, name: str, action: str, folder: Location) -> None:
        statement = f"ALTER TABLE {self.qualified(name)} {action} LOCATION :path"
        self.spark.sql(statement, args={"path": folder.uri})

    def _register(
        self,
        name: str,
        schema: str | StructType,
        folder: Location,
        partition_clause: str = "",
    ) -> None:
        ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({ddl}) USING parquet {partition_clause} LOCATION :path",
            args={"path": folder.uri},
        )
