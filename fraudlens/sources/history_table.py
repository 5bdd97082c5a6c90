"""Transaction history, partitioned by payment period (normally by day).

`txns_files` is partitioned by period and version, and the `txns_by_period` view selects the current
version of each period. Replacing periods writes a new version of only those partitions and then
alters the view. A correction that moves a payment to another day is therefore atomic, and leaves
other days' files untouched. The `txns` view exposes the same rows without the partition columns.
"""

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.schema import PERIOD, TXNS, VERSION
from fraudlens.sources.filesystem import Location, generate_folder_name

PERIODS = ("day", "month")

# Fallback key for periods that have no entry in the version map.
_DEFAULT_PERIOD_KEY = "*"


@dataclass(frozen=True)
class StagedPeriods:
    """The period-to-version map for data that is written but not yet published."""

    versions: Mapping[str, str]


def _version_sql(versions: Mapping[str, str]) -> str:
    map_sql = f"from_json('{json.dumps(versions)}', 'map<string, string>')"
    return f"coalesce(try_element_at({map_sql}, string({PERIOD})), '{versions[_DEFAULT_PERIOD_KEY]}')"


class HistoryTable:
    """A warehouse's versioned transactions table, with its data files in `folder`."""

    def __init__(self, spark: SparkSession, namespace: str, folder: str):
        self._spark, self._folder = spark, folder
        self._plain = f"{namespace}.{TXNS.name}"
        self._files, self._current = f"{self._plain}_files", f"{self._plain}_by_period"

    def create(self, period: str) -> None:
        """Create the empty table, partitioned by 'day' or 'month', if it does not exist."""
        if period not in PERIODS:
            raise ValueError(
                f"Transactions are kept by {' or '.join(PERIODS)}, not {period!r}"
            )
        if self._spark.catalog.tableExists(self._plain):
            return
        self._spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self._files} ({TXNS.ddl}) USING parquet
            PARTITIONED BY ({PERIOD} date, {VERSION} string)
            LOCATION :path TBLPROPERTIES (period = '{period}')
            """,
            args={"path": self._folder},
        )
        empty_view_query = self._selection(
            {_DEFAULT_PERIOD_KEY: generate_folder_name()}
        )
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._current} AS {empty_view_query}"
        )
        columns = ", ".join(TXNS.columns)
        self._spark.sql(
            f"CREATE VIEW {self._plain} AS SELECT {columns} FROM {self._current}"
        )

    def rows(self) -> DataFrame:
        """Return current rows with period and version. Filtering by period prunes partitions."""
        self._spark.catalog.refreshTable(self._files)
        return self._spark.table(self._current)

    def rows_in(self, periods: Collection[str]) -> DataFrame:
        return (
            self.rows()
            .filter(F.col(PERIOD).cast("string").isin(*periods))
            .select(TXNS.columns)
        )

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct period start dates for the `txn_ts` values in `df`."""
        periods_df = (
            df.select(self._period().cast("string").alias(PERIOD)).dropna().distinct()
        )
        return [period for (period,) in periods_df.collect()]

    def append(self, df: DataFrame) -> None:
        self._write(df, F.expr(_version_sql(self._versions())))

    def stage(
        self, df: DataFrame, periods: Collection[str] | None = None
    ) -> StagedPeriods:
        """Stage `df` to replace `periods`, or the whole table if `periods` is None."""
        version = generate_folder_name()
        self._write(df, F.lit(version))
        if periods is None:
            return StagedPeriods({_DEFAULT_PERIOD_KEY: version})
        return StagedPeriods(self._versions() | dict.fromkeys(periods, version))

    def publish(self, staged: StagedPeriods) -> None:
        self._spark.sql(
            f"ALTER VIEW {self._current} AS {self._selection(staged.versions)}"
        )

    def superseded_folders(self) -> list[str]:
        """List the partition folders that are older than their period's current version."""
        versions = self._versions()
        root = Location(self._spark, self._folder)
        paths = []
        for folder in (name for name in root.names() if name.startswith(PERIOD)):
            current = f"{VERSION}={versions.get(folder.partition('=')[2], versions[_DEFAULT_PERIOD_KEY])}"
            version_folders = Location(self._spark, f"{root.uri}/{folder}").names()
            paths += [
                f"{root.uri}/{folder}/{name}"
                for name in version_folders
                if name < current
            ]
        return paths

    def _selection(self, versions: Mapping[str, str]) -> str:
        return f"SELECT * FROM {self._files} WHERE {VERSION} = {_version_sql(versions)}"

    def _versions(self) -> dict[str, str]:
        """Parse the current period-to-version map from the view definition."""
        view_metadata = self._spark.sql(f"DESCRIBE EXTENDED {self._current}").collect()
        (view_sql,) = [
            row.data_type for row in view_metadata if row.col_name == "View Text"
        ]
        return json.loads(re.search(r"\{.*\}", view_sql)[0])

    def _period(self) -> Column:
        (granularity,) = self._spark.sql(
            f"SHOW TBLPROPERTIES {self._files} (period)"
        ).collect()
        txn_date = F.to_date("txn_ts")
        return (
            txn_date
            if granularity.value == "day"
            else F.trunc(txn_date, granularity.value)
        )

    def _write(self, df: DataFrame, version: Column) -> None:
        """Rebalance by period, splitting large periods across tasks, and write key-sorted files."""
        rebalanced_df = df.select(*TXNS.columns, self._period().alias(PERIOD)).hint(
            "rebalance", PERIOD
        )
        versioned_df = rebalanced_df.withColumn(VERSION, version)
        versioned_df.sortWithinPartitions(PERIOD, VERSION, TXNS.key).write.insertInto(
            self._files
        )
