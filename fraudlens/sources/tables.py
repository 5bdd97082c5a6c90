"""Read input tables from a data folder with one `<name>.parquet` file or folder per table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudlens.schema import (
    CSV_LINES_DDL,
    FEED_DDL,
    MODEL_TERMS_DDL,
    STORED_TABLES,
    Table,
)

# One DataFrame per stored table. A delivery holds unparsed strings under the raw column names.
Tables = Mapping[Table, DataFrame]
Delivery = Mapping[Table, DataFrame]

SCHEMAS = {
    **{table.name: table.ddl for table in STORED_TABLES},
    **{table.raw_name: table.raw_ddl for table in STORED_TABLES},
    "txn_csv_lines": CSV_LINES_DDL,
    "txn_feed": FEED_DDL,
    "model_terms": MODEL_TERMS_DDL,
}


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to a data folder. Explicit schemas avoid schema inference jobs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stored(self) -> Tables:
        """Read the previously loaded vehicles, merchants and transactions."""
        return {table: self.table(table.name) for table in STORED_TABLES}

    def delivery(self) -> Delivery:
        """Read the incoming delivery as raw string columns."""
        return {table: self.table(table.raw_name) for table in STORED_TABLES}
