"""Deliveries as CSV: `vehicles.csv`, `merchants.csv` and `transactions.csv` in one folder.

Each of the three is a file with a header, or a folder of files that share one header.

Transactions are read line by line: many tasks share one large file, and a stray quote spoils only
its own record. The free text of vehicles and merchants may hold line breaks inside quotes, so each
of their files is read by one task. `multi_line` names the tables that are read that way.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.csv_fields import split_fields
from fraudlens.runtime import map_concurrently
from fraudlens.schema import (
    LABEL,
    MERCHANTS,
    STORED_TABLES,
    TEXT,
    TXNS,
    VEHICLES,
    Field,
    Table,
)
from fraudlens.sources.scratch import materialise
from fraudlens.sources.tables import Delivery, Tables
from fraudlens.sources.versions import current_version, new_version

FILE_NAMES = {
    VEHICLES: "vehicles.csv",
    MERCHANTS: "merchants.csv",
    TXNS: "transactions.csv",
}
FREE_TEXT_TABLES = (VEHICLES, MERCHANTS)

# Standard CSV: quotes are escaped by doubling, and backslashes and whitespace are preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_uneven_record"


def read_table_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    multi_line: Collection[Table] = FREE_TEXT_TABLES,
) -> DataFrame:
    """Read the raw columns of `table` as strings, matched by name, and add a `malformed` flag.

    Fields missing from a record or the header are null. A record with more fields than the header
    is malformed. Mismatched headers across files raise an error.
    """
    reader = spark.read.options(**_DIALECT, multiLine=table in multi_line)
    header_schema = reader.csv(path).schema
    header_columns = header_schema.fieldNames()
    raw_df = reader.csv(
        path,
        schema=header_schema.add(_CORRUPT_RECORD_COLUMN, TEXT),
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    corrupt_record = F.btrim(F.col(_CORRUPT_RECORD_COLUMN), F.lit("\r\n"))
    has_missing_fields = F.array_size(split_fields(corrupt_record)) < len(
        header_columns
    )
    return raw_df.select(
        *[
            (
                F.col(name)
                if name in header_columns
                else F.lit(None).cast(TEXT).alias(name)
            )
            for name in table.raw_columns
        ],
        F.when(corrupt_record.isNull() | has_missing_fields, False)
        .otherwise(True)
        .alias("malformed"),
    )


def read_delivery(
    spark: SparkSession, folder: str, multi_line: Collection[Table] = FREE_TEXT_TABLES
) -> Delivery:
    """Read the three inputs from `folder`, or its current version if written by `write_delivery`.

    The results are materialised so that later validation does not parse the CSV again.
    """
    version_path = current_version(spark, folder)

    def read_table(table: Table) -> DataFrame:
        path = f"{version_path}/{FILE_NAMES[table]}"
        return materialise(
            read_table_csv(spark, path, table, multi_line), table.raw_name
        )

    return map_concurrently(spark, read_table, STORED_TABLES)


def write_delivery(delivery: Delivery, folder: str) -> str:
    """Write the raw tables as three CSV folders and return their parent path.

    The output is a new version of `folder`, which becomes current once all tables are written.
    """
    spark = delivery[TXNS].sparkSession
    with new_version(spark, folder) as path:

        def write_table(table: Table) -> None:
            writer = delivery[table].select(table.raw_columns).write
            writer.options(**_DIALECT, lineSep="\n").csv(f"{path}/{FILE_NAMES[table]}")

        map_concurrently(spark, write_table, STORED_TABLES)
    return path


def as_delivery(tables: Tables) -> Delivery:
    """Convert stored tables to the raw delivery schema, as strings that round-trip losslessly."""

    def to_raw_column(field: Field) -> Column:
        string_col = F.col(field.name).cast(TEXT)
        if field.type == LABEL:
            string_col = F.when(F.col(field.name), "True").when(
                ~F.col(field.name), "False"
            )
        return string_col.alias(field.raw_name)

    return {
        table: df.select(*map(to_raw_column, table.fields))
        for table, df in tables.items()
    }


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read many small files into rows of `file_id` (the file path), `line_no` and `line`.

    File names must sort in arrival order.
    """
    files_df = spark.read.text(path, wholetext=True)
    lines_df = files_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.posexplode(F.split("value", r"\r?\n")).alias("index", "line"),
    )
    return lines_df.select(
        "file_id", (F.col("index") + 1).cast("bigint").alias("line_no"), "line"
    )
