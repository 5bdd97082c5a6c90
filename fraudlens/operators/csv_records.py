"""Parse many small transaction CSV files by their own headers, and accept or reject each file.

The input has one row per line: `file_id`, which sorts in arrival order, `line_no` and `line`.
No step needs all lines of a file in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.csv_fields import get_field, split_fields
from fraudlens.functions.numeric import sum_amounts
from fraudlens.functions.parsing import parse_text
from fraudlens.operators.coercion import concat_true_condition_names, with_types
from fraudlens.operators.joins import lookup_join, mark_matches, semi_join
from fraudlens.operators.validation import is_sound, look_up_parents, text_faults
from fraudlens.schema import MONEY_TOTAL, TXNS, ColumnRules
from fraudlens.sources.tables import Tables

_POSITION_COLUMNS = ("file_id", "line_no")
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, field count and column indexes (-1 if absent)."""
    first_lines = lines.groupBy("file_id").agg(
        F.min(F.struct("line_no", "line")).alias("header")
    )
    header_text = F.regexp_replace("header.line", _BYTE_ORDER_MARK, "")
    headers = first_lines.withColumn("names", split_fields(header_text))
    return headers.select(
        "file_id",
        F.col("header.line_no").alias("header_line"),
        F.array_size("names").alias("width"),
        *[
            (F.array_position("names", name) - 1).cast("int").alias(f"{name}_index")
            for name in TXNS.raw_columns
        ],
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after a header into nine text fields and a `malformed` flag.

    A record is malformed if it or its header has a stray quote, or if it has more fields than
    the header. All fields of a malformed record are null. Empty and missing fields are also null.
    """
    records = lookup_join(
        lines, _parse_headers(lines), "file_id", spread_by=["line_no"]
    )
    fields = F.col("fields")
    raw_cols = {
        name: get_field(fields, F.col(f"{name}_index")) for name in TXNS.raw_columns
    }
    return (
        records.filter("line_no > header_line AND line != ''")
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("fields", F.when(F.array_size(fields) <= F.col("width"), fields))
        .withColumns({"malformed": fields.isNull(), **raw_cols})
        .select(
            *_POSITION_COLUMNS,
            "malformed",
            *[parse_text(F.col(name)).alias(name) for name in raw_cols],
        )
    )


def validate_records(
    records: DataFrame, stored: Tables, rules: ColumnRules
) -> DataFrame:
    """Cast the parsed `records` and list the errors that prevent appending each in `reasons`.

    A key is rejected if it is already stored or occurs in an earlier record, even one from a
    rejected file. No file's outcome depends on another's, so all are validated in one pass.
    """
    position = F.struct(*_POSITION_COLUMNS)
    duplicate_keys = (
        records.groupBy("txn_id")
        .agg(F.min(position).alias("first_use"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    existing_keys = semi_join(stored[TXNS].select("txn_id"), records, "txn_id")
    parents = {parent: stored[parent] for parent in TXNS.parents}

    df = lookup_join(
        records, duplicate_keys, "txn_id", "left", spread_by=_POSITION_COLUMNS
    )
    df = mark_matches(
        df, existing_keys, "taken", spread_by=_POSITION_COLUMNS, profile=records
    )
    df, foreign_key_errors = look_up_parents(df, parents, _POSITION_COLUMNS, records)
    errors = {
        **text_faults(TXNS, rules),
        "already_stored:txn_id": F.col("taken"),
        "duplicate_key:txn_id": position > F.col("first_use"),
        **foreign_key_errors,
    }
    reasons = F.when(F.col("malformed"), "malformed:record").otherwise(
        concat_true_condition_names(errors)
    )
    return with_types(df, TXNS).select(
        *_POSITION_COLUMNS, *TXNS.columns, reasons.alias("reasons")
    )


def validate_files(lines: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return one row per file, accepted only if all its records in `validated_df` are valid.

    `file_key` appends a content hash to the file id to distinguish files with the same name.
    """
    line_hashes = lines.select("file_id", F.xxhash64("line_no", "line").alias("digest"))
    combined_df = line_hashes.unionByName(validated_df, allowMissingColumns=True)
    file_stats = combined_df.groupBy("file_id").agg(
        F.concat_ws("#", "file_id", F.hex(F.bit_xor("digest"))).alias("file_key"),
        F.count("line_no").alias("records"),
        F.count_if(~is_sound()).alias("bad_records"),
        F.min(F.when(~is_sound(), F.col("line_no"))).alias("first_bad_line"),
        sum_amounts("amount").alias("amount"),
    )
    is_accepted = F.col("bad_records") == 0
    return file_stats.withColumns(
        {
            "accepted": is_accepted,
            "rows_appended": F.when(is_accepted, F.col("records")).otherwise(0),
            "amount_appended": F.when(is_accepted, F.col("amount"))
            .otherwise(0)
            .cast(MONEY_TOTAL),
        }
    ).drop("amount")
