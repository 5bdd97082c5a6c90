"""Cast raw text columns to the target schema's names and types. No row is dropped or shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.parsing import is_below_one, is_missing, parse_as, parse_money
from fraudlens.schema import MONEY, TEXT, Field, Table


def with_types(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse the columns of `table`, keeping the source text in a `raw` struct and extra columns."""
    typed_cols = [
        parse_as(F.col(f.raw_name), f.type).alias(f.name) for f in table.fields
    ]
    extra_cols = [name for name in raw_df.columns if name not in table.raw_columns]
    return raw_df.select(
        *typed_cols, F.struct(*table.raw_columns).alias("raw"), *extra_cols
    )


def raw_text(field: Field) -> Column:
    """Return the source text of `field` in the output of `with_types`."""
    return F.col(f"raw.{field.raw_name}")


def unreadable_fields(table: Table) -> dict[str, Column]:
    """Map each non-text column of `with_types` to a check for present but unparseable text."""
    return {
        field.name: F.col(field.name).isNull() & ~is_missing(raw_text(field))
        for field in table.fields
        if field.type != TEXT
    }


def concat_true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true `conditions`, or an empty string if none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def coerce(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return the typed columns of `table`, listing fields that failed to parse in `unreadable`."""
    parse_errors = concat_true_condition_names(unreadable_fields(table))
    return with_types(raw_df, table).select(
        *table.columns, parse_errors.alias("unreadable")
    )


def floor_amounts(df: DataFrame, text_col: str) -> DataFrame:
    """Parse `text_col` into `amount`, rounded to cents and clamped to a minimum of 1.

    `raised` flags clamped values. Both are null if the text is missing, non-numeric or overflows.
    """
    is_clamped = is_below_one(F.col(text_col))
    amount = F.when(is_clamped, F.lit(1).cast(MONEY)).otherwise(
        parse_money(F.col(text_col))
    )
    amount_df = df.withColumn("amount", amount)
    return amount_df.withColumn(
        "raised", F.when(F.col("amount").isNotNull(), is_clamped)
    )
