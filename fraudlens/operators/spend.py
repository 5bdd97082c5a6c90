"""Spend per calendar day. Timestamps are timezone-naive, so the session time zone has no effect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import sum_amounts
from fraudlens.operators.slices import CHOICE, FILTERS, under_each_choice

VALID_SPEND_CONDITION = "txn_ts IS NOT NULL AND amount > 0"


def filter_valid_spend(enriched_df: DataFrame) -> DataFrame:
    """Filter unvalidated rows to those with a timestamp and a positive amount."""
    return enriched_df.filter(VALID_SPEND_CONDITION)


def daily_spend(df: DataFrame, *by: str) -> DataFrame:
    """Compute `row_count` and `amount_spent` for each `date` present in a batch or stream."""
    return df.groupBy(F.to_date("txn_ts").alias("date"), *by).agg(
        F.count("*").alias("row_count"), sum_amounts("amount").alias("amount_spent")
    )


def daily_spend_per_filter_option(enriched_df: DataFrame) -> DataFrame:
    """Compute daily spend per filter option. Only daily totals are replicated, not input rows."""
    return (
        under_each_choice(daily_spend(enriched_df, *FILTERS))
        .groupBy(*CHOICE, "date")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_amounts("amount_spent").alias("amount_spent"),
        )
    )
