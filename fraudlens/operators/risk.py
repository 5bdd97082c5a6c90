"""Aggregate fraud labels and model flags by merchant, vehicle and time of week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import sum_amounts
from fraudlens.operators.ordering import with_rank
from fraudlens.sources.scratch import materialise


def risk_per_merchant(scored_df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return every merchant's spend, fraud and flag counts, and category rank (`place`) by flags."""
    totals = scored_df.groupBy("merchant_id").agg(
        F.count("*").alias("row_count"),
        sum_amounts("amount").alias("amount_spent"),
        F.count_if("is_fraud").alias("frauds"),
        F.sum("pred").alias("flagged"),
        F.avg("proba").alias("mean_proba"),
    )
    merchant_totals = (
        merchants.select("merchant_id", "category")
        .join(totals, "merchant_id", "left")
        .fillna(0, ["row_count", "amount_spent", "frauds", "flagged"])
    )
    order = [-F.col("flagged"), "merchant_id"]
    return with_rank(
        materialise(merchant_totals, "merchant_totals"), "place", order, ["category"]
    )


def risk_per_vehicle(scored_df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return every vehicle's spend, flag totals and highest-scoring transaction."""
    top_txn = F.max(F.struct("proba", "txn_ts", "txn_id"))
    totals = scored_df.groupBy("vehicle_id").agg(
        F.count("*").alias("row_count"),
        sum_amounts("amount").alias("amount_spent"),
        F.sum("pred").alias("flagged"),
        sum_amounts(F.when(F.col("pred") == 1, F.col("amount"))).alias(
            "flagged_amount"
        ),
        top_txn["txn_id"].alias("top_txn_id"),
        top_txn["proba"].alias("top_proba"),
    )
    return (
        vehicles.select("vehicle_id", "make", "model_year")
        .join(totals, "vehicle_id", "left")
        .fillna(0, ["row_count", "amount_spent", "flagged", "flagged_amount"])
    )


def fraud_rates(df: DataFrame, *by: str, label: str = "is_fraud") -> DataFrame:
    """Compute `row_count`, `frauds` and `fraud_rate` per group. `label` is boolean or 0/1."""
    counts = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(label).cast("boolean")).alias("frauds"),
    )
    return counts.withColumn("fraud_rate", F.col("frauds") / F.col("row_count"))
