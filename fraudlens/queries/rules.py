"""Queries that apply and evaluate the heuristic fraud rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.rules import RULE_NAMES, FraudRules
from fraudlens.operators.labelling import (
    compare_with_model,
    label_by_rules,
    evaluate_rules,
)
from fraudlens.queries.inputs import scored_view, stored_view

RULES = FraudRules()


def rule_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above three times their category baseline, with the ratio to it."""
    flagged_df = stored_view(spark, data_dir).filter(RULES.high_amount())
    amounts_df = flagged_df.select(
        "txn_id", "category", "amount", RULES.baseline().alias("baseline")
    )
    return amounts_df.withColumn(
        "ratio", F.col("amount").cast("double") / F.col("baseline")
    )


def rule_far_from_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made more than one degree away from their merchant."""
    flagged_df = stored_view(spark, data_dir).filter(RULES.far())
    return flagged_df.select("txn_id", "vehicle_id", "merchant_id", "geo_delta")


def rule_web_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel and car wash web transactions, labelling a deterministic 30% sample."""
    rules = FraudRules(web_rate=0.3)
    eligible_df = stored_view(spark, data_dir).filter(rules.web_exposed())
    return eligible_df.select("txn_id", "category", rules.web_draw().alias("labelled"))


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with one flag per rule and a flag for any rule matching."""
    labelled_df = label_by_rules(stored_view(spark, data_dir), RULES)
    return labelled_df.select("txn_id", *RULE_NAMES, "rule_fraud")


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-rule and combined precision and recall against the stored labels."""
    return evaluate_rules(stored_view(spark, data_dir), RULES)


def rule_model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise where the rules and the active model agree, and the fraud only one detects."""
    return compare_with_model(scored_view(spark, data_dir), RULES)
