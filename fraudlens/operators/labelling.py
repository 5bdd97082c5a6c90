"""Label enriched transactions using the fraud rules, and evaluate the rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import safe_divide, sum_amounts
from fraudlens.functions.rules import RULE_NAMES, FraudRules


def label_by_rules(enriched_df: DataFrame, rules: FraudRules) -> DataFrame:
    """Add a boolean column per rule, and `rule_fraud`, which is true if any rule matches."""
    return enriched_df.withColumns(rules.hits()).withColumn(
        "rule_fraud", F.greatest(*RULE_NAMES)
    )


def rule_alerts(enriched_df: DataFrame, rules: FraudRules) -> DataFrame:
    """Return one row per transaction and matching rule, for batch or streaming input."""
    matches = F.array(
        *[F.when(condition, name) for name, condition in rules.hits().items()]
    )
    alerts = enriched_df.select(
        "txn_id", F.explode(matches).alias("rule"), "vehicle_id", "txn_ts"
    )
    return alerts.dropna(subset="rule")


def evaluate_rules(enriched_df: DataFrame, rules: FraudRules) -> DataFrame:
    """Compute hits, precision and recall for each rule and for 'any', against the stored labels."""
    rule_cols = {name: name for name in RULE_NAMES} | {"any": "rule_fraud"}
    hit_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(column).alias("hits"),
            F.count_if(F.col(column) & F.col("is_fraud")).alias("fraud_hits"),
        )
        for rule, column in rule_cols.items()
    ]
    totals = label_by_rules(enriched_df, rules).agg(
        F.array(*hit_counts).alias("tallies"), F.count_if("is_fraud").alias("frauds")
    )
    return totals.select(F.inline("tallies"), "frauds").select(
        "rule",
        "hits",
        "fraud_hits",
        safe_divide(F.col("fraud_hits"), F.col("hits")).alias("precision"),
        safe_divide(F.col("fraud_hits"), F.col("frauds")).alias("recall"),
    )


def compare_with_model(scored_df: DataFrame, rules: FraudRules) -> DataFrame:
    """Aggregate row count, fraud count and fraud amount by rule hits and the model's `pred`."""
    return (
        scored_df.withColumns(rules.hits())
        .groupBy(*RULE_NAMES, "pred")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_fraud").alias("frauds"),
            sum_amounts(F.when(F.col("is_fraud"), F.col("amount"))).alias(
                "fraud_amount"
            ),
        )
    )
