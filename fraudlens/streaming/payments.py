"""Streaming jobs for per-payment enrichment, scoring and alerting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.rules import FraudRules
from fraudlens.ml.models import DEFAULT_THRESHOLD, FraudModel, score
from fraudlens.operators.enrichment import VIEW_COLUMNS, is_scorable
from fraudlens.operators.labelling import rule_alerts
from fraudlens.sources.warehouse import Warehouse
from fraudlens.streaming.feed import Feed
from fraudlens.streaming.sinks import (
    append_to_table,
    for_each_batch,
    with_materialised_batch,
)

ENRICHED = "live_enriched"
ALERTS = "live_alerts"
SCORES = "live_scores"
UNSCORED = "live_unscored"


def enrich_live(
    feed: Feed, merchants: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Enrich each payment that has a known merchant and append it to `live_enriched`."""
    return append_to_table(
        feed.view(merchants).select(*VIEW_COLUMNS), feed, warehouse, ENRICHED
    )


def alert_live(
    feed: Feed, merchants: DataFrame, warehouse: Warehouse, rules: FraudRules
) -> StreamingQuery:
    """Append one row to `live_alerts` for each rule that a payment triggers."""
    return append_to_table(
        rule_alerts(feed.view(merchants), rules), feed, warehouse, ALERTS
    )


def score_live(
    feed: Feed,
    merchants: DataFrame,
    warehouse: Warehouse,
    model: FraudModel,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Write one score per payment to `live_scores`, routing unscorable ones to `live_unscored`.

    The model is not part of the checkpoint, so the job can be restarted with a different one.
    Committed scores are never overwritten, even if their batch is replayed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not warehouse.has_batch(SCORES, batch_id):
            model_name = F.lit(model.name).alias("model_name")
            scores = score(batch_df, model, threshold).select(
                "txn_id", model_name, "proba", "pred"
            )
            warehouse.put_batch(SCORES, batch_id, scores)
        status = F.when(F.col("category").isNull(), "unknown_merchant").otherwise(
            "unscorable"
        )
        unscored_df = batch_df.filter(~is_scorable().eqNullSafe(True))
        warehouse.put_batch(
            UNSCORED, batch_id, unscored_df.withColumn("status", status)
        )

    enriched_df = feed.enriched(feed.payments(), merchants, how="left")
    return for_each_batch(
        enriched_df,
        feed,
        warehouse,
        SCORES,
        with_materialised_batch(feed.spark, write_batch),
    )
