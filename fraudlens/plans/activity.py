"""Maintain `activity_summaries`, used to estimate distinct counts without rescanning payments."""

from pyspark.sql import DataFrame

from fraudlens.operators.sketches import active_counts, activity_summaries
from fraudlens.sources.warehouse import Warehouse

SUMMARIES_TABLE = "activity_summaries"


def record_activity(
    enriched_df: DataFrame, warehouse: Warehouse, batch_id: int = 0
) -> DataFrame:
    """Write the activity summaries for one batch and return the counts across all stored batches.

    Rerunning a batch overwrites its previous summaries.
    """
    warehouse.put_batch(SUMMARIES_TABLE, batch_id, activity_summaries(enriched_df))
    return active_counts(warehouse.table(SUMMARIES_TABLE))
