"""End-to-end pipeline from a raw delivery to the dashboard's flagged list."""

from pyspark.sql import DataFrame

from fraudlens.ml.models import DEFAULT_THRESHOLD
from fraudlens.ml.store import load_model
from fraudlens.operators.enrichment import enrich
from fraudlens.operators.joins import mark_matches
from fraudlens.plans.dashboard import FLAGGED, refresh_dashboard
from fraudlens.plans.reloading import create_schema, reload_with_quarantine
from fraudlens.plans.training import train
from fraudlens.schema import MERCHANTS, TXNS, ColumnRules
from fraudlens.sources.tables import Delivery
from fraudlens.sources.warehouse import Warehouse


def run_full_pipeline(
    delivery: Delivery,
    warehouse: Warehouse,
    rules: ColumnRules,
    model_dir: str,
    model_name: str = "logreg",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Recreate the namespace, load the data, train and save a model, then reload it and score.

    Returns each loaded transaction's `label`, `split` and `proba`, and whether it is `listed` on
    the dashboard. Everything is rebuilt from the delivery, so the pipeline is idempotent.
    """
    create_schema(warehouse, recreate=True)
    reload_with_quarantine(delivery, warehouse, rules)
    txns = warehouse.table(TXNS.name)
    merchants = warehouse.table(MERCHANTS.name)
    run = train(
        enrich(txns, merchants), model_name, threshold=threshold, save=model_dir
    )

    loaded_model = load_model(warehouse.spark, model_dir)
    refresh_dashboard(txns, merchants, loaded_model, warehouse, threshold=threshold)
    scores_df = loaded_model.with_proba(run.rows).select(
        "txn_id", "label", "split", "proba"
    )
    return mark_matches(scores_df, warehouse.table(FLAGGED).select("txn_id"), "listed")
