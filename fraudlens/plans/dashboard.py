"""Dashboard job that writes the four small tables behind the fraud-monitoring page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.ml.models import DEFAULT_THRESHOLD, FraudModel, score
from fraudlens.operators.enrichment import enrich, filter_scorable
from fraudlens.operators.slices import (
    SLICE_ROWS,
    Request,
    flagged_list,
    latest,
    option_lists,
    slice_kpis,
)
from fraudlens.operators.spend import daily_spend
from fraudlens.runtime import create_small_df
from fraudlens.schema import PERIOD, VERSION
from fraudlens.sources.scratch import materialise
from fraudlens.sources.warehouse import Warehouse

OPTIONS_TABLE = "dashboard_options"
KPIS = "dashboard_kpis"
SPEND = "dashboard_spend"
FLAGGED = "dashboard_flagged"
CHANNELS_IN_USE = "dashboard_channels_in_use"

DEFAULT_REQUEST = Request(limit=SLICE_ROWS)


def write_dashboard_tables(
    slice_df: DataFrame,
    view_df: DataFrame,
    model: FraudModel,
    warehouse: Warehouse,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score `slice_df`, write the dashboard tables and return the KPIs.

    `slice_df` is a subset of `view_df` and may come from any source. It is materialised once so
    that the KPIs, daily spend and flagged list are consistent. Filter options cover the full
    view. An empty slice produces empty tables.
    """
    scored_df = materialise(score(slice_df, model, threshold), "dashboard_slice")
    warehouse.replace(
        {
            OPTIONS_TABLE: option_lists(view_df),
            KPIS: slice_kpis(scored_df),
            SPEND: daily_spend(scored_df),
            FLAGGED: flagged_list(scored_df),
        }
    )
    return warehouse.table(KPIS)


def _refresh_merchant_channels(txns: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the merchant-channel pairs per period and return the distinct pairs.

    A period is recomputed if its version changed or rows were added, both of which can be
    detected from file footers.
    """
    state_cols = [PERIOD, VERSION, "count"]
    states_df = txns.groupBy(PERIOD, VERSION).count()
    current_states = states_df.collect()
    states_df = create_small_df(warehouse.spark, current_states, states_df.schema)
    pairs_df = (
        txns.select(PERIOD, "merchant_id", "channel").distinct().join(states_df, PERIOD)
    )
    warehouse.create(CHANNELS_IN_USE, pairs_df.schema)
    stored_df = warehouse.table(CHANNELS_IN_USE)
    stored_states = set(stored_df.select(state_cols).distinct().collect())
    if stored_states != set(current_states):
        is_changed = (
            F.col(PERIOD)
            .cast("string")
            .isin([str(row[0]) for row in set(current_states) - stored_states])
        )
        unchanged_df = stored_df.join(states_df, state_cols, "left_semi")
        warehouse.replace(
            {CHANNELS_IN_USE: pairs_df.filter(is_changed).unionByName(unchanged_df)}
        )
    return warehouse.table(CHANNELS_IN_USE).select("merchant_id", "channel").distinct()


def refresh_dashboard(
    txns: DataFrame,
    merchants: DataFrame,
    model: FraudModel,
    warehouse: Warehouse,
    request: Request = DEFAULT_REQUEST,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Refresh the dashboard from the latest scorable rows matching `request` and return its KPIs.

    When `txns` is `warehouse.history.rows()`, only the most recent days and the days that changed
    since the previous refresh are read.
    """
    if PERIOD in txns.columns:
        view_df = enrich(txns, merchants, keep=[PERIOD])
        channels_df = _refresh_merchant_channels(txns, warehouse)
        pairs_df = channels_df.join(merchants, "merchant_id")
    else:
        view_df = pairs_df = enrich(txns, merchants)
    return write_dashboard_tables(
        latest(filter_scorable(view_df), request, txns),
        pairs_df,
        model,
        warehouse,
        threshold,
    )
