"""Build the enriched view: each transaction with its merchant and four numeric features.

Training, scoring, the rules and the dashboard all share this definition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.numeric import is_finite
from fraudlens.operators.joins import lookup_join, lookup_join_sql

VIEW_NAME = "enriched_txns"

# `dow` runs from 0 (Sunday) to 6 (Saturday). `geo_delta` is the Euclidean distance in degrees.
FEATURE_SQL = {
    "hour": "hour(txn_ts)",
    "dow": "dayofweek(txn_ts) - 1",
    "log_amount": "log1p(amount)",
    "geo_delta": "sqrt((t_lat - m_lat) * (t_lat - m_lat) + (t_lon - m_lon) * (t_lon - m_lon))",
}
JOINED_COLUMNS = (
    "txn_id",
    "txn_ts",
    "vehicle_id",
    "merchant_id",
    "merchant_name",
    "category",
    "channel",
    "amount",
    "t_lat",
    "t_lon",
    "m_lat",
    "m_lon",
)
DISPLAY_COLUMNS = (*JOINED_COLUMNS, *FEATURE_SQL)
VIEW_COLUMNS = (*DISPLAY_COLUMNS, "is_fraud")


def add_basic_features(df: DataFrame) -> DataFrame:
    """Add or recompute `log_amount` and `geo_delta`, which need no timestamp. No row is dropped."""
    feature_names = ("log_amount", "geo_delta")
    return df.withColumns({name: F.expr(FEATURE_SQL[name]) for name in feature_names})


def add_features(df: DataFrame) -> DataFrame:
    """Add or recompute the four features from the timestamp, amount and both coordinate pairs."""
    return df.withColumns({name: F.expr(sql) for name, sql in FEATURE_SQL.items()})


def with_merchants(
    txns: DataFrame,
    merchants: DataFrame,
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join `txns` to their merchants, renaming both coordinate pairs to avoid ambiguity."""
    facts = txns.withColumnsRenamed({"latitude": "t_lat", "longitude": "t_lon"})
    dimension = merchants.withColumnsRenamed(
        {"latitude": "m_lat", "longitude": "m_lon"}
    )
    return lookup_join(facts, dimension, "merchant_id", how, profile=profile)


def with_vehicles(
    enriched_df: DataFrame, vehicles: DataFrame, profile: DataFrame
) -> DataFrame:
    """Join the vehicle's `make`, `model` and `model_year` to each row as additional features."""
    return lookup_join(enriched_df, vehicles, "vehicle_id", profile=profile)


def enrich(
    txns: DataFrame,
    merchants: DataFrame,
    how: str = "inner",
    *,
    keep: Sequence[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return the enriched view of batch or streaming `txns`, followed by the columns in `keep`.

    Rows without a merchant are dropped unless `how` is 'left'. See `lookup_join` for `profile`.
    """
    return add_features(with_merchants(txns, merchants, how, profile)).select(
        *VIEW_COLUMNS, *keep
    )


def joined_sql(from_clause: str) -> str:
    """Return portable SQL for the enriched view without its features.

    `from_clause` joins transactions, aliased as `facts`, to merchants, aliased as `dimension`.
    """
    return f"""
        SELECT txn_id, txn_ts, vehicle_id, merchant_id, merchant_name, category, channel, amount,
               facts.latitude AS t_lat, facts.longitude AS t_lon,
               dimension.latitude AS m_lat, dimension.longitude AS m_lon, is_fraud
        FROM {from_clause}
    """


def define_view(
    spark: SparkSession,
    name: str,
    txns_table: str,
    merchants_table: str,
    temporary: bool = False,
) -> None:
    """Create or replace the enriched view `name` over two named tables.

    The view is not materialised and is replanned on every read, so it includes rows added later.
    """
    features = [f"{sql} AS {feature}" for feature, sql in FEATURE_SQL.items()]
    columns = ", ".join([*JOINED_COLUMNS, *features, "is_fraud"])
    join_query = joined_sql(
        lookup_join_sql(spark, txns_table, merchants_table, "merchant_id")
    )
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {name} AS SELECT {columns} FROM ({join_query})"
    )


def is_scorable() -> Column:
    """Check that all four features are non-null and finite. Treat a null result as false.

    Checks the timestamp and amount instead of their derived features to allow predicate pushdown.
    """
    return (
        F.col("txn_ts").isNotNull()
        & (F.col("amount") > -1)
        & is_finite(F.col("geo_delta"))
    )


def filter_scorable(enriched_df: DataFrame) -> DataFrame:
    """Return the enriched rows that a model can score."""
    return enriched_df.filter(is_scorable())
