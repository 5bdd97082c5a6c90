"""Data quality reports for a delivery before loading, and for the stored tables afterwards.

Rows are aggregated by key before joining, so every join key here is unique on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import total
from fraudlens.functions.parsing import is_missing, parse_as, parse_text
from fraudlens.operators.coercion import with_types
from fraudlens.operators.ordering import take_ordered, with_bounded_rank
from fraudlens.operators.validation import distinct_rows
from fraudlens.runtime import create_small_df, union_all
from fraudlens.schema import MERCHANTS, TEXT, TXNS, VEHICLES, Table
from fraudlens.sources.tables import Delivery, Tables


def _with_already_stored(keys: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    stored_keys = stored_df.select(key, F.lit(True).alias("already_stored"))
    return keys.join(stored_keys, key, "left").fillna({"already_stored": False})


def profile_columns(delivery: Delivery) -> DataFrame:
    """Return each raw column's missing, unparseable and distinct counts, and maximum length.

    Values are grouped and counted first, so each distinct value is parsed only once.
    """
    columns = [(table, field) for table in delivery for field in table.fields]
    cells = union_all(
        raw_df.select(
            F.posexplode(F.array(*table.raw_columns)).alias("slot", "text")
        ).withColumn("slot", F.col("slot") + columns.index((table, table.fields[0])))
        for table, raw_df in delivery.items()
    )
    text = F.col("text")
    is_unparseable = F.lit(False)
    for target_type in sorted({field.type for _, field in columns} - {TEXT}):
        col_indexes = [
            i for i, (_, field) in enumerate(columns) if field.type == target_type
        ]
        is_unparseable |= (
            F.col("slot").isin(col_indexes) & parse_as(text, target_type).isNull()
        )
    metrics = {
        "row_count": F.sum("count"),
        "missing": total(F.when(is_missing(text), F.col("count"))),
        "unreadable": total(F.when(~is_missing(text) & is_unparseable, F.col("count"))),
        "distinct_values": F.count_if(~is_missing(text)),
        "max_length": F.max(F.length(text)),
    }
    value_counts = cells.groupBy("slot", "text").count()
    profile = value_counts.groupBy("slot").agg(
        *[col.alias(name) for name, col in metrics.items()]
    )
    column_names = create_small_df(
        cells.sparkSession,
        [
            (i, table.raw_name, field.raw_name)
            for i, (table, field) in enumerate(columns)
        ],
        "slot int, table_name string, column_name string",
    )
    return column_names.join(profile, "slot", "left").drop("slot").fillna(0)


def find_key_collisions(delivery: Delivery, stored: Tables) -> DataFrame:
    """Return the keys that are duplicated in the delivery or already stored."""

    def find_table_collisions(table: Table) -> DataFrame:
        key_counts = (
            distinct_rows(delivery[table], table)
            .filter(F.col(table.key) != "")
            .groupBy(table.key)
            .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
        )
        return (
            _with_already_stored(key_counts, stored[table], table.key)
            .filter("copies > 1 OR already_stored")
            .select(F.lit(table.name).alias("table_name"), "*")
            .withColumnRenamed(table.key, "row_key")
        )

    return union_all(map(find_table_collisions, delivery))


def find_missing_parents(delivery: Delivery, stored: Tables) -> DataFrame:
    """Return the vehicle and merchant foreign keys that have no parent row in the delivery."""

    def find_orphan_keys(parent: Table) -> DataFrame:
        foreign_keys = (
            delivery[TXNS]
            .filter(F.col(parent.key) != "")
            .groupBy(parent.key)
            .agg(
                F.count("*").alias("row_count"),
                F.min(parse_text(F.col("txn_id"))).alias("first_txn_id"),
            )
        )
        orphan_keys = foreign_keys.join(
            delivery[parent].select(parent.key).distinct(), parent.key, "left_anti"
        )
        return (
            _with_already_stored(orphan_keys, stored[parent], parent.key)
            .select(F.lit(parent.key).alias("column_name"), "*")
            .withColumnRenamed(parent.key, "parent_key")
        )

    return union_all(map(find_orphan_keys, TXNS.parents))


def compare_with_stored(delivery: Delivery, stored: Tables) -> DataFrame:
    """Count the keys per table that a reload would add, drop, leave unchanged or update."""

    def compare_table(table: Table) -> DataFrame:
        values = F.struct(*table.columns[1:])
        # All versions of a key equal the stored row if both the minimum and the maximum do.
        incoming_df = (
            with_types(delivery[table].filter(F.col(table.key) != ""), table)
            .groupBy(table.key)
            .agg(F.min(values).alias("lowest"), F.max(values).alias("highest"))
        )
        stored_df = stored[table].select(table.key, values.alias("kept"))
        return incoming_df.join(stored_df, table.key, "full").select(
            F.lit(table.name).alias("table_name"),
            F.count_if(F.col("kept").isNull()).alias("added"),
            F.count_if(F.col("lowest").isNull()).alias("dropped"),
            F.count_if(F.expr("lowest = kept AND highest = kept")).alias("same"),
            F.count_if(F.expr("lowest != kept OR highest != kept")).alias("changed"),
        )

    return union_all(map(compare_table, delivery))


def sanity_report(stored: Tables) -> DataFrame:
    """Return a single row with the three tables' row counts and the overall fraud rate."""
    txn_stats = stored[TXNS].agg(
        F.count("*").alias("txn_count"),
        F.avg(F.col("is_fraud").cast("int")).alias("fraud_rate"),
    )
    return txn_stats.select(
        stored[VEHICLES].agg(F.count("*")).scalar().alias("vehicle_count"),
        stored[MERCHANTS].agg(F.count("*")).scalar().alias("merchant_count"),
        "txn_count",
        "fraud_rate",
    )


def preview(df: DataFrame, table: Table, limit: int = 3) -> DataFrame:
    """Return the first `limit` rows, ordered by key for a deterministic result."""
    return df.orderBy(table.key).limit(limit)


def preview_delivery(delivery: Delivery, limit: int = 3) -> DataFrame:
    """Return the first `limit` raw rows of each delivered table, unpivoted to one row per field.

    Rows are sorted by all fields as text, nulls last, for a deterministic result.
    """

    def preview_table(table: Table) -> DataFrame:
        columns = table.raw_columns
        text_df = delivery[table].select(
            *[parse_text(F.col(name)).alias(name) for name in columns]
        )
        order = [F.asc_nulls_last(name) for name in columns]
        ranked_df = with_bounded_rank(take_ordered(text_df, order, limit), order)
        unpivoted_df = ranked_df.unpivot("place", columns, "column_name", "raw_value")
        return unpivoted_df.select(F.lit(table.name).alias("table_name"), "*")

    return union_all(map(preview_table, delivery))
