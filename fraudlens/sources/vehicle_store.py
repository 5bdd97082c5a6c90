"""Transaction storage optimised for looking up one vehicle's payments in time order.

Parquet has no indexes, so lookups rely on the file layout. Partition pruning limits the scan to
the vehicle's shard, and sorting within files lets it skip unrelated row groups.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.schema import TXNS


def _shard_id(vehicle_id: Column) -> Column:
    return F.pmod(F.hash(vehicle_id), F.col("shards"))


def write_by_vehicle(txns_df: DataFrame, path: str, num_shards: int = 16) -> None:
    """Write `txns_df` to the new folder `path`, sharded by vehicle and sorted by vehicle and time.

    The range partitioning key includes the timestamp, which spreads a skewed vehicle across tasks
    and files. The shard count is stored as a partition column so that lookups can discover it.
    """
    sort_columns = ["shard", "vehicle_id", "txn_ts", "txn_id"]
    sharded_df = txns_df.withColumn("shards", F.lit(num_shards))
    sharded_df = sharded_df.withColumn("shard", _shard_id(F.col("vehicle_id")))
    sorted_df = sharded_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        "shards", *sort_columns
    )
    sorted_df.write.partitionBy("shards", "shard").parquet(path)


def read_vehicle(spark: SparkSession, path: str, vehicle_id: str | None) -> DataFrame:
    """Read one vehicle's transactions from a folder written by `write_by_vehicle`."""
    lookup_key = F.lit(vehicle_id).cast("string")
    txns_df = spark.read.schema(f"{TXNS.ddl}, shards int, shard int").parquet(path)
    shard_df = txns_df.filter(F.col("shard") == _shard_id(lookup_key))
    return shard_df.filter(F.col("vehicle_id") == lookup_key).select(TXNS.columns)
