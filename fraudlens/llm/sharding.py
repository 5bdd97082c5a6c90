"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking the next free slot in its permutation. Slot counts therefore
differ by at most one, and adding or removing a shard moves few rows between the other shards. The
table size is a parameter independent of the data. Assignment uses only built-in Spark expressions.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.runtime import unique_column_name

DEFAULT_SLOTS = 65_537
# Keeps the broadcast table under roughly 200 MB and supports up to about 40,000 shards.
MAX_SLOTS = 2**22


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Generate the slot permutation for `shard`. Any step covers all slots, as `slots` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (slot % slots for slot in count(offset, step))


def build_lookup_table(
    shards: int | Sequence[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Map each slot to a shard. `shards` is a count, or the active IDs if some were removed."""
    shard_ids = range(shards) if isinstance(shards, int) else sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or not all(
        slots % n for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(shard_ids) <= slots:
        raise ValueError(f"There must be 1 to {slots} shards, not {len(shard_ids)}")
    permutations = {shard: _preferences(shard, slots) for shard in shard_ids}
    table = [None] * slots
    for shard in islice(cycle(shard_ids), slots):
        table[next(slot for slot in permutations[shard] if table[slot] is None)] = shard
    return table


def assign_shards(
    rows: DataFrame,
    shards: int | Sequence[int],
    *,
    slots: int = DEFAULT_SLOTS,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a `shard` column derived only from the `key` columns, without a shuffle.

    Rows with equal keys, including nulls, go to the same shard, so include the text in the key if
    IDs are often missing. An existing `shard` column is overwritten, and empty input gives empty
    output. Set `slots` to about 100 times the shard count or more.
    """
    lookup_csv = ",".join(map(str, build_lookup_table(shards, slots)))
    slot_col = unique_column_name(rows, "slot")
    shard_col = unique_column_name(rows, "shard")
    entries = F.posexplode(F.split(F.lit(lookup_csv), ",").cast("array<int>")).alias(
        slot_col, shard_col
    )
    lookup_df = rows.sparkSession.range(1, numPartitions=1).select(entries)
    hashed_df = rows.withColumn(
        slot_col, F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")
    )
    return (
        hashed_df.join(F.broadcast(lookup_df), slot_col)
        .withColumn("shard", F.col(shard_col))
        .drop(slot_col, shard_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write `assign_shards` output to a new directory, partitioned by shard, and read it back.

    Large shards are written by multiple tasks and therefore span multiple files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
