"""Jobs on date-partitioned transactions read and rewrite only the partitions they need."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from fraudlens.ml.models import LogisticModel
from fraudlens.ml.preprocessing import BIAS
from fraudlens.plans import spend_table
from fraudlens.schema import TXNS
from fraudlens.sources.warehouse import Warehouse
from tests import samples
from tests.comparing import column

MODEL = LogisticModel("constant", (BIAS,), (1.0,))


def make_txn(txn_id: str, day: int, channel: str = "web") -> tuple:
    return (
        txn_id,
        "V0",
        "M0",
        datetime(2024, 1, day),
        Decimal(5),
        37.0,
        -122.0,
        channel,
        False,
    )


@pytest.fixture
def by_day(spark) -> Warehouse:
    """Build a warehouse with two transactions per day for 1-4 January; only T1a is in-app."""
    txns = [make_txn(f"T{day}{suffix}", day) for day in range(1, 5) for suffix in "ab"]
    rows = samples.build_stored_tables() | {
        "txns": [make_txn("T1a", 1, "in_app"), *txns[1:]]
    }
    warehouse = Warehouse.scratch(spark, "day")
    warehouse.replace(
        {name: samples.create_input_df(spark, name, rows[name]) for name in rows}
    )
    return warehouse


def list_partition_files(warehouse: Warehouse, day: int) -> list[Path]:
    files = [Path(urlparse(uri).path) for uri in warehouse.history.rows().inputFiles()]
    return sorted(file for file in files if f"=2024-01-0{day}" in str(file))


def corrupt_column(path: Path, column_name: str) -> None:
    """Overwrite a Parquet column chunk so that reading it fails, leaving the footer intact."""
    chunk = pq.read_metadata(path).row_group(0).column(TXNS.columns.index(column_name))
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)
    path.with_name(f".{path.name}.crc").unlink()


def test_spend_refresh_reads_only_affected_partitions(spark, by_day):
    merchants = by_day.table("merchants")
    spend_table.build_spend_table(by_day.history.rows(), merchants, by_day)
    for file in list_partition_files(by_day, 1) + list_partition_files(by_day, 3):
        corrupt_column(file, "amount")
    feed = samples.create_input_df(
        spark, "txn_feed", [(*make_txn("T2c", 2), datetime(2024, 1, 9))]
    )
    spend_table.refresh_spend_table(feed, by_day.history.rows(), merchants, by_day)
    totals = by_day.table(spend_table.DAILY_SPEND).orderBy("date").collect()
    assert [row.amount_spent for row in totals] == [10, 15, 10, 10]
