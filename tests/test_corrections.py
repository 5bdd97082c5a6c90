"""Corrections shuffle only the affected rows, not the full transaction history."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from fraudlens.operators import joins
from tests import samples
from tests.comparing import column

HISTORY_ROW_COUNT = 2000


def make_txn(txn_number: int, amount: int = 5) -> tuple:
    txn_id = f"T{txn_number:05}"
    txn_ts = datetime(2024, 1, 1)
    return txn_id, "V0", "M0", txn_ts, Decimal(amount), 37.0, -122.0, "web", False


STORED_TXNS = [make_txn(number) for number in range(HISTORY_ROW_COUNT)]
# Twenty amount updates spread across the history, plus five new transactions.
DELIVERED_TXNS = [
    make_txn(number, amount=9) for number in range(0, HISTORY_ROW_COUNT + 500, 100)
]


def write_data_dir(path, txns: list[tuple]) -> str:
    raw_txns = [tuple(map(str, row)) for row in DELIVERED_TXNS]
    tables = {"txns": txns, "raw_txns": raw_txns, "model_terms": samples.MODEL_TERMS}
    return samples.write_data_folder(path, samples.build_stored_tables() | tables)


def measure_max_shuffle_rows(df: DataFrame) -> float:
    """Execute `df` and return the row count of its largest shuffle stage."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


@pytest.mark.parametrize("words, n_keys", [(1, 300), (1000, 300), (1000, 0)])
def test_semi_and_anti_joins_are_exact_at_any_bloom_saturation(
    spark, monkeypatch, words, n_keys
):
    monkeypatch.setattr(joins, "_MAX_WORDS", words)
    stored_df = spark.range(1000).selectExpr("string(nullif(id % 500, 7)) AS key", "id")
    keys_df = spark.range(n_keys).selectExpr("string(nullif(id % 200, 9) * 3) AS key")
    matched_df = joins.semi_join(stored_df, keys_df, "key", bulk=True)
    unmatched_df = joins.anti_join(stored_df, keys_df, "key")
    assert column(matched_df, "id") == column(
        stored_df.join(keys_df, "key", "left_semi"), "id"
    )
    assert column(unmatched_df, "id") == column(
        stored_df.join(keys_df, "key", "left_anti"), "id"
    )
