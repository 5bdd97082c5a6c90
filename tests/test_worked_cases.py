"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fraudlens.operators.enrichment import add_basic_features
from fraudlens.queries import dashboard, evaluation, history, quality, training
from tests import samples
from tests.comparing import column

VEHICLES = [
    ("A", "Kia", "EV", 2019),
    ("B", "Ford", "T", 2020),
    ("a", "Kia", "EV", 2021),
]
MERCHANTS = [
    (key, "Shop", category, 1.0, 2.0)
    for key, category in zip("MNO", ("Fuel", "Fuel", "Food"))
]
# This model scores web transactions as 0.75 and all others as 0.25.
MODEL_TERMS = [
    ("logreg", "bias", 0, 1, -math.log(3)),
    ("logreg", "channel=web", 0, 1, math.log(9)),
]


def make_txn(
    txn_id, vehicle_id, merchant_id, txn_ts, amount, channel, is_fraud=False
) -> tuple:
    return (
        txn_id,
        vehicle_id,
        merchant_id,
        txn_ts,
        Decimal(amount),
        1.0,
        2.0,
        channel,
        is_fraud,
    )


def raw(*lines: str) -> list[tuple]:
    return [tuple(line.split(",")) for line in lines]


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def few(tmp_path_factory) -> str:
    days = [datetime(2024, 1, day) for day in (1, 2, 3)]
    tables = {
        "vehicles": VEHICLES,
        "merchants": MERCHANTS,
        "model_terms": MODEL_TERMS,
        "txns": [
            make_txn("T1", "B", "M", days[2], 10, "in_app"),
            make_txn("T2", "B", "N", days[1], 20, "web", True),
            make_txn("T3", "B", "N", days[1], 30, "web"),
            make_txn("T4", "a", "N", days[0], 40, "in_app"),
        ],
        "raw_vehicles": raw(
            "A,Kia,EV,2019.0", "B,ford,T,2020", "C,x,,1", "C,x,,1", ",x,y,1"
        ),
        "raw_merchants": raw("M,Shop,Fuel,1,2", "M,Shop,Fuel,1,?", "P,New,Food,0,0"),
        "raw_txns": raw(
            "T1,B,M,2024-01-03,10,1,2,in_app,",
            "T6,a,m,2024-01-03,10,1,2,web,0",
            "T5,a,,2024-01-03,10,1,2,web,0",
            ",A ,P,2024-01-03,10,1,2,web,0",
        ),
    }
    return samples.write_data_folder(tmp_path_factory.mktemp("few"), tables)


@pytest.fixture(scope="module")
def many(tmp_path_factory) -> str:
    """Write 7,000 transactions, 700 at each of ten midnights, so row limits split timestamp ties.

    T1000-T1999 and all first-day transactions use the web channel and are labelled as fraud.
    """
    txns = []
    for n in range(7000):
        is_fraud = n < 700 or 1000 <= n < 2000
        txn_ts = datetime(2024, 1, 1) + timedelta(days=n // 700)
        txns.append(
            make_txn(
                f"T{n:04d}",
                "A",
                "M",
                txn_ts,
                1,
                "web" if is_fraud else "in_app",
                is_fraud,
            )
        )
    typed_tables = {
        "vehicles": VEHICLES,
        "merchants": MERCHANTS,
        "txns": txns[::2] + txns[1::2],
    }
    raw_tables = {
        f"raw_{name}": [tuple(map(str, row)) for row in typed_tables[name]]
        for name in typed_tables
    }
    tables = typed_tables | raw_tables | {"model_terms": MODEL_TERMS}
    return samples.write_data_folder(tmp_path_factory.mktemp("many"), tables)


def test_delivery_diff(spark, few):
    assert rows(quality.delivery_diff(spark, few)) == [
        ("merchants", 1, 2, 0, 1),
        ("txns", 2, 3, 1, 0),
        ("vehicles", 1, 1, 1, 1),
    ]


def test_duplicate_keys(spark, few):
    assert rows(quality.duplicate_keys(spark, few)) == [
        ("merchants", "M", 2, 2, True),
        ("txns", "T1", 1, 1, True),
        ("vehicles", "A", 1, 1, True),
        ("vehicles", "B", 1, 1, True),
        ("vehicles", "C", 2, 1, False),
    ]


def test_orphan_references(spark, few):
    assert rows(quality.orphan_references(spark, few)) == [
        ("merchant_id", "m", 1, "T6", False),
        ("vehicle_id", "A ", 1, None, False),
        ("vehicle_id", "a", 2, "T5", True),
    ]


def test_delivery_preview(spark, few):
    preview = quality.delivery_preview(spark, few).where(
        "column_name IN ('model', 'txn_id')"
    )
    assert [row[-1] for row in rows(preview)] == ["T1", "T5", "T6", "EV", "T", None]


def test_renumber_txns(spark, few):
    assert rows(history.renumber_txns(spark, few)) == [
        ("T1", "T000003", "V0001", "M0000"),
        ("T2", "T000001", "V0001", "M0001"),
        ("T3", "T000002", "V0001", "M0001"),
        ("T4", "T000000", "V0002", "M0001"),
    ]


def test_vehicle_lookup_by_id(spark, few):
    assert rows(history.vehicle_lookup(spark, few, "a").select("txn_id", "seq")) == [
        ("T4", 1)
    ]


def test_classification_report_writes_expected_metrics(spark, few, tmp_path):
    evaluation.classification_report(spark, few, str(tmp_path / "reports"))
    (file,) = tmp_path.glob("reports/model_name=logreg/part-*")
    lines = [line.split() for line in file.read_text().splitlines()]
    assert lines[1] == ["0", "1.000", "0.667", "0.800", "3"]
    assert lines[2] == ["1", "0.500", "1.000", "0.667", "1"]
    assert lines[4][-4:] == ["0.750", "0.833", "0.733", "4"]


def test_basic_features_need_no_timestamp_and_overwrite_existing_columns(spark):
    df = spark.sql("""
        VALUES (1, 3D, 4D, 0D, 0D, 'old'), (-1, NULL, 4D, 0D, 0D, 'old')
        AS given (amount, t_lat, t_lon, m_lat, m_lon, geo_delta)
        """)
    result = add_basic_features(add_basic_features(df))
    assert [row[-2:] for row in result.collect()] == [
        (5, pytest.approx(math.log(2))),
        (None, None),
    ]


def test_latest_txns_breaks_ties_by_txn_id(spark, many):
    latest = dashboard.latest_txns(spark, many).select("place", "txn_id")
    assert rows(latest) == [(rank, f"T{7000 - rank}") for rank in range(1, 2001)]


def test_slice_daily_spend_has_partial_oldest_day(spark, many):
    full_days = [(date(2024, 1, day), 700) for day in range(3, 11)]
    assert rows(dashboard.slice_daily_spend(spark, many)) == [
        (date(2024, 1, 2), 400),
        *full_days,
    ]


def test_kpis_exclude_rows_older_than_slice(spark, many):
    (kpis,) = rows(dashboard.dashboard_refresh(spark, many))
    assert kpis == (
        6000,
        1000,
        pytest.approx(100 / 6),
        1,
        2,
        9,
        6000,
        500,
        "6,000",
        "16.67%",
    )
    fuel_kpis = dashboard.kpis_by_filter(spark, many).where("category_filter = 'Fuel'")
    assert rows(fuel_kpis.select("channel_filter", "row_count", "flag_rate_pct")) == [
        ("(all)", 6000, pytest.approx(100 / 6)),
        ("in_app", 5300, 0),
        ("web", 1700, 100),
    ]


def test_flagged_txns_breaks_ties_by_timestamp_and_txn_id(spark, many):
    flagged_ids = column(dashboard.flagged_txns(spark, many), "txn_id")
    assert flagged_ids == [f"T{n}" for n in range(1500, 2000)]


def test_full_pipeline_lists_top_500_of_latest_6000_txns(spark, many):
    result = training.load_train_score(spark, many).toPandas()
    flagged_in_slice = result[(result.txn_id >= "T1000") & (result.proba >= 0.5)]
    expected = flagged_in_slice.sort_values(["proba", "txn_id"]).txn_id[-500:]
    assert len(flagged_in_slice) == 1000 and sorted(
        result.txn_id[result.listed]
    ) == sorted(expected)
    assert (
        result.proba[result.txn_id < "T0700"].min() > result.proba[result.listed].min()
    )
