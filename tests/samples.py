"""Small sample tables for tests. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fraudlens.schema import (
    CATEGORIES,
    CHANNELS,
    MERCHANTS,
    TXNS,
    VEHICLES,
    ColumnRules,
    Table,
)
from fraudlens.sources.csv_files import FILE_NAMES
from fraudlens.sources.tables import SCHEMAS

RULES = ColumnRules(load_date=date(2024, 6, 1))

VALID_DELIVERY = {
    VEHICLES: ["V0,Kia,EV,2024", "V1,Ford,Truck,1900"],
    MERCHANTS: [
        "M0,Pump,Fuel,37.5,-122.0",
        "M1,Diner,Food,38.0,-122.5",
        "M2,Gate,Tolls,37.8,-122",
    ],
    TXNS: [
        "T0,V0,M0,2024-01-06 23:59:59.999999,165.00,37.5,-122.0,in_app,False",
        "T1,V0,M0,2024-01-07,165.01,37.503,-121.996,web,True",
        "T2,V1,M1,2024-01-07 12:30:00,1.00,39.2,-120.9,card_present,True",
        "T3,V1,M1,2024-01-07T12:30:00,22.005,38.0,-122.5,web,",
    ],
}

MODEL_TERMS = [
    ("logreg", "log_amount", 3.0, 1.1, 0.5),
    ("logreg", "hour", 12.0, 6.0, -0.1),
    ("logreg", "geo_delta", 0.1, 0.4, 1.3),
    ("logreg", "channel=web", 0.2, 0.4, 0.6),
    ("logreg", "category=Fuel", 0.0, 1.0, 0.9),
    ("logreg", "weather=rain", 0.5, 2.0, 1.0),
    ("logreg", "bias", 0.0, 1.0, -0.4),
    ("logreg_prev", "dow", 3.0, 2.0, 0.7),
    ("logreg_prev", "category=it's", 0.0, 1.0, 9.0),
    ("logreg_scratch", "geo_delta", 0.1, 0.4, 0.8),
    ("logreg_scratch", "channel=in_app", 0.0, 1.0, -0.9),
    ("logreg_scratch", "bias", 0.5, 0.5, -1.9),
    ("undecided", "channel=web", 0.0, 1.0, 0.0),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
}


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from `rows` using the schema of the input table `table_name`."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet, leaving those not in `tables` empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def delivery(spark: SparkSession, **extra_lines: list[str]) -> dict[Table, DataFrame]:
    """Return `VALID_DELIVERY` as raw DataFrames, appending `extra_lines` by table name."""
    return {
        table: create_input_df(
            spark,
            table.raw_name,
            _split_csv_lines(lines + extra_lines.get(table.name, [])),
        )
        for table, lines in VALID_DELIVERY.items()
    }


def write_csv_delivery(data_dir: Path, **extra_lines: list[str]) -> str:
    """Write `VALID_DELIVERY` as three CSV files, appending `extra_lines` by table name."""
    data_dir.mkdir(exist_ok=True)
    for table, lines in VALID_DELIVERY.items():
        csv_lines = [
            ",".join(table.raw_columns),
            *lines,
            *extra_lines.get(table.name, []),
        ]
        (data_dir / FILE_NAMES[table]).write_text("\n".join(csv_lines) + "\n")
    return str(data_dir)


def _split_csv_lines(lines: list[str]) -> list[tuple]:
    return [tuple(line.split(",")) for line in lines]


def _replace_txn_fields(row: tuple, **overrides: object) -> tuple:
    return tuple((dict(zip(TXNS.columns, row)) | overrides).values())


def _stringify_rows(rows: list[tuple]) -> list[tuple]:
    return [tuple(map(str, row)) for row in rows]


def build_stored_tables(n_txns: int = 360) -> dict[str, list[tuple]]:
    """Build valid stored tables with skewed join keys.

    One vehicle and one merchant each account for over a third of the transactions. Timestamps
    have many ties and span the daylight saving gap in the test session's time zone.
    """
    rng = random.Random(7)
    vehicles = [
        (key, "Ærø, Ltd", "0700", 2020) for key in ("V0", "V1", "v1", "Vé", "V𝒜", "V～")
    ]
    merchant_names = [
        'Say "hi"',
        " padded ",
        "two\nlines",
        "back\\",
        "a,b",
        "#1",
        "NULL",
        "idle",
    ]
    merchants = [
        (f"M{i}", name, CATEGORIES[i % 7], 37.0 + i / 7, -122.0 - i / 3)
        for i, name in enumerate(merchant_names)
    ]
    txns = []
    for txn_index in range(n_txns):
        vehicle = rng.choice(vehicles[:1] * 2 + vehicles[:-1])
        merchant_id, _, _, latitude, longitude = rng.choice(
            merchants[2:3] * 3 + merchants[:-1]
        )
        is_geo_outlier = rng.random() < 0.1
        channel = rng.choice(CHANNELS)
        txns.append(
            (
                f"T{txn_index:04d}",
                vehicle[0],
                merchant_id,
                datetime(2024, 3, 9, 23, 59, 59, 999999)
                + timedelta(hours=rng.randrange(80) / 2),
                Decimal(
                    rng.choice([1, 1800, 1801, 16500, 16501, rng.randrange(1, 90000)])
                )
                / 100,
                latitude
                + (rng.uniform(1, 2) if is_geo_outlier else rng.choice([0, 0.01])),
                longitude,
                channel,
                rng.random()
                < (0.8 if is_geo_outlier else 0.3 if channel == "web" else 0.03),
            )
        )
    return {"vehicles": vehicles, "merchants": merchants, "txns": txns}


def _build_edge_case_delivery(
    stored_tables: dict[str, list[tuple]],
) -> dict[str, list[tuple]]:
    edge_cases = {
        "txn_id": [None, "", " N1", "N-far-too-long", "T0001", "twice", "twice"],
        "vehicle_id": [None, "", "V9", "V7", "V8", "V～", "V-far-too-long", "V0 "],
        "merchant_id": [None, "m2", "M9", "M8", "M7"],
        "txn_ts": [
            "",
            " ",
            "2024-02-30",
            "2024-02-29",
            " 2024-03-10T02:30:00.5 ",
            "2024-1-5",
        ],
        "amount": [
            None,
            "0.004",
            "0.005",
            "-1",
            ".5",
            "1.25E+1",
            "99999999.995",
            "1,5",
            "NaN",
        ],
        "latitude": [None, "1e999", " 7 ", "Infinity", "1d"],
        "channel": [None, "WEB"],
        "is_fraud": [None, "", " TRUE ", "0", "yes", " "],
    }
    redelivered_rows = _stringify_rows(stored_tables["txns"][:30])
    edge_case_rows = [
        _replace_txn_fields(
            redelivered_rows[i], **{"txn_id": f"N{column[:9]}{i}", column: value}
        )
        for column, values in edge_cases.items()
        for i, value in enumerate(values)
    ]
    duplicate_rows = [
        _replace_txn_fields(redelivered_rows[0], txn_id="copied", is_fraud=label)
        for label in (None, "")
    ] * 20
    vehicles = [
        "V7,a,b,2019.0",
        "V8,a,b,1899",
        "V6,,b,2019.5",
        "V5,a,b,2020",
        "V5,a,c,2020",
        ",,,",
    ]
    merchants = [
        "M1,Renamed,Food,37,-122",
        "M8,x,fuel,1,2",
        "M10,x,Fuel,1°,NaN",
        "M11, ,Food,0,-0",
    ]
    return {
        "raw_vehicles": _stringify_rows(stored_tables["vehicles"][:-1]) * 2
        + _split_csv_lines(vehicles)
        + [(None,) * 4],
        "raw_merchants": _stringify_rows(stored_tables["merchants"][2:-1])
        + _split_csv_lines(merchants),
        "raw_txns": redelivered_rows
        + edge_case_rows
        + duplicate_rows
        + [(None,) * 9] * 2,
    }


def _build_edge_case_file_lines() -> list[tuple]:
    header = ",".join(TXNS.raw_columns)
    fields = "V0,M2,2024-04-01,12.5,37,-122,web"
    files = [
        [header, f"F1,{fields},True", "", f"F2,{fields}"],
        [
            '\N{ZERO WIDTH NO-BREAK SPACE}"note",' + header,
            f'"a ""b"", c","F3",{fields},""',
        ],
        [header],
        [
            header,
            f"F4,{fields},0",
            f'F5",{fields},0',
            f"F6,{fields},0,surplus",
            '"F7" ,V0',
            '"""",\\',
        ],
        [header, f"F4,{fields},0"],
        [header, f"F5,{fields},0"],
        [header, f"F8,{fields},0", f"F8,{fields},0", f"T0001,{fields},0", " "],
        ['txn_id,"amount', "F9,1"],
        ["", "F10"],
        ["amount,amount,txn_id", "1,2,F11"],
    ]
    return [
        (file_id, 10 * file_id + 2 * line_index, line)
        for file_id, lines in enumerate(files)
        for line_index, line in reversed(list(enumerate(lines)))
    ]


def _build_edge_case_feed(txns: list[tuple]) -> list[tuple]:
    edge_cases = [{column: None} for column in TXNS.columns[1:]]
    edge_cases += [
        {"amount": Decimal(text)} for text in ("0", "-0.99", "-1", "99999999.99")
    ]
    edge_cases += [{"latitude": value} for value in (math.nan, math.inf, 1e200, 0.0)]
    edge_cases += [
        {"vehicle_id": "V9"},
        {"merchant_id": "M9"},
        {"channel": "WEB"},
        {"vehicle_id": ""},
    ]
    edge_cases += [
        {"txn_ts": datetime(2024, 3, 10, 2, 30)},
        {"txn_ts": datetime(1969, 12, 31, 23, 30)},
    ]
    edge_cases += [{}] * 60
    new_txns = [
        _replace_txn_fields(txns[i], txn_id=f"L{i:03d}", **overrides)
        for i, overrides in enumerate(edge_cases)
    ]
    day = timedelta(hours=24)
    delays = [timedelta(0), day, day + timedelta(microseconds=1), -3 * day, 50 * day]
    feed = [
        (*row, (row[3] or datetime(2024, 4, 15)) + delays[i % len(delays)])
        for i, row in enumerate(new_txns + txns[:3])
    ]
    return feed + feed[::4] + feed[30:31] * 50


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables, covering invalid values, ties, duplicates and skew as applicable."""
    tables = build_stored_tables()
    tables["txns"].append(
        _replace_txn_fields(tables["txns"][0], txn_id="T-no-fix", latitude=math.nan)
    )
    ingest_tables = {
        "txn_csv_lines": _build_edge_case_file_lines(),
        "txn_feed": _build_edge_case_feed(tables["txns"]),
    }
    return (
        tables
        | _build_edge_case_delivery(tables)
        | ingest_tables
        | {"model_terms": MODEL_TERMS}
    )
