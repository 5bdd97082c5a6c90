"""CSV files are read by column name and written losslessly. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.csv_records import parse_records
from fraudlens.schema import TXNS, VEHICLES
from fraudlens.sources.csv_files import read_csv_lines, read_table_csv
from tests.comparing import assert_same_rows, column

EDGE_CASE_STRINGS = [
    *(
        '"',
        '""',
        '"quoted"',
        'end"',
        ",",
        "\\",
        '\\"',
        "back\\",
        " ",
        "\t",
        " both ",
        "#",
        "007",
    ),
    *("a\nb", "a\r\nb", "a\rb", "\n", "\r", "\x00", "null", "NaN", "𝒜é", "x" * 5000),
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
]


def test_maps_columns_by_name_and_flags_extra_fields_as_malformed(spark, tmp_path):
    lines = [
        "year,note,vehicle_id,make",
        '2020,x,V0,"a,b"',
        "2021,x,V1",
        "",
        "2022,x,V2,a,b",
    ]
    path = tmp_path / "vehicles.csv"
    path.write_text("\r\n".join(lines), encoding="utf-8-sig", newline="")
    assert [
        tuple(row) for row in read_table_csv(spark, str(path), VEHICLES).collect()
    ] == [
        ("V0", "a,b", None, "2020", False),
        ("V1", None, None, "2021", False),
        ("V2", "a", None, "2022", True),
    ]


def test_parallel_read_isolates_unclosed_quote_to_one_record(
    spark, tmp_path, configure
):
    records = [f"T{n},V0,M0,2024-01-07,5,37.5,-122,web,0" for n in range(1000)]
    records[1] = records[1].replace("V0", '"V0')
    path = tmp_path / "transactions.csv"
    path.write_text("\n".join([",".join(TXNS.columns), *records]))
    configure("spark.sql.files.maxPartitionBytes", 5000)
    df = read_table_csv(spark, str(path), TXNS).withColumn(
        "task", F.spark_partition_id()
    )
    rows = df.collect()
    assert len(rows) == 1000 and len({row.task for row in rows}) > 5
    assert [row.txn_id for row in rows if row.malformed] == ["T1"]


def test_rejects_table_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("vehicle_id,make,model,year\nV0,Kia,EV,2020\n")
    (tmp_path / "b.csv").write_text("vehicle_id,model,make,year\nV1,EV,Kia,2020\n")
    with pytest.raises(Exception, match="header"):
        read_table_csv(spark, str(tmp_path), VEHICLES).collect()


def test_parses_small_files_with_per_file_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("txn_id,amount\nT1,10\n", encoding="utf-8-sig")
    (tmp_path / "2.csv").write_bytes(b'"amount",txn_id\r\n\r\n20,T2\r\n')
    records = parse_records(read_csv_lines(spark, str(tmp_path)))
    expected = spark.sql(
        "VALUES (2L, 'T1', '10'), (3L, 'T2', '20') AS t(line_no, txn_id, amount)"
    )
    assert_same_rows(records.select(expected.columns), expected)
    assert [file_id[-5:] for file_id in column(records, "file_id")] == [
        "1.csv",
        "2.csv",
    ]
