"""Raw input strings are parsed exactly. The malformed values in these tests are synthetic."""

import csv
import io
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudlens.functions import parsing
from fraudlens.functions.csv_fields import get_field, split_fields
from fraudlens.functions.formatting import count_label, format_padded_key, percent_label
from fraudlens.runtime import create_small_df

HYPOTHESIS_SETTINGS = settings(max_examples=8, deadline=None, database=None)
NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?([0-9]{1,9}\.?[0459]{0,45}|\.[0-9]{1,4})([eE][+-]?[0-9])? ?",
    fullmatch=True,
)

PARSER_CASES = {
    parsing.parse_money: {
        "22.005": Decimal("22.01"),
        "-22.005": Decimal("-22.01"),
        "0.004": Decimal("0.00"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "7": Decimal("7.00"),
        " 1.25E+1 ": Decimal("12.50"),
        "5.": Decimal("5.00"),
        "99999999.994": Decimal("99999999.99"),
        "0e999": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        **dict.fromkeys(["99999999.995", "1e999999999999"]),
        **dict.fromkeys(["1,5", "1\n", "\t1", ".", "١", "", None]),
    },
    parsing.parse_integer: {
        **dict.fromkeys(
            ["2019", " 2019 ", "2019.00", "2.019e3", "+02019", "20190e-1"], 2019
        ),
        "-0.0": 0,
        "2000": 2000,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2019.5", "2019." + "0" * 40 + "1", "2147483648", "1e-400", "MY2019"]
        ),
    },
    parsing.parse_coordinate: {
        "-.5": -0.5,
        "1e-999": 0.0,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "-1e999", "1d", "0x1p3", "1°", " "]
        ),
    },
    parsing.parse_timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00.000001 ": datetime(2024, 3, 10, 2, 30, 0, 1),
        "1582-10-10 00:00:00.5": datetime(1582, 10, 10, 0, 0, 0, 500000),
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-01-01 24:00:00", "2024-01-01 23:59:60"]
        ),
        **dict.fromkeys(["2024-01-01 10:00", "2024-01-01 10:00:00Z"]),
        **dict.fromkeys(["2024-1-1", "2024-01-01 10:00:00.1234567"]),
    },
    parsing.parse_label: {
        **dict.fromkeys(["True", " tRUE ", "1"], True),
        **dict.fromkeys(["FALSE", "0", "", None], False),
        **dict.fromkeys(["yes", "t", " ", "1.0"]),
    },
    parsing.is_below_one: {
        "0." + "9" * 40: True,
        "1." + "0" * 40: False,
        "-1e999": True,
        "x": None,
    },
}


def apply(spark, column_fn, values, column_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {column_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsers_handle_edge_cases(spark, parse):
    assert (
        dict(zip(PARSER_CASES[parse], apply(spark, parse, PARSER_CASES[parse])))
        == PARSER_CASES[parse]
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(NUMERIC_STRINGS, min_size=20, max_size=40))
def test_numeric_parsers_match_exact_decimal_arithmetic(spark, values):
    decimals = [Decimal(value) for value in values]
    with localcontext(prec=100):
        amounts = [
            number.quantize(Decimal("0.01"), ROUND_HALF_UP) for number in decimals
        ]
        integers = [
            int(n) if n == int(n) and -(2**31) <= n < 2**31 else None for n in decimals
        ]
    assert apply(spark, parsing.parse_money, values) == [
        x if abs(x) < 1e8 else None for x in amounts
    ]
    assert apply(spark, parsing.parse_integer, values) == integers
    assert apply(spark, parsing.parse_coordinate, values) == [
        float(value) for value in values
    ]
    assert apply(spark, parsing.is_below_one, values) == [
        number < 1 for number in decimals
    ]


def all_fields(line):
    return F.transform(
        split_fields(line), lambda _, index: get_field(split_fields(line), index)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a,"\\ é𝒜', max_size=5), min_size=1, max_size=4), min_size=20
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(spark, all_fields, buffer.getvalue().splitlines()) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a"b', '"a', '"a"b', ' "a"', '"a" ', '"""', 'a,"']
    assert apply(spark, split_fields, lines) == [None] * len(lines)


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'a"",' * 100_000 + '",b'
    assert apply(spark, all_fields, [line]) == [['a",' * 100_000, "b"]]


def test_formats_keys_and_labels(spark):
    keys = apply(
        spark, lambda number: format_padded_key("V", number, 4), [7, 12345], "bigint"
    )
    assert keys == ["V0007", "V12345"]
    assert apply(spark, count_label, [999, 1234567], "bigint") == ["999", "1,234,567"]
    assert apply(spark, percent_label, [7.5, 1.005, 0.125], "double") == [
        "7.50%",
        "1.01%",
        "0.13%",
    ]
