"""Parse raw strings into typed values. Invalid input yields null.

Spark's casts accept values that the input format forbids ('NaN', '1d', '2024-1-5', 'yes'), so each
cast is guarded by a regex. Leading and trailing spaces are ignored; other whitespace is not.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens import schema

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = f"{_DECIMAL}(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|[^0-9]", ""), F.lit("0"))


def is_missing(text: Column) -> Column:
    """Check whether a field is null or empty. Whitespace-only fields are not missing."""
    return text.isNull() | (text == "")


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.when(text != "", text)


def parse_coordinate(text: Column) -> Column:
    """Parse a coordinate to the nearest double, returning null if it is not finite."""
    number = F.when(_matches_pattern(text, _NUMBER), text.try_cast(schema.COORDINATE))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_integer(text: Column) -> Column:
    """Parse an integral value that fits in an int, including forms like '2019.0' and '2.019e3'."""
    int_value = text.try_cast("double").try_cast(schema.INTEGER)
    # Comparing digits also detects fractional parts that are lost in double precision.
    is_integral = _significant_digits(text) == _significant_digits(
        int_value.cast("string")
    )
    return F.when(_matches_pattern(text, _NUMBER) & is_integral, int_value)


def parse_money(text: Column) -> Column:
    """Parse an amount to cents, rounding half away from zero; return null on overflow."""
    # Check extreme exponents as doubles first: rounding '1e-999999999' as a decimal stalls a task.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = F.when(magnitude < 0.001, "0").when(magnitude < 1e9, text)
    valid_text = F.when(_matches_pattern(text, _DECIMAL), text).when(
        _matches_pattern(text, _NUMBER), bounded_text
    )
    return valid_text.try_cast(schema.MONEY)


def is_below_one(text: Column) -> Column:
    """Check whether the exact value of a numeric string is less than 1."""
    number = text.try_cast("double")
    # A value like 0.999...9 is below 1 even when it rounds to 1.0 as a double.
    is_below = F.when(number == 1, _significant_digits(text).startswith("9")).otherwise(
        number < 1
    )
    return F.when(_matches_pattern(text, _NUMBER), is_below)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid date (as midnight) or timezone-naive timestamp, up to microsecond precision."""
    return F.when(
        _matches_pattern(text, f"{_DATE}(?:[ T]{_TIME})?"),
        text.try_cast(schema.TIMESTAMP),
    )


def parse_label(text: Column) -> Column:
    """Parse 'true'/'false' (case-insensitive) or '1'/'0'. A missing label means not fraud."""
    return (
        F.when(is_missing(text), False)
        .when(_matches_pattern(text, "(?i:false)|0"), False)
        .when(_matches_pattern(text, "(?i:true)|1"), True)
    )


_PARSERS = {
    schema.TEXT: parse_text,
    schema.INTEGER: parse_integer,
    schema.COORDINATE: parse_coordinate,
    schema.MONEY: parse_money,
    schema.TIMESTAMP: parse_timestamp,
    schema.LABEL: parse_label,
}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse `text` as one of the column types defined in `fraudlens.schema`."""
    return _PARSERS[data_type](text)
