"""Format keys and numbers as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_padded_key(prefix: str, number: Column, width: int) -> Column:
    """Concatenate `prefix` and `number` zero-padded to `width`, never truncating the number."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number))


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, such as '6,000'."""
    return F.format_number(count, 0)


def percent_label(percent: Column) -> Column:
    """Format a percentage rounded half up to two decimal places, such as '7.50%'."""
    return F.format_string("%.2f%%", percent)
