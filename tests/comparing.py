"""Helpers to inspect Spark results and plans, and compare results with reference SQL in DuckDB."""

import math
from contextlib import redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudlens.queries import all_queries
from fraudlens.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def _is_inexact(column_type: pa.DataType) -> bool:
    return pa.types.is_floating(column_type) or pa.types.is_list(column_type)


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by exact-valued columns first, so floating-point error cannot change the order."""
    fields = sorted(table.schema, key=lambda field: _is_inexact(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in fields
        if not pa.types.is_list(field.type)
    ]
    return table.sort_by(sort_keys).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.schema.names == expected.schema.names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_list(
            actual_field.type
        ), (actual_field, expected_field)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(list(actual_row.values()), list(expected_row.values())), (
            actual_row,
            expected_row,
        )


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column as a sorted list."""
    return sorted(row[0] for row in df.select(name).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, without truncating filters."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def expected_sql() -> dict[str, str]:
    """Return the reference SQL for each query that defines it, keyed by query name."""
    sql_by_name = {}
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            sql_by_name[name] = getattr(import_module(sql_module), name.upper())
    return sql_by_name
