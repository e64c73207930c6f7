"""Helpers for order-insensitive row comparison and computing expected results with DuckDB."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from appmarts.plain_sql import render_statement
from appmarts.sources.schemas import INPUT_SCHEMAS


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(input_dir: str, name: str) -> pa.Table:
    """Run the reference SQL statement ``name`` against the tables in ``input_dir``."""
    return run_sql(input_dir, render_statement(name))


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    table = _to_arrow(table)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=lambda row: list(map(_sort_key, row)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_sorted_tuples(actual) == [
        tuple(map(_approx_if_float, row)) for row in to_sorted_tuples(expected)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(value):
    return value is None, round(value, 6) if type(value) is float else value


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9, abs=1e-9) if type(value) is float else value
