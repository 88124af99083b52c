"""Helpers for comparing Spark results against DuckDB or other Spark results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starledger.expected_sql import load_expected_sql
from starledger.jobs import Job


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    assert_same_table(result, run_sql(data_dir, load_expected_sql(job)))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return pa.table(columns, table.schema.names).sort_by(
        [(name, "ascending") for name in sort_keys]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
