"""Helpers for comparing Spark results with DuckDB results or Python rows, ignoring row order."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.schemas import TABLES

JSON_COLUMNS = {"row_data", "flight_json"}


def run_duckdb_query(query: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and the rows match."""
    actual_table = actual.toArrow()
    assert [(f.name, _type_category(f.type)) for f in actual_table.schema] == [
        (f.name, _type_category(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual_table.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        assert all(
            _is_close(left[name], right[name]) for name in left
        ), f"{left}\n!=\n{right}"
    assert len(actual_rows) == len(expected_rows)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _type_category(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    return str(arrow_type)


def _normalize_row(row: dict) -> dict:
    def normalize_value(name, value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=None)
        if name in JSON_COLUMNS and value is not None:
            return sorted(json.loads(value).items())
        return value

    return {name: normalize_value(name, value) for name, value in row.items()}


def _sort_key(row: dict) -> str:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(
        (
            non_floats,
            [round(value, 6) for value in row.values() if isinstance(value, float)],
        )
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
