"""Compare a Spark result with a DuckDB reference result computed from the same dataset."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    df: DataFrame, expected: pa.Table, json_columns=frozenset()
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _row_multiset(actual, json_columns)
    expected_rows = _row_multiset(expected, json_columns)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} of {actual_rows.total()} rows are surplus, such as {list(extra)[:2]};"
        f" {missing.total()} are lacking, such as {list(missing)[:2]}"
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "local time"
        return str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _row_multiset(table: pa.Table, json_columns) -> Counter:
    return Counter(
        tuple(
            _normalize_json(value) if name in json_columns else _normalize_value(value)
            for name, value in row.items()
        )
        for row in table.to_pylist()
    )


def _normalize_json(text: str | None) -> Any:
    try:
        return "json", _normalize_value(json.loads(text, parse_float=Decimal))
    except (TypeError, ValueError):
        return text


def _normalize_value(value: Any) -> Any:
    if isinstance(value, bool):
        return str(value), None
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    if isinstance(value, dict):
        return frozenset((name, _normalize_value(item)) for name, item in value.items())
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value
