"""Builders for small test tables of messages, records and binlog rows. All data is synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Row = dict[str, Any]

COMMIT_SCHEMA = """consumer_group string, topic string, msg_partition int, next_offset bigint,
    commit_time timestamp"""


def at(epoch_ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=epoch_ms)


def envelope(
    op: str, ts_ms: int, after: Any = None, before: Any = None, **source: Any
) -> str:
    source = {"db": "inventory", "table": "customers", **source}
    fields = {
        "before": before,
        "after": after,
        "source": source,
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps(fields)


def message(
    offset: int, value: str | None, topic: str = "customers", **columns: Any
) -> Row:
    position = {"topic": topic, "msg_partition": 0, "msg_offset": offset}
    return {
        **position,
        "msg_time": at(offset),
        "msg_key": None,
        "msg_value": value,
        **columns,
    }


def change_message(
    offset: int, row_id: int, ts_ms: int, op: str = "u", **columns: Any
) -> Row:
    """Build a valid CDC message whose row image encodes the offset in `first_name`."""
    image = {"id": row_id, "first_name": f"v{offset}"}
    value = (
        envelope(op, ts_ms, before=image)
        if op == "d"
        else envelope(op, ts_ms, after=image)
    )
    return message(offset, value, **columns)


def record(
    offset: int, row_id: int, ts_ms: int, op: str = "u", data: Any = "", **columns: Any
) -> Row:
    return {
        "id": row_id,
        "data": data if isinstance(data, str) else json.dumps(data),
        "op": op,
        "is_deleted": int(op == "d"),
        "source_ts_ms": ts_ms,
        "source_db": "inventory",
        "source_table": "customers",
        "_raw_message": "{}",
        "_ingestion_time": at(offset * 1000),
        "topic": "customers",
        "msg_partition": 0,
        "msg_offset": offset,
        **columns,
    }


def reingested_copy(original: Row, **overrides: Any) -> Row:
    """Return a copy of the record with an ingestion time one year later."""
    return (
        original
        | {"_ingestion_time": original["_ingestion_time"] + timedelta(days=365)}
        | overrides
    )


def commit(next_offset: int, commit_time_ms: int = 0, **columns: Any) -> Row:
    commit_key = {"consumer_group": "group", "topic": "customers", "msg_partition": 0}
    return (
        commit_key
        | {"next_offset": next_offset, "commit_time": at(commit_time_ms)}
        | columns
    )


def notice(
    offset: int, ts_ms: Any, table: str = "customers", **columns: str | Row
) -> Row:
    """Build a schema change message. Each column is given as a type name or a full definition."""
    column_defs = [
        {"name": name, **({"typeName": column} if isinstance(column, str) else column)}
        for name, column in columns.items()
    ]
    change = {
        "type": "ALTER",
        "id": f'"inventory"."{table}"',
        "table": {"columns": column_defs},
    }
    return message(
        offset, json.dumps({"ts_ms": ts_ms, "tableChanges": [change]}), "mysql"
    )


def log_row(pos: int, old: int | None, new: int | None, **columns: Any) -> Row:
    return {
        "log_pos": pos,
        "txn_id": pos,
        "commit_time": at(pos),
        "db_name": "inventory",
        "table_name": "customers",
        "kind": "insert" if old is None else "delete" if new is None else "update",
        "before_row": None if old is None else {"id": old},
        "after_row": None if new is None else {"id": new, "first_name": f"v{pos}"},
        **columns,
    }


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_file(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    pq.write_table(_to_arrow(rows, schema), path)


def add_stream_file(
    source_dir: Path, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    name = f"{len(os.listdir(source_dir)):04d}.parquet"
    write_file(source_dir / f".{name}", rows, schema)
    os.rename(source_dir / f".{name}", source_dir / name)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list[Any]:
    return [value for (value,) in collect_rows(df, column)]


def _to_arrow(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
