"""Spark utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

_PASSTHROUGH_PREFIX = "carried_"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: Column | str) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def is_held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Flag a deterministic 1 / `folds` of IDs as held out from training. Null IDs are held out."""
    return F.crc32(text_or_empty(id_column)) % folds == 0


def prefix_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns`, prefixing all existing columns to avoid name collisions."""
    prefixed_names = (_PASSTHROUGH_PREFIX + name for name in df.columns)
    return df.select("*", *working_columns.values()).toDF(
        *prefixed_names, *working_columns
    )


def restore_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Undo `prefix_columns` and keep `result_columns`, which replace originals of the same name."""
    original_names = (
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    )
    names = [
        name
        for name in original_names
        if name.lower() not in map(str.lower, result_columns)
    ]
    return df.select(
        *(passthrough_column(name).alias(name) for name in names), *result_columns
    )


def passthrough_column(name: str) -> Column:
    """Reference a column renamed by `prefix_columns` by its original name."""
    return F.col("`{}`".format((_PASSTHROUGH_PREFIX + name).replace("`", "``")))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object of bounded size, with its class definition, once per Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
