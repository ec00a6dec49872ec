"""Deployment configuration: the source tables to capture and the tasks that load them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql.types import StructType

# A table's full topic name is <prefix>.<database>.<table>. A name with exactly three segments is
# routed to its last segment; any other name is left unchanged.
TOPIC_PREFIX = "mysql"
ROUTED_TOPIC = r"([^.]+)\.([^.]+)\.([^.]+)"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")
_TIME_TYPES = ("timestamp", "timestamp_ntz")


@dataclass(frozen=True)
class Field:
    """A source table column, with its Spark SQL type and the constraints the source enforces."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    unique: bool = False

    @property
    def is_time(self) -> bool:
        return self.type in _TIME_TYPES

    @property
    def is_float(self) -> bool:
        return self.type in _FLOAT_TYPES

    @property
    def is_number(self) -> bool:
        return (
            self.is_float
            or self.type in _INTEGER_TYPES
            or self.type.startswith("decimal")
        )

    @property
    def digits(self) -> tuple[int, int] | None:
        """Precision and scale of a decimal column."""
        match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", self.type)
        return match and (int(match[1]), int(match[2]))

    @property
    def max_value(self) -> Decimal | None:
        """The maximum absolute value of a decimal column."""
        if not self.digits:
            return None
        precision, scale = self.digits
        return Decimal(f"{10**precision - 1}e-{scale}")


@dataclass(frozen=True)
class SourceTable:
    """A source database table with a single-column integer primary key."""

    database: str
    name: str
    fields: tuple[Field, ...]
    key: str = "id"

    def __post_init__(self) -> None:
        if self.key not in self.columns:
            raise ValueError(
                f"{self.name} has no column {self.key} to serve as its key"
            )
        if self.key != "id" and "id" in self.columns:
            raise ValueError(f"{self.name}: row images keep the name id for the key")

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> SourceTable:
        return cls(
            **{
                **settings,
                "fields": tuple(Field(**spec) for spec in settings["fields"]),
            }
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(f"`{col.name}` {col.type}" for col in self.fields)
        )

    @property
    def content(self) -> list[Field]:
        """All fields except the primary key and timestamp columns."""
        return [
            field
            for field in self.fields
            if field.name != self.key and not field.is_time
        ]

    @property
    def topic(self) -> str:
        full_topic = f"{TOPIC_PREFIX}.{self.database}.{self.name}"
        match = re.fullmatch(ROUTED_TOPIC, full_topic)
        return match[3] if match else full_topic


@dataclass(frozen=True)
class Task:
    """Configuration for loading a topic into a replica table.

    With no committed offset, `earliest` starts at the oldest message instead of after the latest.
    The table is flushed once `buffer_size` records are buffered, or else every `flush_interval`
    seconds. A backlog is read in batches sized to the cluster, unless `batch_limit` sets the size:
    in messages for a broker source, or in files for a file source.
    """

    task_name: str
    topic: str
    consumer_group: str
    table_name: str
    earliest: bool = False
    buffer_size: int = 1000
    flush_interval: int = 5
    batch_limit: int | None = None

    @classmethod
    def for_table(cls, table: SourceTable) -> Task:
        """Create a task that loads a table's entire topic into a replica table of the same name."""
        name = f"load-{table.name}"
        return cls(
            name, table.topic, consumer_group=name, table_name=table.name, earliest=True
        )


@dataclass(frozen=True)
class Target:
    """A replica table and the tasks that load it, using the lowest of each limit across tasks."""

    name: str
    tasks: tuple[Task, ...]

    def __str__(self) -> str:
        return f"table {self.name}"

    @property
    def topics(self) -> list[str]:
        return sorted({task.topic for task in self.tasks})

    @property
    def buffer_size(self) -> int:
        return max(min(task.buffer_size for task in self.tasks), 1)

    @property
    def flush_interval(self) -> int:
        return max(min(task.flush_interval for task in self.tasks), 1)

    @property
    def batch_limit(self) -> int | None:
        return min({task.batch_limit for task in self.tasks} - {None}, default=None)


def group_tasks_by_target(tasks: Iterable[Task]) -> list[Target]:
    tasks_by_table: dict[str, list[Task]] = {}
    for task in tasks:
        tasks_by_table.setdefault(task.table_name, []).append(task)
    return [
        Target(name, tuple(table_tasks)) for name, table_tasks in tasks_by_table.items()
    ]
