"""A whole replication, put together from one JSON settings file; see examples/settings.json."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.json import register_json_functions
from rowtide.functions.times import epoch_ms
from rowtide.operators.envelopes import get_accepted_records, validate_messages
from rowtide.operators.latest import get_latest_records
from rowtide.plans.current import register_views
from rowtide.settings import SourceTable, Task
from rowtide.sources.database import Database
from rowtide.sources.replica import CURRENT, HISTORY, QUARANTINE, Replica
from rowtide.sources.topics import FolderTopics, KafkaTopics, Topics
from rowtide.streaming import row_tables, topic_tables, window_tables
from rowtide.streaming.capture import Capture, Snapshot, SourceLog
from rowtide.streaming.loader import Loader
from rowtide.streaming.runner import LiveTable

# Live tables that can be enabled in the settings, grouped by input: raw messages or parsed records.
MESSAGE_TABLES = {
    "ingest_outcomes": topic_tables.IngestOutcomes,
    "distinct_messages": topic_tables.DistinctMessages,
    "silent_periods": topic_tables.SilentPeriods,
}
RECORD_TABLES = {
    "op_counts_by_hour": window_tables.OpCountsByHour,
    "mass_delete_alerts": window_tables.MassDeleteAlerts,
    "product_totals": row_tables.ProductTotals,
    "weight_intervals": row_tables.WeightIntervals,
    "edit_sessions": row_tables.EditSessions,
    "short_lived_rows": row_tables.ShortLivedRows,
}


@dataclass(frozen=True)
class Deployment:
    """Builds pipeline components from the settings. A job requires only the sections it uses."""

    spark: SparkSession
    settings: Mapping[str, Any]

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Deployment:
        """Load a JSON settings file, expanding `${NAME}` environment variables in string values."""
        return cls(
            spark, json.loads(Path(path).read_bytes(), object_hook=_expand_env_vars)
        )

    def tables(self) -> list[SourceTable]:
        return [
            SourceTable.from_settings(table)
            for table in self.settings.get("tables", [])
        ]

    def tasks(self) -> list[Task]:
        """Return the configured tasks, defaulting to one per source table."""
        configured_tasks = [Task(**task) for task in self.settings.get("tasks", [])]
        return configured_tasks or [Task.for_table(table) for table in self.tables()]

    def topics(self) -> Topics:
        section = self._section("topics")
        if "brokers" in section:
            return KafkaTopics(self.spark, **section)
        return FolderTopics(self.spark, **section).create()

    def replica(self) -> Replica:
        return Replica(self.spark, self._section("replica")["path"])

    def loader(self) -> Loader:
        options = dict(self._section("replica"))
        replica = Replica(self.spark, options.pop("path"))
        return Loader(self.topics(), replica, self.tasks(), **options)

    def database(self) -> Database:
        return Database(self.spark, **self._section("database"))

    def capture(self) -> Capture:
        section = self._section("capture")
        args = self.spark, section["path"], self.tables(), self.topics()
        return Capture(*args, recovers=section.get("recovers", True))

    def snapshot(self) -> Snapshot:
        """Load each table's full export using its configured reader options (Parquet or JDBC)."""
        section = self._section("capture")
        exports = {
            table: self.spark.read.load(**section["exports"][table.name])
            for table in self.tables()
        }
        return Snapshot(
            exports,
            epoch_ms(section["exported_at"]),
            section.get("exported_at_log_pos"),
        )

    def log(self) -> SourceLog | None:
        """Return the source's decoded change log, or None if no log is configured."""
        path = self._section("capture").get("log")
        return SourceLog.in_folder(self.spark, path, self.tables()) if path else None

    def live_tables(self) -> dict[str, LiveTable]:
        section = self.settings.get("live", {"tables": {}})
        registry = MESSAGE_TABLES | RECORD_TABLES
        if unknown := section["tables"].keys() - registry:
            raise ValueError(
                f"no live tables {sorted(unknown)}; there are {list(registry)}"
            )
        return {
            n: registry[n](self.spark, f"{section['path']}/{n}")
            for n in section["tables"]
        }

    def start_live_tables(self, follow: bool = True) -> list[StreamingQuery]:
        """Start a streaming query for each live table, reading from its configured topics."""
        section, queries = self._section("live"), []
        interval = (
            section.get("flush_interval", Task.flush_interval) if follow else None
        )
        for name, table in self.live_tables().items():
            stream = self.topics().stream(section["tables"][name])
            if name in RECORD_TABLES:
                stream = get_accepted_records(
                    validate_messages(stream), F.col("msg_time")
                )
            queries.append(table.start(stream, interval))
        return queries

    def register_views(self) -> None:
        """Register temp views for replica tables, `<name>_quarantine` tables and live tables."""
        register_json_functions(self.spark)
        for name, live_table in self.live_tables().items():
            if live_table.exists():
                live_table.read().createOrReplaceTempView(name)
        tables_by_topic = {table.topic: table for table in self.tables()}
        replica = self.replica()
        for name in {task.table_name for task in self.tasks()}:
            tasks = [task for task in self.tasks() if task.table_name == name]
            history_df = replica.read(HISTORY, tasks)
            has_current = all(replica.store(task).holds(CURRENT) for task in tasks)
            latest_df = (
                replica.read(CURRENT, tasks)
                if has_current
                else get_latest_records(history_df)
            )
            register_views(
                name, history_df, latest_df, tables_by_topic.get(tasks[0].topic)
            )
            replica.read(QUARANTINE, tasks).createOrReplaceTempView(
                f"`{name}_quarantine`"
            )

    def _section(self, name: str) -> Mapping[str, Any]:
        if name not in self.settings:
            raise ValueError(f'this job needs a "{name}" section in the settings')
        return self.settings[name]


def _expand_env_vars(section: dict[str, Any]) -> dict[str, Any]:
    def resolve_env_var(match: re.Match[str]) -> str:
        if match[1] not in os.environ:
            raise ValueError(f"the settings need the environment variable {match[1]}")
        return os.environ[match[1]]

    return {
        name: (
            re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
            if isinstance(value, str)
            else value
        )
        for name, value in section.items()
    }
