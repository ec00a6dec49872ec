"""Change data capture job: publish a snapshot if needed, then tail the source log."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.times import instant
from rowtide.operators.latest import get_max_row_per_key
from rowtide.plans.capture import (
    filter_captured_changes,
    build_log_messages,
    to_row_states,
    build_snapshot_messages,
    build_inferred_deletes,
)
from rowtide.schemas import ROW_KEY, log_schema
from rowtide.session import run_concurrently
from rowtide.settings import SourceTable
from rowtide.sources.files import stream_files
from rowtide.sources.store import Store, Table
from rowtide.sources.topics import Topics, with_batch_metadata
from rowtide.streaming.clocks import WallClock
from rowtide.streaming.loader import Loader
from rowtide.streaming.runner import (
    CommitMetadata,
    await_all,
    start_exactly_once_commits,
)

log = logging.getLogger(__name__)


def _latest_per_key(states: DataFrame) -> DataFrame:
    return get_max_row_per_key(
        states, ROW_KEY, ("msg_time", "msg_partition", "msg_offset")
    )


# The latest published message per row, used to infer deletes from a later snapshot.
PUBLISHED = Table(
    "published", order_by=ROW_KEY, merge=_latest_per_key, key=ROW_KEY, bucketed=True
)


class PositionLostError(RuntimeError):
    """Raised when the saved log position has been purged and capture cannot recover."""


@dataclass(frozen=True)
class Snapshot:
    """Full point-in-time table exports, with the matching log position if the source gave one."""

    exports: Mapping[SourceTable, DataFrame]
    taken_ms: int
    log_pos: int | None = None


@dataclass(frozen=True)
class SourceLog:
    """Decoded log rows: `held` has those currently retained; `stream` also has all later ones."""

    held: DataFrame
    stream: DataFrame

    @classmethod
    def in_folder(
        cls, spark: SparkSession, path: str, tables: Sequence[SourceTable]
    ) -> SourceLog:
        schema = log_schema(tables)
        return cls(
            spark.read.schema(schema).parquet(path), stream_files(spark, path, schema)
        )


@dataclass(frozen=True)
class Capture:
    """Publishes changes from `tables` and checkpoints its progress under `path`.

    If `recovers` is set, it also stores the latest message per row, which is needed to recover
    from a purged log position.
    """

    spark: SparkSession
    path: str
    tables: Sequence[SourceTable]
    topics: Topics
    poll_seconds: int = 1
    recovers: bool = False

    def progress(self) -> dict[str, int]:
        """Return the saved `snapshot_ms` and `published`, `skipped` and `positions_lost` totals.

        `log_pos` is the last position read for a captured table, `read_to` the last for any table.
        """
        return Store(self.spark, self.path).marks

    def run(
        self,
        snapshot: Snapshot,
        source_log: SourceLog | None,
        stop_event: threading.Event | None = None,
    ) -> None:
        """Tail the log until `stop_event` is set, or to the end of the log if no event is given.

        The snapshot is published first if there is no saved position or the log was purged past
        it. Deletes are then emitted for rows removed in the meantime. The new position is
        committed last, and an interrupted attempt is retried with the same message positions.
        """
        store = Store(self.spark, self.path)
        if not store.marks or (
            source_log and self._has_lost(store, source_log, snapshot)
        ):
            self._publish_snapshot(store, snapshot, source_log)
        if source_log:
            await_all(
                [self.start(source_log.stream, follow=stop_event is not None)],
                stop_event,
            )

    def start(self, log_rows: DataFrame, follow: bool = True) -> StreamingQuery:
        """Publish a stream of log rows, skipping those already covered by the snapshot."""
        if (snapshot_ms := self.progress().get("snapshot_ms")) is not None:
            log_rows = log_rows.filter(F.col("commit_time") >= instant(snapshot_ms))
        interval = self.poll_seconds if follow else None
        return start_exactly_once_commits(
            log_rows, self.path, self._publish_changes, interval
        )

    def _has_lost(
        self, store: Store, source_log: SourceLog, snapshot: Snapshot
    ) -> bool:
        if (saved_pos := store.marks.get("read_to")) is None:
            return False
        [oldest_pos] = source_log.held.agg(F.min("log_pos")).first()
        has_newer_snapshot = snapshot.taken_ms > store.marks["read_to_ms"]
        # An empty log may just be idle, so treat it as purged only if a newer snapshot exists.
        if not (
            has_newer_snapshot if oldest_pos is None else oldest_pos > saved_pos + 1
        ):
            return False
        log.warning(
            "log position %d is purged; the log now begins at %s", saved_pos, oldest_pos
        )
        if not (self.recovers and has_newer_snapshot):
            requirement = (
                "exports newer than that"
                if self.recovers
                else "a capture that recovers"
            )
            raise PositionLostError(
                f"log position {saved_pos} is purged; going on needs {requirement}"
            )
        return True

    def _publish_snapshot(
        self, store: Store, snapshot: Snapshot, source_log: SourceLog | None
    ) -> None:
        snapshot_ms = snapshot.taken_ms
        label = f"snapshot at {snapshot.taken_ms}"
        messages = with_batch_metadata(
            build_snapshot_messages(snapshot.exports, snapshot_ms), label
        )
        delete_states = {}
        if self.recovers:
            # Commit row states before publishing, so rows from an interrupted attempt are tracked.
            store.commit(add=self._noted(messages))
            deletes = build_inferred_deletes(
                store.read(PUBLISHED), snapshot.exports, snapshot_ms
            )
            deletes = with_batch_metadata(deletes, label)
            messages = messages.unionByName(deletes)
            delete_states = self._noted(deletes)
        self.topics.publish(messages)
        metadata = {
            "snapshot_ms": snapshot_ms,
            "read_to": _resume_position(snapshot, source_log),
            "read_to_ms": snapshot_ms,
            "positions_lost": store.marks.get("positions_lost", 0) + bool(store.marks),
        }
        store.commit(add=delete_states, marks=metadata)

    def _publish_changes(
        self, store: Store, log_rows: DataFrame, metadata: CommitMetadata
    ) -> None:
        def high_water_mark(name: str, value: Column) -> Column:
            return F.greatest(F.max(value), F.lit(store.marks.get(name))).alias(name)

        read_observation = Observation()
        capture_observation = Observation()
        position = F.col("log_pos")
        commit_ms = F.unix_millis("commit_time")
        observed_df = log_rows.observe(
            read_observation,
            high_water_mark("read_to", position),
            high_water_mark("read_to_ms", commit_ms),
        )
        captured_df = filter_captured_changes(observed_df, self.tables).observe(
            capture_observation,
            F.coalesce(F.sum(F.array_size("ops")), F.lit(0)).alias("published"),
            F.count_if(F.col("ops").isNull()).alias("skipped"),
            high_water_mark("log_pos", position),
        )
        self.topics.publish(build_log_messages(captured_df, self.tables))
        metrics = capture_observation.get
        totals = {
            name: store.marks.get(name, 0) + metrics[name]
            for name in ("published", "skipped")
        }
        row_states = self._noted(
            build_log_messages(
                filter_captured_changes(log_rows, self.tables), self.tables
            )
        )
        store.commit(
            add=row_states,
            marks={**metadata, **read_observation.get, **metrics, **totals},
        )
        log.info(
            "up to %(log_pos)s: %(published)d published, %(skipped)d skipped", metrics
        )

    def _noted(self, messages: DataFrame) -> dict[Table, DataFrame]:
        return {PUBLISHED: to_row_states(messages)} if self.recovers else {}


def replicate(
    capture: Capture,
    loader: Loader,
    snapshot: Snapshot,
    source_log: SourceLog | None = None,
    stop_event: threading.Event | None = None,
) -> None:
    """Run the source-to-replica pipeline, resuming each stage from its saved position.

    Both stages run concurrently until `stop_event` is set, and a failure in either sets it. If no
    event is given, the call returns once the replica has caught up with the source log.
    """
    if stop_event is None:
        capture.run(snapshot, source_log)
        loader.run()
        return

    def run_stage(stage: Callable[[], None]) -> None:
        try:
            stage()
        except Exception:
            stop_event.set()
            raise

    stages = lambda: capture.run(snapshot, source_log, stop_event), lambda: loader.run(
        WallClock(stop_event)
    )
    run_concurrently(capture.spark, run_stage, stages)


def _resume_position(snapshot: Snapshot, source_log: SourceLog | None) -> int | None:
    """Return the log position to resume from.

    Prefer the snapshot's own position, then the last before the snapshot, then the oldest retained.
    """
    if snapshot.log_pos is not None or not source_log:
        return snapshot.log_pos
    pre_snapshot_pos = F.when(
        F.col("commit_time") < instant(snapshot.taken_ms), F.col("log_pos")
    )
    return source_log.held.agg(
        F.coalesce(F.max(pre_snapshot_pos), F.min("log_pos"))
    ).first()[0]
