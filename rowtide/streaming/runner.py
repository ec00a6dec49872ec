"""Helpers to start and await micro-batch queries and to make batch replays idempotent."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import compress
from typing import Any, Generic, TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.session import configure, run_concurrently, unless_set
from rowtide.sources.files import write_noop, temporary_copies
from rowtide.sources.store import Store, Table

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]
Member = TypeVar("Member")

# How long a loader that has caught up waits before polling for new messages.
INGEST_INTERVAL_SECONDS = 0.2
_POLL_SECONDS = 1
# A query copies the session config on start. The lock guards the temporary overrides set for it.
_START_LOCK = threading.Lock()

# State without a watermark is unbounded, so it needs disk storage and changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_root: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Run `batch_handler` on each micro-batch, checkpointing under `checkpoint_root`.

    With an interval the query runs until stopped; otherwise it processes the available data and
    exits. Intermediate results are cleaned up after each batch so they do not accumulate.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_copies(batch.sparkSession):
            batch_handler(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{max(interval_seconds, 0) * 1000:.0f} milliseconds"
        )
    with _START_LOCK, unless_set(configure(stream.sparkSession), _STATE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{checkpoint_root}/_checkpoint"
        ).start()


def start_exactly_once_commits(
    stream: DataFrame,
    store_path: str,
    apply_batch: Callable[[Store, DataFrame, CommitMetadata], None],
    interval_seconds: int | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to a store exactly once.

    Spark can replay the last batch after a restart. `apply_batch` must write the metadata it
    receives in the same commit as its rows, so that a committed batch is detected and skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, store_path)
        committed_id = store.marks.get("batch", -1)
        if batch_id < committed_id:
            raise RuntimeError(
                f"{store_path} holds batch {committed_id}, which its checkpoint has lost"
            )
        if batch_id > committed_id:
            apply_batch(store, batch, {"batch": batch_id})
        else:
            # A stateful stream commits its state only when the batch is fully consumed.
            write_noop(batch)

    return start_foreach_batch(stream, store_path, process_batch, interval_seconds)


def await_all(
    queries: Iterable[StreamingQuery], stop_event: threading.Event | None = None
) -> None:
    """Wait for all queries to terminate, stopping them once `stop_event` is set.

    Failures are logged immediately and raised together after the remaining queries finish.
    """
    running, failures = list(queries), []
    while running:
        query = running.pop(0)
        try:
            if stop_event and stop_event.is_set():
                query.stop()
            elif not query.awaitTermination(_POLL_SECONDS):
                running.append(query)
        except StreamingQueryException as exc:
            log.error("query %s failed, %d go on: %s", query.id, len(running), exc)
            failures.append(exc)
    if failures:
        raise ExceptionGroup(f"{len(failures)} streaming queries failed", failures)


class FaultIsolatedRunner(Generic[Member]):
    """Runs each step concurrently for all members, excluding failed members from later steps.

    Failures are logged immediately and raised together when the `with` block exits.
    """

    def __init__(self, spark: SparkSession, members: Iterable[Member]) -> None:
        self.members = list(members)
        self._spark, self._failures = spark, []

    def __enter__(self) -> FaultIsolatedRunner[Member]:
        return self

    def __exit__(self, *_: object) -> None:
        if num_failed := len(self._failures):
            raise ExceptionGroup(
                f"{num_failed} of {num_failed + len(self.members)} failed",
                self._failures,
            )

    def each(self, step: Callable[[Member], None]) -> None:
        def try_step(member: Member) -> bool:
            try:
                step(member)
            except Exception as exc:
                log.error("%s failed, the others go on: %s", member, exc)
                exc.add_note(f"in {member}")
                self._failures.append(exc)
                return False
            return True

        succeeded = run_concurrently(self._spark, try_step, self.members)
        self.members = list(compress(self.members, succeeded))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `keys` once, in the first batch it appears, however late.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated message does not skew a single task.
    """
    timestamped_df = stream.select(*keys, F.current_timestamp().alias("batch_time"))
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped_df.groupBy(*keys)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class LiveTable(ABC):
    """A materialized view that is incrementally updated from a stream and survives restarts.

    The final result is independent of batch boundaries and arrival order, and late rows are never
    dropped. Subclasses declare their stored tables and DDL schemas in `tables`.
    """

    tables: Mapping[Table, str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def start(
        self, stream: DataFrame, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Create any missing tables and start the query, resuming from the last checkpoint."""
        schemas = {table: StructType.fromDDL(ddl) for table, ddl in self.tables.items()}
        Store(self.spark, self.path).create(schemas)
        return start_exactly_once_commits(
            self.prepare(stream), self.path, self.apply, interval_seconds
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def exists(self) -> bool:
        """Return whether the table has been initialized and can be read."""
        return Store(self.spark, self.path).version > 0

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.result(Store(self.spark, self.path))

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream to the rows and columns that `apply` needs."""

    @abstractmethod
    def apply(self, store: Store, batch: DataFrame, marks: CommitMetadata) -> None:
        """Commit one batch's changes atomically with the commit metadata in `marks`."""

    @abstractmethod
    def result(self, store: Store) -> DataFrame:
        """Read the result from the stored tables."""
