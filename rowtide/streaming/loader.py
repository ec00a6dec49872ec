"""Stream each task's topic into its replica table."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.operators.combine import union_by_name
from rowtide.operators.envelopes import CAPTURE_TIME, validate_messages
from rowtide.operators.latest import filter_by_topic
from rowtide.plans.offsets import (
    GROUP_PARTITION,
    count_from_start,
    last_commits,
    start_offsets,
)
from rowtide.schemas import POSITION
from rowtide.settings import Target, Task, group_tasks_by_target
from rowtide.sources.files import cached, materialize
from rowtide.sources.replica import (
    HISTORY,
    QUARANTINE,
    Replica,
    commit_messages,
    create_tables,
    filter_new_messages,
)
from rowtide.sources.store import Store, Table
from rowtide.sources.topics import Topics
from rowtide.streaming.buffers import FLUSH_COLUMNS, FLUSHES, Buffer, flush_buffer
from rowtide.streaming.clocks import Clock
from rowtide.streaming.positions import open_stream
from rowtide.streaming.runner import (
    INGEST_INTERVAL_SECONDS,
    FaultIsolatedRunner,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

# Committed offsets for each consumer group.
GROUP_COMMITS = Table("group_commits", merge=last_commits)


@dataclass(frozen=True)
class Loader:
    """Loads replica tables concurrently, with one streaming query per table.

    A batch's records, rejected messages and offsets are committed atomically, and messages already
    in a table are skipped. Records are therefore loaded exactly once, even after an interruption,
    a redelivery or a lost checkpoint. If a table fails, at startup or later, the others continue
    and the error is raised after they finish.
    """

    topics: Topics
    replica: Replica
    tasks: Sequence[Task]
    keep_current: bool = False
    version_field: str = CAPTURE_TIME

    def __post_init__(self) -> None:
        if not self.tasks:
            raise ValueError("the loader needs at least one task")

    def run(self, clock: Clock | None = None, commits: DataFrame | None = None) -> None:
        """Run continuously until `clock` stops, or load the current backlog if no clock is given.

        In continuous mode, messages are ingested as they arrive, and a table is flushed when its
        buffer fills or its timer expires. Each table resumes from its saved position. A table
        without one starts from its consumer groups' offsets in `commits`, if any.
        """
        starting_offsets = None if commits is None else self._group_starts(commits)
        if clock:
            self._serve(clock, starting_offsets)
        else:
            self.catch_up(starting_offsets)

    def catch_up(self, starting_offsets: DataFrame | None = None) -> None:
        """Flush any buffered records, then load the current backlog without buffering."""

        def load_target(target: Target) -> None:
            def write_batch(store: Store, validated_df: DataFrame) -> None:
                log.info(
                    "%s, batch: %s",
                    target.name,
                    commit_messages(store, validated_df).asDict(),
                )

            store = self._open(target)
            flush_buffer(store, int(time.time()), "catch-up")
            self._start(
                target, store, starting_offsets, write_batch, None
            ).awaitTermination()

        with FaultIsolatedRunner(
            self.replica.spark, group_tasks_by_target(self.tasks)
        ) as runner:
            runner.each(load_target)

    def resume(self, commits: DataFrame) -> DataFrame:
        """Resume from the consumer group offsets in `commits` and load the backlog.

        The new offsets are committed after all rows are written and supersede `commits` on later
        runs. Returns the start offset and number of messages read for each group and partition.
        """
        starting_offsets = self._group_starts(commits)
        self.catch_up(starting_offsets)
        new_commits = starting_offsets.select(
            *GROUP_PARTITION, "next_offset", F.now().alias("commit_time")
        )
        self.replica.positions().commit(add={GROUP_COMMITS: new_commits})
        return count_from_start(starting_offsets, self._positions_by_group())

    def _serve(self, clock: Clock, starting_offsets: DataFrame | None) -> None:
        buffers: dict[Target, Buffer] = {}
        queries: dict[Target, StreamingQuery] = {}

        def start_target(target: Target) -> None:
            store = self._open(target)
            store.create({FLUSHES: StructType.fromDDL(FLUSH_COLUMNS)})
            buffer = buffers[target] = Buffer(store, target, clock)
            queries[target] = self._start(
                target,
                store,
                starting_offsets,
                lambda _, df: buffer.take(df),
                INGEST_INTERVAL_SECONDS,
            )

        def poll_target(target: Target) -> None:
            if clock.waits_for_intake:
                queries[target].processAllAvailable()
            elif not queries[target].isActive:
                queries[target].awaitTermination()
            buffers[target].flush_if_due()

        def get_next_deadline() -> int | None:
            return min(
                {buffers[target].due for target in runner.members} - {None},
                default=None,
            )

        with FaultIsolatedRunner(
            self.replica.spark, group_tasks_by_target(self.tasks)
        ) as runner:
            try:
                runner.each(start_target)
                while runner.members and clock.advance(get_next_deadline()):
                    runner.each(poll_target)
            finally:
                for query in queries.values():
                    query.stop()

    def _open(self, target: Target) -> Store:
        store = self.replica.store(target.tasks[0])
        create_tables(store, self.keep_current)
        return store

    def _start(
        self,
        target: Target,
        store: Store,
        starting_offsets: DataFrame | None,
        write_batch: Callable[[Store, DataFrame], None],
        interval_seconds: float | None,
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, _: int) -> None:
            batch_store = Store(batch.sparkSession, store.path)
            with cached(
                validate_messages(
                    filter_new_messages(batch_store, batch), self.version_field
                )
            ) as validated_df:
                write_batch(batch_store, validated_df)

        messages, checkpoint_dir = open_stream(
            store, self.topics, target, starting_offsets, patience_seconds=1
        )
        return start_foreach_batch(
            messages, checkpoint_dir, process_batch, interval_seconds
        )

    def _group_starts(self, commits: DataFrame) -> DataFrame:
        offset_store = self.replica.positions()
        if offset_store.holds(GROUP_COMMITS):
            saved_commits = offset_store.read(GROUP_COMMITS)
            commits = commits.join(
                saved_commits, list(GROUP_PARTITION), "left_anti"
            ).unionByName(saved_commits)
        offset_ranges = self.topics.extents(sorted({task.topic for task in self.tasks}))
        return materialize(
            start_offsets(self.tasks, offset_ranges, commits), "start-offsets"
        )

    def _positions_by_group(self) -> DataFrame:
        """Return the positions each group has consumed. Any one of its tables has all of them."""
        group_tasks = {
            (task.consumer_group, task.topic): task for task in self.tasks
        }.values()
        return union_by_name(
            filter_by_topic(self.replica.store(task).read(table), task.topic).select(
                F.lit(task.consumer_group).alias("consumer_group"), *POSITION
            )
            for task in group_tasks
            for table in (HISTORY, QUARANTINE)
        )
