"""Buffer a table's records until a size threshold or flush deadline is reached."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.combine import create_empty_df, union_by_name
from rowtide.operators.envelopes import get_accepted_records
from rowtide.schemas import RECORD_SCHEMA
from rowtide.settings import Target
from rowtide.sources.replica import (
    count_outcomes,
    position_and_quarantine_additions,
    record_additions,
)
from rowtide.sources.store import Store, Table
from rowtide.streaming.clocks import Clock

log = logging.getLogger(__name__)

# Accepted records not yet visible to readers. The row count is always below the buffer size.
BUFFER = Table("buffer")
# One row per flush, with its `flush_second`, `reason` and `row_count`.
FLUSHES = Table("flushes")
FLUSH_COLUMNS = "flush_second bigint, reason string, row_count bigint"
_FLUSH_DUE_KEY = "buffer due at"


class Buffer:
    """Write buffer for a replica table, persisted in the table's store to survive restarts.

    A batch that fills the buffer is written directly to the table, regardless of its size.
    Otherwise, records are buffered until the next multiple of the flush interval.
    """

    def __init__(self, store: Store, target: Target, clock: Clock) -> None:
        self._store = store
        self._target = target
        self._clock = clock
        self._writing = threading.Lock()

    @property
    def due(self) -> int | None:
        """The flush deadline in clock seconds, or None if the buffer is empty."""
        return self._store.marks.get(_FLUSH_DUE_KEY)

    def take(self, validated_df: DataFrame) -> None:
        """Ingest new, validated messages in a single commit."""
        outcomes = count_outcomes(validated_df)
        with self._writing:
            store = self._store = Store(validated_df.sparkSession, self._store.path)
            additions = position_and_quarantine_additions(validated_df, outcomes)
            now = self._clock.now()
            records = get_accepted_records(validated_df)
            pending_count = store.stored_rows(BUFFER) + outcomes.accepted
            deadline = (
                now + -now % self._target.flush_interval
                if self.due is None
                else self.due
            )
            if not outcomes.accepted:
                store.commit(add=additions)
            elif pending_count >= self._target.buffer_size:
                _flush(store, now, "size", pending_count, [records], additions)
            elif now >= deadline:
                _flush(store, now, "timer", pending_count, [records], additions)
            else:
                store.commit(
                    add=additions | {BUFFER: records}, marks={_FLUSH_DUE_KEY: deadline}
                )
        log.info("%s took in %s", self._target.name, outcomes.asDict())

    def flush_if_due(self) -> None:
        """Flush if the deadline is reached. Skipped during ingestion, which checks it itself."""
        if self._writing.acquire(blocking=False):
            try:
                if self.due is not None and self.due <= (now := self._clock.now()):
                    flush_buffer(self._store, now, "timer")
            finally:
                self._writing.release()


def flush_buffer(store: Store, flush_second: int, reason: str) -> None:
    """Flush any buffered records to the store's tables."""
    if store.has_rows(BUFFER):
        _flush(store, flush_second, reason, store.stored_rows(BUFFER), [], {})


def _flush(
    store: Store,
    flush_second: int,
    reason: str,
    row_count: int,
    incoming_dfs: Sequence[DataFrame],
    additions: dict[Table, DataFrame],
) -> None:
    buffered_dfs = [store.read(BUFFER)] if store.has_rows(BUFFER) else []
    flush_time = F.timestamp_seconds(F.lit(flush_second))
    records = union_by_name([*incoming_dfs, *buffered_dfs]).withColumn(
        "_ingestion_time", flush_time
    )
    flush_entry = F.struct(F.lit(flush_second), F.lit(reason), F.lit(row_count)).cast(
        f"struct<{FLUSH_COLUMNS}>"
    )
    flush_log_df = store.spark.range(1, numPartitions=1).select(
        F.inline(F.array(flush_entry))
    )
    store.commit(
        add=additions | record_additions(store, records) | {FLUSHES: flush_log_df},
        replace=(
            {BUFFER: create_empty_df(store.spark, RECORD_SCHEMA)}
            if buffered_dfs
            else {}
        ),
        marks={_FLUSH_DUE_KEY: None},
    )
    log.info("flushed %d records to %s by %s", row_count, store.path, reason)
