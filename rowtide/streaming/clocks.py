"""Clocks that drive the loader's flush timers, using wall-clock or simulated replay time."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from typing import Protocol

from pyspark.sql import Column, DataFrame

from rowtide.schemas import MESSAGE_SCHEMA
from rowtide.session import new_scratch_dir
from rowtide.sources.files import Folder, write_parquet
from rowtide.sources.topics import FolderTopics


class Clock(Protocol):
    """A clock with one-second resolution.

    If `waits_for_intake` is set, it advances only after all available messages are ingested.
    """

    waits_for_intake: bool

    def now(self) -> int:
        """Return the current time in seconds."""

    def advance(self, next_deadline: int | None) -> bool:
        """Advance no further than the next flush deadline. Return False if it is time to stop."""


class WallClock:
    """Wall-clock time in epoch seconds. Runs until `stop_event` is set."""

    waits_for_intake = False

    def __init__(self, stop_event: threading.Event) -> None:
        self._stop = stop_event

    def now(self) -> int:
        return int(time.time())

    def advance(self, next_deadline: int | None) -> bool:
        return not self._stop.wait(1 - time.time() % 1)


class ReplayClock:
    """Simulated clock that delivers each recorded message to `topics` at its 1-based `second`.

    Use it to evaluate flush settings against real traffic. It skips idle periods and stops once
    all messages are delivered and no flush is pending.
    """

    waits_for_intake = True

    def __init__(self, messages: DataFrame, second: Column) -> None:
        spark = messages.sparkSession
        self._waiting = Folder(spark, new_scratch_dir(spark, "recorded"))
        self._delivered = Folder(spark, new_scratch_dir(spark, "replayed"))
        scheduled_df = messages.select(*MESSAGE_SCHEMA.names, second.alias("second"))
        write_parquet(scheduled_df, self._waiting.path, partition_by=["second"])
        self.topics = FolderTopics(spark, self._delivered.path, nested=True).create()
        self._second = 0

    def now(self) -> int:
        return self._second

    def advance(self, next_deadline: int | None) -> bool:
        arrival_times = set(self._arrivals())
        if not (pending_times := (arrival_times | {next_deadline}) - {None}):
            return False
        self._second = min(pending_times)
        if self._second in arrival_times:
            partition_path = f"{self._waiting.path}/second={self._second}"
            self._delivered.take_in(partition_path, f"delivery-{self._second}")
        return True

    def _arrivals(self) -> Iterator[int]:
        return (int(name.removeprefix("second=")) for name in self._waiting.names())
