"""Live counts of changes per event-time window.

A watermark cannot bound the state: records can be arbitrarily late, and a single far-future
timestamp would advance the watermark past all other records. Instead, the stream is deduplicated
statefully and the counts are stored in tables that any batch can update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.operations import OP_COUNT_COLUMNS, op_flags
from rowtide.functions.times import HOUR_MS, MINUTE_MS, floor_to
from rowtide.operators.combine import make_sum_merge
from rowtide.schemas import DELETE, POSITION
from rowtide.sources.files import cached
from rowtide.sources.store import Store, Table
from rowtide.streaming.runner import LiveTable, CommitMetadata, deduplicate_stream


def _deduplicate_timestamped_changes(records: DataFrame) -> DataFrame:
    timestamped_df = records.filter(F.col("source_ts_ms") > 0)
    return deduplicate_stream(timestamped_df, (*POSITION, "op", "source_ts_ms"))


class OpCountsByHour(LiveTable):
    """Counts of creates, updates, deletes and snapshot reads per topic and event-time hour."""

    counts = Table(
        "op_counts",
        order_by=("topic", "hour_ms"),
        merge=make_sum_merge(*OP_COUNT_COLUMNS),
    )
    tables = {
        counts: ", ".join(
            [
                "topic string, hour_ms bigint",
                *(f"{name} bigint" for name in OP_COUNT_COLUMNS),
            ]
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_timestamped_changes(stream)

    def apply(self, store: Store, batch: DataFrame, marks: CommitMetadata) -> None:
        op_counts = (
            flag.cast("bigint").alias(name) for name, flag in op_flags().items()
        )
        counts_df = batch.select(
            "topic", floor_to("source_ts_ms", HOUR_MS).alias("hour_ms"), *op_counts
        )
        store.commit(add={self.counts: counts_df}, marks=marks)

    def result(self, store: Store) -> DataFrame:
        return store.read(self.counts)


class MassDeleteAlerts(LiveTable):
    """Sliding windows in which deletes reach `min_deletes` and exceed half of a topic's changes.

    Each window lasts `steps * step_ms` and slides by `step_ms`. Late records can raise or retract
    an alert.
    """

    windows = Table("windows")
    alerts = Table("alerts")
    tables = dict.fromkeys(
        (windows, alerts),
        "topic string, window_start_ms bigint, changes bigint, deletes bigint",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        step_ms: int = 5 * MINUTE_MS,
        steps: int = 2,
        min_deletes: int = 5,
    ) -> None:
        super().__init__(spark, path)
        self._step_ms = step_ms
        self._steps = steps
        self._min_deletes = min_deletes

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_timestamped_changes(stream)

    def apply(self, store: Store, batch: DataFrame, marks: CommitMetadata) -> None:
        latest_start = floor_to("source_ts_ms", self._step_ms)
        window_starts = F.array(
            *(latest_start - i * self._step_ms for i in range(self._steps))
        )
        counts_df = batch.select(
            "topic",
            F.explode(window_starts).alias("window_start_ms"),
            F.lit(1).cast("bigint").alias("changes"),
            (F.col("op") == DELETE).cast("bigint").alias("deletes"),
        )
        deletes = F.col("deletes")
        is_mass_delete = (deletes >= self._min_deletes) & (
            deletes * 2 > F.col("changes")
        )
        merged_df = make_sum_merge("changes", "deletes")(
            counts_df.unionByName(store.read(self.windows))
        )
        with cached(merged_df) as windows_df:
            tables = {
                self.windows: windows_df,
                self.alerts: windows_df.filter(is_mass_delete),
            }
            store.commit(replace=tables, marks=marks)

    def result(self, store: Store) -> DataFrame:
        return store.read(self.alerts)
