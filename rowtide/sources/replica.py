"""Replica table definitions and exactly-once writes of message batches."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from rowtide.functions.constraints import any_of
from rowtide.operators.combine import union_by_name
from rowtide.operators.envelopes import get_accepted_records, get_rejected_messages
from rowtide.operators.latest import distinct_messages, get_max_row_per_key
from rowtide.schemas import (
    CHANGE_ORDER,
    PARTITION,
    POSITION,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    ROW_KEY,
    INVALID_ID,
)
from rowtide.settings import Task
from rowtide.sources.files import folder_name
from rowtide.sources.store import Store, Table

# Maximum number of offset ranges pushed down to the file scan when checking for redeliveries.
_SEARCH_RANGES = 32


def _latest_per_key(records: DataFrame) -> DataFrame:
    return get_max_row_per_key(
        records, ROW_KEY, (*CHANGE_ORDER, "_from_topic", "_ingestion_time")
    )


def _max_offset_per_partition(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*PARTITION).agg(F.max("msg_offset").alias("msg_offset"))


# All accepted changes, sorted for efficient lookups by id.
HISTORY = Table("history", partition_by=("topic",), order_by=("id", "_ingestion_time"))
# The latest record per key. Tombstones are kept so that a late older change cannot undo a delete.
CURRENT = Table(
    "current",
    partition_by=("topic",),
    order_by=("id",),
    merge=_latest_per_key,
    key=ROW_KEY,
    bucketed=True,
)
QUARANTINE = Table("quarantine")
# The highest ingested offset per partition, and all positions to deduplicate out-of-order offsets.
LAST_OFFSETS = Table("last_offsets", merge=_max_offset_per_partition)
POSITIONS = Table("positions", order_by=POSITION)

_FIELDS_WITHOUT_RAW_MESSAGE = [
    field for field in RECORD_SCHEMA if field.name != "_raw_message"
]
SCHEMAS = {
    HISTORY: RECORD_SCHEMA,
    CURRENT: StructType(
        [*_FIELDS_WITHOUT_RAW_MESSAGE, StructField("_from_topic", BooleanType())]
    ),
    QUARANTINE: QUARANTINE_SCHEMA,
}


@dataclass(frozen=True)
class Replica:
    """The replica's root directory, with one store per table to isolate failures."""

    spark: SparkSession
    path: str

    def store_path(self, task: Task) -> str:
        return f"{self.path}/{folder_name('table', task.table_name)}"

    def store(self, task: Task) -> Store:
        return Store(self.spark, self.store_path(task))

    def positions(self) -> Store:
        """Open the store that tracks consumer group offsets."""
        return Store(self.spark, f"{self.path}/positions")

    def read(self, table: Table, tasks: Iterable[Task]) -> DataFrame:
        """Union `table` across the stores of all `tasks`, adding a `table_name` column."""
        return union_by_name(
            self.store(task)
            .read(table)
            .select(F.lit(task.table_name).alias("table_name"), "*")
            for task in {self.store_path(task): task for task in tasks}.values()
        )


def to_current_schema(records: DataFrame, from_topic: bool = True) -> DataFrame:
    """Project records to the `CURRENT` schema. On a tie, topic records override imported ones."""
    return records.withColumn("_from_topic", F.lit(from_topic)).select(
        SCHEMAS[CURRENT].names
    )


def create_tables(store: Store, keep_current: bool) -> None:
    """Create missing tables, backfilling the current table from history if it is added later."""
    if keep_current and store.has_rows(HISTORY) and not store.holds(CURRENT):
        store.commit(add={CURRENT: to_current_schema(store.read(HISTORY))})
    store.create(
        {table: SCHEMAS[table] for table in SCHEMAS if keep_current or table != CURRENT}
    )


def position_additions(messages: DataFrame) -> dict[Table, DataFrame]:
    """Return the rows to append per table so that `stored_positions` finds these new messages."""
    return dict.fromkeys((LAST_OFFSETS, POSITIONS), messages.select(*POSITION))


def stored_positions(store: Store, batch_df: DataFrame) -> DataFrame:
    """Return the already ingested positions that the batch might duplicate.

    A message past its partition's last stored offset is always new, so a topic consumed in order
    needs no `POSITIONS` lookup. Otherwise, only offset ranges that may overlap are scanned.
    """
    empty_df = batch_df.select(*POSITION).limit(0)
    if not store.has_rows(LAST_OFFSETS):
        return empty_df
    partition = F.col("msg_partition")
    offset = F.col("msg_offset")
    last_offsets_df = store.lookup(LAST_OFFSETS).withColumnRenamed(
        "msg_offset", "last_offset"
    )
    ranges = (
        batch_df.join(last_offsets_df, list(PARTITION))
        .filter(offset <= F.col("last_offset"))
        .groupBy(F.pmod(partition, F.lit(_SEARCH_RANGES)))
        .agg(F.min(partition), F.max(partition), F.min(offset), F.max(offset))
        .collect()
    )
    if not ranges:
        return empty_df
    in_range = any_of(
        partition.between(*row[1:3]) & offset.between(*row[3:]) for row in ranges
    )
    return store.read(POSITIONS).filter(in_range)


def filter_new_messages(store: Store, messages: DataFrame) -> DataFrame:
    """Deduplicate messages and drop those the store has already accepted or rejected."""
    stored_df = stored_positions(store, messages)
    return distinct_messages(messages).join(stored_df, list(POSITION), "left_anti")


def count_outcomes(validated_df: DataFrame) -> Row:
    """Count `accepted` messages, those of them `without_id`, and `rejected` messages."""
    is_accepted = F.col("reason").isNull()
    return validated_df.agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(is_accepted & (F.col("id") == INVALID_ID)).alias("without_id"),
        F.count("reason").alias("rejected"),
    ).first()


def position_and_quarantine_additions(
    validated_df: DataFrame, counts: Row
) -> dict[Table, DataFrame]:
    """Return the position and quarantine rows to append for new messages, keyed by table."""
    rejected = (
        {QUARANTINE: get_rejected_messages(validated_df)} if counts.rejected else {}
    )
    return (
        rejected | position_additions(validated_df)
        if counts.accepted or counts.rejected
        else {}
    )


def commit_messages(store: Store, validated_df: DataFrame) -> Row:
    """Write new validated messages, if any, in one commit and return their `count_outcomes`."""
    counts = count_outcomes(validated_df)
    records = (
        record_additions(store, get_accepted_records(validated_df))
        if counts.accepted
        else {}
    )
    store.commit(add=records | position_and_quarantine_additions(validated_df, counts))
    return counts


def filter_new_rejections(store: Store, validated_df: DataFrame) -> DataFrame:
    """Return the deduplicated rejected messages that are not yet quarantined."""
    rejected_df = distinct_messages(get_rejected_messages(validated_df))
    if not store.has_rows(QUARANTINE):
        return rejected_df
    return rejected_df.join(store.read(QUARANTINE), list(POSITION), "left_anti")


def import_history(store: Store, history_df: DataFrame) -> None:
    """Backfill a store from existing records if its history table is empty."""
    if not store.has_rows(HISTORY):
        create_tables(store, keep_current=False)
        store.commit(
            add=record_additions(store, history_df) | position_additions(history_df)
        )


def record_additions(store: Store, records: DataFrame) -> dict[Table, DataFrame]:
    """Return the rows to add to the history table and, if it exists, the current table."""
    current_additions = (
        {CURRENT: to_current_schema(records)} if store.holds(CURRENT) else {}
    )
    return {HISTORY: records.select(RECORD_SCHEMA.names), **current_additions}
