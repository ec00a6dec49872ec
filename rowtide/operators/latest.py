"""Select rows per key: the latest record, the first delivery or the top N.

Spark plans a filter on `row_number` with a partial group limit before the shuffle, so each input
task emits at most the requested number of rows per key. A hot key with a third of all rows costs no
more than any other, and columns that the caller drops are pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.schemas import POSITION, RECORD_ORDER, ROW_KEY


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each key's first `limit` rows by `order_by`, numbered from 1 in `rank_no`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return get_top_n_per_key(df, keys, [F.desc(name) for name in order_by], 1).drop(
        "rank_no"
    )


def get_latest_records(history_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each source row's latest record, including deletes; `per` adds grouping columns."""
    return get_max_row_per_key(history_df, (*ROW_KEY, *per), RECORD_ORDER)


def filter_by_topic(df: DataFrame, *topics: str) -> DataFrame:
    """Filter records or messages to the given topics."""
    return df.filter(F.col("topic").isin(*topics))


def get_latest_for_topic(history_df: DataFrame, topic: str) -> DataFrame:
    """Return a topic's latest records, partitioned by id only so a join on id avoids a shuffle."""
    return get_max_row_per_key(filter_by_topic(history_df, topic), ["id"], RECORD_ORDER)


def live_records(history_df: DataFrame, topic: str | None = None) -> DataFrame:
    """Return the latest record of each non-deleted source row, for one topic or all topics.

    Deletes are filtered out after selecting the latest record; otherwise deleted rows would reappear.
    """
    latest_df = (
        get_latest_records(history_df)
        if topic is None
        else get_latest_for_topic(history_df, topic)
    )
    return latest_df.filter(is_live())


def deduplicate_deliveries(history_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages, keeping the earliest ingested copy of each."""
    return get_top_n_per_key(history_df, POSITION, ["_ingestion_time"], 1).drop(
        "rank_no"
    )


def distinct_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by position, assuming that duplicates are identical."""
    return get_top_n_per_key(messages_df, POSITION, ["msg_offset"], 1).drop("rank_no")


def is_live() -> Column:
    """Return a predicate that is true for records that are not deletes."""
    return F.col("is_deleted") == 0


def latest_value(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate to the `value` of a group's latest record, optionally filtered by `where`."""
    sort_key = F.struct(*RECORD_ORDER)
    return F.max_by(value, sort_key if where is None else F.when(where, sort_key))
