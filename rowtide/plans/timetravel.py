"""Time travel queries: point-in-time state, net changes, snapshots and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.images import extract_typed_columns
from rowtide.functions.json import parse_json
from rowtide.functions.times import DAY_MS, epoch_ms, floor_to
from rowtide.operators.intervals import as_of_join, build_state_intervals
from rowtide.operators.latest import (
    get_max_row_per_key,
    is_live,
    get_latest_records,
    live_records,
    latest_value,
    filter_by_topic,
)
from rowtide.operators.timeline import Timeline
from rowtide.schemas import CREATE, DELETE, RECORD_ORDER, ROW_KEY, INVALID_ID, UPDATE
from rowtide.settings import Field


def state_as_of(history: DataFrame, as_of_ms: int) -> DataFrame:
    """Return the live records as of a source timestamp, regardless of ingestion time."""
    return live_records(history.filter(F.col("source_ts_ms") <= as_of_ms))


def net_changes(history: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Return the net changes between two timestamps: at most one create, update or delete per row.

    Both states are computed in a single aggregation, so the history is read and shuffled once.
    """
    ts_ms = F.col("source_ts_ms")
    old = F.col("old_data")
    new = F.col("new_data")
    payload = F.when(is_live(), F.col("data"))
    states = (
        history.filter(ts_ms <= to_ms)
        .groupBy(*ROW_KEY)
        .agg(
            latest_value(payload, ts_ms <= from_ms).alias("old_data"),
            latest_value(payload).alias("new_data"),
        )
    )
    op = F.when(old.isNull(), CREATE).when(new.isNull(), DELETE).otherwise(UPDATE)
    return states.filter(~old.eqNullSafe(new)).select(
        *ROW_KEY, op.alias("op"), old, new
    )


def daily_live_row_counts(history: DataFrame) -> DataFrame:
    """Return end-of-day counts of live, added and removed rows per table for each day with changes.

    Only the latest record per key and day is shuffled, so both windows process one row per day.
    """
    with_day = history.withColumn("day_ms", floor_to("source_ts_ms", DAY_MS))
    live_flag = is_live().cast("int")
    key_window = Window.partitionBy(*ROW_KEY).orderBy("day_ms")
    topic_window = Window.partitionBy("topic").orderBy("day_ms")
    delta = live_flag - F.lag(live_flag, 1, 0).over(key_window)
    daily_counts = (
        get_latest_records(with_day, per=["day_ms"])
        .withColumn("step", delta)
        .groupBy("topic", "day_ms")
        .agg(
            F.count_if(F.col("step") > 0).alias("appeared"),
            F.count_if(F.col("step") < 0).alias("vanished"),
        )
    )
    row_count = F.sum(F.col("appeared") - F.col("vanished")).over(topic_window)
    return daily_counts.select(
        "topic", "day_ms", row_count.alias("live_rows"), "appeared", "vanished"
    )


def dated_snapshots(
    history: DataFrame, topic: str, fields: Sequence[Field], dates: Sequence[date]
) -> DataFrame:
    """Return a table's live rows as of the start of each date, in one pass over the history.

    Each record is assigned to the first snapshot date after its timestamp. The latest record per
    key and date stays valid until the next date that has a record for that key.
    """
    dates = sorted(dates)
    first_date = F.coalesce(
        *(F.when(F.col("source_ts_ms") < epoch_ms(day), day) for day in dates)
    )
    records = filter_by_topic(history, topic).filter(
        F.col("source_ts_ms") < epoch_ms(dates[-1])
    )
    latest = get_latest_records(
        records.withColumn("first_date", first_date), per=["first_date"]
    )
    parsed, image = parse_json(latest, "data")
    typed = parsed.select(
        "id",
        *extract_typed_columns(image, fields),
        "source_ts_ms",
        "first_date",
        "is_deleted",
    )
    next_date = F.lead("first_date").over(
        Window.partitionBy("id").orderBy("first_date")
    )
    intervals = typed.withColumn("next_date", next_date).filter(is_live())

    def is_valid_on(day: Column) -> Column:
        return (day >= intervals.first_date) & (
            intervals.next_date.isNull() | (day < intervals.next_date)
        )

    snapshot_date = F.explode(F.filter(F.lit(dates), is_valid_on)).alias(
        "snapshot_date"
    )
    return intervals.select(
        snapshot_date, "id", *(field.name for field in fields), "source_ts_ms"
    )


def version_states(
    history: DataFrame, topic: str, fields: Sequence[Field]
) -> DataFrame:
    """Return each row version's state: a `live` flag and its fields, which are null if deleted."""
    records = _records_with_valid_id(history, topic).withColumn(
        "data", F.when(is_live(), F.col("data"))
    )
    parsed, image = parse_json(records, "data")
    state_columns = is_live().alias("live"), *extract_typed_columns(image, fields)
    states = parsed.select("id", *RECORD_ORDER, *state_columns)
    return get_max_row_per_key(states, ["id", "source_ts_ms"], RECORD_ORDER).drop(
        *RECORD_ORDER[1:]
    )


def validity_intervals(
    history: DataFrame, topic: str, fields: Sequence[Field]
) -> DataFrame:
    """Return the SCD Type 2 intervals during which each row was live with unchanged `fields`."""
    names = [field.name for field in fields]
    timeline = Timeline(
        _records_with_valid_id(history, topic), ["id"], ["source_ts_ms"]
    )
    states = version_states(history, topic, fields)
    intervals = build_state_intervals(
        states, timeline, "source_ts_ms", ["live", *names]
    )
    is_current = F.col("valid_to_ms").isNull().alias("is_current")
    return intervals.filter("live").select(
        "id", "valid_from_ms", "valid_to_ms", is_current, *names
    )


def join_as_of(
    facts: DataFrame,
    join_key: str,
    time_column: str,
    history: DataFrame,
    topic: str,
    fields: Sequence[Field],
) -> DataFrame:
    """Join each fact on `join_key` to the row's state as of `time_column` (epoch milliseconds).

    `status` is live, deleted or unknown; `version_ms` is the version valid at that time.
    """
    states = version_states(history, topic, fields)
    versions = states.select(
        F.col("id").alias(join_key),
        F.col("source_ts_ms").alias(time_column),
        F.struct(*states.columns[1:]).alias("state"),
    )
    state = F.col("state")
    status = (
        F.when(state.isNull(), "unknown")
        .when(state["live"], "live")
        .otherwise("deleted")
    )
    version_keys = (
        _records_with_valid_id(history, topic)
        .select("id", "source_ts_ms")
        .toDF(join_key, time_column)
    )
    return as_of_join(
        facts, versions, [join_key], time_column, "state", like_versions=version_keys
    ).select(
        *facts.columns,
        status.alias("status"),
        state["source_ts_ms"].alias("version_ms"),
        *(state[field.name].alias(field.name) for field in fields),
    )


def _records_with_valid_id(history: DataFrame, topic: str) -> DataFrame:
    return filter_by_topic(history, topic).filter(F.col("id") != INVALID_ID)
