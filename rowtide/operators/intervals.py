"""Per-key time interval operators: state intervals, sessionization, overlaps and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import floor_to
from rowtide.operators.skew import salt_hash
from rowtide.operators.timeline import (
    Scan,
    Timeline,
    count_before,
    last_before,
    next_value,
)
from rowtide.sources.files import materialize

# An interval's overlap matches are expanded in chunks of this size to spread them across tasks.
_PARTNERS_PER_PORTION = 10_000


def build_state_intervals(
    events_df: DataFrame, timeline: Timeline, time: str, state: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive equal states into intervals; expects one row per key and time.

    Returns the keys, `valid_from_ms`, the exclusive `valid_to_ms` (null for the last interval) and
    the `state` columns, which are compared with null-safe equality.
    """
    current_state = F.struct(*state)

    def build_intervals(df: DataFrame, scan: Scan) -> DataFrame:
        lagged_df = scan(df, was=last_before(current_state))
        changes_df = lagged_df.filter(~current_state.eqNullSafe(F.col("was"))).drop(
            "was"
        )
        return scan(changes_df, valid_to_ms=next_value(F.col(time)))

    return timeline.apply(
        events_df.select(*timeline.keys, time, *state), build_intervals
    ).select(*timeline.keys, F.col(time).alias("valid_from_ms"), "valid_to_ms", *state)


def merge_sessions(
    spans_df: DataFrame, keys: Sequence[str], gap_ms: int, weight: str
) -> DataFrame:
    """Merge each key's spans (`start_ms` to `end_ms`) that are at most `gap_ms` apart.

    Spans can be single events or existing sessions, so sessions can be built incrementally.
    Spans that start in the same `gap_ms` time bucket always share a session and are pre-aggregated
    before the shuffle, which reduces even a hot key to one row per bucket.
    """
    start = F.col("start_ms")
    aggregates = (F.min(start).alias("start_ms"), F.max("end_ms").alias("end_ms"))
    aggregates += (F.sum(weight).alias(weight),)
    buckets_df = spans_df.groupBy(*keys, floor_to(start, gap_ms).alias("stretch")).agg(
        *aggregates
    )
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn("opens", start - prev_max_end > gap_ms)
    sessionized_df = flagged_df.withColumn("session", F.count_if("opens").over(window))
    return sessionized_df.groupBy(*keys, "session").agg(*aggregates).drop("session")


def as_of_join(
    facts_df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    like_versions: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the `value` of its key's latest version at or before its `time`, or null.

    `versions` has one row per key and time. Facts and versions are sorted into one timeline, so the
    cost per key is the sum of their row counts, not the product as in a range join. If `versions`
    is expensive to compute, pass `like_versions`, a materialized table of keys and times, to use
    for hot key detection instead.
    """
    is_joinable = F.lit(True)
    for name in (*keys, time):
        is_joinable &= F.col(name).isNotNull()
    # Versions sort before facts at the same time; the salt lets those facts span partitions.
    tiebreaker = F.abs(salt_hash(*facts_df.columns).cast("bigint")) + 1
    salted_facts_df = facts_df.filter(is_joinable).withColumn("_turn", tiebreaker)

    def union_with_facts(df: DataFrame) -> DataFrame:
        return salted_facts_df.unionByName(
            df.withColumn("_turn", F.lit(0)), allowMissingColumns=True
        )

    version_keys_df = (versions if like_versions is None else like_versions).select(
        *keys, time
    )
    filled_df = Timeline(union_with_facts(version_keys_df), keys, [time, "_turn"]).scan(
        union_with_facts(versions.select(*keys, time, value)),
        _found=last_before(F.col(value)),
    )
    joined_df = filled_df.filter(F.col("_turn") > 0).select(
        *facts_df.columns, F.col("_found").alias(value)
    )
    return joined_df.unionByName(
        facts_df.filter(~is_joinable), allowMissingColumns=True
    )


def find_overlapping_pairs(intervals_df: DataFrame, key: str, owner: str) -> DataFrame:
    """Find pairs of intervals with the same key that overlap by at least one millisecond.

    Intervals run from `valid_from_ms` to the exclusive `valid_to_ms` (null if open-ended) and are
    identified by their start and integer `owner`. Returns `key` and the structs `earlier` and
    `later`. Each key's intervals are ranked by start, and each is joined only to the subsequent
    ranks that start before it ends, so non-overlapping pairs are never generated.
    """
    ranked_df = materialize(
        _with_overlap_range(intervals_df, key, owner), "ranked-intervals"
    )
    first_rank = F.col("number") + 1
    last_rank = F.col("last_partner")
    chunk_start = F.col("portion")
    chunk_ranks = F.sequence(
        chunk_start, F.least(last_rank, chunk_start + _PARTNERS_PER_PORTION - 1)
    )
    earlier_df = (
        ranked_df.filter(first_rank <= last_rank)
        .withColumn(
            "portion",
            F.explode(F.sequence(first_rank, last_rank, F.lit(_PARTNERS_PER_PORTION))),
        )
        .repartition(key, "number", "portion")
        .select(
            key,
            F.col("interval").alias("earlier"),
            F.explode(chunk_ranks).alias("number"),
        )
    )
    later_df = ranked_df.select(key, "number", F.col("interval").alias("later"))
    return earlier_df.join(later_df, [key, "number"]).drop("number")


def _with_overlap_range(intervals_df: DataFrame, key: str, owner: str) -> DataFrame:
    """Rank each key's intervals by start and find the last rank that starts before each one ends."""
    end = F.col("valid_to_ms")
    # On ties, an end sorts before a start, except for the end of an open-ended interval.
    endpoints = F.array(
        F.struct(F.col("valid_from_ms").alias("at"), F.lit(1).alias("turn")),
        F.struct(
            F.coalesce(end, F.lit(2**63 - 1)).alias("at"),
            F.when(end.isNull(), 2).otherwise(0).alias("turn"),
        ),
    )
    interval = F.struct(owner, "valid_from_ms", "valid_to_ms").alias("interval")
    endpoints_df = materialize(intervals_df, "intervals").select(
        key, interval, F.inline(endpoints)
    )
    is_start = F.col("turn") == 1
    timeline = Timeline(endpoints_df, [key], ["at", "turn", f"interval.{owner}"])
    return (
        timeline.scan(endpoints_df, started=count_before(is_start))
        .groupBy(key, "interval")
        .agg(
            F.min("started").alias("number"),
            (F.max("started") - 1).alias("last_partner"),
        )
    )
