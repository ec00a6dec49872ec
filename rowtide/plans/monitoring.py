"""Replication monitoring metrics: flushes, lag, volume, hot keys and partition skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.text import digest
from rowtide.functions.times import HOUR_MS, floor_to, ms_between
from rowtide.operators.combine import union_by_name
from rowtide.operators.latest import deduplicate_deliveries, get_top_n_per_key
from rowtide.operators.timeline import Timeline, last_before, sum_before, sum_of_all
from rowtide.schemas import PARTITION, POSITION, ROW_KEY
from rowtide.session import configure
from rowtide.sources.files import materialize


def summarize_flushes(history: DataFrame, buffer_size: int) -> DataFrame:
    """Return size and timing metrics for each flush, identified by topic and ingestion time."""
    ingestion_time = F.col("_ingestion_time")
    flushes = history.groupBy("topic", ingestion_time).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(F.octet_length("_raw_message")).alias("raw_bytes"),
    )
    timeline = Timeline(history, ["topic"], [F.unix_micros(ingestion_time)])
    return timeline.scan(flushes, previous=last_before(ingestion_time)).select(
        *flushes.columns,
        (F.col("row_count") >= buffer_size).alias("filled_buffer"),
        ms_between("previous", ingestion_time).alias("ms_since_previous"),
    )


def compute_hourly_lag(history: DataFrame, expected_ms: int) -> DataFrame:
    """Compute exact percentiles of capture-to-ingestion lag per topic and ingestion hour.

    Percentiles are derived from cumulative counts over distinct lag values, which avoids
    collecting all of an hour's values in a single task.
    """
    ingestion_ms = F.unix_millis("_ingestion_time")
    version = F.col("source_ts_ms")
    hour_start = F.timestamp_millis(floor_to(ingestion_ms, HOUR_MS))
    with_lag = history.withColumns(
        {"hour_start": hour_start, "lag_ms": ingestion_ms - version}
    )
    hour_key = ("topic", "hour_start")
    lag = F.col("lag_ms")
    count = F.col("count")
    lag_counts = (
        deduplicate_deliveries(with_lag)
        .filter(version > 0)
        .groupBy(*hour_key, lag)
        .count()
    )
    ranked = Timeline(with_lag, hour_key, [lag]).scan(
        lag_counts, below=sum_before(count), all=sum_of_all(count)
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("below") + count) * 100 >= F.col("all") * percent
        return F.min(F.when(reaches_percentile, lag)).alias(f"p{percent}_ms")

    return ranked.groupBy(*hour_key).agg(
        F.sum(count).alias("changes"),
        F.sum(F.when(lag <= expected_ms, count).otherwise(0)).alias("as_expected"),
        percentile(50),
        percentile(95),
        F.max(lag).alias("max_ms"),
    )


def compute_volume_rollup(history: DataFrame) -> DataFrame:
    """Roll up changes, distinct keys and bytes by topic, day and op; `level` 0 is the grand total."""
    configure(history.sparkSession)
    size = F.octet_length("data").cast("bigint") + F.octet_length("_raw_message")
    day = F.to_date("_ingestion_time")
    dimensions = ("topic", "ingestion_date", "op")
    key_stats = (
        deduplicate_deliveries(
            history.withColumns({"size": size, "ingestion_date": day})
        )
        .groupBy(*dimensions, "id")
        .agg(F.count("*").alias("changes"), F.sum("size").alias("size"))
        .withColumn("row_topic", F.col("topic"))
    )
    # Add a row of zeros so the rollup produces a grand total even when the history is empty.
    zeros = history.sparkSession.range(1).select(
        F.lit(0).alias("changes"), F.lit(0).alias("size")
    )
    level = len(dimensions) - F.bit_count(F.grouping_id())
    totals = (
        union_by_name([key_stats, zeros])
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            F.sum("changes").alias("changes"),
            F.count_distinct("row_topic", "id").alias("distinct_keys"),
            F.sum("size").alias("stored_bytes"),
        )
    )
    return totals.filter((F.col("changes") > 0) | (F.col("level") == 0)).select(
        "level", *dimensions, "changes", "distinct_keys", "stored_bytes"
    )


def find_hottest_keys(history: DataFrame, limit: int) -> DataFrame:
    """Return each topic's most frequently changed keys and their share of its changes."""
    key_stats = (
        deduplicate_deliveries(history.withColumn("payload", digest("data")))
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("payload").alias("distinct_payloads"),
            F.min("source_ts_ms").alias("first_ms"),
            F.max("source_ts_ms").alias("last_ms"),
        )
    )
    key_stats = materialize(key_stats, "changes-per-row")
    totals = key_stats.groupBy("topic").agg(F.sum("changes").alias("all"))
    top_keys = get_top_n_per_key(key_stats, ["topic"], [F.desc("changes"), "id"], limit)
    share = (F.col("changes") / F.col("all")).alias("share")
    return top_keys.join(totals, "topic").select(
        "topic",
        "rank_no",
        "id",
        "changes",
        share,
        "distinct_payloads",
        "first_ms",
        "last_ms",
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's load relative to the topic mean, and its most frequent key."""
    key, count = F.col("msg_key"), F.col("count")
    size = F.zeroifnull(F.octet_length("msg_value")).alias("size")
    key_stats = (
        messages.select(*POSITION, key, size)
        .distinct()
        .groupBy(*PARTITION, key)
        .agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    )
    partition_stats = key_stats.groupBy(*PARTITION).agg(
        F.sum(count).alias("messages"),
        F.sum("size").alias("value_bytes"),
        F.count(key).alias("distinct_keys"),
        F.min(F.when(key.isNotNull(), F.struct(-count, key)))["msg_key"].alias(
            "top_key"
        ),
        F.max(F.when(key.isNotNull(), count).otherwise(0)).alias("top_key_messages"),
    )
    load_ratio = F.col("messages") / F.avg("messages").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *PARTITION,
        "messages",
        "value_bytes",
        load_ratio.alias("load_ratio"),
        "distinct_keys",
        "top_key",
        "top_key_messages",
    )


def detect_volume_anomalies(history: DataFrame, tolerance: float) -> DataFrame:
    """Return hours whose volume deviates from the topic's median for that hour of day.

    The threshold is `tolerance` times the median absolute deviation (`spread`), floored at 1.
    Medians are computed over hourly counts, so each window holds only one row per day.
    """
    hour_ms = F.col("hour_ms")
    changes = F.col("changes")
    baseline = F.col("baseline")
    ingested = history.groupBy(*POSITION).agg(
        F.unix_millis(F.min("_ingestion_time")).alias("at_ms")
    )
    counts = ingested.groupBy(
        "topic", floor_to("at_ms", HOUR_MS).alias("hour_ms")
    ).count()
    next_hour = F.lead(hour_ms).over(Window.partitionBy("topic").orderBy(hour_ms))
    # Fill the gaps between active hours with zero-count rows.
    hourly_counts = (
        counts.withColumn("last_ms", F.coalesce(next_hour - HOUR_MS, hour_ms))
        .withColumn(
            "start_ms", F.explode(F.sequence(hour_ms, "last_ms", F.lit(HOUR_MS)))
        )
        .withColumn(
            "changes", F.when(F.col("start_ms") == hour_ms, F.col("count")).otherwise(0)
        )
    )
    hour_of_day_window = Window.partitionBy(
        "topic", F.pmod("start_ms", F.lit(24 * HOUR_MS))
    )
    hourly_stats = hourly_counts.withColumn(
        "baseline", F.median(changes).over(hour_of_day_window)
    )
    deviation = F.abs(changes - baseline)
    hourly_stats = hourly_stats.withColumn(
        "spread", F.median(deviation).over(hour_of_day_window)
    )
    return hourly_stats.filter(
        deviation > tolerance * F.greatest("spread", F.lit(1))
    ).select(
        "topic",
        F.timestamp_millis("start_ms").alias("hour_start"),
        changes,
        baseline,
        "spread",
        F.when(changes > baseline, "high").otherwise("low").alias("direction"),
    )
