"""Reports on lag, volume and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import HOUR_MS
from rowtide.inventory import Dataset
from rowtide.plans import monitoring, offsets
from rowtide.queries import sql


def rows_per_flush(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each flush per table and flag those that filled the 1000-row buffer."""
    return monitoring.summarize_flushes(
        Dataset(spark, sf_dir).history(), buffer_size=1000
    )


ROWS_PER_FLUSH_SQL = """
    SELECT topic, _ingestion_time, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
        sum(strlen(_raw_message))::BIGINT AS raw_bytes, row_count >= 1000 AS filled_buffer,
        (epoch_us(_ingestion_time) - lag(epoch_us(_ingestion_time))
            OVER (PARTITION BY topic ORDER BY _ingestion_time)) // 1000 AS ms_since_previous
    FROM sink_history GROUP BY topic, _ingestion_time"""


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition, including messages that expired unread."""
    data = Dataset(spark, sf_dir)
    return offsets.consumer_lag(data.read("consumer_commits"), data.messages())


CONSUMER_LAG_SQL = f"""
    WITH positions AS (
        SELECT consumer_group, topic, msg_partition,
            last(next_offset ORDER BY commit_time, next_offset) AS committed_offset,
            max(next_offset) > committed_offset AS rewound
        FROM consumer_commits GROUP BY consumer_group, topic, msg_partition)
    SELECT consumer_group, topic, msg_partition, committed_offset, rewound,
        max(msg_offset) + 1 AS end_offset,
        count(*) FILTER (msg_offset >= committed_offset) AS unread,
        min(msg_time) FILTER (msg_offset >= committed_offset) AS oldest_unread,
        min(if(msg_offset < committed_offset, 0, msg_offset - committed_offset)) AS expired
    FROM positions LEFT JOIN {sql.MESSAGES} USING (topic, msg_partition) GROUP BY ALL"""


def replication_lag_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report hourly replication lag against the five-second target."""
    hourly_lag = monitoring.compute_hourly_lag(
        Dataset(spark, sf_dir).history(), expected_ms=5000
    )
    return hourly_lag.withColumnRenamed("as_expected", "within_5s")


REPLICATION_LAG_BY_HOUR_SQL = f"""
    WITH hours AS (
        SELECT topic, {sql.truncate_time("_ingestion_time", HOUR_MS)} AS hour_start,
            list_sort(list({sql.epoch_ms("_ingestion_time")} - source_ts_ms)) AS lags
        FROM {sql.CHANGES} WHERE source_ts_ms > 0 GROUP BY ALL)
    SELECT topic, hour_start, len(lags) AS changes,
        len(list_filter(lags, lambda ms: ms <= 5000)) AS within_5s,
        lags[(50 * changes + 99) // 100] AS p50_ms, lags[(95 * changes + 99) // 100] AS p95_ms,
        lags[-1] AS max_ms
    FROM hours"""


def change_volume_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate change volume and storage by table, day and operation, with subtotals."""
    return monitoring.compute_volume_rollup(Dataset(spark, sf_dir).history())


CHANGE_VOLUME_ROLLUP_SQL = f"""
    SELECT (3 - bit_count(grouping(topic, ingestion_date, op)))::INT AS "level",
        topic, ingestion_date, op, count(*) AS changes, count(DISTINCT row_key) AS distinct_keys,
        coalesce(sum(strlen(data) + strlen(_raw_message)), 0)::BIGINT AS stored_bytes
    FROM (
        SELECT *, {sql.utc_date("_ingestion_time")} AS ingestion_date, (topic, id) AS row_key
        FROM {sql.CHANGES})
    GROUP BY ROLLUP (topic, ingestion_date, op)"""


def hottest_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequently changed keys in each table."""
    return monitoring.find_hottest_keys(Dataset(spark, sf_dir).history(), limit=20)


HOTTEST_KEYS_SQL = f"""
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, id)::INT AS rank_no,
        id, count(*) AS changes, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
        count(DISTINCT data) AS distinct_payloads,
        min(source_ts_ms) AS first_ms, max(source_ts_ms) AS last_ms
    FROM {sql.CHANGES} GROUP BY topic, id QUALIFY rank_no <= 20"""


def partition_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report message skew across each topic's partitions and the hottest key in each partition."""
    return monitoring.compute_partition_skew(Dataset(spark, sf_dir).messages())


PARTITION_SKEW_SQL = f"""
    SELECT topic, msg_partition, count(*) AS messages,
        coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
        count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio,
        count(DISTINCT msg_key) AS distinct_keys,
        first(msg_key ORDER BY alike DESC, msg_key) AS top_key, max(alike) AS top_key_messages
    FROM (
        SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS alike
        FROM {sql.MESSAGES})
    GROUP BY topic, msg_partition"""


def change_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hours whose ingested change volume is an outlier for that time of day."""
    return monitoring.detect_volume_anomalies(
        Dataset(spark, sf_dir).history(), tolerance=5
    )


CHANGE_VOLUME_ANOMALIES_SQL = f"""
    WITH changes AS (
        SELECT topic, {sql.floor_to(sql.epoch_ms("_ingestion_time"), HOUR_MS)} AS hour_ms, op
        FROM {sql.CHANGES}),
    hours AS (
        SELECT topic, unnest(generate_series(min(hour_ms), max(hour_ms), {HOUR_MS})) AS hour_ms
        FROM changes GROUP BY topic),
    counted AS (
        SELECT topic, hour_ms, count(op) AS changes, hour(epoch_ms(hour_ms)) AS time_of_day
        FROM hours LEFT JOIN changes USING (topic, hour_ms) GROUP BY topic, hour_ms),
    based AS (
        SELECT *, median(changes) OVER (PARTITION BY topic, time_of_day) AS baseline FROM counted)
    SELECT topic, make_timestamptz(hour_ms * 1000) AS hour_start, changes, baseline,
        median(abs(changes - baseline)) OVER (PARTITION BY topic, time_of_day) AS spread,
        if(changes > baseline, 'high', 'low') AS direction
    FROM based QUALIFY abs(changes - baseline) > 5 * greatest(spread, 1)"""
