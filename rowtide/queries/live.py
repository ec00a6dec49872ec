"""Streaming queries that update a live table until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import HOUR_MS
from rowtide.inventory import PRODUCTS, Dataset
from rowtide.operators.latest import filter_by_topic
from rowtide.queries import sql
from rowtide.streaming.row_tables import (
    EditSessions,
    ProductTotals,
    ShortLivedRows,
    WeightIntervals,
)
from rowtide.streaming.topic_tables import DistinctMessages, SilentPeriods
from rowtide.streaming.window_tables import MassDeleteAlerts, OpCountsByHour

_DATED_CHANGES_SQL = f"""(
    SELECT DISTINCT {sql.POSITION}, op, source_ts_ms FROM sink_history WHERE source_ts_ms > 0)"""


def stream_dedupe_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate messages and count how many times each was sent and delivered."""
    dataset = Dataset(spark, sf_dir)
    return DistinctMessages(spark, dataset.new_folder("distinct")).catch_up(
        dataset.message_stream()
    )


STREAM_DEDUPE_MESSAGES_SQL = """
    SELECT topic, msg_partition, min(msg_offset) AS msg_offset,
        arg_min(msg_time, msg_offset) AS msg_time, msg_key, msg_value,
        count(DISTINCT msg_offset) AS sends, count(*) AS deliveries
    FROM topic_messages GROUP BY topic, msg_partition, msg_key, msg_value"""


def stream_silent_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of more than an hour between consecutive messages on a topic."""
    dataset = Dataset(spark, sf_dir)
    return SilentPeriods(spark, dataset.new_folder("silences")).catch_up(
        dataset.message_stream()
    )


STREAM_SILENT_PERIODS_SQL = f"""
    SELECT topic, lag(msg_time) OVER (PARTITION BY topic ORDER BY msg_time) AS silent_from,
        msg_time AS silent_until, (epoch_us(msg_time) - epoch_us(silent_from)) // 1000 AS silent_ms
    FROM topic_messages QUALIFY epoch_us(msg_time) - epoch_us(silent_from) > {HOUR_MS * 1000}"""


def stream_op_counts_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count creates, updates, deletes and snapshot reads per table and event-time hour."""
    dataset = Dataset(spark, sf_dir)
    return OpCountsByHour(spark, dataset.new_folder("op-counts")).catch_up(
        dataset.history_stream()
    )


STREAM_OP_COUNTS_BY_HOUR_SQL = f"""
    SELECT topic, source_ts_ms // {HOUR_MS} * {HOUR_MS} AS hour_ms,
        count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
        count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshots,
        count(*) FILTER (op NOT IN ('c', 'u', 'd', 'r')) AS other_ops
    FROM {_DATED_CHANGES_SQL} GROUP BY ALL"""


def stream_mass_delete_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 10-minute sliding windows where five or more deletes are most of a table's changes."""
    dataset = Dataset(spark, sf_dir)
    return MassDeleteAlerts(spark, dataset.new_folder("alerts")).catch_up(
        dataset.history_stream()
    )


STREAM_MASS_DELETE_ALERTS_SQL = f"""
    SELECT topic, (source_ts_ms // 300000 - back) * 300000 AS window_start_ms, count(*) AS changes,
        count(*) FILTER (op = 'd') AS deletes
    FROM (SELECT *, unnest([0, 1]) AS back FROM {_DATED_CHANGES_SQL})
    GROUP BY ALL HAVING deletes >= 5 AND deletes * 2 > changes"""


def stream_product_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and total weight of current products per brand."""
    dataset = Dataset(spark, sf_dir)
    products = filter_by_topic(dataset.history_stream(), PRODUCTS.topic)
    return ProductTotals(spark, dataset.new_folder("product-totals")).catch_up(products)


STREAM_PRODUCT_TOTALS_SQL = f"""
    SELECT brand, count(*) AS products, count(weight) AS weighed,
        coalesce(sum(weight), 0)::DECIMAL(20, 2) AS total_weight
    FROM (
        SELECT split_part(coalesce({sql.string("image", "name")}, ''), ' ', 1) AS brand,
            {sql.number("image", "weight", "DECIMAL(8, 2)")} AS weight
        FROM {sql.latest_records("topic = 'products'")} WHERE is_deleted = 0)
    GROUP BY brand"""


def stream_weight_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's weight history as validity intervals (SCD Type 2)."""
    dataset = Dataset(spark, sf_dir)
    products = filter_by_topic(dataset.history_stream(), PRODUCTS.topic)
    return WeightIntervals(spark, dataset.new_folder("weights")).catch_up(products)


STREAM_WEIGHT_INTERVALS_SQL = f"""
    WITH versions AS (
        SELECT *, {sql.number("image", "weight")} AS weight,
            if(is_deleted = 0, [weight], []) AS state
        FROM {sql.latest_records("topic = 'products' AND id <> 0", "id, source_ts_ms")}),
    starts AS (FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER ({sql.ROW_KEY_WINDOW}))
    SELECT id, source_ts_ms AS valid_from_ms,
        lead(source_ts_ms) OVER ({sql.ROW_KEY_WINDOW}) AS valid_to_ms, weight
    FROM starts QUALIFY is_deleted = 0"""


def stream_edit_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each row's updates with a maximum gap of 30 minutes."""
    dataset = Dataset(spark, sf_dir)
    return EditSessions(spark, dataset.new_folder("sessions")).catch_up(
        dataset.history_stream()
    )


STREAM_EDIT_SESSIONS_SQL = f"""
    WITH updates AS (
        SELECT *, source_ts_ms - lag(source_ts_ms) OVER ({sql.ROW_KEY_WINDOW}) > 1800000 AS opens
        FROM (
            SELECT DISTINCT topic, id, {sql.VERSION_ORDER} FROM sink_history
            WHERE op = 'u' AND id <> 0 AND source_ts_ms > 0))
    SELECT topic, id, min(source_ts_ms) AS start_ms, max(source_ts_ms) AS end_ms,
        count(*) AS updates
    FROM (SELECT *, count(*) FILTER (opens) OVER ({sql.ROW_KEY_WINDOW}) AS burst FROM updates)
    GROUP BY topic, id, burst"""


def stream_short_lived_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join creates to deletes of the same row that follow within an hour."""
    dataset = Dataset(spark, sf_dir)
    return ShortLivedRows(spark, dataset.new_folder("short-lived")).catch_up(
        dataset.history_stream()
    )


STREAM_SHORT_LIVED_ROWS_SQL = f"""
    SELECT DISTINCT topic, id, c.source_ts_ms AS created_ms, d.source_ts_ms AS deleted_ms,
        deleted_ms - created_ms AS lifetime_ms
    FROM sink_history AS c JOIN sink_history AS d USING (topic, id)
    WHERE id <> 0 AND c.op = 'c' AND d.op = 'd' AND created_ms > 0
        AND lifetime_ms BETWEEN 0 AND {HOUR_MS}"""
