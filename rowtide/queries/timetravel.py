"""Time travel queries on the inventory tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAY_MS, epoch_ms
from rowtide.inventory import CUSTOMERS, PRODUCTS, Dataset
from rowtide.plans import timetravel
from rowtide.queries import sql
from rowtide.settings import Field
from rowtide.sources.store import Table

AS_OF_MS = epoch_ms("2024-01-15T12:00")
PERIOD_MS = epoch_ms("2024-01-08"), epoch_ms("2024-01-22")
SNAPSHOT_DATES = [date(2024, 1, day) for day in (8, 15, 22, 29)]

PRODUCT_SNAPSHOTS = Table(
    "product_snapshots", partition_by=("snapshot_date",), order_by=("id",)
)
CUSTOMER_DIMENSION = Table("customer_dimension", order_by=("id", "valid_from_ms"))


def state_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the replica's live rows as of noon on 15 January 2024."""
    state = timetravel.state_as_of(Dataset(spark, sf_dir).history(), AS_OF_MS)
    return state.select("topic", "id", "data", "op", "source_ts_ms")


STATE_AS_OF_SQL = f"""
    SELECT topic, id, data, op, source_ts_ms
    FROM {sql.latest_records(f"source_ts_ms <= {AS_OF_MS}")} WHERE is_deleted = 0"""


def net_changes_between(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return net changes from 8 to 22 January 2024: at most one create, update or delete per key."""
    return timetravel.net_changes(Dataset(spark, sf_dir).history(), *PERIOD_MS)


NET_CHANGES_BETWEEN_SQL = f"""
    WITH was AS (FROM {sql.latest_records(f"source_ts_ms <= {PERIOD_MS[0]}")} WHERE is_deleted = 0),
    now AS (FROM {sql.latest_records(f"source_ts_ms <= {PERIOD_MS[1]}")} WHERE is_deleted = 0)
    SELECT topic, id,
        CASE WHEN was.id IS NULL THEN 'c' WHEN now.id IS NULL THEN 'd' ELSE 'u' END AS op,
        was.data AS old_data, now.data AS new_data
    FROM was FULL JOIN now USING (topic, id) WHERE was.data IS DISTINCT FROM now.data"""


def daily_live_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each table's daily live row count using only its change history."""
    return timetravel.daily_live_row_counts(Dataset(spark, sf_dir).history())


DAILY_LIVE_ROW_COUNTS_SQL = f"""
    WITH days AS (
        SELECT DISTINCT topic, {sql.floor_to("source_ts_ms", DAY_MS)} AS day_ms FROM sink_history),
    states AS (
        SELECT topic, day_ms, id,
            first(is_deleted = 0 ORDER BY {sql.NEWEST_FIRST}) AS live,
            coalesce(first(is_deleted = 0 ORDER BY {sql.NEWEST_FIRST})
                FILTER (source_ts_ms < day_ms), false) AS was_live
        FROM days JOIN sink_history USING (topic)
        WHERE source_ts_ms - {DAY_MS} < day_ms GROUP BY ALL)
    SELECT topic, day_ms, count(*) FILTER (live) AS live_rows,
        count(*) FILTER (live AND NOT was_live) AS appeared,
        count(*) FILTER (was_live AND NOT live) AS vanished
    FROM states GROUP BY ALL"""


def weekly_product_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return snapshots of the products table as of the start of each week."""
    data = Dataset(spark, sf_dir)
    fields = [Field("name", "string"), Field("weight", "double")]
    snapshots = timetravel.dated_snapshots(
        data.history(), PRODUCTS.topic, fields, SNAPSHOT_DATES
    )
    return data.saved(PRODUCT_SNAPSHOTS, snapshots)


_HISTORY_BY_SNAPSHOT_DATE_SQL = f"""(
    FROM sink_history JOIN (SELECT unnest({list(map(str, SNAPSHOT_DATES))})::DATE AS snapshot_date)
    ON source_ts_ms < epoch_ms(snapshot_date))"""

WEEKLY_PRODUCT_SNAPSHOTS_SQL = f"""
    SELECT snapshot_date, id, {sql.string_fields("image", "name")},
        {sql.number("image", "weight")} AS weight, source_ts_ms
    FROM {sql.latest_records("topic = 'products'", "snapshot_date, id", _HISTORY_BY_SNAPSHOT_DATE_SQL)}
    WHERE is_deleted = 0"""


def customer_validity_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a slowly changing dimension (SCD Type 2) of customer names and emails."""
    data = Dataset(spark, sf_dir)
    intervals = timetravel.validity_intervals(
        data.history(), CUSTOMERS.topic, CUSTOMERS.content
    )
    return data.saved(CUSTOMER_DIMENSION, intervals)


CUSTOMER_VALIDITY_INTERVALS_SQL = f"""
    WITH versions AS (
        SELECT *, {sql.string_fields("image", "first_name", "last_name", "email")},
            if(is_deleted = 0, [first_name, last_name, email], []) AS state
        FROM {sql.latest_records("topic = 'customers' AND id <> 0", "id, source_ts_ms")}),
    starts AS (FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER ({sql.ROW_KEY_WINDOW}))
    SELECT id, source_ts_ms AS valid_from_ms,
        lead(source_ts_ms) OVER ({sql.ROW_KEY_WINDOW}) AS valid_to_ms,
        valid_to_ms IS NULL AS is_current, first_name, last_name, email
    FROM starts QUALIFY is_deleted = 0"""


def events_with_customer_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each event to its customer's status and email as of the event time."""
    data = Dataset(spark, sf_dir)
    event_ms = F.unix_millis(F.col("ts").cast("timestamp")).alias("event_ms")
    events = data.read("events").select("event_id", "user_id", event_ms)
    return timetravel.join_as_of(
        events,
        "user_id",
        "event_ms",
        data.history(),
        CUSTOMERS.topic,
        [Field("email", "string")],
    )


EVENTS_WITH_CUSTOMER_AS_OF_SQL = f"""
    SELECT event_id, user_id, event_ms,
        CASE WHEN id IS NULL THEN 'unknown' WHEN is_deleted = 0 THEN 'live' ELSE 'deleted' END
            AS status,
        source_ts_ms AS version_ms,
        CASE WHEN is_deleted = 0 THEN {sql.string("image", "email")} END AS email
    FROM (SELECT *, {sql.epoch_ms("ts")} AS event_ms FROM events)
    ASOF LEFT JOIN {sql.latest_records("topic = 'customers' AND id <> 0", "id, source_ts_ms")}
        ON user_id = id AND event_ms >= source_ts_ms"""
