"""Read queries on the replica: current rows, counts, lookups and spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.inventory import CUSTOMERS, LAST_PROTECTED_ID, PRODUCTS, Dataset
from rowtide.operators.latest import get_latest_for_topic, filter_by_topic
from rowtide.plans import current
from rowtide.plans.maintenance import sort_history
from rowtide.queries import sql
from rowtide.settings import SourceTable
from rowtide.sources.replica import HISTORY

_CUSTOMER_STRING_FIELDS = ("first_name", "last_name", "email", "loyalty_tier")


def read_current_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the three customer SQL views and return current customers with typed columns."""
    return _typed_view(Dataset(spark, sf_dir), CUSTOMERS)


READ_CURRENT_CUSTOMERS_SQL = f"""
    SELECT id, {sql.string_fields("image", "first_name", "last_name", "email")},
        {sql.timestamp_fields("image", "created_at", "updated_at")}, source_ts_ms
    FROM {sql.latest_records("topic = 'customers'")} WHERE is_deleted = 0"""


def read_current_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the three product SQL views and return current products with typed columns."""
    return _typed_view(Dataset(spark, sf_dir), PRODUCTS)


READ_CURRENT_PRODUCTS_SQL = f"""
    SELECT id, {sql.string_fields("image", "name", "description")},
        {sql.number("image", "weight", "DECIMAL(8, 2)")} AS weight,
        {sql.timestamp_fields("image", "created_at", "updated_at")}, source_ts_ms
    FROM {sql.latest_records("topic = 'products'")} WHERE is_deleted = 0"""


def live_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each table's live rows, stored records and deleted keys."""
    return current.live_row_counts(Dataset(spark, sf_dir).history())


LIVE_ROW_COUNTS_SQL = f"""
    SELECT topic, count(*) AS stored_rows,
        count(*) FILTER (age = 1 AND is_deleted = 0) AS live_rows,
        count(*) FILTER (age = 1 AND is_deleted <> 0) AS deleted_keys,
        count(*) FILTER (id = 0) AS zero_id_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, id ORDER BY {sql.NEWEST_FIRST}) AS age
        FROM sink_history)
    GROUP BY topic"""


def highest_id_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the id and full name of the most recently added (highest id) live customer."""
    customer = current.get_max_id_row(Dataset(spark, sf_dir).history(), CUSTOMERS)
    return customer.select(
        "id", F.concat("first_name", F.lit(" "), "last_name").alias("full_name")
    )


HIGHEST_ID_CUSTOMER_SQL = f"""
    SELECT id, first_name || ' ' || last_name AS full_name
    FROM ({READ_CURRENT_CUSTOMERS_SQL}) ORDER BY id DESC LIMIT 1"""


def newest_customer_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most recently ingested customer records to check that changes arrive."""
    recent_records = current.get_recently_ingested_records(
        _customer_records(spark, sf_dir), count=5
    )
    with_first_name = current.with_payload_strings(recent_records, ["first_name"])
    return with_first_name.select(
        "rank_no", "id", "first_name", "op", "_ingestion_time"
    )


NEWEST_CUSTOMER_CHANGES_SQL = f"""
    SELECT row_number() OVER (ORDER BY _ingestion_time DESC, {sql.NEWEST_FIRST})::INT AS rank_no,
        id, coalesce({sql.string(sql.document("data"), "first_name")}, '') AS first_name,
        op, _ingestion_time
    FROM sink_history WHERE topic = 'customers' ORDER BY rank_no LIMIT 5"""


def random_live_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one live, unprotected row per table for a spot check; deterministic for a given seed."""
    return current.sample_live_rows(
        Dataset(spark, sf_dir).history(), LAST_PROTECTED_ID, seed=42
    )


def peek_history_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ten arbitrary customer history records without deduplicating versions."""
    return _customer_records(spark, sf_dir).drop("topic").limit(10)


def lookup_key_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history sorted by key, then read all records for customer ids 101 to 200."""
    data = Dataset(spark, sf_dir)
    store = data.new_store("sorted-history")
    sort_history(store, data.history())
    audit_trail = current.get_audit_trail(
        store.read(HISTORY), CUSTOMERS.topic, first_id=101, last_id=200
    )
    position_columns = ("_ingestion_time", "msg_partition", "msg_offset")
    return audit_trail.select(
        "id", *position_columns, "op", "is_deleted", "source_ts_ms", "data", "is_latest"
    )


LOOKUP_KEY_RANGE_SQL = f"""
    SELECT id, _ingestion_time, msg_partition, msg_offset, op, is_deleted, source_ts_ms, data,
        rank() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1 AS is_latest
    FROM sink_history WHERE topic = 'customers' AND id BETWEEN 101 AND 200"""


def extract_payload_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the string fields from every stored customer payload, defaulting to ''."""
    records = current.with_payload_strings(
        _customer_records(spark, sf_dir), _CUSTOMER_STRING_FIELDS
    )
    return records.select(
        "id", "op", "msg_partition", "msg_offset", *_CUSTOMER_STRING_FIELDS
    )


EXTRACT_PAYLOAD_STRINGS_SQL = f"""
    SELECT id, op, msg_partition, msg_offset, coalesce(COLUMNS({list(_CUSTOMER_STRING_FIELDS)}), '')
    FROM (
        SELECT *, {sql.document("data")} AS image, {sql.string_fields("image", *_CUSTOMER_STRING_FIELDS)}
        FROM sink_history WHERE topic = 'customers')"""


def _typed_view(data: Dataset, table: SourceTable) -> DataFrame:
    history = filter_by_topic(data.history(), table.topic)
    current.register_views(
        table.name, history, get_latest_for_topic(history, table.topic), table
    )
    return data.spark.table(table.name)


def _customer_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_by_topic(Dataset(spark, sf_dir).history(), CUSTOMERS.topic)
