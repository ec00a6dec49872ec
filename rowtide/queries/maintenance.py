"""Replica maintenance: compaction, retention, erasure, rebuild and schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import epoch_ms, instant
from rowtide.inventory import CAPTURED_TABLES, CUSTOMERS, Dataset
from rowtide.operators.combine import union_by_name
from rowtide.operators.envelopes import get_accepted_records, validate_messages
from rowtide.operators.latest import filter_by_topic
from rowtide.operators.skew import ensure_min_parallelism
from rowtide.plans import maintenance
from rowtide.plans.definitions import parse_table_definitions
from rowtide.plans.evolution import evolve_schema
from rowtide.queries import sql
from rowtide.schemas import POSITION
from rowtide.settings import TOPIC_PREFIX
from rowtide.sources.replica import HISTORY

FIRST_COMPACTION_MS = epoch_ms("2024-01-15")
RETAINED_FROM_MS = epoch_ms("2024-01-22")

_VERSION_COLUMNS = ("op", "is_deleted", "source_ts_ms")


def compact_history_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the first two weeks to one record per key, then upsert the later records."""
    data = Dataset(spark, sf_dir)
    store = data.new_store("compacted")
    in_first_batch = F.col("_ingestion_time") < instant(FIRST_COMPACTION_MS)
    maintenance.upsert_compacted(
        store, data.history().filter(in_first_batch), "the first two weeks"
    )
    maintenance.upsert_compacted(
        store, data.history().filter(~in_first_batch), "the rest"
    )
    return store.read(maintenance.COMPACTED)


COMPACT_HISTORY_VERSIONS_SQL = f"""
    SELECT topic, * EXCLUDE (topic), count(*) OVER (PARTITION BY topic, id) AS rows_merged
    FROM sink_history
    QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY {sql.NEWEST_FIRST}) = 1"""


def expire_old_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expire changes before 22 January 2024, keeping the latest of them per key as a baseline."""
    data = Dataset(spark, sf_dir)
    store = data.new_store("trimmed-history")
    maintenance.expire(store, data.history(), RETAINED_FROM_MS)
    retention_reason = F.when(
        F.col("source_ts_ms") >= RETAINED_FROM_MS, "recent"
    ).otherwise("baseline")
    return store.read(HISTORY).select(
        *POSITION,
        "id",
        *_VERSION_COLUMNS,
        "data",
        "_ingestion_time",
        retention_reason.alias("kept_as"),
    )


EXPIRE_OLD_HISTORY_SQL = f"""
    SELECT {sql.POSITION}, id, op, is_deleted, source_ts_ms, data, _ingestion_time,
        if(source_ts_ms >= {RETAINED_FROM_MS}, 'recent', 'baseline') AS kept_as
    FROM {sql.CHANGES}
    QUALIFY coalesce(lead(source_ts_ms) OVER ({sql.ROW_KEY_WINDOW}) >= {RETAINED_FROM_MS}, true)"""


def erase_deleted_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the history without deleted customers' payloads; return the customer records."""
    data = Dataset(spark, sf_dir)
    records = maintenance.erase_deleted(
        data.new_store("erased"), data.history(), CUSTOMERS.topic
    )
    position_columns = ("msg_partition", "msg_offset", "_ingestion_time")
    return records.select(
        "id", *position_columns, *_VERSION_COLUMNS, "data", "_raw_message", "erased"
    )


ERASE_DELETED_CUSTOMERS_SQL = f"""
    SELECT id, msg_partition, msg_offset, _ingestion_time, op, is_deleted, source_ts_ms,
        if(erased, '', data) AS data, if(erased, '', _raw_message) AS _raw_message, erased
    FROM (
        SELECT *,
            first(is_deleted <> 0) OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) AS erased
        FROM sink_history WHERE topic = 'customers')"""


def rebuild_records_from_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the history from its raw messages; return the corrected and rejected records."""
    data = Dataset(spark, sf_dir)
    return maintenance.rebuild_from_raw(
        data.new_store("rebuilt"), ensure_min_parallelism(data.history())
    )


_RAW_MESSAGES_SQL = f"""(
    SELECT {sql.POSITION}, _ingestion_time, _raw_message AS msg_value,
        [id::TEXT, op, is_deleted::TEXT, source_ts_ms::TEXT] AS kept
    FROM sink_history)"""

REBUILD_RECORDS_FROM_RAW_SQL = f"""
    SELECT {sql.POSITION}, _ingestion_time, if(reason IS NULL, 'corrected', 'rejected') AS status,
        CASE WHEN reason IS NULL THEN COLUMNS(['id', 'op', 'is_deleted', 'source_ts_ms']) END
    FROM {sql.checked(_RAW_MESSAGES_SQL)}
    WHERE reason IS NOT NULL OR kept <> [id::TEXT, op, is_deleted::TEXT, source_ts_ms::TEXT]"""


def evolve_typed_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evolve and backfill the typed tables from schema change events and stored or in-flight payloads.

    Returns one row per column: its type, the `action` taken, the `evidence` for it, and the counts
    of rows with a typed value and with a value that does not match the type.
    """
    data = Dataset(spark, sf_dir)
    store = data.new_store("typed-tables")
    schema_changes = filter_by_topic(data.messages(), TOPIC_PREFIX)
    definitions = parse_table_definitions(schema_changes, CUSTOMERS.database)
    in_flight = get_accepted_records(
        validate_messages(ensure_min_parallelism(data.messages()))
    )
    records = data.history().unionByName(in_flight)
    return union_by_name(
        evolve_schema(store, table, records, definitions) for table in CAPTURED_TABLES
    )
