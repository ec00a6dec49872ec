"""Schemas for messages, change log rows and replica records, with their key and sort columns."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowtide.settings import SourceTable

CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT = "r"
KNOWN_OPS = (CREATE, UPDATE, DELETE, SNAPSHOT)

# Replica ids are unsigned 32-bit integers; id 0 is the sentinel for changes with an unparseable id.
MAX_ID = 2**32 - 1
INVALID_ID = 0

# Uniquely identifies a source row.
ROW_KEY = ("topic", "id")
# A position identifies a message; rows with the same position are duplicate deliveries.
PARTITION = ("topic", "msg_partition")
POSITION = (*PARTITION, "msg_offset")
# Sort columns for a row's changes and for its stored records, which may contain duplicate changes.
CHANGE_ORDER = ("source_ts_ms", "msg_partition", "msg_offset")
RECORD_ORDER = (*CHANGE_ORDER, "_ingestion_time")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# `topic` comes last because Spark appends partition columns to the end of the schema.
MESSAGE_SCHEMA = _build_schema(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    msg_key=StringType(),
    msg_value=StringType(),
    topic=StringType(),
)

RECORD_SCHEMA = _build_schema(
    id=LongType(),
    data=StringType(),
    op=StringType(),
    is_deleted=IntegerType(),
    source_ts_ms=LongType(),
    source_db=StringType(),
    source_table=StringType(),
    _raw_message=StringType(),
    _ingestion_time=TimestampType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
)

QUARANTINE_SCHEMA = _build_schema(
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    reason=StringType(),
    msg_value=StringType(),
)


def log_schema(tables: Iterable[SourceTable]) -> StructType:
    """Build the decoded change log schema, whose row images include the columns of all `tables`."""
    image_schema = StructType(
        list({f.name: f for table in tables for f in table.schema}.values())
    )
    return _build_schema(
        log_pos=LongType(),
        txn_id=LongType(),
        commit_time=TimestampType(),
        db_name=StringType(),
        table_name=StringType(),
        kind=StringType(),
        before_row=image_schema,
        after_row=image_schema,
    )
