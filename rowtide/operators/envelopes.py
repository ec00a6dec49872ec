"""Validate and build change messages, and convert them to replica records and typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import (
    build_envelope_json,
    build_message_key,
    read_change_image,
    extract_typed_columns,
    to_wire_image,
)
from rowtide.functions.json import Json, optimizer_barrier, parse_json
from rowtide.functions.times import current_second_literal
from rowtide.schemas import (
    DELETE,
    MAX_ID,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    SNAPSHOT,
    INVALID_ID,
)
from rowtide.session import configure
from rowtide.settings import SourceTable

# The envelope fields that can serve as a record's version.
CAPTURE_TIME = "ts_ms"
COMMIT_TIME = "source.ts_ms"


def validate_messages(
    messages_df: DataFrame, version_field: str = CAPTURE_TIME
) -> DataFrame:
    """Flatten `msg_value` into record columns and add a rejection `reason` (null if valid).

    Unknown fields and operation codes are allowed. A message without a readable id is accepted
    with id 0; an id is rejected only if it is a number outside the replica's id range.
    """
    return validate_envelopes(
        *parse_json(messages_df, "msg_value"), messages_df.columns, version_field
    )


def validate_envelopes(
    parsed_df: DataFrame, envelope: Json, columns: Sequence[str], version_field: str
) -> DataFrame:
    """Validate already parsed messages as `validate_messages` does, keeping their `columns`."""
    raw_id = Json(F.col("_id"))
    header = F.struct(
        F.when(raw_id.is_number(), raw_id.cast("bigint"))
        .otherwise(INVALID_ID)
        .alias("id"),
        envelope["op"].string().alias("op"),
        envelope["ts_ms"].integer().alias("ts_ms"),
    )
    parsed_df = parsed_df.withColumn(
        "_id", read_change_image(envelope, lambda image: image["id"].value())
    )
    parsed_df = parsed_df.withColumn("_header", optimizer_barrier(header))
    op = F.coalesce("_header.op", F.lit(""))
    source = envelope["source"]
    versions = {
        CAPTURE_TIME: F.col("_header.ts_ms"),
        COMMIT_TIME: source["ts_ms"].integer(),
    }
    fields = {
        "reason": _get_rejection_reason(F.col("msg_value"), envelope, F.col("_header")),
        "id": F.col("_header.id"),
        "data": F.coalesce(read_change_image(envelope, Json.object_text), F.lit("")),
        "op": op,
        "is_deleted": (op == DELETE).cast("int"),
        "source_ts_ms": F.greatest(versions[version_field], F.lit(0)),
        "source_db": source["db"].string_or_empty(),
        "source_table": source["table"].string_or_empty(),
    }
    return parsed_df.select(
        *columns, *(value.alias(name) for name, value in fields.items())
    )


def get_accepted_records(
    validated_df: DataFrame, ingestion_time: Column | None = None
) -> DataFrame:
    """Return accepted messages in the replica's record schema; `ingestion_time` defaults to now."""
    metadata_columns = {
        "_raw_message": F.col("msg_value"),
        "_ingestion_time": (
            current_second_literal() if ingestion_time is None else ingestion_time
        ),
    }
    return (
        validated_df.filter(F.col("reason").isNull())
        .withColumns(metadata_columns)
        .select(RECORD_SCHEMA.names)
    )


def get_rejected_messages(
    validated_df: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return rejected messages with their position and rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *QUARANTINE_SCHEMA.names, *also
    )


def clear_accepted_raw_text(validated_df: DataFrame) -> DataFrame:
    """Null out `msg_value` in accepted messages, halving their size for jobs that don't need it."""
    return validated_df.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    )


def to_typed_rows(
    records_df: DataFrame, table: SourceTable, also: Sequence[str] = ()
) -> DataFrame:
    """Parse each record's payload into the table's typed columns, using its id as the key."""
    parsed_df, image = parse_json(records_df, "data")
    non_key_fields = [field for field in table.fields if field.name != table.key]
    key = F.col("id").alias(table.key)
    return parsed_df.select(
        key, *extract_typed_columns(image, non_key_fields), *also
    ).select(*table.columns, *also)


def build_change_messages(
    changes_df: DataFrame, table: SourceTable, also: Sequence[str] = ()
) -> DataFrame:
    """Convert changes to keyed messages.

    A change has `op`, `ts_ms`, the row structs `before` and `after`, and optionally `source_ms`.
    """
    configure(changes_df.sparkSession)
    op = F.col("op")
    before = F.col("before")
    after = F.col("after")
    row_id = (
        F.when(op == DELETE, before[table.key])
        .otherwise(after[table.key])
        .cast("bigint")
    )
    ts_ms = F.col("ts_ms").cast("bigint")
    source_ms = F.col("source_ms") if "source_ms" in changes_df.columns else None
    images = to_wire_image(table, before), to_wire_image(table, after)
    return changes_df.select(
        F.lit(table.topic).alias("topic"),
        row_id.alias("id"),
        op,
        ts_ms.alias("ts_ms"),
        build_message_key(row_id).alias("msg_key"),
        build_envelope_json(table, op, *images, ts_ms, source_ms).alias("msg_value"),
        *also,
    )


def build_row_messages(
    df: DataFrame,
    table: SourceTable,
    op: str,
    ts_ms: Column | int,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build one create, snapshot or delete message per input row."""
    row = F.struct(*table.columns)
    change_columns = {
        "op": F.lit(op),
        "ts_ms": F.lit(ts_ms),
        "before": row,
        "after": row,
    }
    if op == SNAPSHOT:
        change_columns["source_ms"] = F.lit(ts_ms)
    changes_df = df.select(
        *(value.alias(name) for name, value in change_columns.items()), *also
    )
    return build_change_messages(changes_df, table, also)


def _get_rejection_reason(
    raw_message: Column, envelope: Json, header: Column
) -> Column:
    """Return the first matching rejection reason; missing or invalid `header` fields are null."""
    parse_error = F.when(raw_message.rlike(r"[^ \t\r\n]"), "bad_json").otherwise(
        "empty"
    )
    return (
        F.when(envelope.document.isNull(), parse_error)
        .when(~envelope.is_object() & envelope.is_set(), "not_object")
        .when(header["op"].isNull() & envelope["op"].is_set(), "bad_op")
        .when(header["ts_ms"].isNull() & envelope["ts_ms"].is_set(), "bad_ts_ms")
        .when(
            ~envelope["source"].is_object() & envelope["source"].is_set(), "bad_source"
        )
        .when(
            header["id"].isNull() | ~header["id"].between(0, MAX_ID), "id_out_of_range"
        )
    )
