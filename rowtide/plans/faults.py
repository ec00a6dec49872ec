"""Data quality checks on the CDC stream: lost, late, invalid and partially visible changes.

Envelopes are parsed before redeliveries are deduplicated, so the shuffle carries only the columns
a check needs instead of whole messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import read_change_image
from rowtide.functions.json import Json, json_differs, json_type, parse_json
from rowtide.functions.text import digest
from rowtide.operators.latest import distinct_messages, deduplicate_deliveries
from rowtide.operators.timeline import Timeline, last_before, max_before
from rowtide.schemas import (
    CHANGE_ORDER,
    CREATE,
    DELETE,
    KNOWN_OPS,
    POSITION,
    ROW_KEY,
    INVALID_ID,
    UPDATE,
)
from rowtide.sources.files import materialize


def find_before_image_mismatches(
    history: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Find updates and deletes whose before image differs from the prior version in `field_names`.

    A mismatch means that an intermediate change was lost, or that versions are out of order.
    """
    field_names = sorted(field_names)
    message_to_check = F.when(F.col("op").isin(UPDATE, DELETE), F.col("_raw_message"))
    parsed, envelope = parse_json(
        history.withColumn("checked", message_to_check), "checked"
    )
    parsed, image = parse_json(parsed, "data")
    before = envelope["before"]
    changes = _select_distinct_changes(
        parsed,
        F.when(before.is_object(), _extract_field_json(before, field_names)).alias(
            "expected"
        ),
        _extract_field_json(image, field_names).alias("stored"),
    ).filter(F.col("id") != INVALID_ID)
    with_previous = Timeline(history, ROW_KEY, CHANGE_ORDER).scan(
        changes, previous=last_before(F.struct("source_ts_ms", "stored"))
    )
    expected = F.col("expected")
    actual = F.col("previous.stored")
    differing_fields = F.filter(
        F.lit(field_names), lambda _, i: json_differs(expected[i], actual[i])
    )
    candidates = with_previous.filter(expected != actual).select(
        *POSITION,
        "id",
        "source_ts_ms",
        F.col("previous.source_ts_ms").alias("previous_ts_ms"),
        differing_fields.alias("differing_fields"),
    )
    return candidates.filter(F.array_size("differing_fields") > 0)


def find_invalid_op_sequences(history: DataFrame) -> DataFrame:
    """Find changes that cannot follow the row's previous one, e.g. an update of a missing row."""
    op = F.col("op")
    is_known_op = F.col("op").isin(*KNOWN_OPS)
    changes = _select_distinct_changes(history, op).filter(F.col("id") != INVALID_ID)
    with_previous = Timeline(history, ROW_KEY, CHANGE_ORDER).scan(
        changes, previous_op=last_before(F.when(is_known_op, op))
    )
    row_exists = F.coalesce(F.col("previous_op") != DELETE, F.lit(False))
    fault = (
        F.when(~is_known_op, "unknown_op")
        .when((op == CREATE) & row_exists, "create_of_existing")
        .when((op == UPDATE) & ~row_exists, "update_of_missing")
        .when((op == DELETE) & ~row_exists, "delete_of_missing")
    )
    faults = with_previous.select(
        *POSITION, "id", op, "source_ts_ms", "previous_op", fault.alias("fault")
    )
    return faults.filter(F.col("fault").isNotNull())


def find_late_and_tied_changes(history: DataFrame) -> DataFrame:
    """Find changes that arrived after a newer or equal version of the same row."""
    arrival_order = (F.unix_micros("_ingestion_time"), "msg_partition", "msg_offset")
    version = F.col("source_ts_ms")
    max_prior_version = F.col("newest_before_ms")
    changes = _select_distinct_changes(history, F.col("op")).filter(
        F.col("id") != INVALID_ID
    )
    timeline = Timeline(history, ROW_KEY, arrival_order)
    with_prior_max = timeline.scan(changes, newest_before_ms=max_before(version))
    return with_prior_max.filter(version <= max_prior_version).select(
        *POSITION,
        "id",
        "op",
        version,
        max_prior_version,
        (max_prior_version - version).alias("behind_ms"),
        F.when(version < max_prior_version, "late").otherwise("tied").alias("kind"),
    )


def find_commit_time_conflicts(history: DataFrame) -> DataFrame:
    """Find rows whose latest change by capture time is not their latest by source commit time."""
    parsed, envelope = parse_json(history, "_raw_message")
    changes = _select_distinct_changes(
        parsed,
        envelope["source"]["ts_ms"].positive_integer().alias("commit_ms"),
        F.struct("is_deleted", digest("data")).alias("state"),
    )

    def get_latest_by(version_col: str) -> Column:
        position = F.struct("msg_partition", "msg_offset").alias("position")
        return F.max(F.struct(F.col(version_col).alias("ms"), position, "state"))

    latest = changes.groupBy(*ROW_KEY).agg(
        get_latest_by("source_ts_ms").alias("capture"),
        get_latest_by("commit_ms").alias("commit"),
    )
    return latest.filter(F.col("capture.position") != F.col("commit.position")).select(
        *ROW_KEY,
        F.col("capture.position.msg_offset").alias("capture_offset"),
        F.col("commit.position.msg_offset").alias("commit_offset"),
        F.col("capture.ms").alias("capture_ms"),
        F.col("commit.ms").alias("commit_ms"),
        (F.col("capture.state") != F.col("commit.state")).alias("state_differs"),
    )


def find_split_transactions(history: DataFrame) -> DataFrame:
    """Find source transactions whose rows became visible in the replica at different times."""
    parsed, envelope = parse_json(history, "_raw_message")
    row_visibility = (
        _select_distinct_changes(
            parsed, envelope["source"]["gtid"].string().alias("gtid")
        )
        .filter(F.col("gtid") != "")
        .groupBy("gtid", *ROW_KEY)
        .agg(F.min("_ingestion_time").alias("visible"))
    )
    transactions = row_visibility.groupBy("gtid").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("topic").alias("topic_count"),
        F.min("visible").alias("first_visible"),
        F.max("visible").alias("last_visible"),
    )
    return transactions.filter(F.col("first_visible") < F.col("last_visible"))


def payload_fields(history: DataFrame) -> DataFrame:
    """Profile each top-level payload field and JSON type: frequency, first seen and last seen."""
    parsed, image = parse_json(history, "data")
    field_types = F.map_entries(
        F.transform_values(image.fields(), lambda _, value: json_type(value))
    )
    # Append a null sentinel entry to count the payloads in the same aggregation.
    entries = F.array_append(
        "shape", F.lit(None).cast("struct<key: string, value: string>")
    )
    counts = (
        _select_distinct_changes(parsed, field_types.alias("shape"))
        .select(
            "topic", "_ingestion_time", F.inline(entries).alias("field", "json_type")
        )
        .groupBy("topic", "field", "json_type")
        .agg(
            F.count("*").alias("changes"),
            F.min("_ingestion_time").alias("first_seen"),
            F.max("_ingestion_time").alias("last_seen"),
        )
    )
    counts = materialize(counts, "payload-fields")
    totals = counts.filter(F.col("field").isNull()).select(
        "topic", F.col("changes").alias("all")
    )
    fields = counts.filter(F.col("field").isNotNull()).join(totals, "topic")
    return fields.select(
        *counts.columns, (F.col("changes") / F.col("all")).alias("share")
    )


def find_message_key_mismatches(messages: DataFrame) -> DataFrame:
    """Find messages whose key does not match the row id, so per-row ordering is not guaranteed."""
    parsed, envelope = parse_json(messages, "msg_value")
    parsed, key = parse_json(parsed, "msg_key")
    ids = parsed.select(
        *POSITION,
        read_change_image(envelope, lambda image: image["id"].integer()).alias(
            "row_id"
        ),
        key["id"].integer().alias("key_id"),
        "msg_key",
    )
    row_id, key_id = F.col("row_id"), F.col("key_id")
    fault = F.when(F.col("msg_key").isNull(), "no_key").when(key_id.isNull(), "bad_key")
    mismatches = ids.filter(row_id.isNotNull() & ~key_id.eqNullSafe(row_id))
    faults = mismatches.select(
        *POSITION, row_id, key_id, fault.otherwise("mismatch").alias("fault")
    )
    return distinct_messages(faults)


def _select_distinct_changes(records: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the position, id, version, ingestion time and `extra_cols` of each distinct change."""
    return deduplicate_deliveries(
        records.select(*POSITION, "id", "source_ts_ms", "_ingestion_time", *extra_cols)
    )


def _extract_field_json(image: Json, field_names: Sequence[str]) -> Column:
    """Return an array of each field's JSON text, treating missing fields as JSON null."""
    return F.array(
        *(F.coalesce(image[name].text(), F.lit("null")) for name in field_names)
    )
