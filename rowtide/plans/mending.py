"""Replay quarantined messages: repair common producer errors and load those that become valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json import Json, optimizer_barrier, parse_json
from rowtide.operators.envelopes import (
    CAPTURE_TIME,
    get_accepted_records,
    validate_envelopes,
)
from rowtide.schemas import POSITION
from rowtide.sources.files import materialize
from rowtide.sources.replica import HISTORY, QUARANTINE, record_additions
from rowtide.sources.store import Store


def replay_quarantine(store: Store, version_field: str = CAPTURE_TIME) -> DataFrame:
    """Repair and revalidate the store's quarantined messages, and append the valid ones.

    At most one rule applies per message: an envelope that is double-encoded or wrapped in a
    single-element array is unwrapped; otherwise a `ts_ms` digit string is cast to a number and a
    non-object `source` is set to null. Malformed JSON is never repaired.

    Records keep their position and raw message, and leave the quarantine in the same commit that
    stores them. Returns every previously quarantined message, with status `replayed` or `kept`.
    """
    rejected = store.read(QUARANTINE).withColumnRenamed("reason", "first_reason")
    validated = validate_envelopes(
        *_repair_envelopes(rejected), rejected.columns, version_field
    )
    validated = materialize(validated, "mended")
    is_valid = F.col("reason").isNull()
    if not validated.filter(is_valid).isEmpty():
        records = get_accepted_records(validated)
        if store.has_rows(HISTORY):
            records = records.join(store.read(HISTORY), list(POSITION), "left_anti")
        original_reason = F.col("first_reason").alias("reason")
        still_rejected = validated.filter(~is_valid).select(
            *POSITION, original_reason, "msg_value"
        )
        store.commit(
            add=record_additions(store, records), replace={QUARANTINE: still_rejected}
        )
    return validated.select(
        *POSITION,
        F.when(is_valid, "replayed").otherwise("kept").alias("status"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("id", "op", "source_ts_ms")
        ),
    )


def _repair_envelopes(rejected: DataFrame) -> tuple[DataFrame, Json]:
    """Repair envelopes as parsed values, since reserializing would turn `1.0` into a valid `1`."""
    parsed, message = parse_json(rejected, "msg_value")
    parsed, content = parse_json(
        parsed.withColumn("content", message.string()), "content"
    )
    elements = message.elements()
    fields = F.transform_values(message.fields(), _repair_field)
    repaired = (
        F.when(message.is_string(), content.value())
        .when(F.array_size(elements) == 1, F.get(elements, 0))
        .when(message.is_object(), F.to_variant_object(fields))
        .otherwise(message.value())
    )
    return parsed.withColumn("mended", optimizer_barrier(repaired)), Json(
        F.col("mended")
    )


def _repair_field(name: Column, value: Column) -> Column:
    int_value = F.regexp_extract(Json(value).string(), r"\A[0-9]{1,18}\z", 0).try_cast(
        "bigint"
    )
    return (
        F.when((name == "ts_ms") & int_value.isNotNull(), int_value.cast("variant"))
        .when(
            (name == "source") & ~Json(value).is_object(), F.parse_json(F.lit("null"))
        )
        .otherwise(value)
    )
