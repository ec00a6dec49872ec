"""Row images and change envelopes: typed columns to JSON and back."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.json import Json
from rowtide.schemas import DELETE, UPDATE
from rowtide.settings import Field, SourceTable

# Times travel as UTC text in whole seconds.
_WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def build_envelope_json(
    table: SourceTable,
    op: Column,
    before: Column,
    after: Column,
    ts_ms: Column,
    source_ms: Column | None = None,
) -> Column:
    """The JSON message for a change between two wire images; `op` decides which of them it has.

    `source_ms` is the source's own time of the change, which only its log or a snapshot can tell.
    """
    source = [F.lit(table.database).alias("db"), F.lit(table.name).alias("table")]
    source += [] if source_ms is None else [source_ms.alias("ts_ms")]
    envelope = F.struct(
        F.when(op.isin(UPDATE, DELETE), before).alias("before"),
        F.when(op != DELETE, after).alias("after"),
        F.struct(*source).alias("source"),
        op.alias("op"),
        ts_ms.alias("ts_ms"),
    )
    return F.to_json(envelope, _KEEP_NULLS_OPTIONS)


def to_wire_image(table: SourceTable, row: Column) -> Column:
    """A row struct in the form that messages carry, in which the key is always called `id`."""
    values = [
        _to_wire_value(row[field.name], field).alias(field.name)
        for field in table.fields
    ]
    key = [] if table.key == "id" else [row[table.key].alias("id")]
    return F.struct(*key, *values)


def to_image_json(table: SourceTable, row: Column) -> Column:
    """A row struct as the JSON image that a message would carry."""
    return F.to_json(to_wire_image(table, row), _KEEP_NULLS_OPTIONS)


def build_message_key(row_id: Column) -> Column:
    """The message key that keeps all changes of a row in one partition."""
    return F.concat(F.lit('{"id":'), row_id.cast("string"), F.lit("}"))


def read_change_image(envelope: Json, read: Callable[[Json], Column]) -> Column:
    """Read from the image that stands for a change.

    That is `after` if it is an object, even an empty one, and otherwise `before`.
    """
    after = envelope["after"]
    before = envelope["before"]
    return F.when(after.is_object(), read(after)).otherwise(read(before))


def cast_json_value(value: Json, field: Field) -> Column:
    """A JSON value in its field's type; null if it has another JSON type or does not fit."""
    if field.type == "string":
        return value.string()
    if field.type == "boolean":
        return value.boolean()
    if field.is_time:
        return value.time(field.type)
    if field.is_number:
        return value.number(field.type)
    return value.cast(field.type)


def extract_typed_columns(image: Json, fields: Iterable[Field]) -> list[Column]:
    """One named column per field, read from the top level of an image."""
    return [
        cast_json_value(image[field.name], field).alias(field.name) for field in fields
    ]


def _to_wire_value(value: Column, field: Field) -> Column:
    if field.is_time:
        return F.date_format(value, _WIRE_TIMESTAMP_FORMAT)
    if field.is_float:
        # JSON has no spelling for NaN and the infinities, and NaN sorts above them all.
        return F.when(F.abs(value) < float("inf"), value)
    return value
