"""Checks for the source's NOT NULL, type and size constraints on typed rows and JSON row images."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.images import cast_json_value
from rowtide.functions.json import Json
from rowtide.settings import Field


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def has_null_required_field(row: Column, fields: Iterable[Field]) -> Column:
    """Return true if any required field in the row struct is null."""
    return any_of(row[field.name].isNull() for field in fields if field.required)


def too_long(row: Column, fields: Iterable[Field]) -> Column:
    """Return true if any string field in the row struct exceeds its `max_length` in code points."""
    bounded_fields = (field for field in fields if field.max_length is not None)
    return any_of(
        F.length(row[field.name]) > field.max_length for field in bounded_fields
    )


def get_constraint_violation(value: Json, field: Field) -> Column:
    """Return a JSON value's violation (missing, wrong_type or too_large), or null if valid."""
    is_valid_type = (
        value.is_number()
        if field.is_number
        else cast_json_value(value, field).isNotNull()
    )
    return (
        F.when(~value.is_set(), F.lit("missing" if field.required else None))
        .when(~is_valid_type, "wrong_type")
        .when(_exceeds_size_limit(value, field), "too_large")
    )


def _exceeds_size_limit(value: Json, field: Field) -> Column:
    if field.max_length is not None:
        return F.length(value.string()) > field.max_length
    if field.max_value is not None:
        return F.abs(value.number("double")) > float(field.max_value)
    return F.lit(False)
