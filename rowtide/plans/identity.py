"""Identity resolution for rows sharing a value that should be unique, such as an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json import parse_json
from rowtide.functions.text import ascii_lower
from rowtide.operators.graphs import group_by_shared_items
from rowtide.operators.intervals import find_overlapping_pairs
from rowtide.operators.latest import filter_by_topic
from rowtide.plans.timetravel import validity_intervals
from rowtide.schemas import INVALID_ID
from rowtide.settings import Field


def find_overlapping_duplicates(
    history: DataFrame, topic: str, field: str
) -> DataFrame:
    """Find pairs of rows that had the same string in `field` at the same time, ignoring case.

    Cost scales with the number of actual overlaps: a value that many rows held in disjoint
    intervals generates no pairs.
    """
    intervals = validity_intervals(history, topic, [Field(field, "string")])
    intervals = intervals.filter(F.col(field).isNotNull()).withColumn(
        field, ascii_lower(field)
    )
    both_open = (
        F.col("earlier.valid_to_ms").isNull() & F.col("later.valid_to_ms").isNull()
    )
    return (
        find_overlapping_pairs(intervals, field, owner="id")
        .groupBy(
            field,
            F.least("earlier.id", "later.id").alias("id_a"),
            F.greatest("earlier.id", "later.id").alias("id_b"),
        )
        .agg(
            F.min("later.valid_from_ms").alias("first_overlap_ms"),
            F.max(both_open).alias("still_open"),
        )
    )


def group_linked_rows(history: DataFrame, topic: str, field: str) -> DataFrame:
    """Transitively group rows that ever had the same non-empty string in `field`.

    Returns every id with its `group_id`, `group_size` and the number of `group_items`.
    """
    records = filter_by_topic(history, topic).filter(F.col("id") != INVALID_ID)
    parsed, image = parse_json(records, "data")
    value = F.nullif(ascii_lower(image[field].string()), F.lit(""))
    return group_by_shared_items(
        parsed.select("id", value.alias("value")), "id", ["value"]
    )
