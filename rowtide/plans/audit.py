"""Audit trail queries: change logs, field diffs, row lifetimes and images of deleted rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json import Json, json_differs, parse_json
from rowtide.operators.latest import deduplicate_deliveries, is_live, latest_value
from rowtide.operators.timeline import (
    Scan,
    Timeline,
    count_before,
    last_before,
    next_value,
    sum_of_all,
)
from rowtide.schemas import (
    CHANGE_ORDER,
    POSITION,
    RECORD_ORDER,
    ROW_KEY,
    INVALID_ID,
    UPDATE,
)


def build_change_log(history: DataFrame) -> DataFrame:
    """Return every change to each row, with its version number and the previous version."""
    previous = F.col("previous")
    changes = Timeline(history, ROW_KEY, CHANGE_ORDER).scan(
        deduplicate_deliveries(history).select(
            *POSITION, "id", "op", "data", "source_ts_ms"
        ),
        earlier=count_before(),
        previous=last_before(F.struct("op", "data", "source_ts_ms")),
        next_offset=next_value(F.col("msg_offset")),
    )
    return changes.select(
        *POSITION,
        "id",
        (F.col("earlier") + 1).alias("version_no"),
        "op",
        "data",
        "source_ts_ms",
        previous["op"].alias("previous_op"),
        previous["data"].alias("previous_data"),
        (F.col("source_ts_ms") - previous["source_ts_ms"]).alias("ms_since_previous"),
        F.col("next_offset").isNull().alias("is_latest"),
    )


def get_field_changes(history: DataFrame) -> DataFrame:
    """Return the top-level fields each update added, removed or changed, with old and new JSON.

    The before and after images are compared first, so only the differences are shuffled.
    """
    updates = history.withColumn(
        "update", F.when(F.col("op") == UPDATE, F.col("_raw_message"))
    )
    parsed, envelope = parse_json(updates, "update")
    differences = _diff_fields(envelope["before"], envelope["after"]).alias(
        "differences"
    )
    diff_df = parsed.select(
        *POSITION, "_ingestion_time", "id", "source_ts_ms", differences
    )
    old, new = F.col("value.old"), F.col("value.new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        deduplicate_deliveries(diff_df)
        .select("*", F.explode("differences").alias("field", "value"))
        .select(
            *POSITION,
            "field",
            "id",
            "source_ts_ms",
            change_type.alias("kind"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
    )


def get_row_lifetimes(history: DataFrame) -> DataFrame:
    """Return each lifetime of each row, from its first live change to the delete that ends it.

    Only transitions between live and deleted are passed to the second scan. Each carries a running
    count of preceding live changes; a lifetime's count is the difference between its end and start.
    """
    live = F.col("live")
    start = F.col("source_ts_ms")
    end = F.col("end.source_ts_ms")
    changes = (
        deduplicate_deliveries(history)
        .filter(F.col("id") != INVALID_ID)
        .select(*ROW_KEY, *CHANGE_ORDER, "op", is_live().alias("live"))
    )

    def find_transitions(df: DataFrame, scan: Scan) -> DataFrame:
        with_counts = scan(
            df,
            was_live=last_before(live),
            lived=count_before(live),
            lived_in_all=sum_of_all(live.cast("bigint")),
        )
        return scan(
            with_counts.filter(live != F.coalesce("was_live", F.lit(False))),
            earlier=count_before(live),
            end=next_value(F.struct("source_ts_ms", "lived")),
        )

    transitions = Timeline(history, ROW_KEY, CHANGE_ORDER).apply(
        changes, find_transitions
    )
    return transitions.filter(live).select(
        *ROW_KEY,
        (F.col("earlier") + 1).alias("life_no"),
        F.col("op").alias("start_op"),
        start.alias("start_ms"),
        end.alias("end_ms"),
        (end - start).alias("duration_ms"),
        (F.coalesce("end.lived", "lived_in_all") - F.col("lived")).alias(
            "live_changes"
        ),
    )


def get_last_live_images(history: DataFrame) -> DataFrame:
    """Return each deleted row's last live image for restoring, falling back to the delete's."""
    live = is_live().alias("live")
    image = F.struct(live, "source_ts_ms", "data")
    latest_images = (
        history.filter(F.col("id") != INVALID_ID)
        .groupBy(*ROW_KEY)
        .agg(
            latest_value(F.when(~is_live(), F.col("source_ts_ms"))).alias("deleted_ms"),
            F.max_by(image, F.struct(live, *RECORD_ORDER)).alias("image"),
        )
    )
    return latest_images.filter(F.col("deleted_ms").isNotNull()).select(
        *ROW_KEY,
        "deleted_ms",
        F.when(F.col("image.live"), "history").otherwise("delete").alias("image_from"),
        F.col("image.source_ts_ms").alias("image_ms"),
        "image.data",
    )


def _diff_fields(before: Json, after: Json) -> Column:
    """Map each field that differs between two objects to its `old` and `new` JSON strings."""
    field_pairs = F.map_zip_with(
        before.fields(),
        after.fields(),
        lambda _, old, new: F.struct(
            F.to_json(old).alias("old"), F.to_json(new).alias("new")
        ),
    )
    return F.map_filter(
        field_pairs, lambda _, pair: json_differs(pair["old"], pair["new"])
    )
