"""Resynchronize a replica from a fresh snapshot after the log position is lost."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import build_envelope_json, to_image_json
from rowtide.functions.times import current_second_literal
from rowtide.operators.combine import union_by_name
from rowtide.operators.latest import is_live, get_latest_for_topic
from rowtide.schemas import DELETE, RECORD_SCHEMA, ROW_KEY, SNAPSHOT
from rowtide.settings import SourceTable
from rowtide.sources.files import materialize
from rowtide.sources.replica import CURRENT, HISTORY, to_current_schema
from rowtide.sources.store import Store, Table
from rowtide.sources.topics import with_synthetic_positions

# The action the last repair took on each row, with metadata of the resulting record.
REPAIRS = Table("repairs")

# Repair records use the highest partition number so they take precedence when versions tie.
_REPAIR_PARTITION = 2**31 - 1


def repair_from_snapshot(
    store: Store, exports: Mapping[SourceTable, DataFrame], snapshot_ms: int
) -> DataFrame:
    """Append a snapshot record per exported row and a delete per live row absent from the export.

    Rows that changed after the snapshot are skipped. The history, the current table and the
    returned repair actions are committed atomically, and the operation is idempotent.
    """
    topics = sorted(table.topic for table in exports)
    commit_marker = f"repaired {topics} at {snapshot_ms}"
    if commit_marker not in store.marks:
        history = store.read(HISTORY)
        repaired = union_by_name(
            _repair_table(history, table, export, snapshot_ms)
            for table, export in exports.items()
        )
        repaired = materialize(repaired, "repaired")
        new_records = repaired.filter(~_is_kept()).select(RECORD_SCHEMA.names)
        current = union_by_name(
            [repaired, history.filter(~F.col("topic").isin(*topics))]
        )
        actions = repaired.select(
            *ROW_KEY, "action", "op", "is_deleted", "source_ts_ms"
        )
        store.commit(
            add={HISTORY: new_records},
            replace={
                CURRENT: to_current_schema(current, from_topic=False),
                REPAIRS: actions,
            },
            marks={commit_marker: True},
        )
    return store.read(REPAIRS)


def _repair_table(
    history: DataFrame, table: SourceTable, export: DataFrame, snapshot_ms: int
) -> DataFrame:
    """Return each row's record after the repair, with the `action` taken."""
    image = to_image_json(table, F.struct(*table.columns))
    exported = export.select(F.col(table.key).alias("id"), image.alias("image"))
    in_export = F.col("image").isNotNull()
    action = (
        F.when(F.col("source_ts_ms") > snapshot_ms, "kept_newer")
        .when(in_export & is_live(), "refreshed")
        .when(in_export, "added")
        .when(is_live(), "removed")
        .otherwise("kept_deleted")
    )
    joined = get_latest_for_topic(history, table.topic).join(exported, "id", "full")
    joined = joined.select(
        "id", "image", action.alias("action"), F.struct("*").alias("was")
    )
    joined = with_synthetic_positions(joined, f"repair at {snapshot_ms}")
    op = F.when(in_export, SNAPSHOT).otherwise(DELETE)
    data = F.coalesce("image", "was.data")
    parsed = F.try_parse_json(data)
    repair_values = {
        "data": data,
        "op": op,
        "is_deleted": (~in_export).cast("int"),
        "source_ts_ms": F.lit(snapshot_ms),
        "source_db": F.lit(table.database),
        "source_table": F.lit(table.name),
        "_raw_message": build_envelope_json(
            table, op, parsed, parsed, F.lit(snapshot_ms)
        ),
        "_ingestion_time": current_second_literal(),
        "topic": F.lit(table.topic),
        "msg_partition": F.lit(_REPAIR_PARTITION),
        "msg_offset": F.col("msg_offset"),
    }
    record_columns = (
        F.when(_is_kept(), F.col("was")[name]).otherwise(value).alias(name)
        for name, value in repair_values.items()
    )
    return joined.select("id", "action", *record_columns)


def _is_kept() -> Column:
    return F.col("action").isin("kept_newer", "kept_deleted")
