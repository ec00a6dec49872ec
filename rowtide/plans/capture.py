"""Build CDC messages from the source's change log, an export, or a diff of two exports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.constraints import any_of
from rowtide.functions.images import (
    build_envelope_json,
    build_message_key,
    to_wire_image,
)
from rowtide.functions.json import parse_json
from rowtide.functions.text import get_matching_names
from rowtide.functions.times import instant
from rowtide.operators.combine import union_by_name
from rowtide.operators.envelopes import build_change_messages, build_row_messages
from rowtide.operators.latest import filter_by_topic
from rowtide.schemas import (
    CREATE,
    DELETE,
    MESSAGE_SCHEMA,
    POSITION,
    ROW_KEY,
    SNAPSHOT,
    UPDATE,
)
from rowtide.session import configure
from rowtide.settings import ROUTED_TOPIC, TOPIC_PREFIX, SourceTable

# Partition count for file-backed topics; a broker uses its own partition count.
_FOLDER_PARTITIONS = 16


def filter_captured_changes(log: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Filter the log to `tables` and add the `ops` to publish for each row, or null to skip it.

    A row is skipped if its kind is unknown or it lacks a required image or key. A primary key
    update becomes a delete and a create, so that each id has a complete change history.
    """
    kind = F.col("kind")
    old_id = F.col("old_id")
    new_id = F.col("new_id")
    ops = (
        F.when((kind == "insert") & new_id.isNotNull(), F.lit([CREATE]))
        .when((kind == "delete") & old_id.isNotNull(), F.lit([DELETE]))
        .when((kind == "update") & (old_id == new_id), F.lit([UPDATE]))
        .when((kind == "update") & (old_id != new_id), F.lit([DELETE, CREATE]))
    )
    ids = {
        "old_id": _case_by_table(
            tables, lambda table: F.col("before_row")[table.key].cast("bigint")
        ),
        "new_id": _case_by_table(
            tables, lambda table: F.col("after_row")[table.key].cast("bigint")
        ),
    }
    return (
        log.filter(any_of(map(_matches_table, tables)))
        .withColumns(ids)
        .withColumn("ops", ops)
    )


def build_log_messages(changes: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Convert the output of `filter_captured_changes` to messages, in one pass for all tables.

    The partition is derived from the id and the offset from the log position, with two offsets per
    log row. This preserves log order per key and gives a replayed log row the same positions.
    """
    configure(changes.sparkSession)
    op = F.col("op")
    ts_ms = F.unix_millis("commit_time")
    row_id = F.when(op == DELETE, F.col("old_id")).otherwise(F.col("new_id"))

    def build_envelope(table: SourceTable) -> Column:
        before, after = (
            to_wire_image(table, F.col(name)) for name in ("before_row", "after_row")
        )
        return build_envelope_json(table, op, before, after, ts_ms, source_ms=ts_ms)

    return changes.select("*", F.posexplode("ops").alias("step", "op")).select(
        _case_by_table(tables, lambda table: F.lit(table.topic)).alias("topic"),
        F.pmod(F.hash(row_id), F.lit(_FOLDER_PARTITIONS)).alias("msg_partition"),
        (F.col("log_pos") * 2 + F.col("step")).alias("msg_offset"),
        F.col("commit_time").alias("msg_time"),
        build_message_key(row_id).alias("msg_key"),
        _case_by_table(tables, build_envelope).alias("msg_value"),
    )


def with_message_metadata(messages: DataFrame) -> DataFrame:
    """Add the `id`, `op` and `ts_ms` parsed from captured messages, and their `log_pos` if any."""
    parsed = messages.select(
        "*", F.json_tuple("msg_value", "op", "ts_ms").alias("op", "ts_ms")
    )
    return parsed.withColumns(
        {
            "id": F.get_json_object("msg_key", "$.id").cast("bigint"),
            "ts_ms": F.col("ts_ms").cast("bigint"),
            "log_pos": F.when(
                F.col("msg_partition") >= 0, F.shiftright("msg_offset", 1)
            ),
        }
    )


def build_snapshot_messages(
    exports: Mapping[SourceTable, DataFrame], snapshot_ms: int
) -> DataFrame:
    """Build one snapshot-read message for each row of each export."""
    return union_by_name(
        build_row_messages(df, table, SNAPSHOT, snapshot_ms)
        for table, df in exports.items()
    )


def to_row_states(messages: DataFrame) -> DataFrame:
    """Return captured messages with their row `id`, setting `msg_value` to null for deletes."""
    value = F.when(F.col("op") != DELETE, F.col("msg_value")).alias("msg_value")
    with_metadata = with_message_metadata(messages.select(MESSAGE_SCHEMA.names))
    return with_metadata.select(*POSITION, "id", "msg_time", value)


def build_inferred_deletes(
    states: DataFrame, tables: Iterable[SourceTable], snapshot_ms: int
) -> DataFrame:
    """Build deletes for live rows whose latest `to_row_states` record predates a full snapshot."""
    stale = states.filter(
        F.col("msg_value").isNotNull() & (F.col("msg_time") < instant(snapshot_ms))
    )
    parsed, latest = parse_json(stale.withColumn("op", F.lit(DELETE)), "msg_value")
    op = F.col("op")
    image = latest["after"].value()
    ts_ms = F.lit(snapshot_ms).cast("bigint")
    envelopes = {
        table.topic: build_envelope_json(table, op, image, image, ts_ms, ts_ms)
        for table in tables
    }
    envelope = F.coalesce(
        *(F.when(F.col("topic") == topic, expr) for topic, expr in envelopes.items())
    )
    return filter_by_topic(parsed, *envelopes).select(
        *ROW_KEY,
        op,
        ts_ms.alias("ts_ms"),
        build_message_key(F.col("id")).alias("msg_key"),
        envelope.alias("msg_value"),
    )


def build_diff_messages(
    old_df: DataFrame, new_df: DataFrame, table: SourceTable, snapshot_ms: int
) -> DataFrame:
    """Build create, update and delete messages from the diff between two exports.

    Updates list their `changed_columns`. Comparisons are null-safe, and strings must match exactly.
    """
    row = F.struct(*table.columns)
    before, after = F.col("before"), F.col("after")
    joined = old_df.select(table.key, row.alias("before")).join(
        new_df.select(table.key, row.alias("after")), table.key, "full"
    )
    op = F.when(before.isNull(), CREATE).when(after.isNull(), DELETE).otherwise(UPDATE)
    change_flags = {
        name: (op == UPDATE) & ~before[name].eqNullSafe(after[name])
        for name in table.columns
    }
    changes = joined.filter(~before.eqNullSafe(after)).withColumns(
        {
            "op": op,
            "ts_ms": F.lit(snapshot_ms),
            "changed_columns": get_matching_names(change_flags),
        }
    )
    return build_change_messages(changes, table, also=["changed_columns"])


def get_table_routes(log: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Return each logged table's topic, whether it is captured, and whether its topic is shared."""
    full_topic = F.concat_ws(".", F.lit(TOPIC_PREFIX), "db_name", "table_name")
    topic = F.regexp_replace(full_topic, rf"\A{ROUTED_TOPIC}\z", "$3")
    change_counts = log.groupBy("db_name", "table_name").agg(
        F.count("*").alias("row_changes")
    )
    return change_counts.select(
        "db_name",
        "table_name",
        full_topic.alias("full_topic"),
        topic.alias("topic"),
        any_of(map(_matches_table, tables)).alias("included"),
        "row_changes",
        (F.count("*").over(Window.partitionBy(topic)) > 1).alias("shares_topic"),
    )


def _matches_table(table: SourceTable) -> Column:
    return (F.col("db_name") == table.database) & (F.col("table_name") == table.name)


def _case_by_table(
    tables: Sequence[SourceTable], build_expr: Callable[[SourceTable], Column]
) -> Column:
    return F.coalesce(
        *(F.when(_matches_table(table), build_expr(table)) for table in tables)
    )
