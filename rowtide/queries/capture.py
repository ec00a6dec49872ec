"""Change data capture (CDC) queries: publishing source changes and end-to-end replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.images import read_change_image
from rowtide.functions.json import Json, parse_json
from rowtide.inventory import (
    CAPTURED_TABLES,
    NEW_EXPORT_MS,
    OLD_EXPORT_MS,
    ORDERS,
    Dataset,
)
from rowtide.operators.combine import union_by_name
from rowtide.operators.envelopes import to_typed_rows
from rowtide.operators.latest import distinct_messages, is_live, filter_by_topic
from rowtide.plans.capture import (
    with_message_metadata,
    build_diff_messages,
    get_table_routes,
)
from rowtide.queries import sql
from rowtide.settings import SourceTable, Task
from rowtide.sources.files import materialize
from rowtide.sources.replica import CURRENT, Replica
from rowtide.sources.topics import FolderTopics, publish_batch
from rowtide.streaming.capture import Capture, Snapshot, SourceLog, replicate
from rowtide.streaming.loader import Loader

_PUBLISHED_COLUMNS = ("id", "op", "ts_ms", "msg_key", "msg_value")
# The old exports predate the earliest retained log position.
_OLD_EXPORT_LOG_POS = -(2**62)

# One row per message produced from the captured binlog rows, with its row image.
_BINLOG_CHANGES_SQL = f"""(
    SELECT *, CASE op WHEN 'd' THEN before_row ELSE after_row END AS image,
        {sql.epoch_ms("commit_time")} AS ts_ms
    FROM (
        SELECT *, unnest(CASE WHEN kind = 'insert' THEN ['c'] WHEN kind = 'delete' THEN ['d']
            WHEN kind = 'update' AND before_row.id = after_row.id THEN ['u']
            WHEN kind = 'update' AND before_row.id <> after_row.id THEN ['d', 'c'] END) AS op
        FROM binlog_rows WHERE db_name = 'inventory' AND table_name IN ('customers', 'products'))
    WHERE struct_extract(image, 'id') IS NOT NULL)"""


def publish_binlog_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish binlog changes for the captured tables and return the messages from their topics."""
    dataset = Dataset(spark, sf_dir)
    topics = FolderTopics(spark, dataset.new_folder("topics")).create()
    capture = Capture(spark, dataset.new_folder("capture"), CAPTURED_TABLES, topics)
    capture.start(dataset.log_stream(), follow=False).awaitTermination()
    return with_message_metadata(topics.read()).select(
        "topic", "log_pos", *_PUBLISHED_COLUMNS
    )


PUBLISH_BINLOG_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT table_name AS topic, log_pos, image.id AS id, op, ts_ms,
        {sql.message_key("image.id")} AS msg_key,
        {sql.envelope(table, "before_row", "after_row", "ts_ms", source_time=True)} AS msg_value
    FROM {_BINLOG_CHANGES_SQL} WHERE table_name = '{table}'"""
    for table in ("customers", "products")
)


def publish_initial_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each row of the latest exports as a snapshot read event and return the messages."""
    dataset = Dataset(spark, sf_dir)
    topics = FolderTopics(spark, dataset.new_folder("topics"))
    capture = Capture(spark, dataset.new_folder("capture"), CAPTURED_TABLES, topics)
    capture.run(Snapshot(dataset.exports("new"), NEW_EXPORT_MS), source_log=None)
    return with_message_metadata(topics.read()).select("topic", *_PUBLISHED_COLUMNS)


PUBLISH_INITIAL_SNAPSHOT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS topic, id, 'r' AS op, {NEW_EXPORT_MS} AS ts_ms,
        {sql.message_key("id")} AS msg_key,
        {sql.envelope(table, "export", "export", NEW_EXPORT_MS, source_time=True)} AS msg_value
    FROM {table}_new AS export""" for table in ("customers", "products")
)


def resnapshot_on_lost_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the old exports, then restart capture after their log position has been purged.

    Returns all published messages: both snapshots, deletes for rows removed between them, and the
    binlog changes since the second snapshot.
    """
    dataset = Dataset(spark, sf_dir)
    topics = FolderTopics(spark, dataset.new_folder("topics"))
    capture = Capture(
        spark, dataset.new_folder("capture"), CAPTURED_TABLES, topics, recovers=True
    )
    capture.run(
        Snapshot(dataset.exports("old"), OLD_EXPORT_MS, _OLD_EXPORT_LOG_POS),
        source_log=None,
    )
    source_log = SourceLog(dataset.log(), dataset.log_stream())
    capture.run(Snapshot(dataset.exports("new"), NEW_EXPORT_MS), source_log)
    parsed, envelope = parse_json(
        with_message_metadata(distinct_messages(topics.read())), "msg_value"
    )
    image = read_change_image(envelope, Json.object_text).alias("data")
    return parsed.select("topic", "id", "ts_ms", "log_pos", "op", image)


RESNAPSHOT_ON_LOST_POSITION_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS topic, id, {OLD_EXPORT_MS} AS ts_ms, NULL::BIGINT AS log_pos, 'r' AS op,
        {sql.image("export", table)}::VARCHAR AS data
    FROM {table}_old AS export
    UNION ALL
    SELECT '{table}', id, {NEW_EXPORT_MS}, NULL, op, {sql.image("export", table)}::VARCHAR
    FROM (
        SELECT *, 'r' AS op FROM {table}_new
        UNION ALL SELECT *, 'd' FROM {table}_old ANTI JOIN {table}_new USING (id)) AS export
    UNION ALL
    SELECT table_name, image.id, ts_ms, log_pos, op, {sql.image("image", table)}::VARCHAR
    FROM {_BINLOG_CHANGES_SQL} WHERE table_name = '{table}' AND ts_ms >= {NEW_EXPORT_MS}"""
    for table in ("customers", "products")
)


def replicate_source_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot, capture, publish and load both tables; return the replica's current rows."""
    dataset = Dataset(spark, sf_dir)
    live_records = _replicate_and_read(
        dataset, dataset.exports("new"), SourceLog(dataset.log(), dataset.log_stream())
    )
    rows = union_by_name(
        to_typed_rows(filter_by_topic(live_records, table.topic), table, ["topic"])
        for table in CAPTURED_TABLES
    )
    content_cols = (field.name for table in CAPTURED_TABLES for field in table.content)
    return rows.select("topic", "id", *content_cols, "created_at", "updated_at")


REPLICATE_SOURCE_END_TO_END_SQL = f"""
    WITH versions AS (
        SELECT 'customers' AS topic, 'r' AS op, * FROM customers_new
        UNION ALL BY NAME SELECT 'products' AS topic, 'r' AS op, * FROM products_new
        UNION ALL BY NAME SELECT table_name AS topic, op, ts_ms, log_pos, unnest(image)
        FROM {_BINLOG_CHANGES_SQL} WHERE ts_ms >= {NEW_EXPORT_MS})
    SELECT topic, id,
        CASE topic WHEN 'customers' THEN first_name END AS first_name,
        CASE topic WHEN 'customers' THEN last_name END AS last_name,
        CASE topic WHEN 'customers' THEN email END AS email,
        CASE topic WHEN 'products' THEN name END AS "name",
        CASE topic WHEN 'products' THEN description END AS description,
        CASE topic WHEN 'products' THEN weight END AS weight,
        {sql.truncate_time("created_at", 1000)} AS created_at, {sql.truncate_time("updated_at", 1000)} AS updated_at
    FROM versions WHERE id BETWEEN 0 AND 4294967295
    QUALIFY op <> 'd' AND row_number() OVER (
        PARTITION BY topic, id ORDER BY ts_ms DESC NULLS LAST, log_pos DESC) = 1"""


def replicate_further_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replicate the orders table using only its table definition in the settings."""
    dataset = Dataset(spark, sf_dir)
    live_records = _replicate_and_read(dataset, {ORDERS: dataset.read(ORDERS.name)})
    return to_typed_rows(live_records, ORDERS, also=["source_table", "source_ts_ms"])


REPLICATE_FURTHER_TABLE_SQL = f"""
    SELECT o_orderkey, o_custkey, o_orderstatus,
        CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS o_totalprice,
        date_trunc('second', o_orderdate) AS o_orderdate, o_orderpriority,
        'orders' AS source_table, {NEW_EXPORT_MS} AS source_ts_ms
    FROM orders WHERE o_orderkey BETWEEN 0 AND 4294967295"""


def route_and_filter_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each binlog table's topic, whether it is captured, and whether the topic is shared."""
    return get_table_routes(Dataset(spark, sf_dir).log(), CAPTURED_TABLES)


ROUTE_AND_FILTER_TABLES_SQL = """
    WITH routed AS (
        SELECT db_name, table_name, 'mysql.' || db_name || '.' || table_name AS full_topic,
            CASE WHEN '' IN (db_name, table_name) OR contains(db_name || table_name, '.')
                THEN full_topic ELSE table_name END AS topic,
            db_name = 'inventory' AND table_name IN ('customers', 'products') AS included,
            count(*) AS row_changes
        FROM binlog_rows GROUP BY db_name, table_name)
    SELECT *, count(*) OVER (PARTITION BY topic) > 1 AS shares_topic FROM routed"""


def capture_changes_by_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the old and new exports, then publish and return the resulting changes."""
    dataset = Dataset(spark, sf_dir)
    changes = union_by_name(
        build_diff_messages(
            dataset.export(table, "old"),
            dataset.export(table, "new"),
            table,
            NEW_EXPORT_MS,
        )
        for table in CAPTURED_TABLES
    )
    changes = materialize(changes, "differences")
    topics = FolderTopics(spark, dataset.new_folder("topics"))
    publish_batch(topics, changes, f"comparison at {NEW_EXPORT_MS}")
    return changes.select("topic", "id", "op", "changed_columns", "msg_value")


CAPTURE_CHANGES_BY_DIFF_SQL = " UNION ALL ".join(f"""SELECT '{table.name}' AS topic, id,
        CASE WHEN was.id IS NULL THEN 'c' WHEN now.id IS NULL THEN 'd' ELSE 'u' END AS op,
        list_filter({sorted(table.columns)}, lambda name: op = 'u'
            AND json_extract(to_json(was), name) <> json_extract(to_json(now), name))
            AS changed_columns,
        {sql.envelope(table.name, "was", "now", NEW_EXPORT_MS, source_time=False)} AS msg_value
    FROM {table.name}_old AS was FULL JOIN {table.name}_new AS now USING (id)
    WHERE was IS DISTINCT FROM now""" for table in CAPTURED_TABLES)


def _replicate_and_read(
    dataset: Dataset,
    exports: Mapping[SourceTable, DataFrame],
    source_log: SourceLog | None = None,
) -> DataFrame:
    """Replicate tables into a new replica and read its live records."""
    tables, spark = list(exports), dataset.spark
    topics = FolderTopics(spark, dataset.new_folder("topics"))
    replica = Replica(spark, dataset.new_folder("replica"))
    tasks = list(map(Task.for_table, tables))
    capture = Capture(spark, dataset.new_folder("capture"), tables, topics)
    loader = Loader(topics, replica, tasks, keep_current=True)
    replicate(capture, loader, Snapshot(exports, NEW_EXPORT_MS), source_log)
    return replica.read(CURRENT, tasks).filter(is_live())
