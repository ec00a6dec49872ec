"""Tests for change capture, including per-key ordering and pipeline recovery after a restart."""

from __future__ import annotations

import json
from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide.inventory import CAPTURED_TABLES, CUSTOMERS, PRODUCTS, Dataset
from rowtide.operators.envelopes import to_typed_rows
from rowtide.operators.latest import distinct_messages, is_live
from rowtide.plans.capture import with_message_metadata, build_diff_messages
from rowtide.plans.statements import EditableTable
from rowtide.queries.capture import route_and_filter_tables
from rowtide.schemas import MESSAGE_SCHEMA, log_schema
from rowtide.settings import Field, SourceTable, Task
from rowtide.sources.replica import CURRENT, HISTORY, Replica
from rowtide.sources.store import Store
from rowtide.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka_rows,
    publish_batch,
    to_kafka_rows,
)
from rowtide.streaming.capture import (
    Capture,
    PositionLostError,
    Snapshot,
    SourceLog,
    replicate,
)
from rowtide.streaming.loader import Loader
from tests.building import (
    at,
    add_stream_file,
    make_df,
    log_row,
    message,
    collect_rows,
    collect_values,
)


@pytest.fixture
def topics(spark, tmp_path) -> FolderTopics:
    return FolderTopics(spark, str(tmp_path / "topics")).create()


@pytest.fixture
def capture(spark, tmp_path, topics) -> Capture:
    return Capture(spark, str(tmp_path / "capture"), [CUSTOMERS], topics)


@pytest.fixture
def logged(spark, tmp_path):
    """Return a helper that appends rows to the source log and streams the full log."""

    def append_and_stream(*rows):
        add_stream_file(tmp_path / "log", rows, log_schema(CAPTURED_TABLES))
        return SourceLog.in_folder(spark, str(tmp_path / "log"), CAPTURED_TABLES)

    return append_and_stream


@pytest.fixture
def exports(spark):
    rows = [{"id": n, "first_name": "old"} for n in (1, 2, 3)]
    return {CUSTOMERS: make_df(spark, rows, CUSTOMERS.schema)}


def test_preserves_log_order_per_key_and_counts_skipped_rows(
    capture, topics, logged, crash
):
    initial_log = logged(
        log_row(9, 1, 2), log_row(4, None, 1), log_row(5, None, 1, kind="update")
    )
    capture.start(initial_log.stream, follow=False).awaitTermination()
    updated_stream = logged(
        log_row(12, 2, 1), log_row(13, 1, 1, db_name="staging"), log_row(7, 1, 1)
    ).stream
    crash("before", mark="batch")
    with pytest.raises(StreamingQueryException):
        capture.start(updated_stream, follow=False).awaitTermination()
    capture.start(updated_stream, follow=False).awaitTermination()
    messages = with_message_metadata(distinct_messages(topics.read())).filter("id = 1")
    ordered_changes = [
        row[1:] for row in collect_rows(messages, "msg_offset", "log_pos", "op")
    ]
    assert ordered_changes == [(4, "c"), (7, "u"), (9, "d"), (12, "c")]
    assert len(set(collect_values(messages, "msg_partition"))) == 1
    assert (
        capture.progress().items()
        >= {"published": 6, "skipped": 1, "log_pos": 12}.items()
    )


def test_retries_interrupted_snapshot_and_skips_completed_snapshot(
    capture, topics, exports, crash
):
    crash("before", mark="snapshot_ms")
    with pytest.raises(RuntimeError):
        capture.run(Snapshot(exports, 100), None)
    for snapshot_ms in (100, 200):
        capture.run(Snapshot(exports, snapshot_ms), None)
    messages = with_message_metadata(distinct_messages(topics.read()))
    assert collect_rows(messages, "id", "op", "ts_ms") == [
        (n, "r", 100) for n in (1, 2, 3)
    ]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_purged_log_position_triggers_new_snapshot_with_deletes(
    spark, tmp_path, capture, topics, exports, logged, crash, caplog, moment
):
    def collect_new_messages() -> list[tuple]:
        messages = with_message_metadata(distinct_messages(topics.read()))
        before_name = F.get_json_object("msg_value", "$.before.first_name")
        return collect_rows(
            messages.filter("ts_ms > 110").select("ts_ms", "id", "op", before_name)
        )

    capture = replace(capture, recovers=True)
    old_snapshot = Snapshot(exports, 100)
    new_snapshot = Snapshot(
        {CUSTOMERS: make_df(spark, [{"id": 1}, {"id": 5}], CUSTOMERS.schema)}, 200
    )
    capture.run(old_snapshot, logged(log_row(101, None, 4), log_row(102, 2, None)))
    capture.run(new_snapshot, logged(log_row(110, 1, 1, db_name="staging")))
    assert collect_new_messages() == []
    logged(log_row(150, 3, None), log_row(200, 5, 5))
    for filename in ("0000.parquet", "0001.parquet"):
        (tmp_path / "log" / filename).unlink()
    purged_log = SourceLog.in_folder(spark, str(tmp_path / "log"), CAPTURED_TABLES)
    with pytest.raises(PositionLostError, match="position 110 .* newer"):
        capture.run(old_snapshot, purged_log)
    crash(moment, mark="snapshot_ms")
    with pytest.raises(RuntimeError, match="arranged"):
        capture.run(new_snapshot, purged_log)
    capture.run(new_snapshot, purged_log)
    message_count = topics.read().count()
    capture.run(replace(new_snapshot, taken_ms=300), purged_log)
    assert collect_new_messages() == [
        (200, 1, "r", None),
        (200, 3, "d", "old"),
        (200, 4, "d", "v101"),
        (200, 5, "r", None),
        (200, 5, "u", None),
    ]
    assert topics.read().count() == message_count
    assert capture.progress()["positions_lost"] == 1 and "is purged" in caplog.text


def test_replication_resumes_after_crash(
    spark, tmp_path, capture, topics, exports, logged, crash
):
    replica = Replica(spark, str(tmp_path / "replica"))
    tasks = [Task.for_table(CUSTOMERS)]
    loader = Loader(topics, replica, tasks, keep_current=True)
    snapshot = Snapshot(exports, 100)
    crash("after", "table-customers")
    with pytest.raises(ExceptionGroup):
        replicate(
            capture, loader, snapshot, logged(log_row(99, 3, None), log_row(100, 1, 1))
        )
    replicate(capture, loader, snapshot, logged(log_row(101, 2, 8)))
    current_df = to_typed_rows(
        replica.read(CURRENT, tasks).filter(is_live()), CUSTOMERS
    )
    assert collect_rows(current_df, "id", "first_name") == [
        (1, "v100"),
        (3, "old"),
        (8, "v101"),
    ]
    assert collect_values(replica.read(HISTORY, tasks), "op") == [
        "c",
        "d",
        "r",
        "r",
        "r",
        "u",
    ]


def test_merging_diff_into_old_export_yields_new_export(
    spark, data_root, tmp_path, topics
):
    old_df, new_df = (
        Dataset(spark, f"{data_root}/sf0.01").export(PRODUCTS, version)
        for version in ("old", "new")
    )
    assert build_diff_messages(old_df, old_df, PRODUCTS, 5).isEmpty()
    publish_batch(
        topics, build_diff_messages(old_df, new_df, PRODUCTS, 5), "comparison"
    )
    table = EditableTable(Store(spark, str(tmp_path / "table")), PRODUCTS, old_df)
    table.merge("apply", topics.read(), since_ms=5)
    assert collect_rows(table.rows()) == collect_rows(new_df)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_folder_topics_round_trip_messages(spark, tmp_path, file_format):
    values = [None, "", 'two\r\nlines "😀"\0']
    rows = [
        message(n, value, "007", msg_time=at(0.001)) for n, value in enumerate(values)
    ]
    messages = make_df(spark, rows, MESSAGE_SCHEMA)
    folder_topics = FolderTopics(spark, str(tmp_path), file_format)
    folder_topics.publish(messages)
    assert collect_rows(folder_topics.read()) == collect_rows(messages)
    assert collect_rows(folder_topics.extents(["007"])) == [("007", 0, 0, 3)]


def test_task_settings_map_to_kafka_source_options(spark):
    kafka = KafkaTopics(
        spark, ["a.test:9092", "b.test:9092"], {"security.protocol": "SSL"}
    )
    assert kafka.read_options(["customers"], None, None, worth_a_batch=(1000, 5)) == {
        "kafka.bootstrap.servers": "a.test:9092,b.test:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "customers",
        "maxRecordsPerPartition": "200000",
        "minOffsetsPerTrigger": "1000",
        "maxTriggerDelay": "5s",
        "maxOffsetsPerTrigger": str(1_000_000 * spark.sparkContext.defaultParallelism),
        "failOnDataLoss": "false",
        "startingOffsets": "earliest",
    }
    capped_options = kafka.read_options(
        ["customers"], 10, None, worth_a_batch=(1000, 5)
    )
    assert (
        capped_options["minOffsetsPerTrigger"]
        == capped_options["maxOffsetsPerTrigger"]
        == "10"
    )
    start_offsets_df = spark.sql(
        "SELECT 'customers' AS topic, 2 AS msg_partition, 40 AS start_offset"
    )
    offsets_json = kafka.read_options(["customers"], None, start_offsets_df)[
        "startingOffsets"
    ]
    assert json.loads(offsets_json) == {"customers": {"2": 40}}


def test_fetches_offset_ranges_and_closes_kafka_consumer(spark):
    session = MagicMock(createDataFrame=spark.createDataFrame)
    kafka = session._jvm.org.apache.kafka
    kafka.common.TopicPartition = lambda name, n: MagicMock(
        topic=lambda: name, partition=lambda: n
    )
    consumer = kafka.clients.consumer.KafkaConsumer.return_value
    consumer.partitionsFor.return_value = [MagicMock(partition=lambda: 3)]
    consumer.beginningOffsets = lambda partitions: dict.fromkeys(partitions, 10)
    consumer.endOffsets = lambda partitions: dict.fromkeys(partitions, 25)
    offset_ranges_df = KafkaTopics(session, ["a.test:9092"]).extents(["customers"])
    assert collect_rows(offset_ranges_df) == [("customers", 3, 10, 25)]
    consumer.close.assert_called_once()


def test_kafka_rows_are_ordered_per_key_and_decoded_as_strings(spark):
    rows = [message(offset, f"é{offset}", msg_key="k") for offset in (3, 1, 2)]
    produced_df = to_kafka_rows(make_df(spark, rows, MESSAGE_SCHEMA))
    assert [row.value for row in produced_df.collect()] == ["é1", "é2", "é3"]
    consumed_df = produced_df.withColumns(
        {name: F.col(name).cast("binary") for name in ("key", "value")}
        | {
            "partition": F.lit(0),
            "offset": F.lit(1).cast("bigint"),
            "timestamp": F.now(),
        }
    )
    assert (
        from_kafka_rows(consumed_df).dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    )
    assert collect_values(from_kafka_rows(consumed_df), "msg_value") == [
        "é1",
        "é2",
        "é3",
    ]


def test_dotted_table_name_uses_fully_qualified_topic():
    fields = (Field("id", "bigint"),)
    assert SourceTable("reports", "stock", fields).topic == "stock"
    assert SourceTable("reports", "stock.v2", fields).topic == "mysql.reports.stock.v2"
    with pytest.raises(ValueError, match="no column"):
        SourceTable("reports", "stock", fields, key="code")


def test_routing_flags_included_tables_and_shared_topics(run):
    tables = [("inventory", "customers")] * 2 + [
        ("staging", "customers"),
        ("inventory", "Products"),
    ]
    tables += [("inventory", "a.b"), ("", "x")]
    rows = [
        log_row(n, 1, 1, db_name=db, table_name=name)
        for n, (db, name) in enumerate(tables)
    ]
    assert run(route_and_filter_tables, binlog_rows=rows) == [
        ("", "x", "mysql..x", "mysql..x", False, 1, False),
        (
            "inventory",
            "Products",
            "mysql.inventory.Products",
            "Products",
            False,
            1,
            False,
        ),
        (
            "inventory",
            "a.b",
            "mysql.inventory.a.b",
            "mysql.inventory.a.b",
            False,
            1,
            False,
        ),
        (
            "inventory",
            "customers",
            "mysql.inventory.customers",
            "customers",
            True,
            2,
            True,
        ),
        (
            "staging",
            "customers",
            "mysql.staging.customers",
            "customers",
            False,
            1,
            True,
        ),
    ]
    assert run(route_and_filter_tables) == []
