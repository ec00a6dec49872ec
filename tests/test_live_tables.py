"""Tests that live tables converge regardless of batching, arrival order and restarts."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowtide.operators.latest import filter_by_topic
from rowtide.queries import live
from rowtide.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA
from rowtide.sources.files import stream_files
from rowtide.streaming.row_tables import (
    EditSessions,
    ProductTotals,
    ShortLivedRows,
    WeightIntervals,
)
from rowtide.streaming.topic_tables import (
    DistinctMessages,
    IngestOutcomes,
    SilentPeriods,
)
from rowtide.streaming.window_tables import MassDeleteAlerts, OpCountsByHour
from tests.building import add_stream_file, message, record, collect_rows

MESSAGES = ("topic_messages", MESSAGE_SCHEMA)
RECORDS = ("sink_history", RECORD_SCHEMA)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that processes rows as a new micro-batch and reads the live table."""

    def process_batch(table_cls, rows, schema=RECORD_SCHEMA, name="table"):
        add_stream_file(tmp_path / f"{name}-stream", rows, schema)
        stream_df = stream_files(spark, str(tmp_path / f"{name}-stream"), schema)
        if table_cls in (ProductTotals, WeightIntervals):
            stream_df = filter_by_topic(stream_df, "products")
        return table_cls(spark, str(tmp_path / name)).catch_up(stream_df)

    return process_batch


def test_late_records_trigger_and_retract_alerts(feed):
    deletes = [record(n, n, 600_000 + n, "d") for n in range(5)]
    assert collect_rows(feed(MassDeleteAlerts, deletes[:4] * 2)) == []
    assert collect_rows(feed(MassDeleteAlerts, deletes)) == [
        ("customers", 300_000 * n, 5, 5) for n in (1, 2)
    ]
    updates = [record(10 + n, n, 599_999) for n in range(5)]
    assert collect_rows(feed(MassDeleteAlerts, updates)) == [
        ("customers", 600_000, 5, 5)
    ]


def test_brand_is_removed_when_it_has_no_products(feed):
    def make_product_record(offset, version, name, op="u"):
        return record(
            offset, 1, version, op, {"name": name, "weight": 2}, topic="products"
        )

    assert collect_rows(
        feed(ProductTotals, [make_product_record(1, 10, "Acme lamp")])
    ) == [("Acme", 1, 1, 2)]
    assert collect_rows(
        feed(ProductTotals, [make_product_record(2, 20, "Bolt lamp")])
    ) == [("Bolt", 1, 1, 2)]
    last_batch = [
        make_product_record(3, 30, "Bolt lamp", "d"),
        make_product_record(4, 15, "Late"),
    ]
    assert collect_rows(feed(ProductTotals, last_batch)) == []


def test_late_weight_splits_closed_interval_and_correction_merges_it(feed, tiny_pieces):
    def make_weight_record(offset, version, weight):
        return record(offset, 1, version, data={"weight": weight}, topic="products")

    feed(
        WeightIntervals,
        [make_weight_record(n, 10 * n, 1 if n < 9 else 2) for n in range(1, 12)],
    )
    split_intervals = [(1, 10, 25, 1), (1, 25, 30, 5), (1, 30, 90, 1), (1, 90, None, 2)]
    assert (
        collect_rows(feed(WeightIntervals, [make_weight_record(20, 25, 5)]))
        == split_intervals
    )
    merged_intervals = [(1, 10, 90, 1), (1, 90, None, 2)]
    assert (
        collect_rows(feed(WeightIntervals, [make_weight_record(21, 25, 1)]))
        == merged_intervals
    )


@pytest.mark.parametrize(
    "kind", [ProductTotals, WeightIntervals, EditSessions, ShortLivedRows]
)
def test_rows_read_per_batch_stay_bounded_when_state_grows_tenfold(
    feed, work, monkeypatch, kind
):
    def make_changes(ids, version):
        op = "c" if kind is ShortLivedRows else "u"
        payload = {"name": "Acme", "weight": version}
        return [
            record(version * 10**6 + n, n, version, op, payload, topic="products")
            for n in ids
        ]

    monkeypatch.setattr("rowtide.sources.store._SMALL_TABLE_ROWS", 0)
    rows_read = []
    for state_size in (12_000, 120_000):
        feed(kind, make_changes(range(state_size), 1), name=f"of-{state_size}")
        work()
        feed(kind, make_changes([10, 11, state_size - 10], 2), name=f"of-{state_size}")
        rows_read.append(work().read)
    assert rows_read[1] < 1.5 * rows_read[0] < 12_000


def test_reading_distinct_messages_shuffles_only_recently_updated_groups(
    feed, work, monkeypatch
):
    monkeypatch.setattr("rowtide.sources.store._SMALL_TABLE_ROWS", 0)
    feed(DistinctMessages, [message(n, str(n)) for n in range(2000)], MESSAGE_SCHEMA)
    messages_df = feed(DistinctMessages, [message(5000, "7")], MESSAGE_SCHEMA)
    work()
    assert collect_rows(messages_df, "msg_offset", "sends") == [
        (n, 1 + (n == 7)) for n in range(2000)
    ]
    assert work().shuffled == 2


def test_hot_key_emits_each_create_delete_pair_once(feed, tiny_pieces):
    changes = [record(n, 7, 60_000 * (n + 1), "cd"[n % 2]) for n in range(150)]
    feed(ShortLivedRows, changes[::3])
    pairs = collect_rows(feed(ShortLivedRows, changes), "created_ms", "deleted_ms")
    expected_minutes = [
        (c, d) for c in range(1, 151, 2) for d in range(c + 1, min(c + 61, 151), 2)
    ]
    assert pairs == [
        (60_000 * created, 60_000 * deleted) for created, deleted in expected_minutes
    ]


def test_missing_checkpoint_raises_instead_of_double_counting(feed, tmp_path):
    for offset in range(2):
        feed(ShortLivedRows, [record(offset, 1, 10, "c")])
    shutil.rmtree(tmp_path / "table" / "_checkpoint")
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        feed(ShortLivedRows, [])
