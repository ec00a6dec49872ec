"""Tests for the contents of replica tables after maintenance jobs run."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.functions.times import DAY_MS, epoch_ms
from rowtide.inventory import CUSTOMERS, OLD_EXPORT_MS, Dataset
from rowtide.operators.latest import get_latest_records, live_records, filter_by_topic
from rowtide.plans import maintenance, reconcile, timetravel
from rowtide.plans.mending import replay_quarantine
from rowtide.plans.repair import repair_from_snapshot
from rowtide.schemas import MESSAGE_SCHEMA, POSITION, RECORD_SCHEMA
from rowtide.sources.replica import (
    CURRENT,
    HISTORY,
    QUARANTINE,
    create_tables,
    import_history,
)
from rowtide.sources.store import Store
from tests.building import (
    at,
    envelope,
    make_df,
    message,
    record,
    collect_rows,
    collect_values,
)

CUTOFF_MS = epoch_ms("2024-01-15")


@pytest.fixture
def data(spark, data_root) -> Dataset:
    return Dataset(spark, f"{data_root}/sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def test_incremental_compaction_matches_full_compaction_after_crash(data, store, crash):
    in_first_batch = F.col("msg_offset") % 3 == 0
    maintenance.upsert_compacted(store, data.history().limit(0), "nothing")
    maintenance.upsert_compacted(store, data.history().filter(in_first_batch), "some")
    rows_before_crash = collect_rows(store.read(maintenance.COMPACTED))
    crash("before")
    with pytest.raises(RuntimeError):
        maintenance.upsert_compacted(
            store, data.history().filter(~in_first_batch), "others"
        )
    store = Store(store.spark, store.path)
    assert collect_rows(store.read(maintenance.COMPACTED)) == rows_before_crash
    for _ in range(2):
        maintenance.upsert_compacted(
            store, data.history().filter(~in_first_batch), "others"
        )
    compacted_df = store.read(maintenance.COMPACTED)
    assert collect_rows(compacted_df, *RECORD_SCHEMA.names) == collect_rows(
        get_latest_records(data.history())
    )
    assert sum(collect_values(compacted_df, "rows_merged")) == data.history().count()


def test_compaction_includes_every_commit_regardless_of_timestamps(spark, store):
    def commit_and_compact(*records) -> list[tuple]:
        store.commit(add={HISTORY: make_df(spark, records, RECORD_SCHEMA)})
        maintenance.compact(store)
        return collect_rows(
            store.read(maintenance.COMPACTED), "id", "source_ts_ms", "rows_merged"
        )

    recent = {"_ingestion_time": at(9000)}
    backdated = {"_ingestion_time": at(0)}
    assert commit_and_compact(record(1, 1, 10, **recent)) == [(1, 10, 1)]
    assert commit_and_compact(
        record(2, 1, 20, **recent), record(3, 2, 20, **recent)
    ) == [(1, 20, 2), (2, 20, 1)]
    assert (
        commit_and_compact(record(4, 2, 30, **backdated))
        == commit_and_compact()
        == [(1, 20, 2), (2, 30, 2)]
    )
    maintenance.sort_history(store, store.read(HISTORY))
    assert commit_and_compact(record(5, 1, 5)) == [(1, 20, 3), (2, 30, 2)]


def test_compaction_shuffles_once_and_rewrites_only_affected_buckets(
    spark, store, monkeypatch, work, tiny_pieces
):
    monkeypatch.setattr("rowtide.sources.store._IDS_PER_BUCKET", 100)
    hot_key_records = [record(1000 + n, 7, n) for n in range(3000)]
    import_history(
        store,
        make_df(
            spark,
            [*(record(n, n, 1) for n in range(1000)), *hot_key_records],
            RECORD_SCHEMA,
        ),
    )
    work()
    maintenance.compact(store)
    assert 1000 <= work().shuffled < 1100
    store.commit(add={HISTORY: make_df(spark, [record(9000, 250, 2)], RECORD_SCHEMA)})
    work()
    maintenance.compact(store)
    _, rows_shuffled, rows_written = work()
    assert rows_written == 100 and rows_shuffled < 120
    merge_counts = collect_rows(store.read(maintenance.COMPACTED), "id", "rows_merged")
    assert merge_counts == [(n, {7: 3001, 250: 2}.get(n, 1)) for n in range(1000)]


def test_sort_history_writes_files_sorted_by_key(data, store):
    maintenance.sort_history(store, data.history())
    assert collect_rows(store.read(HISTORY)) == collect_rows(data.history())
    for path in store.read(HISTORY).inputFiles():
        keys = pq.read_table(path, columns=["id", "_ingestion_time"])
        assert keys.equals(
            keys.sort_by([("id", "ascending"), ("_ingestion_time", "ascending")])
        )


def test_expiry_preserves_time_travel_from_cutoff_and_is_idempotent(data, store):
    maintenance.expire(store, data.history(), CUTOFF_MS)
    retained_df = store.read(HISTORY)
    assert retained_df.count() < data.history().count()
    for as_of_ms in (CUTOFF_MS, CUTOFF_MS + 3 * DAY_MS, 2**62):
        actual_df, expected_df = (
            timetravel.state_as_of(df, as_of_ms) for df in (retained_df, data.history())
        )
        assert collect_rows(actual_df, *POSITION, "data") == collect_rows(
            expected_df, *POSITION, "data"
        )
    maintenance.expire(store, retained_df, CUTOFF_MS)
    assert collect_rows(store.read(HISTORY)) == collect_rows(retained_df)


def test_erasure_applies_to_all_store_tables(spark, store):
    def make_change(offset, row_id, op, name, **columns):
        payload = {"id": row_id, "first_name": name}
        return record(
            offset,
            row_id,
            offset,
            op,
            payload,
            _raw_message=envelope(op, offset, payload),
            **columns,
        )

    # These names are synthetic test data.
    records = [
        make_change(1, 1, "c", "Gone"),
        make_change(2, 1, "d", "Gone"),
        make_change(3, 2, "d", "Back"),
    ]
    records += [
        make_change(4, 2, "c", "Back"),
        make_change(5, 1, "d", "Lamp", topic="products"),
    ]
    import_history(store, make_df(spark, records, RECORD_SCHEMA))
    create_tables(store, keep_current=True)
    maintenance.compact(store)
    names = (6, "Gone"), (7, "Back")
    truncated_messages = [
        message(n, make_change(n, n - 5, "u", name)["_raw_message"][:-9])
        for n, name in names
    ]
    maintenance.quarantine(store, make_df(spark, truncated_messages, MESSAGE_SCHEMA))
    live_rows = collect_rows(live_records(store.read(HISTORY)))
    for _ in range(2):
        report_df = maintenance.erase_deleted(store, store.read(HISTORY), "customers")
        assert collect_values(report_df.filter("erased"), "msg_offset") == [1, 2]
    assert collect_rows(live_records(store.read(HISTORY))) == live_rows
    assert collect_values(store.read(QUARANTINE), "msg_value") == [
        "",
        truncated_messages[1]["msg_value"],
    ]
    for table, expected_count in {
        HISTORY: 5,
        CURRENT: 3,
        maintenance.COMPACTED: 3,
    }.items():
        rows = [
            row
            for path in store.read(table).inputFiles()
            for row in pq.read_table(path).to_pylist()
        ]
        assert len(rows) == expected_count
        assert "Gone" not in str(rows) and "Back" in str(rows) and "Lamp" in str(rows)


def test_rebuild_from_raw_is_idempotent(spark, odd_folder, store):
    history_df = Dataset(spark, odd_folder).history()
    rejected_df = maintenance.rebuild_from_raw(store, history_df).filter(
        "status = 'rejected'"
    )
    assert store.read(HISTORY).count() + rejected_df.count() == history_df.count()
    rejected_positions_df = rejected_df.select(*POSITION).distinct()
    assert collect_rows(store.read(QUARANTINE), *POSITION) == collect_rows(
        rejected_positions_df
    )
    assert maintenance.rebuild_from_raw(store, store.read(HISTORY)).isEmpty()


def test_backfill_preserves_existing_rows_and_is_idempotent(data, store, crash):
    import_history(store, data.history())
    crash("before")
    with pytest.raises(RuntimeError):
        maintenance.backfill(store, data.messages())
    store = Store(store.spark, store.path)
    import_history(store, data.history())
    appended_count = maintenance.backfill(store, data.messages()).count()
    assert appended_count and maintenance.backfill(store, data.messages()).isEmpty()
    assert store.read(HISTORY).count() == data.history().count() + appended_count
    assert data.history().exceptAll(store.read(HISTORY)).isEmpty()


def test_quarantine_deduplicates_messages(spark, odd_folder, store):
    messages_df = Dataset(spark, odd_folder).messages()
    for batch_df in (
        filter_by_topic(messages_df, "products"),
        messages_df,
        messages_df,
    ):
        maintenance.quarantine(store, batch_df)
    positions = collect_rows(store.read(QUARANTINE), *POSITION)
    assert len(positions) == len(set(positions)) > 0


def test_replay_atomically_moves_repaired_messages_from_quarantine_to_history(
    spark, store, crash
):
    # These malformed messages are synthetic test data.
    valid = envelope("u", 5, {"id": 3})
    repairable = [
        json.dumps(valid),
        f" [{valid}]",
        '{"ts_ms": "007", "source": 1}',
        "[null]",
    ]
    unrepairable = [
        json.dumps(f"[{valid}]"),
        '[{"ts_ms": 1.0}]',
        '{"ts_ms": "-1"}',
        "[{}, {}]",
        valid[:-1],
    ]
    messages_df = make_df(
        spark, map(message, range(9), repairable + unrepairable), MESSAGE_SCHEMA
    )
    maintenance.quarantine(store, messages_df)
    quarantined_rows = collect_rows(store.read(QUARANTINE))
    crash("before")
    with pytest.raises(RuntimeError):
        replay_quarantine(store)
    store = Store(spark, store.path)
    assert collect_rows(replay_quarantine(store).drop("topic", "msg_partition")) == [
        (0, "replayed", 3, "u", 5),
        (1, "replayed", 3, "u", 5),
        (2, "replayed", 0, "", 7),
        (3, "replayed", 0, "", 0),
        *((n, "kept", None, None, None) for n in range(4, 9)),
    ]
    maintenance.quarantine(store, messages_df)
    replay_quarantine(store)
    assert collect_rows(store.read(HISTORY), "msg_offset", "_raw_message") == list(
        enumerate(repairable)
    )
    assert collect_rows(store.read(QUARANTINE)) == quarantined_rows[4:]


def test_repair_reconciles_replica_with_snapshot_and_is_idempotent(data, store):
    import_history(store, data.history())
    actions_df = repair_from_snapshot(store, data.exports("old"), OLD_EXPORT_MS)
    history_df = store.read(HISTORY)
    newer_df = actions_df.filter("action = 'kept_newer'")
    appended_df = actions_df.filter("action NOT LIKE 'kept%'")
    assert history_df.count() == data.history().count() + appended_df.count()
    discrepancies_df = reconcile.find_discrepancies(history_df, data.exports("old"))
    assert discrepancies_df.join(newer_df, ["topic", "id"], "left_anti").isEmpty()
    columns = (*POSITION, "id", "data")
    assert collect_rows(store.read(CURRENT), *columns) == collect_rows(
        get_latest_records(history_df), *columns
    )
    repair_from_snapshot(store, data.exports("old"), OLD_EXPORT_MS)
    assert store.read(HISTORY).count() == history_df.count()


def test_repair_records_win_ties_and_survive_a_rebuild(spark, store):
    tied_records = [
        record(n, n, 50, data={"id": n}, _raw_message=envelope("u", 50, {"id": n}))
        for n in (1, 2)
    ]
    import_history(
        store,
        make_df(spark, tied_records, RECORD_SCHEMA).withColumn(
            "msg_partition", F.lit(99)
        ),
    )
    snapshot_df = make_df(spark, [{"id": 1, "first_name": "new"}], CUSTOMERS.schema)
    repair_from_snapshot(store, {CUSTOMERS: snapshot_df}, 50)
    [(row_id, payload)] = collect_rows(live_records(store.read(HISTORY)), "id", "data")
    assert (row_id, json.loads(payload)["first_name"]) == (1, "new")
    assert maintenance.rebuild_from_raw(store, store.read(HISTORY)).isEmpty()
