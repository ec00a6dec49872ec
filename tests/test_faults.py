"""Tests for data quality checks on small hand-written inputs. Malformed messages are synthetic."""

from __future__ import annotations

import pytest

from rowtide.queries import faults
from tests.building import at, reingested_copy, envelope, message, record


def test_detects_gaps_between_stored_offsets(run):
    history = [record(n, 1, 1) for n in (3, 4, 8, 8, 10)]
    history += [record(0, 1, 1, msg_offset=n, msg_partition=1) for n in (5, 10**15)]
    messages = [message(n, None) for n in (2, 4, 5, 5, 7, 8, 11)] + [
        message(9, None, "products")
    ]
    assert run(
        faults.lost_offset_ranges, sink_history=history, topic_messages=messages
    ) == [
        ("customers", 0, 5, 7, 3, 2),
        ("customers", 0, 9, 9, 1, 0),
        ("customers", 1, 6, 10**15 - 1, 10**15 - 6, 0),
    ]


def test_before_image_must_match_previous_version(run):
    def make_change(offset, version, before, after, op="u", row_id=1):
        raw = envelope(op, version, after, before)
        return record(offset, row_id, version, op, after, _raw_message=raw)

    history = [
        make_change(9, 10, {"name": "first"}, {"weight": 1, "email": None, "other": 1}),
        make_change(2, 20, {"weight": 1.0}, {"weight": 2, "name": "a"}),
        make_change(3, 20, {"weight": "2", "name": "A"}, "not an object"),
        make_change(4, 30, {"email": "x"}, {}, "d"),
        make_change(5, 40, {"email": "x"}, {}, "c"),
        make_change(6, 50, None, {}),
        *(make_change(n, n, {"name": "x"}, {}, row_id=0) for n in (7, 8)),
    ]
    history.append(reingested_copy(history[2]))
    assert run(faults.before_image_breaks, sink_history=history) == [
        ("customers", 0, 3, 1, 20, 20, ["name", "weight"]),
        ("customers", 0, 4, 1, 30, 20, ["email"]),
    ]


def test_detects_invalid_op_sequences(run):
    ops = ["u", "c", "d", "D", "d", "r", "r", "", "u"]
    history = [record(n, 1, n // 2, op, is_deleted=0) for n, op in enumerate(ops)]
    history += [
        reingested_copy(history[5], op="x"),
        record(20, 0, 1, "d"),
        record(21, 2, 1, "c"),
    ]
    columns = "msg_offset previous_op fault"
    assert run(faults.operation_sequence_faults, columns, sink_history=history) == [
        (0, None, "update_of_missing"),
        (1, "u", "create_of_existing"),
        (3, "d", "unknown_op"),
        (4, "d", "delete_of_missing"),
        (7, "r", "unknown_op"),
    ]


def test_detects_late_and_tied_changes_by_arrival_order(run):
    history = [record(n, 1, version) for n, version in enumerate([20, 19, 20, 21, 0])]
    history += [reingested_copy(history[0]), record(5, 0, 9), record(6, 0, 1)]
    history += [record(7, 2, 5), record(8, 2, 6, _ingestion_time=at(0))]
    history += [
        record(9, 3, 5, msg_partition=1),
        record(10, 3, 5, _ingestion_time=at(9000)),
    ]
    columns = "msg_offset newest_before_ms behind_ms kind"
    assert run(faults.late_and_tied_changes, columns, sink_history=history) == [
        (1, 20, 1, "late"),
        (2, 20, 0, "tied"),
        (4, 21, 21, "late"),
        (7, 6, 1, "late"),
        (9, 5, 0, "tied"),
    ]


def test_detects_conflict_when_capture_and_commit_times_disagree_on_latest_change(run):
    def make_change(offset, row_id, capture_ms, commit_ms, data=""):
        raw = f'{{"source": {{"ts_ms": {commit_ms}}}}}'
        return record(offset, row_id, capture_ms, data=data, _raw_message=raw)

    history = [
        make_change(1, 0, 10, 8),
        make_change(2, 0, 20, 7),
        make_change(3, 1, 10, 5),
        make_change(4, 1, 10, 5),
    ]
    history += [make_change(5, 2, 20, 9.0, "a"), make_change(6, 2, 10, -1, "b")]
    assert run(faults.commit_time_conflicts, sink_history=history) == [
        ("customers", 0, 2, 1, 20, 8, False),
        ("customers", 2, 5, 6, 20, 0, True),
    ]


def test_transaction_is_split_when_rows_are_first_ingested_at_different_times(run):
    def make_change(offset, row_id, gtid, **columns):
        return record(
            offset, row_id, 1, _raw_message=envelope("u", 1, gtid=gtid), **columns
        )

    history = [
        make_change(1, 0, "a"),
        make_change(2, 0, "a", topic="products"),
        make_change(3, 0, "a"),
    ]
    history += [
        make_change(4, 1, "A"),
        make_change(5, 2, "A", _ingestion_time=at(4000)),
        make_change(6, 1, "A"),
    ]
    history += [
        make_change(7, 1, ""),
        make_change(8, 2, ""),
        make_change(9, 1, 5),
        make_change(10, 2, 5),
    ]
    assert run(faults.split_transactions, sink_history=history) == [
        ("a", 2, 2, at(1000), at(2000))
    ]


def test_schema_drift_reports_each_observed_type_per_field(run):
    payloads = [
        '{"a": "1", "a": 1}',
        {"a": 2.5, "A": None},
        {"a": "3", "b": [{}]},
        {},
        "[1]",
        "{} x",
    ]
    history = [record(n, 1, 1, data=data) for n, data in enumerate(payloads)]
    assert run(
        faults.payload_schema_drift,
        sink_history=[*history, reingested_copy(history[0])],
    ) == [
        ("customers", "A", "null", 1, at(1000), at(1000), 0.25),
        ("customers", "a", "number", 2, at(0), at(1000), 0.5),
        ("customers", "a", "string", 1, at(2000), at(2000), 0.25),
        ("customers", "b", "array", 1, at(2000), at(2000), 0.25),
    ]


def test_message_key_must_match_row_id(run):
    keys = [
        ' { "id" : 7 } ',
        None,
        '{"id":"7"}',
        '{"id":7.0}',
        '{"id":7} x',
        '{"id":8}',
    ]
    messages = [
        message(n, envelope("d", 1, 5, {"id": 7}), msg_key=key)
        for n, key in enumerate(keys)
    ]
    messages += [
        messages[1],
        message(6, envelope("u", 1, {}, {"id": 7})),
        message(7, "{"),
    ]
    columns = "msg_offset row_id key_id fault"
    assert run(faults.message_key_faults, columns, topic_messages=messages) == [
        (1, 7, None, "no_key"),
        *((n, 7, None, "bad_key") for n in (2, 3, 4)),
        (5, 7, 8, "mismatch"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        faults.lost_offset_ranges,
        faults.before_image_breaks,
        faults.operation_sequence_faults,
        faults.late_and_tied_changes,
        faults.commit_time_conflicts,
        faults.split_transactions,
        faults.payload_schema_drift,
        faults.message_key_faults,
    ],
)
def test_empty_tables_have_no_faults(run, query):
    assert run(query) == []
