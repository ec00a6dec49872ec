"""Tests for the audit trail queries on hand-written rows. All email addresses are synthetic."""

from __future__ import annotations

import pytest

from rowtide.queries import audit
from tests.building import reingested_copy, envelope, record


def email_record(offset: int, row_id: int, version: int, email: object, op: str = "u"):
    return record(offset, row_id, version, op, {"email": email})


def test_changes_are_numbered_by_version_then_position(run):
    history = [record(9, 0, 10, "c", "a"), record(5, 0, 25, "d", "b")]
    history += [
        record(1, 0, 25, "c", "c", msg_partition=1),
        reingested_copy(history[0], data="later copy"),
    ]
    assert run(audit.change_list_with_previous, sink_history=history) == [
        ("customers", 0, 5, 0, 2, "d", "b", 25, "c", "a", 15, False),
        ("customers", 0, 9, 0, 1, "c", "a", 10, None, None, None, False),
        ("customers", 1, 1, 0, 3, "c", "c", 25, "d", "b", 0, True),
    ]


def test_field_diff_compares_json_by_value(run):
    before = {
        "same": 1,
        "nested": {"a": 1, "b": 2},
        "list": [1, 2],
        "gone": None,
        "typed": 1,
    }
    after = {
        "same": 1.0,
        "nested": {"b": 2, "a": 1},
        "list": [2, 1],
        "new": "é",
        "typed": "1",
    }
    raw_messages = [
        envelope("u", 1, after, before),
        envelope("u", 1, after, after),
        envelope("u", 1, after),
    ]
    history = [record(n, 1, 1, _raw_message=raw) for n, raw in enumerate(raw_messages)]
    history += [
        reingested_copy(history[0]),
        record(5, 1, 1, "c", _raw_message=raw_messages[0]),
    ]
    assert run(
        audit.field_level_diff, "field kind old_value new_value", sink_history=history
    ) == [
        ("gone", "removed", "null", None),
        ("list", "changed", "[1,2]", "[2,1]"),
        ("new", "added", None, '"é"'),
        ("typed", "changed", "1", '"1"'),
    ]


def test_row_lifetime_spans_first_upsert_to_next_delete(run):
    history = [
        record(n, 1, 10 * (n // 2), op) for n, op in enumerate("drudd" "cd" "uu")
    ]
    history += [
        reingested_copy(history[2]),
        record(20, 0, 1, "c"),
        record(21, 2, 1, "d"),
    ]
    assert run(audit.row_lifetimes, sink_history=history) == [
        ("customers", 1, 1, "r", 0, 10, 10, 2),
        ("customers", 1, 2, "c", 20, 30, 10, 1),
        ("customers", 1, 3, "u", 30, None, None, 2),
    ]


def test_deleted_row_is_restored_from_last_live_image(run):
    history = [
        record(1, 1, 20, "u", "newer"),
        record(2, 1, 10, "c", "older"),
        record(3, 1, 20, "d"),
    ]
    history += [record(4, 2, 5, "d", "first"), record(5, 2, 6, "d", "own")]
    history += [record(6, 3, 5, "d"), record(7, 3, 5, "c"), record(8, 0, 5, "d")]
    assert run(audit.restore_deleted_rows, sink_history=history) == [
        ("customers", 1, 20, "history", 20, "newer"),
        ("customers", 2, 6, "delete", 6, "own"),
    ]


def test_email_overlap_ignores_adjacent_intervals_and_detects_1ms_overlap(run):
    history = [
        email_record(1, 5, 10, "a@x.test"),
        email_record(2, 5, 20, "a@x.test", "d"),
    ]
    history += [email_record(3, 2, 19, "A@x.test"), email_record(4, 3, 20, "a@x.test")]
    history += [
        email_record(5, 4, 0, " a@x.test"),
        email_record(6, 0, 0, "a@x.test"),
        reingested_copy(history[0]),
    ]
    history += [email_record(7, 6, 30, "a@x.test"), email_record(8, 6, 30, "b@x.test")]
    assert run(audit.email_overlap_intervals, sink_history=history) == [
        ("a@x.test", 2, 3, 20, True),
        ("a@x.test", 2, 5, 19, False),
    ]


def test_customers_are_linked_transitively_by_email(run):
    id_emails = [
        (3, "a"),
        (2, "A"),
        (2, "b"),
        (1, "b"),
        (4, "é"),
        (5, "É"),
        (6, ""),
        (7, ""),
        (7, 5),
    ]
    id_emails += [(0, "a"), (0, "é")]
    history = [
        email_record(n, row_id, n, email, "d")
        for n, (row_id, email) in enumerate(id_emails)
    ]
    assert run(audit.link_customers_by_email, sink_history=history) == [
        *((n, 1, 3, 2) for n in (1, 2, 3)),
        *((n, n, 1, 1) for n in (4, 5)),
        *((n, n, 1, 0) for n in (6, 7)),
    ]


@pytest.mark.parametrize(
    "query",
    [
        audit.change_list_with_previous,
        audit.field_level_diff,
        audit.row_lifetimes,
        audit.restore_deleted_rows,
        audit.email_overlap_intervals,
        audit.link_customers_by_email,
    ],
)
def test_empty_history_returns_no_rows(run, query):
    assert run(query) == []
