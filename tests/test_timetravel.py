"""Test time travel queries on small, hand-written datasets."""

from __future__ import annotations

from datetime import date

import pytest

from rowtide.functions.times import DAY_MS, epoch_ms
from rowtide.queries import timetravel
from tests.building import at, reingested_copy, record


def test_net_changes_compare_snapshots_with_inclusive_cutoffs(run):
    start_ms = epoch_ms("2024-01-08")
    end_ms = epoch_ms("2024-01-22")
    changes = [
        *[(0, start_ms, "c", "a"), (0, end_ms, "u", "b"), (0, end_ms + 1, "d", "b")],
        *[(1, start_ms + 1, "c", "a")],
        *[(2, 0, "c", "a"), (2, end_ms, "u", "b"), (2, end_ms, "d", "b")],
        *[(3, start_ms + 1, "c", "a"), (3, end_ms, "d", "a")],
        *[(4, 0, "c", "a"), (4, start_ms + 1, "u", "b"), (4, start_ms + 2, "u", "a")],
    ]
    history = [record(n, *change) for n, change in enumerate(changes)]
    assert run(
        timetravel.net_changes_between, "id op old_data new_data", sink_history=history
    ) == [
        (0, "u", "a", "b"),
        (1, "c", None, "a"),
        (2, "d", "a", None),
    ]


def test_daily_counts_reflect_live_rows_at_end_of_day(run):
    changes = [
        (0, 0, "u"),
        (1, DAY_MS - 1, "c"),
        (1, DAY_MS, "d"),
        (2, DAY_MS, "c"),
        (2, DAY_MS, "d"),
    ]
    changes += [(1, 5 * DAY_MS, "c"), (0, 5 * DAY_MS, "c"), (9, 5 * DAY_MS, "d")]
    history = [record(n, *change) for n, change in enumerate(changes)]
    assert run(timetravel.daily_live_row_counts, sink_history=history) == [
        ("customers", 0, 2, 2, 0),
        ("customers", DAY_MS, 1, 0, 1),
        ("customers", 5 * DAY_MS, 2, 1, 0),
    ]


def test_weekly_snapshot_midnight_cutoff_is_exclusive(run):
    second_cutoff_ms = epoch_ms("2024-01-15")
    last_cutoff_ms = epoch_ms("2024-01-29")
    changes = [
        (0, "c", {"name": "a", "weight": "1"}),
        (second_cutoff_ms, "u", {"name": 5, "weight": 2.5}),
    ]
    changes.append((last_cutoff_ms - 1, "d", {}))
    history = [
        record(n, 0, *change, topic="products") for n, change in enumerate(changes)
    ]
    assert run(
        timetravel.weekly_product_snapshots, sink_history=[*history, record(9, 1, 0)]
    ) == [
        (date(2024, 1, 8), 0, "a", None, 0),
        (date(2024, 1, 15), 0, "a", None, 0),
        (date(2024, 1, 22), 0, None, 2.5, second_cutoff_ms),
    ]


def test_validity_intervals_merge_equal_states_and_leave_gaps_for_deletes(run):
    ann = {"first_name": "Ann"}
    bo = {"first_name": "Bo"}
    changes = [
        (10, "c", ann),
        (20, "u", bo),
        (20, "u", ann | {"email": 5}),
        (30, "u", bo),
    ]
    changes += [(40, "d", bo), (50, "c", bo)]
    history = [
        *(record(n, 1, *change) for n, change in enumerate(changes)),
        record(9, 0, 1, data=ann),
    ]
    assert run(timetravel.customer_validity_intervals, sink_history=history) == [
        (1, 10, 30, False, "Ann", None, None),
        (1, 30, 40, False, "Bo", None, None),
        (1, 50, None, True, "Bo", None, None),
    ]


def test_as_of_join_matches_version_in_same_millisecond_as_event(run):
    history = [
        record(1, 1, 10, data={"email": "first"}),
        record(2, 1, 20, "d", {"email": "x"}),
    ]
    history += [
        reingested_copy(history[0], data='{"email": "stored later"}'),
        record(3, 0, 0),
    ]
    user_timestamps = [(1, 9.9), (1, 10), (1, 20), (0, 20), (None, 20), (1, None)]
    events = [
        {
            "event_id": n,
            "user_id": user_id,
            "ts": ts_ms and at(ts_ms).replace(tzinfo=None),
        }
        for n, (user_id, ts_ms) in enumerate(user_timestamps)
    ]
    tables = {"sink_history": history, "events": [*events, events[1]]}
    assert run(timetravel.events_with_customer_as_of, **tables) == [
        (0, 1, 9, "unknown", None, None),
        *[(1, 1, 10, "live", 10, "stored later")] * 2,
        (2, 1, 20, "deleted", 20, None),
        (3, 0, 20, "unknown", None, None),
        (4, None, 20, "unknown", None, None),
        (5, 1, None, "unknown", None, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        timetravel.net_changes_between,
        timetravel.daily_live_row_counts,
        timetravel.weekly_product_snapshots,
        timetravel.customer_validity_intervals,
        timetravel.events_with_customer_as_of,
    ],
)
def test_empty_history_returns_no_rows(run, query):
    assert run(query) == []
