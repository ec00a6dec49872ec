"""Tests for the lag, volume and skew reports on small hand-written inputs."""

from __future__ import annotations

from datetime import date

import pytest

from rowtide.functions.times import DAY_MS, HOUR_MS
from rowtide.queries import monitoring
from tests.building import at, commit, reingested_copy, message, record


def test_flushes_are_grouped_by_topic_and_ingestion_time(run):
    full_batch = [
        record(n, n % 3, 1, _ingestion_time=at(1000), _raw_message="é")
        for n in range(1000)
    ]
    partial_batch = [record(0, 5, 1, _ingestion_time=at(3500.9))] * 999
    history = [*full_batch, *partial_batch, record(9, 1, 1, topic="products")]
    assert run(monitoring.rows_per_flush, sink_history=history) == [
        ("customers", at(1000), 1000, 3, 2000, True, None),
        ("customers", at(3500.9), 999, 1, 1998, False, 2500),
        ("products", at(9000), 1, 1, 2, False, None),
    ]


def test_consumer_lag_is_measured_from_latest_commit(run):
    commits = [commit(9, 1), commit(5, 2), commit(6, 2), commit(4, msg_partition=1)]
    commits += [commit(2, consumer_group="slow"), commit(10, consumer_group="through")]
    messages = [message(n, None) for n in (5, 6, 6, 9)]
    assert run(
        monitoring.consumer_lag, consumer_commits=commits, topic_messages=messages
    ) == [
        ("group", "customers", 0, 6, True, 10, 2, at(6), 0),
        ("group", "customers", 1, 4, False, None, 0, None, None),
        ("slow", "customers", 0, 2, False, 10, 3, at(5), 3),
        ("through", "customers", 0, 10, False, 10, 0, None, 0),
    ]


def test_lag_percentiles_are_observed_values(run):
    lags = [-1, *[100] * 9, 5000, 5001, *[6000] * 7, 7000, 8000]
    history = [
        record(n, 1, HOUR_MS - lag, _ingestion_time=at(HOUR_MS))
        for n, lag in enumerate(lags)
    ]
    history += [
        reingested_copy(history[0]),
        record(30, 1, 0),
        record(31, 1, 1, _ingestion_time=at(HOUR_MS - 0.1)),
    ]
    assert run(monitoring.replication_lag_by_hour, sink_history=history) == [
        ("customers", at(0), 1, 0, *[HOUR_MS - 2] * 3),
        ("customers", at(HOUR_MS), 21, 11, 5000, 7000, 8000),
    ]


def test_rollup_volume_is_additive_but_distinct_key_counts_are_not(run):
    history = [
        record(1, 0, 1, "", "é"),
        record(2, 0, 1, "u", _ingestion_time=at(DAY_MS - 1)),
    ]
    history += [record(3, 0, 1, "u", topic="products", _ingestion_time=at(DAY_MS))]
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    assert run(
        monitoring.change_volume_rollup,
        sink_history=[*history, reingested_copy(history[0])],
    ) == [
        (0, None, None, None, 3, 2, 8),
        (1, "customers", None, None, 2, 1, 6),
        (1, "products", None, None, 1, 1, 2),
        (2, "customers", first_day, None, 2, 1, 6),
        (2, "products", second_day, None, 1, 1, 2),
        (3, "customers", first_day, "", 1, 1, 4),
        (3, "customers", first_day, "u", 1, 1, 2),
        (3, "products", second_day, "u", 1, 1, 2),
    ]


def test_hottest_keys_returns_top_20_with_ties_broken_by_lowest_id(run):
    history = [record(n, n, 7) for n in range(22)]
    history += [record(30 + n, 99, n, data=data) for n, data in zip((5, 0, 9), "aAa")]
    assert run(
        monitoring.hottest_keys, sink_history=[*history, reingested_copy(history[21])]
    ) == [
        ("customers", 1, 99, 3, 0.12, 2, 0, 9),
        *(("customers", n + 2, n, 1, 0.04, 1, 7, 7) for n in range(19)),
    ]


def test_partition_skew_breaks_frequency_ties_by_smallest_key(run):
    messages = [
        message(n, "é", msg_key=key)
        for n, key in enumerate(["a", "B", "a", "B", "c", None])
    ]
    messages += [messages[0], *(message(n, None, msg_partition=1) for n in range(2))]
    assert run(monitoring.partition_skew, topic_messages=messages) == [
        ("customers", 0, 6, 12, 1.5, 3, "B", 2),
        ("customers", 1, 2, 0, 0.5, 0, None, 0),
    ]


def test_hourly_volume_is_anomalous_only_beyond_five_deviations(run):
    midnight_counts = [6, 6, 0, 6, 11, 12, 6]
    timestamps = [
        day * DAY_MS for day, count in enumerate(midnight_counts) for _ in range(count)
    ]
    history = [
        record(n, 1, 1, _ingestion_time=at(ts_ms)) for n, ts_ms in enumerate(timestamps)
    ]
    history.append(reingested_copy(history[0]))
    assert run(monitoring.change_volume_anomalies, sink_history=history) == [
        ("customers", at(2 * DAY_MS), 0, 6, 0, "low"),
        ("customers", at(5 * DAY_MS), 12, 6, 0, "high"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        monitoring.rows_per_flush,
        monitoring.consumer_lag,
        monitoring.replication_lag_by_hour,
        monitoring.hottest_keys,
        monitoring.partition_skew,
        monitoring.change_volume_anomalies,
    ],
)
def test_empty_tables_produce_empty_reports(run, query):
    assert run(query) == []


def test_rollup_grand_total_is_zero_for_empty_history(run):
    assert run(monitoring.change_volume_rollup) == [(0, None, None, None, 0, 0, 0)]
