"""Test read queries, SQL views, and the query plan properties that reads need to scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.inventory import Dataset
from rowtide.operators.combine import union_by_name
from rowtide.operators.envelopes import get_accepted_records, validate_messages
from rowtide.operators.latest import (
    deduplicate_deliveries,
    get_latest_records,
    live_records,
)
from rowtide.plans import current
from rowtide.queries import reading
from rowtide.queries.reconcile import check_replica_constraints
from rowtide.schemas import RECORD_SCHEMA
from tests.building import at, make_df, record, collect_rows, collect_values


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_selects_latest_version_regardless_of_arrival_order(spark):
    records = [record(1, 1, 10), record(2, 1, 30), record(3, 1, 20)]
    records += [
        record(4, 2, 10),
        record(5, 2, 10),
        record(6, 3, 10),
        record(7, 3, 20, "d"),
    ]
    records += [record(8, 4, 10, "d"), record(9, 4, 20, "c")]
    history_df = make_df(spark, records[::-1] * 2, RECORD_SCHEMA)
    assert collect_values(get_latest_records(history_df), "msg_offset") == [2, 5, 7, 9]
    assert collect_values(live_records(history_df), "msg_offset") == [2, 5, 9]


def test_sql_views_return_consistent_counts(spark, data_root):
    customers_df = reading.read_current_customers(spark, f"{data_root}/sf0.001")
    counts = spark.sql("""SELECT (SELECT count(*) FROM customers),
            (SELECT count(*) FROM customers_latest WHERE is_deleted = 0),
            (SELECT count(*) FROM customers_latest),
            (SELECT count(DISTINCT id) FROM customers_history)""").first()
    assert customers_df.count() == counts[0] == counts[1] < counts[2] == counts[3]


def test_peek_returns_ten_stored_records(spark, odd_folder):
    preview_counts = Counter(collect_rows(reading.peek_history_rows(spark, odd_folder)))
    history_df = (
        Dataset(spark, odd_folder).history().filter("topic = 'customers'").drop("topic")
    )
    assert preview_counts.total() == 10 and preview_counts <= Counter(
        collect_rows(history_df)
    )


def test_sampled_row_is_eligible_and_independent_of_input_order(spark, odd_folder):
    history_df = Dataset(spark, odd_folder).history()
    eligible_rows = collect_rows(
        live_records(history_df).filter("id > 100"), "topic", "id", "data"
    )
    sampled_rows = collect_rows(reading.random_live_row(spark, odd_folder))
    assert {row[0]: row[1] for row in sampled_rows} == Counter(
        topic for topic, *_ in eligible_rows
    )
    assert all(
        (topic, row_id, data) in eligible_rows
        for topic, _, row_id, data in sampled_rows
    )
    duplicated_df = history_df.union(history_df).repartition(5)
    assert (
        collect_rows(current.sample_live_rows(duplicated_df, above_id=100, seed=42))
        == sampled_rows
    )


def test_sampling_is_not_biased_by_version_count(spark):
    records = [record(n, row_id, n) for n, row_id in enumerate([1, 2, 3, *[4] * 30])]
    topic_col = F.explode(F.sequence(F.lit(1), F.lit(200)).cast("array<string>"))
    history_df = make_df(spark, records, RECORD_SCHEMA).withColumn("topic", topic_col)
    samples_df = union_by_name(
        current.sample_live_rows(history_df, 0, seed) for seed in range(3)
    )
    assert all(
        110 < count < 190
        for count in Counter(collect_values(samples_df, "id")).values()
    )


def test_plans_reduce_rows_before_shuffle_and_push_down_filters(
    spark, data_root, capsys
):
    history_df = Dataset(spark, f"{data_root}/sf0.001").history()
    for df in (live_records(history_df), deduplicate_deliveries(history_df)):
        plan = get_query_plan(df.select("id"), capsys)
        assert len(re.findall(r"\) Exchange", plan)) == 1
        assert plan.index("1, Partial") < plan.index(") Exchange")
        assert "_raw_message" not in plan and "data#" not in plan
    assert "EqualTo(id,7)" in get_query_plan(
        live_records(history_df).filter("id = 7"), capsys
    )
    audit_trail_df = current.get_audit_trail(history_df, "customers", 5, 9)
    assert "LessThanOrEqual(id,9)" in get_query_plan(audit_trail_df, capsys)


def test_messages_are_parsed_once_without_python_udfs_or_shuffles(
    spark, data_root, capsys
):
    messages_df = Dataset(spark, f"{data_root}/sf0.001").messages()
    plan = get_query_plan(
        get_accepted_records(validate_messages(messages_df)).filter("id > 5"), capsys
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_highest_id_customer_excludes_deleted_rows(run):
    payload = {"first_name": " Ann", "last_name": "Lee"}
    history = [
        record(1, 2, 9, data=payload),
        record(2, 2, 8, "d"),
        record(3, 1, 99, data=payload),
    ]
    history += [record(4, 3, 5, data=payload | {"last_name": 7}), record(5, 3, 5, "d")]
    assert run(reading.highest_id_customer, sink_history=history) == [(2, " Ann Lee")]
    assert run(reading.highest_id_customer, sink_history=history[:4]) == [(3, None)]


def test_latest_changes_are_ordered_by_ingestion_time_then_version_then_position(run):
    same_ingestion_time = {"_ingestion_time": at(50_000)}
    history = [
        record(1, 1, 20, **same_ingestion_time),
        record(2, 2, 10, **same_ingestion_time),
    ]
    history += [
        record(
            0, 3, 10, "d", {"first_name": 404}, msg_partition=1, **same_ingestion_time
        )
    ]
    history += [*[record(60, 0, 0, data={"first_name": "Ann"})] * 2, record(4, 4, 99)]
    history.append(record(99, 9, 99, topic="products"))
    assert run(
        reading.newest_customer_changes, "rank_no id first_name", sink_history=history
    ) == [(1, 0, "Ann"), (2, 0, "Ann"), (3, 1, ""), (4, 3, ""), (5, 2, "")]


def test_only_top_level_strings_are_extracted(run):
    payloads = [
        '{"first_name": "x", "first_name": " \\u00c9", "last_name": 404, "loyalty_tier": "gold"}',
        {"Email": "x", "nested": {"email": "x"}, "first_name": None},
        '{"email": "x"} trailing',
    ]
    history = [record(n, n, 1, data=data) for n, data in enumerate(payloads)]
    history += [history[2], record(0, 0, 1, topic="products")]
    columns = "id first_name last_name email loyalty_tier"
    assert run(reading.extract_payload_strings, columns, sink_history=history) == [
        (0, " É", "", "", "gold"),
        *((n, "", "", "", "") for n in (1, 2, 2)),
    ]


def test_constraints_check_boundary_values_on_live_rows(run):
    valid_customer = {"first_name": "😀" * 50, "last_name": "", "email": "a"}
    customers = [
        valid_customer,
        {"first_name": "x" * 51, "last_name": 5, "email": "A"},
        valid_customer | {"email": None},
    ]
    products = [
        {"name": "x" * 100, "weight": -999999.99},
        {"description": [], "weight": -1e6},
    ]
    history = [record(n, n, 1, data=data) for n, data in enumerate(customers)]
    history += [
        record(n, n, 1, data=data, topic="products") for n, data in enumerate(products)
    ]
    history += [record(7, 7, 1, data=valid_customer), record(8, 7, 1, "d")]
    history.append(record(9, 9, 1, data=valid_customer | {"email": "a "}))
    assert run(check_replica_constraints, sink_history=history) == [
        ("customers", 0, "email", "duplicate"),
        ("customers", 1, "email", "duplicate"),
        ("customers", 1, "first_name", "too_large"),
        ("customers", 1, "last_name", "wrong_type"),
        ("customers", 2, "email", "missing"),
        ("products", 1, "description", "wrong_type"),
        ("products", 1, "name", "missing"),
        ("products", 1, "weight", "too_large"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        reading.highest_id_customer,
        reading.newest_customer_changes,
        reading.extract_payload_strings,
        check_replica_constraints,
    ],
)
def test_empty_replica_returns_no_rows(run, query):
    assert run(query) == []
