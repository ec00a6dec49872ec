"""Test that statements write rows and CDC messages atomically, exactly once. People are fictional."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowtide.inventory import CUSTOMERS, PRODUCTS, Dataset
from rowtide.plans.statements import REFUSED, EditableTable
from rowtide.queries.statements import bulk_reweigh_products
from rowtide.schemas import MESSAGE_SCHEMA
from rowtide.sources.replica import QUARANTINE
from rowtide.sources.store import Store
from rowtide.sources.topics import FolderTopics
from tests.building import (
    at,
    change_message,
    make_df,
    message,
    collect_rows,
    collect_values,
)

SIGNUPS_SCHEMA = (
    "signup bigint, first_name string, last_name string, email string, time timestamp"
)


def make_person(email: str | None, **columns):
    return {"first_name": "Ann", "last_name": "Lee", "email": email, **columns}


@pytest.fixture
def customers(spark, tmp_path) -> EditableTable:
    rows = [
        make_person("a@x.test", id=1),
        make_person("b@x.test", id=2),
        make_person("xb@x.test", id=5),
    ]
    store = Store(spark, str(tmp_path / "customers"))
    return EditableTable(store, CUSTOMERS, make_df(spark, rows, CUSTOMERS.schema))


@pytest.fixture
def signups(spark):
    emails = ["c@x.test", "A@x.test", None, "C@x.test", "d@x.test"]
    return make_df(
        spark,
        [make_person(e, signup=n, time=at(1000 * n)) for n, e in enumerate(emails)],
        SIGNUPS_SCHEMA,
    )


def reopen_table(table: EditableTable) -> EditableTable:
    return replace(table, store=Store(table.store.spark, table.store.path))


def test_insert_auto_increments_ids_and_records_rejected_rows(customers, signups):
    counts = customers.insert("signups", signups, "signup", "time")
    assert counts == {"inserted": 2, "duplicate_email": 2, "missing_value": 1}
    assert (
        reopen_table(customers).insert("signups", signups, "signup", "time") == counts
    )
    inserted_df = reopen_table(customers).rows().filter("id > 5")
    assert collect_rows(inserted_df, "id", "email", "created_at", "updated_at") == [
        (6, "c@x.test", at(0), at(0)),
        (7, "d@x.test", at(4000), at(4000)),
    ]
    messages_df = customers.messages("signups")
    assert collect_rows(messages_df, "id", "op", "ts_ms") == [
        (6, "c", 0),
        (7, "c", 4000),
    ]
    assert collect_values(customers.store.read(REFUSED), "signup") == [1, 2, 3]


def test_update_enforces_unique_emails_and_is_idempotent_after_crash(customers, crash):
    assignments = {"email": F.concat(F.lit("X"), "email")}
    for crash_point in ("before", "after"):
        crash(crash_point)
        with pytest.raises(RuntimeError):
            reopen_table(customers).update("prefix", F.col("id") < 5, assignments, 9000)
    customers = reopen_table(customers)
    counts = customers.update("prefix", F.col("id") < 5, assignments, 9000)
    assert counts == {"updated": 1, "refused": 1}
    assert collect_rows(customers.rows(), "id", "email", "updated_at") == [
        (1, "Xa@x.test", at(9000)),
        (2, "b@x.test", None),
        (5, "xb@x.test", None),
    ]
    [envelope] = map(
        json.loads, collect_values(customers.messages("prefix"), "msg_value")
    )
    assert envelope["op"] == "u"
    assert (envelope["before"]["email"], envelope["after"]["email"]) == (
        "a@x.test",
        "Xa@x.test",
    )


def test_update_rejects_duplicate_values_in_unique_column(customers):
    assignments = {"email": F.lit("same@x.test")}
    assert customers.update("both", F.col("id") < 5, assignments, 1) == {"refused": 2}
    assert customers.update("one", F.col("id") == 1, assignments, 2) == {"updated": 1}
    assert customers.update("again", F.col("id") < 5, assignments, 3) == {
        "updated": 1,
        "refused": 1,
    }
    with pytest.raises(ValueError, match="cannot assign"):
        customers.update("typo", F.lit(True), {"mail": F.lit("")}, 4)


def test_delete_keeps_rows_where_condition_is_null(customers):
    condition = F.when(F.col("id") != 5, F.col("id") == 1)
    assert customers.delete("first", condition, 9000) == {"deleted": 1}
    assert customers.delete("second", condition, 9001) == {}
    assert collect_values(customers.rows(), "id") == [2, 5]
    assert collect_rows(customers.messages("first"), "id", "op") == [(1, "d")]


def test_merge_returns_counts_by_outcome(spark, customers):
    changes = [
        change_message(1, 1, 10),
        change_message(2, 2, 10, "d"),
        change_message(3, 3, 10),
        change_message(4, 4, 10, "d"),
    ]
    messages_df = make_df(
        spark, [*changes, change_message(5, 5, 9, "d"), message(6, "")], MESSAGE_SCHEMA
    )
    counts = customers.merge("first", messages_df, since_ms=10)
    assert counts == {"updated": 1, "deleted": 1, "inserted": 1, "absent": 1}
    customers.merge("again", messages_df, since_ms=10)
    assert collect_rows(customers.rows(), "id", "first_name") == [
        (1, "v1"),
        (3, "v3"),
        (5, "Ann"),
    ]
    assert collect_values(customers.store.read(QUARANTINE), "msg_offset") == [6]


def test_replaying_published_messages_rebuilds_table(
    spark, tmp_path, customers, signups
):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    customers.insert("insert", signups, "signup", "time")
    customers.update(
        "update", F.col("id").isin(2, 6), {"first_name": F.lit("Bo")}, 5000
    )
    customers.delete("delete", F.col("id").isin(1, 7), 6000)
    for statement in ("insert", "update", "delete", "update"):
        customers.publish(statement, topics)
    replica = replace(customers, store=Store(spark, str(tmp_path / "copy")))
    replica.merge("follow", topics.read(), since_ms=0)
    assert collect_rows(replica.rows()) == collect_rows(customers.rows())


def test_bulk_reweigh_replaces_null_or_nonpositive_weights_deterministically(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    products_df = Dataset(spark, data_dir).export(PRODUCTS, "new")
    invalid_weight_df = products_df.filter("weight IS NULL OR weight <= 0")
    result = collect_rows(
        bulk_reweigh_products(spark, data_dir), "id", "old_weight", "new_weight"
    )
    assert [row[:2] for row in result] == collect_rows(
        invalid_weight_df, "id", "weight"
    )
    assert all(0 < weight < 10 for *_, weight in result)
    assert len({weight for *_, weight in result}) > len(result) / 2
    assert result == collect_rows(
        bulk_reweigh_products(spark, data_dir), "id", "old_weight", "new_weight"
    )
