"""Test traversal of arbitrarily long dependency chains in the source binlog."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowtide.inventory import CAPTURED_TABLES
from rowtide.plans import transactions
from rowtide.queries.transactions import (
    transaction_replay_groups,
    transaction_row_counts,
)
from rowtide.schemas import log_schema
from tests.building import at, make_df, log_row, collect_rows


def make_log_df(spark, rows):
    return make_df(spark, rows, log_schema(CAPTURED_TABLES))


def test_taint_propagates_only_forward_through_long_chain(spark):
    chain = [log_row(10 * n, n, n + 1) for n in range(1, 12)]
    earlier_txn = log_row(5, 3, 3)
    direct_dependent = log_row(500, 1, 12)
    tainted_df = transactions.tainted_transactions(
        make_log_df(spark, [*chain, earlier_txn, direct_dependent]), 10, 11
    )
    expected_chain_depths = [(10 * n, n - 1) for n in range(1, 12)]
    assert collect_rows(tainted_df, "txn_id", "depth") == [
        *expected_chain_depths,
        (500, 1),
    ]


@pytest.mark.parametrize("sweep_limit", [0, 10**6])
def test_taint_matches_brute_force_search(spark, monkeypatch, sweep_limit):
    monkeypatch.setattr(transactions, "_TOUCHES_PER_SWEEP", sweep_limit)
    monkeypatch.setattr(transactions, "_STEPS_PER_PLAN", 2)
    rng, depths = random.Random(3), {0: 0}
    rows = [
        (0, 1),
        *(tuple(n // 4 + rng.randrange(12) for _ in "ab") for n in range(150)),
    ]
    for n, row_ids in enumerate(rows[1:], start=1):
        if candidate_depths := [
            depth + 1 for m, depth in depths.items() if {*row_ids} & {*rows[m]}
        ]:
            depths[n] = min(candidate_depths)
    log_df = make_log_df(spark, [log_row(n, *ids) for n, ids in enumerate(rows)])
    assert max(depths.values()) > 4 and len(depths) < len(rows)
    tainted_df = transactions.tainted_transactions(log_df, 0, 1)
    assert collect_rows(tainted_df, "txn_id", "depth") == list(depths.items())


def test_long_chain_requires_few_scans(spark, work):
    log_df = make_log_df(spark, [log_row(n, n, n + 1) for n in range(300)])
    tainted_df = transactions.tainted_transactions(log_df, 0, 1)
    assert collect_rows(tainted_df, "txn_id", "depth") == [(n, n) for n in range(300)]
    assert work().read < 20 * 600


def test_later_search_iterations_read_fewer_rows(spark, monkeypatch, work):
    def spy_on_earliest(frontier_df):
        rows_read.append(work().read)
        return frontier_df.agg(F.min("first_pos")).first()[0]

    rows_read = []
    monkeypatch.setattr(transactions, "_earliest", spy_on_earliest)
    monkeypatch.setattr(transactions, "_TOUCHES_PER_SWEEP", 0)
    chain = [log_row(1000 * n, n, n + 1) for n in range(7)]
    unrelated_rows = [log_row(n, None, -n) for n in range(7000) if n % 1000]
    assert (
        transactions.tainted_transactions(
            make_log_df(spark, chain + unrelated_rows), 0, 1
        ).count()
        == 7
    )
    assert rows_read[-1] < rows_read[2] / 3


def test_alternating_primary_key_is_traced_to_delete(spark):
    key_changes = [log_row(n, 1 + n % 2, 2 - n % 2) for n in range(100)]
    log_df = make_log_df(
        spark, [*key_changes, log_row(200, 1, None), log_row(300, 1, 9)]
    )
    result = collect_rows(
        transactions.primary_key_changes(log_df),
        "log_pos",
        "final_id",
        "hops",
        "deleted",
    )
    assert result == [(n, 1, 100 - n, True) for n in range(100)] + [(300, 9, 1, False)]


def test_applying_inverse_changes_in_order_restores_table(spark):
    def make_change(pos, before, after):
        images = {"before_row": before and {"id": before[0], "email": before[1]}}
        images["after_row"] = after and {"id": after[0], "email": after[1]}
        return log_row(pos, before and before[0], after and after[0], **images)

    def apply_change(table, before, after):
        if before:
            assert table.pop(before["id"]) == before["email"]
        if after:
            table[after["id"]] = after["email"]

    changes = [
        make_change(1, (1, "a"), (3, "b")),
        make_change(2, None, (1, "c")),
        make_change(3, (2, "z"), None),
        make_change(4, (3, "b"), (3, "d")),
    ]
    table = {1: "a", 2: "z"}
    for row in changes:
        apply_change(table, row["before_row"], row["after_row"])
    inverse_df = transactions.inverse_changes(make_log_df(spark, changes), 0, 5)
    for row in inverse_df.orderBy("undo_no").collect():
        apply_change(table, row.before_row, row.after_row)
    assert table == {1: "a", 2: "z"}


def test_timestamp_only_update_counts_as_noop(run):
    noop_images = {"before_row": {"id": 1}, "after_row": {"id": 1, "updated_at": at(5)}}
    rows = [log_row(9, None, 1), log_row(4, 1, 1), log_row(5, 1, 1, **noop_images)]
    rows += [
        log_row(6, None, None, kind="update"),
        log_row(7, 1, None, db_name="staging"),
    ]
    rows = [row | {"txn_id": 1} for row in rows] + [
        log_row(2, 1, 1, kind="UPDATE", **noop_images)
    ]
    assert run(transaction_row_counts, binlog_rows=rows) == [
        (1, 4, at(9), 1, 3, 1, 1, 2),
        (2, 2, at(2), 0, 0, 0, 0, 1),
    ]
    assert run(transaction_row_counts) == []


def test_transactions_that_share_a_row_are_replayed_together_in_log_order(run):
    rows = [
        log_row(1, None, 1, txn_id=30),
        log_row(2, 1, 2, txn_id=20),
        log_row(3, 2, 2, txn_id=10),
    ]
    rows += [
        log_row(4, 1, 1, table_name="Customers"),
        log_row(5, None, None),
        log_row(6, None, None),
    ]
    rows.append(log_row(7, 9, 9, txn_id=30))
    assert run(transaction_replay_groups, binlog_rows=rows) == [
        *((n, n, 1, 1) for n in (4, 5, 6)),
        (10, 10, 3, 3),
        (20, 10, 3, 2),
        (30, 10, 3, 1),
    ]
    assert run(transaction_replay_groups) == []
