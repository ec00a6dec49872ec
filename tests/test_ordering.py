"""Test that chaining before/after images recovers change order when versions are unreliable."""

from __future__ import annotations

import json
import random

import pytest

from rowtide.plans.ordering import order_by_images
from rowtide.queries.audit import order_changes_by_images
from rowtide.schemas import RECORD_SCHEMA
from tests.building import make_df, record, collect_rows


def step(offset: int, version: int, old_state, new_state, row_id: int = 1, **columns):
    """Build a CDC record with a fixed commit timestamp. A None state means the row is absent."""
    op = "c" if old_state is None else "d" if new_state is None else "u"
    before, after = (
        state and {"id": row_id, "state": state} for state in (old_state, new_state)
    )
    source = {"ts_ms": 1, "gtid": columns.pop("gtid", offset)}
    raw_message = json.dumps(
        {"before": before, "after": after, "source": source, "op": op}
    )
    return record(offset, row_id, version, op, _raw_message=raw_message, **columns)


def get_ordered_offsets(spark, records) -> list[int]:
    ordered_df = order_by_images(make_df(spark, records, RECORD_SCHEMA))
    return [
        offset for *_, offset in collect_rows(ordered_df, "id", "true_no", "msg_offset")
    ]


@pytest.mark.parametrize("split_keys", [False, True])
def test_reorders_out_of_order_and_tied_versions(spark, request, split_keys):
    if split_keys:
        request.getfixturevalue("tiny_pieces")
    rng = random.Random(1)
    offsets = iter(rng.sample(range(1000), 200))
    records = []
    for row_id, length in ((1, 120), (2, 30), (3, 2)):
        for n in range(length):
            version = rng.choice([n, n, n // 5, 0, 10**12])
            records.append(step(next(offsets), version, n or None, n + 1, row_id))
    assert get_ordered_offsets(spark, records) == [row["msg_offset"] for row in records]


def test_repeated_images_preserve_version_order(spark):
    states = [None, "a", "b", "a", "a", "c", "a", None, "a", "b"]
    records = [
        step(n, n, before, after)
        for n, (before, after) in enumerate(zip(states, states[1:]))
    ]
    assert get_ordered_offsets(spark, records) == list(range(9))


def test_resent_change_is_deduplicated_and_missing_change_breaks_chain(spark):
    records = [
        step(1, 1, None, "a"),
        step(2, 2, "a", "b"),
        step(4, 4, "c", "d"),
        step(5, 5, "d", None),
    ]
    records += [
        step(9, 9, "a", "b", gtid=2),
        records[0],
        step(7, 7, "a", "b", row_id=0),
    ]
    ordered_df = order_by_images(make_df(spark, records, RECORD_SCHEMA))
    assert collect_rows(ordered_df, "true_no", "msg_offset", "sends", "chained") == [
        (1, 1, 1, False),
        (2, 2, 2, True),
        (3, 4, 1, False),
        (4, 5, 1, True),
    ]


def test_orders_images_that_form_a_cycle(spark):
    records = [step(1, 1, "a", "b"), step(2, 2, "c", "a"), step(3, 3, "b", "c")]
    assert get_ordered_offsets(spark, records) == [1, 3, 2]


def test_version_and_image_ranks_are_contiguous_and_mostly_match_on_real_data(
    spark, data_root
):
    ordered_pdf = order_changes_by_images(spark, f"{data_root}/sf0.01").toPandas()
    for column in ("version_no", "true_no"):
        assert (
            ordered_pdf.groupby(["topic", "id"])[column].rank() == ordered_pdf[column]
        ).all()
    assert 0.6 < (ordered_pdf.version_no == ordered_pdf.true_no).mean() < 1
