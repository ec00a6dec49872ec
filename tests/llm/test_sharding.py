from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from rowtide.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.building import collect_rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    plan_uses_python,
    with_conflicting_columns,
)

SHARDS = make_shard_names(7)


def expected_shard(key: int | None, lookup_table: list[str]) -> str:
    unsigned_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    return lookup_table[
        (unsigned_hash - (unsigned_hash >> 63 << 64)) % len(lookup_table)
    ]


@pytest.mark.parametrize(("shards", "slots"), [(1, 2), (7, 7), (7, 101), (64, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_lookup_table(make_shard_names(shards), slots))
    assert len(slot_counts) == shards and slot_counts.total() == slots
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_lookup_table_is_independent_of_shard_order():
    assert build_lookup_table(SHARDS, 101) == build_lookup_table(SHARDS[::-1], 101)


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    shards = make_shard_names(50)
    before = build_lookup_table(shards)
    after = build_lookup_table(shards[1:])
    extra_reassignments = sum(
        old not in (new, shards[0]) for old, new in zip(before, after)
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (["a", "a"], 7), (SHARDS, 5), (SHARDS, 91)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    ids = [*range(-5, 60), 3, 3, None, None]
    sharded = assign_shards(
        documents(spark, [(doc_id, None) for doc_id in ids]), SHARDS, slots=101
    )
    lookup_table = build_lookup_table(SHARDS, 101)
    expected = Counter((doc_id, expected_shard(doc_id, lookup_table)) for doc_id in ids)
    assert Counter(collect_rows(sharded, "doc_id", "shard")) == expected
    assert "hashpartitioning" not in get_executed_plan(
        sharded
    ) and not plan_uses_python(sharded)


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, [None, "", "long " * 200_000, *["same"] * 30]), "SLOT"
    )
    written = write_shards(docs, str(tmp_path / "shards"), SHARDS)
    assert collect_rows(written, "doc_id", "text", "row") == collect_rows(
        docs, "doc_id", "text", "row"
    )
    assert written.columns == [*docs.columns[:-1], "slot", "shard"]
    partition_dirs = {path.name for path in tmp_path.glob("shards/shard=*")}
    assert partition_dirs == {
        f"shard={name}" for (name,) in collect_rows(written, "shard")
    }


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), SHARDS).count()
        == 0
    )
