"""Test skew-resistant operators against brute-force results on skewed data."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowtide.operators import graphs, intervals
from rowtide.operators.combine import make_sum_merge
from rowtide.operators.pruning import build_range_filter
from rowtide.operators.skew import (
    KeySalter,
    ensure_min_parallelism,
    find_hot_key_boundaries,
    salted_join,
)
from rowtide.operators.timeline import (
    Timeline,
    count_before,
    last_before,
    max_before,
    next_value,
    sum_before,
    sum_of_all,
)
from tests.building import make_df, collect_rows


def table(spark, rows, *column_names):
    schema = ", ".join(f"{name} bigint" for name in column_names)
    return make_df(spark, [dict(zip(column_names, row)) for row in rows], schema)


def generate_skewed_key(rng: random.Random) -> int:
    return rng.choice([7, 7, 8, rng.randrange(100)])


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request):
    if request.param == "split keys":
        request.getfixturevalue("tiny_pieces")


@pytest.fixture
def fixed_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic execution at scale."""
    settings = {
        "adaptive.coalescePartitions.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    yield
    for name in settings:
        spark.conf.unset(f"spark.sql.{name}")


def largest_task_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_timeline_aggregates_match_sequential_scan(spark, either_plan):
    rng = random.Random(1)
    sort_keys = rng.sample(
        list(itertools.product([-(2**63), 0, 5, 2**63 - 1], range(200))), 500
    )
    rows = [
        (generate_skewed_key(rng), *sort_key, rng.choice([*[None] * 20, sort_key[1]]))
        for sort_key in sort_keys
    ]
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group)
        total = sum(row[2] for row in group)
        for n, (row, next_row) in enumerate(itertools.zip_longest(group, group[1:])):
            preceding = [
                prev_row[3] for prev_row in group[:n] if prev_row[3] is not None
            ]
            last_value = preceding[-1] if preceding else None
            next_step = next_row and next_row[2]
            expected.append(
                (
                    *row,
                    n,
                    sum(preceding),
                    max(preceding, default=None),
                    last_value,
                    next_step,
                    total,
                )
            )
    source_df = table(spark, rows, "key", "time", "step", "value")
    value_col = F.col("value")
    result_df = Timeline(source_df, ["key"], ["time", "step"]).scan(
        source_df,
        earlier=count_before(),
        summed=sum_before(value_col),
        greatest=max_before(value_col),
        last=last_before(value_col),
        after=next_value(F.col("step")),
        total=sum_of_all(F.col("step")),
    )
    assert collect_rows(result_df) == expected


def test_only_hot_keys_are_split(spark):
    assert find_hot_key_boundaries(spark.range(600_000), ["id"]) == {}
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key")
    )
    assert len(find_hot_key_boundaries(df, ["key"])) == 1


def test_hot_key_is_distributed_across_partitions(spark, tiny_pieces, fixed_partitions):
    df = spark.range(20_000).select(
        "id", F.greatest(F.col("id"), F.lit(18_000)).alias("key")
    )
    numbered_df = Timeline(df, ["key"], ["id"]).scan(df, earlier=count_before())
    assert largest_task_share(numbered_df.filter("earlier >= 0")) < 0.4
    lookup_df = df.groupBy("key").count()
    assert largest_task_share(salted_join(df, lookup_df, ["key"], ["id"])) < 0.4
    assert largest_task_share(df.join(lookup_df, "key")) > 0.9


def test_only_hot_key_rows_are_materialized(spark, tiny_pieces, work):
    df = spark.range(20_000).select(
        "id", F.greatest(F.col("id"), F.lit(4999)).alias("key")
    )
    numbered_df = Timeline(df, ["key"], ["id"]).scan(df, earlier=count_before())
    assert numbered_df.agg(F.count("earlier"), F.max("earlier")).first() == (
        20_000,
        4999,
    )
    assert work().written == 5000


def test_as_of_join_computes_each_version_once(spark, tiny_pieces, work):
    key_col = F.greatest(F.col("id"), F.lit(999)).alias("key")
    source_df = spark.range(10_000).select(key_col, F.col("id").alias("time"))
    versions_df = source_df.distinct().withColumn("value", F.col("time"))
    facts_df = source_df.filter("time < 10")
    joined_df = intervals.as_of_join(
        facts_df, versions_df, ["key"], "time", "value", like_versions=source_df
    )
    assert collect_rows(joined_df) == [(999, n, n) for n in range(10)]
    assert work().shuffled < 2.1 * 10_000


@pytest.mark.parametrize(
    "values", [[], [5], [-(2**63), -1, 0, 9, 2**63 - 1], range(0, 10**7, 997)]
)
def test_range_filter_matches_batch_values_and_excludes_distant_ones(spark, values):
    batch_df = table(spark, [(value,) for value in (*values, None)], "id")
    range_filter = build_range_filter(batch_df, "id")
    assert batch_df.filter(range_filter).count() == len(values)
    assert spark.range(2 * 10**7, 2 * 10**7 + 1000).filter(range_filter).isEmpty()


def test_small_key_with_high_join_fanout_is_salted(spark):
    df = spark.range(1500).withColumn("key", F.least("id", F.lit(0)))
    salter = KeySalter.sampled(df, ["key"], ["id"], work_per_row=1000)
    pairs_df = salter.join(df, df.toDF("b", "key"))
    assert pairs_df.count() == 1500**2 and largest_task_share(pairs_df) < 0.4


def test_salted_join_distributes_duplicate_rows(spark, tiny_pieces, fixed_partitions):
    duplicates_df = spark.range(0, 20_000, 1, 40).select(
        F.least("id", F.lit(0)).alias("key")
    )
    joined_df = salted_join(
        duplicates_df, duplicates_df.groupBy("key").count(), ["key"], spread_by=["key"]
    )
    assert largest_task_share(joined_df) < 0.4


def test_single_partition_of_identical_rows_is_repartitioned_evenly(spark):
    cores = spark.sparkContext.defaultParallelism
    duplicates_df = spark.range(0, 100 * cores, 1, 1).select(
        F.lit(0).alias("msg_offset")
    )
    assert largest_task_share(ensure_min_parallelism(duplicates_df)) == 1 / cores
    partitioned_df = spark.range(0, 100, 1, cores)
    assert ensure_min_parallelism(partitioned_df) is partitioned_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_pieces, how):
    rng = random.Random(2)
    df = table(
        spark,
        [(rng.choice([None, generate_skewed_key(rng)]), n) for n in range(300)],
        "key",
        "n",
    )
    lookup_df = make_df(
        spark,
        [{"key": k, "tag": t} for t, k in enumerate([7, 7, 3, None])],
        "key int, tag int",
    )
    joined_df = salted_join(df, lookup_df, ["key"], ["n"], how)
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))


def test_sum_merge_drops_fully_retracted_rows(spark):
    df = table(
        spark,
        [(1, 1, 5), (1, -1, -5), (2, 1, 5), (2, -1, -3), (None, 1, 0)],
        "key",
        "n",
        "kg",
    )
    assert collect_rows(make_sum_merge("n", "kg")(df)) == [(None, 1, 0), (2, 0, 2)]


def test_as_of_join_selects_latest_version_at_or_before_fact_time(spark, either_plan):
    rng = random.Random(3)
    versions = {(generate_skewed_key(rng), rng.randrange(60)): n for n in range(100)}
    facts = [(generate_skewed_key(rng), rng.randrange(-3, 63)) for _ in range(300)]
    facts += [(None, 5), (7, None)]

    def get_value_as_of(key, time):
        candidates = [
            key_time
            for key_time in versions
            if key_time[0] == key and time is not None and key_time[1] <= time
        ]
        return versions[max(candidates)] if candidates else None

    joined_df = intervals.as_of_join(
        table(spark, facts, "key", "time"),
        table(
            spark,
            [(*key_time, n) for key_time, n in versions.items()],
            "key",
            "time",
            "value",
        ),
        ["key"],
        "time",
        "value",
    )
    expected_df = table(
        spark,
        [(*fact, get_value_as_of(*fact)) for fact in facts],
        "key",
        "time",
        "value",
    )
    assert collect_rows(joined_df) == collect_rows(expected_df)


def test_overlapping_pairs_match_brute_force(spark, either_plan, monkeypatch):
    monkeypatch.setattr(intervals, "_PARTNERS_PER_PORTION", 3)
    rng = random.Random(4)
    starts = [rng.randrange(200) for _ in range(150)]
    rows = [
        (
            generate_skewed_key(rng),
            owner,
            start,
            rng.choice([None, *range(start + 1, start + 12)]),
        )
        for owner, start in enumerate(starts)
    ]
    expected = [
        (a[1], b[1])
        for a, b in itertools.combinations(
            sorted(rows, key=lambda row: (row[2], row[1])), 2
        )
        if a[0] == b[0] and (a[3] is None or b[2] < a[3])
    ]
    intervals_df = table(spark, rows, "key", "owner", "valid_from_ms", "valid_to_ms")
    pairs_df = intervals.find_overlapping_pairs(intervals_df, "key", "owner").select(
        "earlier.owner", "later.owner"
    )
    assert collect_rows(pairs_df.toDF("a", "b")) == sorted(expected)


def test_session_gap_threshold_is_inclusive(spark):
    sessions = [
        (1, 0, 0, 1),
        (1, 10, 10, 1),
        (1, 21, 90, 2),
        (1, 30, 31, 1),
        (1, 100, 100, 1),
        (2, 5, 5, 1),
    ]
    merged_df = intervals.merge_sessions(
        table(spark, sessions, "id", "start_ms", "end_ms", "n"), ["id"], 10, "n"
    )
    assert collect_rows(merged_df) == [(1, 0, 10, 2), (1, 21, 100, 4), (2, 5, 5, 1)]


def test_connected_components_span_long_chains(
    spark, tiny_pieces, fixed_partitions, monkeypatch
):
    monkeypatch.setattr("rowtide.operators.stars._EDGES_PER_PORTION", 50)
    rng = random.Random(5)
    path = rng.sample(range(1000, 1400), 400)
    memberships = [
        (node, index + offset) for index, node in enumerate(path) for offset in (0, 1)
    ]
    memberships += [(node, -1) for node in range(2000, 2300)] + [
        (-5, None),
        (2000, None),
    ]
    memberships += [(rng.randrange(200), rng.randrange(500, 800)) for _ in range(250)]
    component_by_node = {node: {node} for node, _ in memberships}
    nodes_by_item = defaultdict(list)
    for node, item in memberships:
        if item is not None:
            nodes_by_item[item].append(node)
    for nodes in nodes_by_item.values():
        merged_component = set().union(*(component_by_node[node] for node in nodes))
        component_by_node.update(dict.fromkeys(merged_component, merged_component))
    expected = [
        (
            node,
            min(component),
            len(component),
            sum(nodes[0] in component for nodes in nodes_by_item.values()),
        )
        for node, component in sorted(component_by_node.items())
    ]
    components_df = graphs.group_by_shared_items(
        table(spark, memberships, "id", "item"), "id", ["item"]
    )
    assert collect_rows(components_df) == expected


def test_follow_links_resolves_chains_to_terminal_node_and_cycles_to_min_node(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(1000), 200)
    edges = []
    expected = []
    chain = [nodes.pop() for _ in range(70)]
    edges += itertools.pairwise(chain)
    expected += [(node, chain[-1], 69 - n) for n, node in enumerate(chain[:-1])]
    branch = nodes.pop()
    edges.append((branch, chain[60]))
    expected.append((branch, chain[-1], 10))
    for length in (1, 2, 3, 8, 13, 33):
        cycle = [nodes.pop() for _ in range(length)]
        edges += itertools.pairwise([*cycle, cycle[0]])
        min_index = cycle.index(min(cycle))
        expected += [
            (node, min(cycle), (min_index - n) % length) for n, node in enumerate(cycle)
        ]
    assert collect_rows(
        graphs.follow_links(table(spark, edges, "node", "next"))
    ) == sorted(expected)
