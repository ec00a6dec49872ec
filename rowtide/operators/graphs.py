"""Find connected components and resolve link chains in O(log path length) iterations.

Each iteration is materialized to shared storage, so query plans stay short and losing an executor
requires recomputing only one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import salted_join
from rowtide.operators.stars import contract_edges
from rowtide.sources.files import materialize, materialize_counted


def group_by_shared_items(
    members_df: DataFrame, node_column: str, item_columns: Sequence[str]
) -> DataFrame:
    """Group integer nodes that are connected by shared items, directly or transitively.

    `members_df` has one row per (node, item) pair; items containing a null create no edges.
    Returns each node with `group_id` (the group's smallest node), `group_size` and `group_items`.
    """
    members_df = materialize(
        members_df.select(node_column, *item_columns).distinct(), "members"
    )
    non_null_df = members_df.dropna(subset=list(item_columns))
    # Linking each node to the item's smallest node takes n - 1 edges instead of n * n for all pairs.
    min_nodes_df = non_null_df.groupBy(*item_columns).agg(
        F.min(node_column).alias("b"), F.count("*").alias("holders")
    )
    edges_df = salted_join(
        non_null_df,
        min_nodes_df.filter(F.col("holders") > 1),
        item_columns,
        spread_by=[node_column],
    )
    labels_df = connected_components(
        edges_df.select(F.col(node_column).alias("a"), "b")
    )
    node_attributes_df = (
        members_df.select(F.col(node_column).alias("node"))
        .unionByName(
            min_nodes_df.select(F.col("b").alias("node"), "holders"),
            allowMissingColumns=True,
        )
        .unionByName(labels_df, allowMissingColumns=True)
    )
    nodes_df = materialize(
        node_attributes_df.groupBy("node").agg(
            F.coalesce(F.max("label"), "node").alias("label"),
            F.count("holders").alias("items"),
        ),
        "labelled-nodes",
    )
    groups_df = nodes_df.groupBy("label").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("items").alias("group_items"),
    )
    return salted_join(nodes_df, groups_df, ["label"], spread_by=["node"]).select(
        F.col("node").alias(node_column), "group_id", "group_size", "group_items"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node of its component.

    In each iteration, every task contracts its edges into stars, every node picks one of its stars
    using a reseeded hash, and edges that still connect different stars carry over to the next one.
    Edges are range-partitioned, which co-locates neighbours while still splitting high-degree nodes.
    """
    label_history, remaining_edges = [], True
    while remaining_edges:
        stars_df = materialize(
            _contract_within_partitions(edges_df.repartitionByRange("b", "a")), "stars"
        )
        chosen_centre = F.min_by(
            "centre",
            F.struct(F.xxhash64("centre", F.lit(len(label_history))), "centre"),
        )
        labels_df = stars_df.groupBy("node").agg(chosen_centre.alias("label"))
        label_history.append(labels_df)
        edges_df, remaining_edges = materialize_counted(
            stars_df.join(labels_df.toDF("node", "a"), "node")
            .select("a", "centre")
            .distinct()
            .join(labels_df.toDF("centre", "b"), "centre")
            .filter(F.col("a") != F.col("b"))
            .select("a", "b"),
            "edges",
        )
    labels_df = label_history.pop()
    for prev_labels_df in reversed(label_history):
        prev_labels_df = materialize(prev_labels_df, "labels")
        labels_df = salted_join(
            prev_labels_df,
            labels_df.toDF("label", "later"),
            ["label"],
            ["node"],
            "left",
        )
        labels_df = labels_df.select(
            "node", F.coalesce("later", "label").alias("label")
        )
    return labels_df


def follow_links(links_df: DataFrame) -> DataFrame:
    """Follow `next` from each `node` to the `end` of its chain and count the `hops`.

    Each node has at most one outgoing link. A chain ends at a node with none, and a cycle ends at
    its smallest node. Uses pointer jumping: each iteration doubles the length of unfinished paths.
    """
    paths_df = links_df.select(
        "node",
        F.col("next").alias("end"),
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("done"),
        F.col("node").alias("least"),
        F.lit(0).cast("bigint").alias("hops_to_least"),
    )
    unfinished_df = materialize(paths_df, "walks")
    finished_df = unfinished_df.limit(0)
    while not unfinished_df.isEmpty():
        paths_df = materialize(
            _extend_paths(unfinished_df, finished_df.unionByName(unfinished_df)),
            "walks",
        )
        finished_df = finished_df.unionByName(paths_df.filter("done"))
        unfinished_df = paths_df.filter("not done")
    return finished_df.select("node", "end", "hops")


def _extend_paths(paths_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its end, or mark it done if there is none.

    `least` tracks the smallest node visited, or the end node once a path is done. If the appended
    path has the same `least`, a cycle has been detected.
    """
    next_paths_df = all_paths_df.select(
        F.col("node").alias("end"), F.struct(*all_paths_df.columns).alias("onward")
    )
    hops = F.col("hops")
    min_node = F.col("least")
    hops_to_min = F.col("hops_to_least")
    use_next_min = F.col("onward.done") | (F.col("onward.least") < min_node)

    def build_path(*values: Column) -> Column:
        return F.struct(
            *(value.alias(name) for value, name in zip(values, paths_df.columns[1:]))
        )

    finished_path = build_path(F.col("end"), hops, F.lit(True), F.col("end"), hops)
    cyclic_path = build_path(min_node, hops_to_min, F.lit(True), min_node, hops_to_min)
    extended_path = build_path(
        F.col("onward.end"),
        hops + F.col("onward.hops"),
        F.col("onward.done"),
        F.when(use_next_min, F.col("onward.least")).otherwise(min_node),
        F.when(use_next_min, hops + F.col("onward.hops_to_least")).otherwise(
            hops_to_min
        ),
    )
    result = F.when(F.col("onward").isNull(), finished_path).when(
        F.col("onward.least") == min_node, cyclic_path
    )
    joined_df = salted_join(
        paths_df, next_paths_df, ["end"], spread_by=["node"], how="left"
    )
    return joined_df.select(
        "node", result.otherwise(extended_path).alias("walk")
    ).select("node", "walk.*")


def _contract_within_partitions(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
    return endpoints_df.mapInArrow(contract_edges, "node bigint, centre bigint")
