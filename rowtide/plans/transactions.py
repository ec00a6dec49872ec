"""Source log analysis: transaction sizes, rollback, primary key changes, replay groups and taint."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import instant
from rowtide.operators.graphs import follow_links, group_by_shared_items
from rowtide.operators.intervals import as_of_join
from rowtide.operators.skew import KeySalter, salted_join
from rowtide.operators.timeline import Timeline, count_before
from rowtide.sources.files import materialize, materialize_counted

_TABLE_KEY = ("db_name", "table_name")
_ROW_KEY = (*_TABLE_KEY, "row_id")
_INVERSE_KINDS = {"insert": "delete", "update": "update", "delete": "insert"}

# Search iterations between rematerializing the tables and pruning fully processed transactions.
_STEPS_PER_PLAN = 4
# If pruning leaves at most this many row writes, a single task finishes the search at any depth.
_TOUCHES_PER_SWEEP = 500_000


def transaction_sizes(
    log: DataFrame, ignored: Sequence[str] = ("updated_at",)
) -> DataFrame:
    """Count changes per transaction; `idle_updates` are those that only alter `ignored` columns."""
    kind = F.col("kind")
    unchanged = F.col("before_row").dropFields(*ignored) == F.col(
        "after_row"
    ).dropFields(*ignored)
    return log.groupBy("txn_id").agg(
        F.min("log_pos").alias("first_pos"),
        F.max("commit_time").alias("commit_time"),
        *(F.count_if(kind == name).alias(f"{name}s") for name in _INVERSE_KINDS),
        F.count_if((kind == "update") & unchanged).alias("idle_updates"),
        F.count_distinct(*_TABLE_KEY).alias("tables_touched"),
    )


def inverse_changes(log: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Return the changes that roll back a time range, numbered newest first.

    Before and after images are swapped. `conflict` flags changes whose row was modified again
    after the range.
    """
    commit_time = F.col("commit_time")
    kind = F.col("kind")
    undo_kind = F.coalesce(
        *(F.when(kind == op, undo) for op, undo in _INVERSE_KINDS.items())
    )
    changes = log.filter(
        _committed_between(from_ms, to_ms) & kind.isin(*_INVERSE_KINDS)
    ).select(
        "log_pos",
        *_TABLE_KEY,
        undo_kind.alias("undo_kind"),
        F.col("after_row.id").alias("match_id"),
        F.col("before_row.id").alias("restore_id"),
        F.col("after_row").alias("before_row"),
        F.col("before_row").alias("after_row"),
        _committed_between(from_ms, to_ms).alias("in_period"),
    )
    changed_since = _affected_rows(log.filter(commit_time >= instant(to_ms))).distinct()
    affected_rows = _affected_rows(changes, "log_pos")
    conflicts = salted_join(
        affected_rows, changed_since, _ROW_KEY, ["log_pos"], "left_semi"
    )
    conflicts = conflicts.select("log_pos", F.lit(True).alias("conflict")).distinct()
    newest_first = Timeline(changes, ["in_period"], [F.bitwise_not("log_pos")])
    return (
        newest_first.scan(
            changes.join(conflicts, "log_pos", "left"), undone=count_before()
        )
        .withColumns(
            {"undo_no": F.col("undone") + 1, "conflict": F.col("conflict").isNotNull()}
        )
        .drop("in_period", "undone")
    )


def primary_key_changes(log: DataFrame) -> DataFrame:
    """Resolve each primary key change to the row's final id and flag whether it was deleted."""
    old = F.col("before_row.id")
    new = F.col("after_row.id")
    kind = F.col("kind")
    is_rekey = (kind == "update") & (old != new)
    removed_keys = materialize(
        log.filter(is_rekey | ((kind == "delete") & old.isNotNull())).select(
            "log_pos",
            *_TABLE_KEY,
            old.alias("from_id"),
            new.alias("to_id"),
            is_rekey.alias("moves"),
        ),
        "departures",
    )
    # Invert log positions so the backward as-of join finds the next rekey or delete of the new id.
    new_keys = removed_keys.filter("moves").withColumn(
        "inverted", F.bitwise_not("log_pos") - 1
    )
    successors = removed_keys.select(
        *_TABLE_KEY,
        F.col("from_id").alias("to_id"),
        F.bitwise_not("log_pos").alias("inverted"),
        F.struct("log_pos", "moves").alias("successor"),
    )
    key_changes = as_of_join(
        new_keys, successors, [*_TABLE_KEY, "to_id"], "inverted", "successor"
    )
    key_changes = materialize(key_changes, "moves")
    edges = key_changes.filter("successor.moves").select("log_pos", "successor.log_pos")
    paths = follow_links(edges.toDF("node", "next")).withColumnRenamed(
        "node", "log_pos"
    )
    resolved = key_changes.join(paths, "log_pos", "left").withColumn(
        "end", F.coalesce("end", "log_pos")
    )
    final_keys = key_changes.select(
        F.col("log_pos").alias("end"),
        F.col("to_id").alias("final_id"),
        F.col("successor").isNotNull().alias("deleted"),
    )
    return salted_join(resolved, final_keys, ["end"], spread_by=["log_pos"]).select(
        "log_pos",
        *_TABLE_KEY,
        "from_id",
        "to_id",
        "final_id",
        (F.zeroifnull("hops") + 1).alias("hops"),
        "deleted",
    )


def replay_groups(log: DataFrame) -> DataFrame:
    """Split transactions into groups with disjoint rows and number them in log order per group."""
    txn_rows = log.select(
        "txn_id", *_TABLE_KEY, F.explode_outer(_row_ids()).alias("row_id")
    )
    first_positions = log.groupBy("txn_id").agg(F.min("log_pos").alias("first_pos"))
    groups = group_by_shared_items(txn_rows, "txn_id", _ROW_KEY).drop("group_items")
    groups = materialize(groups.join(first_positions, "txn_id"), "replay-groups")
    numbered = Timeline(groups, ["group_id"], ["first_pos"]).scan(
        groups, earlier=count_before()
    )
    replay_no = (F.col("earlier") + 1).alias("replay_no")
    return numbered.select("txn_id", "group_id", "group_size", replay_no)


def tainted_transactions(log: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Return the transactions in a time range and their transitive dependents, with `depth`.

    Taint propagates to every later transaction that writes the same row, so only each row's
    earliest tainted position matters. Each iteration of the breadth-first search propagates that
    position instead of transaction pairs, and skips writes that precede the frontier.
    """
    transactions = log.groupBy("txn_id").agg(
        F.min("log_pos").alias("first_pos"),
        F.max(_committed_between(from_ms, to_ms)).alias("is_seed"),
    )
    seeds = transactions.filter("is_seed").select(
        "txn_id", "first_pos", _depth_column(0)
    )
    tainted = frontier = materialize(seeds, "tainted")
    min_pos = _earliest(frontier)
    candidates = transactions.filter(F.col("first_pos") >= F.lit(min_pos)).drop(
        "is_seed"
    )
    writes = salted_join(
        _affected_rows(log, "txn_id"), candidates, ["txn_id"], _ROW_KEY, like=log
    )
    writes = materialize(writes.sortWithinPartitions("first_pos"), "touches")
    depth = 0
    txn_salter = KeySalter.sampled(writes, ["txn_id"], _ROW_KEY)
    row_salter = KeySalter.sampled(writes, _ROW_KEY, ["txn_id"])
    while min_pos is not None:
        writes = writes.filter(F.col("first_pos") >= min_pos)
        if depth and depth % _STEPS_PER_PLAN == 0:
            tainted = materialize(tainted, "tainted")
            pending = txn_salter.join(
                writes, tainted.filter(F.col("depth") < depth), "left_anti"
            )
            writes, count = materialize_counted(
                pending.sortWithinPartitions("first_pos"), "touches"
            )
            if count <= _TOUCHES_PER_SWEEP:
                return tainted.unionByName(_propagate_taint(writes, frontier))
        depth += 1
        tainted_rows = (
            txn_salter.join(writes, frontier, "left_semi")
            .groupBy(*_ROW_KEY)
            .agg(F.min("first_pos").alias("tainted_from"))
        )
        newly_tainted = (
            row_salter.join(writes, tainted_rows)
            .filter(F.col("first_pos") > F.col("tainted_from"))
            .groupBy("txn_id")
            .agg(F.min("first_pos").alias("first_pos"), _depth_column(depth))
            .join(tainted, "txn_id", "left_anti")
        )
        frontier = materialize(newly_tainted, "tainted")
        tainted = tainted.unionByName(frontier)
        min_pos = _earliest(frontier)
    return tainted


def _propagate_taint(writes: DataFrame, frontier: DataFrame) -> DataFrame:
    """Find the remaining tainted transactions in one log-order pass over a small set of writes."""
    key_cols = list(_ROW_KEY)

    def compute_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_depths, newly_tainted = {}, []
        records = (record for batch in batches for record in batch.to_pylist())
        for _, [first, *rest] in groupby(records, lambda record: record["txn_id"]):
            row_keys = [tuple(map(record.get, key_cols)) for record in (first, *rest)]
            inherited_depths = [
                min_depths[key] + 1 for key in row_keys if key in min_depths
            ]
            if (depth := first["depth"]) is None and inherited_depths:
                depth = min(inherited_depths)
                newly_tainted.append((first["txn_id"], first["first_pos"], depth))
            if depth is not None:
                min_depths |= {
                    key: min(depth, min_depths.get(key, depth)) for key in row_keys
                }
        if newly_tainted:
            yield pa.record_batch(
                list(zip(*newly_tainted)), ["txn_id", "first_pos", "depth"]
            )

    with_depth = writes.join(frontier.drop("first_pos"), "txn_id", "left")
    sorted_writes = with_depth.repartition(1).sortWithinPartitions(
        "first_pos", "txn_id"
    )
    return sorted_writes.mapInArrow(
        compute_depths, "txn_id bigint, first_pos bigint, depth bigint"
    )


def _earliest(transactions: DataFrame) -> int | None:
    return transactions.agg(F.min("first_pos")).first()[0]


def _depth_column(depth: int) -> Column:
    return F.lit(depth).cast("bigint").alias("depth")


def _committed_between(from_ms: int, to_ms: int) -> Column:
    return (F.col("commit_time") >= instant(from_ms)) & (
        F.col("commit_time") < instant(to_ms)
    )


def _row_ids() -> Column:
    """Return an array of the distinct ids in a log row's before and after images."""
    old = F.col("before_row.id")
    new = F.col("after_row.id")
    row_id = F.coalesce(old, new)
    return F.when(old != new, F.array(old, new)).when(
        row_id.isNotNull(), F.array(row_id)
    )


def _affected_rows(log: DataFrame, *also: str) -> DataFrame:
    return log.select(*also, *_TABLE_KEY, F.explode(_row_ids()).alias("row_id"))
