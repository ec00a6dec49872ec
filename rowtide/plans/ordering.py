"""Reconstruct each row's change order from before/after images when versions are unreliable.

A change's before image equals the after image of its true predecessor. Nearly all changes already
follow their predecessor in version order, so they are first grouped into consecutive runs. Only the
runs of rows with out-of-order changes then need to be linked and ranked as a graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json import Json, parse_json
from rowtide.operators.graphs import follow_links
from rowtide.operators.latest import deduplicate_deliveries
from rowtide.operators.skew import salted_join
from rowtide.operators.timeline import (
    Scan,
    Timeline,
    count_before,
    last_before,
    max_before,
    sum_before,
)
from rowtide.schemas import CHANGE_ORDER, POSITION, ROW_KEY, INVALID_ID
from rowtide.sources.files import materialize

# A run is identified by its row key and the version number of its first change.
_RUN_KEY = (*ROW_KEY, "run")


def order_by_images(history: DataFrame) -> DataFrame:
    """Number each row's changes in version order (`version_no`) and in image order (`true_no`).

    Changes resent under new offsets are deduplicated to their first position and counted in
    `sends`. `chained` is true if the before image matches the preceding change in image order;
    it is false for creates, snapshot reads and after a lost change. Disconnected chains are
    ordered by commit time.
    """
    changes = materialize(_assign_runs(history), "changes-in-runs")
    first_change = F.min_by(F.struct("needs", "commit_ms"), "version_no").alias("first")
    runs = changes.groupBy(*_RUN_KEY).agg(
        first_change,
        F.max_by("gives", "version_no").alias("gives"),
        F.count("*").alias("length"),
    )
    runs = materialize(runs.select(*_RUN_KEY, "first.*", "gives", "length"), "runs")
    with_run_order = salted_join(
        changes, _order_runs(runs), _RUN_KEY, spread_by=["version_no"]
    )
    true_no = F.col("changes_before") + F.col("version_no") - F.col("run") + 1
    return with_run_order.select(
        *POSITION,
        "id",
        "op",
        "source_ts_ms",
        "sends",
        "version_no",
        true_no.alias("true_no"),
        ((F.col("version_no") > F.col("run")) | (F.col("hops") > 0)).alias("chained"),
    )


def _assign_runs(history: DataFrame) -> DataFrame:
    """Number changes by version and group consecutive changes with matching images into runs."""

    def label_runs(changes: DataFrame, scan: Scan) -> DataFrame:
        numbered = scan(
            changes, earlier=count_before(), previous=last_before(F.struct("gives"))
        )
        numbered = numbered.withColumn("version_no", F.col("earlier") + 1)
        matches_previous = F.col("needs") == F.col("previous.gives")
        run_start = F.when(matches_previous, None).otherwise(F.col("version_no"))
        numbered = numbered.withColumn("opens", run_start).drop("earlier", "previous")
        filled = scan(numbered, opened=max_before(F.col("opens")))
        return filled.withColumn("run", F.coalesce("opens", "opened")).drop(
            "opens", "opened"
        )

    # Materialize because these rows are narrow and recomputing them would parse every message.
    changes = materialize(_get_source_changes(history), "source-changes")
    return Timeline(changes, ROW_KEY, CHANGE_ORDER).apply(changes, label_runs)


def _get_source_changes(history: DataFrame) -> DataFrame:
    """Return one row per source change, with before (`needs`) and after (`gives`) image hashes."""
    parsed, envelope = parse_json(history, "_raw_message")
    ingestion_ms = F.unix_millis("_ingestion_time")
    messages = parsed.select(
        *POSITION,
        "id",
        "op",
        "source_ts_ms",
        "_ingestion_time",
        _hash_image(envelope["before"]).alias("needs"),
        _hash_image(envelope["after"]).alias("gives"),
        _hash_image(envelope["source"]).alias("origin"),
        F.coalesce(envelope["source"]["ts_ms"].integer(), ingestion_ms).alias(
            "commit_ms"
        ),
    )
    first_send = F.min(
        F.struct("_ingestion_time", "msg_partition", "msg_offset", "source_ts_ms")
    )
    return (
        deduplicate_deliveries(messages)
        .filter(F.col("id") != INVALID_ID)
        .groupBy(*ROW_KEY, "op", "needs", "gives", "origin", "commit_ms")
        .agg(first_send.alias("first"), F.count("*").alias("sends"))
        .select(*ROW_KEY, "op", "needs", "gives", "commit_ms", "sends", "first.*")
    )


def _hash_image(image: Json) -> Column:
    return F.when(
        image.is_object(), F.xxhash64(F.map_entries(image.cast("map<string,string>")))
    )


def _order_runs(runs: DataFrame) -> DataFrame:
    """Return each run's distance from its chain head and the number of its row's earlier changes."""
    paths = follow_links(_find_predecessors(runs))
    paths = paths.select("node.*", F.col("end.run").alias("head"), "hops")
    heads = runs.select(
        *ROW_KEY, F.col("run").alias("head"), F.col("commit_ms").alias("head_ms")
    )
    chained = (
        runs.join(paths, list(_RUN_KEY), "left")
        .withColumns({"head": F.coalesce("head", "run"), "hops": F.zeroifnull("hops")})
        .select(*_RUN_KEY, "length", "head", "hops")
    )
    chained = salted_join(chained, heads, [*ROW_KEY, "head"], spread_by=["run"])
    timeline = Timeline(chained, ROW_KEY, ["head_ms", "head", "hops"])
    ordered_runs = timeline.scan(chained, changes_before=sum_before(F.col("length")))
    return ordered_runs.select(*_RUN_KEY, "hops", "changes_before")


def _find_predecessors(runs: DataFrame) -> DataFrame:
    """Link each run to a run whose last after image matches its first before image.

    If a row has the same image more than once, the n-th run that starts from it is linked to the
    n-th run that ends with it, ordered by commit time.
    """
    endpoints = runs.unpivot(
        [*_RUN_KEY, "commit_ms"], ["needs", "gives"], "side", "image"
    ).dropna()
    timeline = Timeline(endpoints, [*ROW_KEY, "image", "side"], ["commit_ms", "run"])

    def get_run_key(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct(*_RUN_KEY)))

    return (
        timeline.scan(endpoints, turn=count_before())
        .groupBy(*ROW_KEY, "image", "turn")
        .agg(get_run_key("needs").alias("node"), get_run_key("gives").alias("next"))
        .filter(F.col("node") != F.col("next"))
    )
