"""Live tables that track per-row state: totals, intervals, sessions and short-lived rows.

Each batch reads only the pages of the sorted tables that cover its ids and timestamps, and writes
only the delta. Outdated rows are retracted by appending them again with a negative sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.json import parse_json
from rowtide.functions.times import HOUR_MS, MINUTE_MS, floor_to
from rowtide.operators.combine import make_sum_merge
from rowtide.operators.intervals import merge_sessions, build_state_intervals
from rowtide.operators.latest import get_max_row_per_key, is_live
from rowtide.operators.pruning import build_range_filter
from rowtide.operators.skew import KeySalter, salted_join
from rowtide.operators.timeline import Timeline
from rowtide.schemas import (
    CHANGE_ORDER,
    CREATE,
    DELETE,
    RECORD_ORDER,
    ROW_KEY,
    INVALID_ID,
    UPDATE,
)
from rowtide.sources.files import cached
from rowtide.sources.store import Store, Table
from rowtide.streaming.runner import LiveTable, CommitMetadata, deduplicate_stream

_HOT_CHANGE_MATCH_THRESHOLD = 100
_VERSION_COLUMNS = (
    "id bigint, source_ts_ms bigint, msg_partition int, msg_offset bigint,"
    " _ingestion_time timestamp, live boolean"
)


def _build_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return signed rows that retract `old_df` (-1) and insert `new_df` (+1)."""
    return new_df.withColumn("sign", F.lit(1)).unionByName(
        old_df.withColumn("sign", F.lit(-1))
    )


def _filter_valid_changes(records: DataFrame, *ops: str) -> DataFrame:
    is_valid = (F.col("id") != INVALID_ID) & (F.col("source_ts_ms") > 0)
    return records.filter(is_valid & F.col("op").isin(*ops))


def _latest_per_id(records: DataFrame) -> DataFrame:
    return get_max_row_per_key(records, ["id"], RECORD_ORDER)


def _latest_per_id_and_timestamp(records: DataFrame) -> DataFrame:
    return get_max_row_per_key(records, ["id", "source_ts_ms"], RECORD_ORDER)


class ProductTotals(LiveTable):
    """Count and total weight of live products per brand (the first word of the product name).

    Expects a stream of records from the products topic.
    """

    products = Table("products", order_by=("id",), merge=_latest_per_id, ranged=True)
    totals = Table(
        "totals", merge=make_sum_merge("products", "weighed", "total_weight")
    )
    tables = {
        products: f"{_VERSION_COLUMNS}, brand string, weight decimal(8,2)",
        totals: "brand string, products bigint, weighed bigint, total_weight decimal(20,2)",
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("id", *RECORD_ORDER, is_live().alias("live"), "data")

    def apply(self, store: Store, batch: DataFrame, metadata: CommitMetadata) -> None:
        parsed_df, row_image = parse_json(_latest_per_id(batch), "data")
        brand = F.substring_index(row_image["name"].string_or_empty(), " ", 1).alias(
            "brand"
        )
        weight = row_image["weight"].number("decimal(8,2)").alias("weight")
        with cached(
            parsed_df.select("id", *RECORD_ORDER, "live", brand, weight)
        ) as incoming_df:
            id_filter = build_range_filter(incoming_df, "id")
            before_df = store.read(
                self.products,
                lambda df: df.filter(id_filter).join(incoming_df, "id", "left_semi"),
            )
            after_df = _latest_per_id(before_df.unionByName(incoming_df))
            sign = F.col("sign").cast("bigint")
            delta_df = (
                _build_changelog(before_df, after_df)
                .filter("live")
                .select(
                    "brand",
                    sign.alias("products"),
                    F.when(F.col("weight").isNull(), 0)
                    .otherwise(sign)
                    .alias("weighed"),
                    (sign * F.zeroifnull("weight"))
                    .cast("decimal(20,2)")
                    .alias("total_weight"),
                )
            )
            store.commit(
                add={self.products: incoming_df, self.totals: delta_df}, marks=metadata
            )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.totals)


class WeightIntervals(LiveTable):
    """Validity intervals during which each product existed with a constant weight.

    Expects a stream of records from the products topic. Each batch recomputes a product's intervals
    only from its earliest new version onward, so in-order changes affect just the open interval.
    """

    points = Table(
        "points",
        order_by=("id", "source_ts_ms"),
        merge=_latest_per_id_and_timestamp,
        ranged=True,
    )
    runs = Table(
        "intervals",
        order_by=("id", "valid_from_ms"),
        merge=make_sum_merge("sign"),
        ranged=True,
    )
    tables = {
        points: f"{_VERSION_COLUMNS}, weight double",
        runs: "id bigint, valid_from_ms bigint, valid_to_ms bigint, live boolean, weight double,"
        " sign int",
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_df, row_image = parse_json(
            stream.filter(F.col("id") != INVALID_ID), "data"
        )
        weight = F.when(is_live(), row_image["weight"].number("double"))
        return parsed_df.select(
            "id", *RECORD_ORDER, is_live().alias("live"), weight.alias("weight")
        )

    def apply(self, store: Store, batch: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch) as incoming_df:
            id_filter, [first_ms] = (
                build_range_filter(incoming_df, "id"),
                incoming_df.agg(F.min("source_ts_ms")).first(),
            )
            source_ts = F.col("source_ts_ms")
            valid_to = F.col("valid_to_ms")
            version_filter = id_filter & (source_ts >= first_ms)
            interval_filter = id_filter & (valid_to.isNull() | (valid_to >= first_ms))
            with (
                cached(
                    store.read(self.points, lambda df: df.filter(version_filter))
                ) as stored_versions,
                cached(
                    store.read(self.runs, lambda df: df.filter(interval_filter))
                ) as stored_intervals,
            ):
                changelog = self._revised_runs(
                    incoming_df, stored_versions, stored_intervals
                )
                store.commit(
                    add={self.points: incoming_df, self.runs: changelog}, marks=metadata
                )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.runs).filter("live").drop("live", "sign")

    def _revised_runs(
        self,
        incoming_df: DataFrame,
        stored_versions: DataFrame,
        stored_intervals: DataFrame,
    ) -> DataFrame:
        """Recompute the intervals affected by the batch and return their changelog.

        `stored_versions` and `stored_intervals` must include every stored row the batch can affect.
        """
        since = F.col("since_ms")
        valid_to = F.col("valid_to_ms")
        earliest_changes = incoming_df.groupBy("id").agg(
            F.min("source_ts_ms").alias("since_ms")
        )
        timeline = Timeline(
            incoming_df.unionByName(stored_versions), ["id"], ["source_ts_ms"]
        )
        stored_versions = timeline.spread(["source_ts_ms"]).join(
            stored_versions, earliest_changes
        )
        stored_intervals = timeline.spread(["valid_from_ms"]).join(
            stored_intervals, earliest_changes
        )
        old_intervals = stored_intervals.filter(valid_to.isNull() | (valid_to >= since))
        # Seed from the interval containing the earliest new version; older versions are not needed.
        seeds = old_intervals.filter(F.col("valid_from_ms") < since)
        seeds = seeds.withColumnRenamed("valid_from_ms", "source_ts_ms")
        recent_versions = incoming_df.unionByName(
            stored_versions.filter(F.col("source_ts_ms") >= since).drop(since)
        )
        versions = _latest_per_id_and_timestamp(recent_versions).unionByName(
            seeds, allowMissingColumns=True
        )
        new_intervals = build_state_intervals(
            versions, timeline, "source_ts_ms", ["live", "weight"]
        )
        return _build_changelog(
            old_intervals.select(new_intervals.columns), new_intervals
        )


class EditSessions(LiveTable):
    """Sessions of updates to the same row, with at most `gap_ms` between consecutive updates.

    A late-arriving update may bridge two stored sessions, which are then merged.
    """

    sessions = Table(
        "sessions",
        order_by=(*ROW_KEY, "start_ms"),
        merge=make_sum_merge("sign"),
        ranged=True,
    )
    tables = {
        sessions: "topic string, id bigint, start_ms bigint, end_ms bigint, updates bigint,"
        " sign int"
    }

    def __init__(
        self, spark: SparkSession, path: str, gap_ms: int = 30 * MINUTE_MS
    ) -> None:
        super().__init__(spark, path)
        self._gap_ms = gap_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = deduplicate_stream(
            _filter_valid_changes(stream, UPDATE), (*ROW_KEY, *CHANGE_ORDER)
        )
        source_ts = F.col("source_ts_ms")
        update_count = F.lit(1).cast("bigint")
        return updates.select(
            *ROW_KEY,
            source_ts.alias("start_ms"),
            source_ts.alias("end_ms"),
            update_count.alias("updates"),
        )

    def apply(self, store: Store, batch: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch) as incoming_df:
            time_bounds = incoming_df.groupBy(*ROW_KEY).agg(
                F.min("start_ms").alias("first_ms"), F.max("end_ms").alias("last_ms")
            )
            distance_ms = F.greatest(
                F.col("first_ms") - F.col("end_ms"),
                F.col("start_ms") - F.col("last_ms"),
            )
            first_ms, last_ms = (
                incoming_df.agg(F.min("start_ms"), F.max("end_ms")).fillna(0).first()
            )
            range_filter = (
                build_range_filter(incoming_df, "id")
                & (F.col("end_ms") >= first_ms - self._gap_ms)
                & (F.col("start_ms") <= min(last_ms + self._gap_ms, 2**63 - 1))
            )
            with cached(
                store.read(self.sessions, lambda df: df.filter(range_filter))
            ) as stored_df:
                candidates = salted_join(
                    stored_df, time_bounds, ROW_KEY, spread_by=["start_ms"]
                )
                candidates = candidates.filter(distance_ms <= self._gap_ms).select(
                    incoming_df.columns
                )
                merged_df = merge_sessions(
                    incoming_df.unionByName(candidates),
                    ROW_KEY,
                    self._gap_ms,
                    "updates",
                )
                store.commit(
                    add={self.sessions: _build_changelog(candidates, merged_df)},
                    marks=metadata,
                )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.sessions).drop("sign")


class ShortLivedRows(LiveTable):
    """Creates paired with deletes of the same row that follow within `max_lifetime_ms`.

    A pair is emitted once both events have arrived, in either order. Changes are grouped into time
    buckets of `max_lifetime_ms` and joined only within the same or adjacent buckets, never across
    a row's full history.
    """

    _place = (*ROW_KEY, "period")
    changes = Table("changes", order_by=_place, ranged=True)
    pairs = Table("pairs")
    tables = {
        changes: "topic string, id bigint, period bigint, op string, source_ts_ms bigint",
        pairs: "topic string, id bigint, created_ms bigint, deleted_ms bigint, lifetime_ms bigint",
    }

    def __init__(
        self, spark: SparkSession, path: str, max_lifetime_ms: int = HOUR_MS
    ) -> None:
        super().__init__(spark, path)
        self._limit_ms = max_lifetime_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        period = floor_to("source_ts_ms", self._limit_ms).alias("period")
        changes = _filter_valid_changes(stream, CREATE, DELETE)
        return changes.select(*ROW_KEY, period, "op", "source_ts_ms")

    def apply(self, store: Store, batch: DataFrame, metadata: CommitMetadata) -> None:
        with (
            cached(batch) as incoming_df,
            cached(self._with_neighbours(store, incoming_df)) as changes,
        ):
            new_changes = changes.filter("is_new").drop("is_new")
            store.commit(
                add={self.changes: new_changes, self.pairs: self._new_pairs(changes)},
                marks=metadata,
            )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.pairs)

    def _with_neighbours(self, store: Store, incoming_df: DataFrame) -> DataFrame:
        """Union incoming changes with stored ones from the same or adjacent time buckets.

        The result is deduplicated, and `is_new` flags changes that are not yet stored.
        """
        changes = incoming_df.withColumn("is_new", F.lit(True))
        if store.has_rows(self.changes):
            join_keys = (
                self._in_periods(incoming_df, (-1, 0, 1))
                .select(*self._place)
                .distinct()
            )
            range_filter = build_range_filter(incoming_df, "id") & build_range_filter(
                join_keys, "period"
            )
            stored_df = (
                store.read(self.changes)
                .filter(range_filter)
                .join(join_keys, list(self._place), "left_semi")
            )
            changes = changes.unionByName(stored_df.withColumn("is_new", F.lit(False)))
        return changes.groupBy(*incoming_df.columns).agg(
            F.min("is_new").alias("is_new")
        )

    def _in_periods(self, changes: DataFrame, shifts: tuple[int, ...]) -> DataFrame:
        periods = (
            F.try_add("period", F.lit(shift * self._limit_ms)) for shift in shifts
        )
        return changes.withColumn("period", F.explode(F.array(*periods)))

    def _new_pairs(self, changes: DataFrame) -> DataFrame:
        """Join new creates to all deletes and stored creates to new deletes, salting hot keys."""

        def select_events(op: str, ts_alias: str, condition: Column) -> DataFrame:
            events = changes.filter((F.col("op") == op) & condition)
            return events.select(*self._place, F.col("source_ts_ms").alias(ts_alias))

        def join_events(create_filter: Column, delete_filter: Column) -> DataFrame:
            creates = self._in_periods(
                select_events(CREATE, "created_ms", create_filter), (0, 1)
            )
            return salter.join(
                select_events(DELETE, "deleted_ms", delete_filter), creates
            )

        salter = KeySalter.sampled(
            changes, self._place, ["deleted_ms"], _HOT_CHANGE_MATCH_THRESHOLD
        )
        is_new = F.col("is_new")
        lifetime = F.col("deleted_ms") - F.col("created_ms")
        return (
            join_events(is_new, F.lit(True))
            .unionByName(join_events(~is_new, is_new))
            .filter(lifetime.between(0, self._limit_ms))
            .select(*ROW_KEY, "created_ms", "deleted_ms", lifetime.alias("lifetime_ms"))
        )
