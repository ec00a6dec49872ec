"""Live tables over the raw message stream: ingest outcomes, deduplicated messages and gaps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.operations import OP_COUNT_COLUMNS, op_flags
from rowtide.functions.times import HOUR_MS, floor_to, ms_between
from rowtide.operators.combine import make_sum_merge
from rowtide.operators.envelopes import validate_messages
from rowtide.operators.skew import ensure_min_parallelism
from rowtide.schemas import PARTITION, POSITION, INVALID_ID
from rowtide.sources.files import cached
from rowtide.sources.replica import position_additions, stored_positions
from rowtide.sources.store import Store, Table
from rowtide.streaming.runner import LiveTable, CommitMetadata

log = logging.getLogger(__name__)

_BODY_COLUMNS = ("msg_time", "msg_key", "msg_value")
_DEDUP_KEY = (*PARTITION, "digest")


def _flag_new_positions(
    store: Store, positions_df: DataFrame, batch: DataFrame
) -> DataFrame:
    """Add an `is_new` flag to a batch's distinct positions, true for those not yet stored."""
    seen_df = stored_positions(store, batch).withColumn("is_new", F.lit(False))
    return positions_df.join(seen_df, list(POSITION), "left").fillna({"is_new": True})


def _new_position_additions(flagged_df: DataFrame) -> dict[Table, DataFrame]:
    return position_additions(flagged_df.filter("is_new"))


class IngestOutcomes(LiveTable):
    """Per-topic counts of fetched rows by outcome: duplicate, rejected, or accepted (by op)."""

    _amounts = ("fetched", "repeated", "rejected", *OP_COUNT_COLUMNS, "zero_ids")
    totals = Table("outcomes", merge=make_sum_merge(*_amounts))
    tables = {
        totals: ", ".join(["topic string", *(f"{name} bigint" for name in _amounts)])
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*POSITION, "msg_value")

    def apply(self, store: Store, batch: DataFrame, marks: CommitMetadata) -> None:
        is_accepted = F.col("reason").isNull()
        is_zero_id = F.col("id").eqNullSafe(INVALID_ID)
        messages = (
            validate_messages(ensure_min_parallelism(batch))
            .groupBy(
                *POSITION,
                "op",
                is_accepted.alias("accepted"),
                is_zero_id.alias("zero_id"),
            )
            .agg(F.count("*").alias("fetched"))
        )
        is_new = F.col("is_new")
        is_ingested = is_new & F.col("accepted")
        metrics = {
            "fetched": F.col("fetched"),
            "repeated": F.col("fetched") - is_new.cast("int"),
            "rejected": is_new & ~F.col("accepted"),
            **{name: is_ingested & flag for name, flag in op_flags().items()},
            "zero_ids": is_ingested & F.col("zero_id"),
        }
        metric_columns = [
            metric.cast("bigint").alias(name) for name, metric in metrics.items()
        ]
        with cached(_flag_new_positions(store, messages, batch)) as flagged_df:
            counts_df = flagged_df.select("topic", *metric_columns)
            store.commit(
                add={self.totals: counts_df, **_new_position_additions(flagged_df)},
                marks=marks,
            )
        if log.isEnabledFor(logging.INFO):
            for row in self.result(store).toLocalIterator():
                log.info("totals after batch %d: %s", marks["batch"], row.asDict())

    def result(self, store: Store) -> DataFrame:
        return store.read(self.totals)


def _deduplicate_by_content(messages: DataFrame) -> DataFrame:
    earliest = F.min_by(F.struct("msg_offset", *_BODY_COLUMNS), "msg_offset")
    deduplicated_df = messages.groupBy(*_DEDUP_KEY).agg(
        earliest.alias("first"),
        F.sum("sends").alias("sends"),
        F.sum("deliveries").alias("deliveries"),
    )
    return deduplicated_df.select(*_DEDUP_KEY, "first.*", "sends", "deliveries")


class DistinctMessages(LiveTable):
    """Messages deduplicated across redeliveries and producer resends at new offsets.

    Messages are matched by a SHA-256 of key and value, so reads re-aggregate only recent messages.
    """

    messages = Table(
        "messages", order_by=POSITION, merge=_deduplicate_by_content, key=_DEDUP_KEY
    )
    tables = {
        messages: "topic string, msg_partition int, digest binary, msg_offset bigint,"
        " msg_time timestamp, msg_key string, msg_value string, sends bigint, deliveries bigint"
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*POSITION, *_BODY_COLUMNS)

    def apply(self, store: Store, batch: DataFrame, marks: CommitMetadata) -> None:
        digest = F.unhex(F.sha2(F.to_json(F.array("msg_key", "msg_value")), 256))
        first_body = F.first(F.struct(*_BODY_COLUMNS)).alias("copy")
        sends_df = (
            batch.groupBy(*POSITION)
            .agg(first_body, F.count("*").alias("deliveries"))
            .select(*POSITION, "copy.*", "deliveries")
            .withColumn("digest", digest)
        )
        with cached(_flag_new_positions(store, sends_df, batch)) as flagged_df:
            counts_df = flagged_df.withColumn(
                "sends", F.col("is_new").cast("bigint")
            ).drop("is_new")
            store.commit(
                add={self.messages: counts_df, **_new_position_additions(flagged_df)},
                marks=marks,
            )

    def result(self, store: Store) -> DataFrame:
        count_columns = "sends", "deliveries"
        return store.read(self.messages).select(
            *POSITION, *_BODY_COLUMNS, *count_columns
        )


class SilentPeriods(LiveTable):
    """Gaps longer than `limit_ms` during which a topic received no messages.

    Such a gap cannot fit inside a time bucket of `limit_ms`, so only the first and last timestamp
    of each bucket are stored. State therefore grows with elapsed time, not with message volume.
    """

    periods = Table("periods")
    silences = Table("silences")
    tables = {
        periods: "topic string, first timestamp, last timestamp",
        silences: "topic string, silent_from timestamp, silent_until timestamp, silent_ms bigint",
    }

    def __init__(self, spark: SparkSession, path: str, limit_ms: int = HOUR_MS) -> None:
        super().__init__(spark, path)
        self._limit_us = limit_ms * 1000

    def prepare(self, stream: DataFrame) -> DataFrame:
        msg_time = F.col("msg_time")
        return stream.select("topic", msg_time.alias("first"), msg_time.alias("last"))

    def apply(self, store: Store, batch: DataFrame, marks: CommitMetadata) -> None:
        merged_df = (
            batch.unionByName(store.read(self.periods))
            .groupBy(
                "topic",
                floor_to(F.unix_micros("first"), self._limit_us).alias("period"),
            )
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        with cached(merged_df.drop("period")) as periods_df:
            tables = {
                self.periods: periods_df,
                self.silences: self._between(periods_df),
            }
            store.commit(replace=tables, marks=marks)

    def result(self, store: Store) -> DataFrame:
        return store.read(self.silences)

    def _between(self, periods_df: DataFrame) -> DataFrame:
        previous_end = F.lag("last").over(Window.partitionBy("topic").orderBy("first"))
        gaps_df = periods_df.select("topic", previous_end.alias("silent_from"), "first")
        gaps_df = gaps_df.withColumnRenamed("first", "silent_until")
        duration_us = F.unix_micros("silent_until") - F.unix_micros("silent_from")
        duration_ms = ms_between("silent_from", "silent_until")
        return gaps_df.filter(duration_us > self._limit_us).withColumn(
            "silent_ms", duration_ms
        )
