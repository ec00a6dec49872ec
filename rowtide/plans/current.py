"""Read queries on the replica: current rows, counts, lookups and spot checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json import parse_json
from rowtide.operators.envelopes import to_typed_rows
from rowtide.operators.latest import (
    is_live,
    live_records,
    latest_value,
    filter_by_topic,
)
from rowtide.operators.skew import salted_join
from rowtide.schemas import CHANGE_ORDER, RECORD_ORDER, ROW_KEY, INVALID_ID
from rowtide.settings import SourceTable


def get_current_rows(
    history: DataFrame, table: SourceTable, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the replica's current rows for a table, with its source columns plus `extra_cols`."""
    return to_typed_rows(live_records(history, table.topic), table, extra_cols)


def register_views(
    name: str, history: DataFrame, latest: DataFrame, table: SourceTable | None
) -> None:
    """Register a replica table as the temp views `<name>_history` and `<name>_latest`.

    If `table` is given, also register the live rows, with their source columns, as `<name>`.
    """
    history.createOrReplaceTempView(f"`{name}_history`")
    latest.createOrReplaceTempView(f"`{name}_latest`")
    if table:
        typed = to_typed_rows(latest.filter(is_live()), table, also=["source_ts_ms"])
        typed.createOrReplaceTempView(f"`{name}`")


def live_row_counts(history: DataFrame) -> DataFrame:
    """Count stored records, live rows, deleted rows and records with an invalid id per topic."""
    key_stats = history.groupBy(*ROW_KEY).agg(
        F.count("*").alias("records"), latest_value(is_live()).alias("live")
    )
    invalid_id_count = F.when(F.col("id") == INVALID_ID, F.col("records")).otherwise(0)
    return key_stats.groupBy("topic").agg(
        F.sum("records").alias("stored_rows"),
        F.count_if("live").alias("live_rows"),
        F.count_if(~F.col("live")).alias("deleted_keys"),
        F.sum(invalid_id_count).alias("zero_id_rows"),
    )


def get_max_id_row(history: DataFrame, table: SourceTable) -> DataFrame:
    """Return the live row with the highest id, the latest insert in an auto-increment table."""
    return to_typed_rows(
        live_records(history, table.topic).orderBy(F.desc("id")).limit(1), table
    )


def get_recently_ingested_records(records: DataFrame, count: int) -> DataFrame:
    """Return the `count` most recently ingested records, ranked from 1 in `rank_no`."""
    sort_cols = ["_ingestion_time", *CHANGE_ORDER]
    record = F.struct(
        *sort_cols, *(name for name in records.columns if name not in sort_cols)
    )
    recent = records.orderBy(*map(F.desc, sort_cols)).limit(count)
    ranked = recent.agg(
        F.sort_array(F.collect_list(record), asc=False).alias("records")
    )
    rank_no = (F.col("pos") + 1).alias("rank_no")
    return ranked.select(F.posexplode("records")).select(rank_no, "col.*")


def sample_live_rows(history: DataFrame, above_id: int, seed: int) -> DataFrame:
    """Uniformly sample one live row per topic, and count the eligible rows.

    The row with the smallest seeded key hash is chosen, so input order does not affect the result.
    """
    sort_key = F.struct(F.xxhash64(F.lit(seed), *ROW_KEY), "id")
    eligible = live_records(history.filter(F.col("id") > above_id))
    sampled = eligible.groupBy("topic").agg(
        F.count("*").alias("eligible_rows"),
        F.min_by(F.struct("id", "data"), sort_key).alias("row"),
    )
    return sampled.select("topic", "eligible_rows", "row.*")


def get_audit_trail(
    history: DataFrame, topic: str, first_id: int, last_id: int
) -> DataFrame:
    """Return all stored records in an id range, flagging the latest per id with `is_latest`.

    Both filters are pushed down to the scan, so most of a history sorted by id is skipped.
    """
    records = filter_by_topic(history, topic).filter(
        F.col("id").between(first_id, last_id)
    )
    version = F.struct(*RECORD_ORDER)
    latest_versions = records.groupBy("id").agg(F.max(version).alias("greatest"))
    joined = salted_join(records, latest_versions, ["id"], spread_by=RECORD_ORDER)
    return joined.select(
        *records.columns, (version == F.col("greatest")).alias("is_latest")
    )


def with_payload_strings(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the given top-level payload fields as columns, using '' where a field is not a string."""
    parsed, image = parse_json(records, "data")
    return parsed.select(
        *records.columns, *(image[f].string_or_empty().alias(f) for f in fields)
    )
