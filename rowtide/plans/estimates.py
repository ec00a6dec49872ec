"""Estimate active keys, capture lag and heavy hitters from small mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.json import parse_json
from rowtide.operators.sketches import estimate_frequent_items
from rowtide.session import configure
from rowtide.sources.files import materialize
from rowtide.sources.store import Table

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# A percentile's rank error is at most the row count divided by this value.
_RANK_ACCURACY = 10_000
_MAX_EXACT_FLOAT_INT = 2**53


def _merge_daily_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("topic", "ingestion_date").agg(
        F.sum("stored_rows").alias("stored_rows"), F.hll_union_agg("keys").alias("keys")
    )


# Output of `build_daily_key_summaries`, merged across loads into one row per topic and day.
KEY_SUMMARIES = Table("key_summaries", merge=_merge_daily_summaries)


def build_daily_key_summaries(records: DataFrame) -> DataFrame:
    """Compute the record count and a HyperLogLog sketch of ids per topic and ingestion date."""
    configure(records.sparkSession)
    return records.groupBy(
        "topic", F.to_date("_ingestion_time").alias("ingestion_date")
    ).agg(
        F.count("*").alias("stored_rows"),
        F.hll_sketch_agg("id", _REGISTER_BITS).alias("keys"),
    )


def estimate_active_keys(summaries: DataFrame, days: int) -> DataFrame:
    """Estimate the distinct id count for each day and for the trailing window of `days` days."""
    day_number = F.unix_date("ingestion_date")
    window = Window.partitionBy("topic").orderBy(day_number).rangeBetween(1 - days, 0)
    return summaries.select(
        "topic",
        "ingestion_date",
        "stored_rows",
        F.hll_sketch_estimate("keys").alias("keys_day"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(window)).alias(
            "keys_period"
        ),
    )


def estimate_capture_lag(messages: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate per-topic percentiles of the lag between source commit and message arrival."""
    parsed, envelope = parse_json(messages, "msg_value")
    commit_ms = envelope["source"]["ts_ms"].integer()
    lag = F.unix_millis("msg_time") - F.when(commit_ms > 0, commit_ms)
    lags = parsed.select("topic", lag.alias("lag"))
    quantiles = [percent / 100 for percent in percentiles]
    pairs = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "lag_ms")
    )
    estimates = (
        lags.groupBy("topic")
        .agg(
            F.count("lag").alias("row_count"),
            F.percentile_approx("lag", quantiles, _RANK_ACCURACY).alias("lag_ms"),
        )
        .select("topic", "row_count", pairs)
    )
    corrected = _restore_lag_precision(materialize(estimates, "capture-lags"), lags)
    return corrected.select("topic", "percentile", "row_count", "lag_ms")


def find_heavy_hitters(messages: DataFrame, share: float) -> DataFrame:
    """Find all keys with at least `share` of their topic's keyed rows, and none below `share` / 2.

    `estimated_rows` undercounts by at most `share` / 4 of the topic's keyed rows.
    """
    keyed = messages.filter(F.col("msg_key").isNotNull())
    key_counts = estimate_frequent_items(
        keyed, "topic", "msg_key", counters=math.ceil(4 / share)
    )
    return key_counts.filter(
        F.col("estimate") >= 0.7 * share * F.col("group_rows")
    ).select(
        "topic",
        "msg_key",
        F.col("group_rows").alias("topic_rows"),
        F.col("estimate").alias("estimated_rows"),
    )


def _restore_lag_precision(estimates: DataFrame, lags: DataFrame) -> DataFrame:
    """Restore the exact values of very large lags, such as those from timestamps in the wrong unit.

    The sketch stores doubles, which lose precision. The second pass only runs for such estimates.
    """
    if estimates.filter(F.abs("lag_ms") >= _MAX_EXACT_FLOAT_INT).isEmpty():
        return estimates
    large_lags = lags.filter(F.abs("lag") >= _MAX_EXACT_FLOAT_INT)
    exact_lags = large_lags.groupBy(
        "topic", F.col("lag").cast("double").alias("float")
    ).min("lag")
    matched = estimates.withColumn("float", F.col("lag_ms").cast("double"))
    matched = matched.join(exact_lags, ["topic", "float"], "left")
    return matched.withColumn("lag_ms", F.coalesce("min(lag)", "lag_ms"))
