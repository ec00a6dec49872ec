"""Approximate aggregations and models, accurate within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import WEEK_MS, epoch_ms
from rowtide.inventory import Dataset
from rowtide.plans import estimates, models

TRAINING_FROM_MS = epoch_ms("2024-01-01")
PREDICTION_CUTOFF_MS = epoch_ms("2024-01-22")
HOURS_PER_WEEK = 168


def approx_active_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a sketch per table and day; estimate the rows changed per day and trailing week."""
    dataset = Dataset(spark, sf_dir)
    summaries = dataset.saved(
        estimates.KEY_SUMMARIES, estimates.build_daily_key_summaries(dataset.history())
    )
    return estimates.estimate_active_keys(summaries, days=7).withColumnRenamed(
        "keys_period", "keys_week"
    )


def approx_capture_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the latency from source commit to arrival at the broker."""
    return estimates.estimate_capture_lag(
        Dataset(spark, sf_dir).messages(), percentiles=(50, 90, 95, 99)
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys that account for at least 1% of their topic's messages, using fixed memory."""
    return estimates.find_heavy_hitters(Dataset(spark, sf_dir).messages(), share=0.01)


def forecast_hourly_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on three weeks of each table's hourly change counts and forecast the fourth week."""
    history = Dataset(spark, sf_dir).history()
    return models.forecast_hourly_changes(
        history,
        TRAINING_FROM_MS,
        training_hours=3 * HOURS_PER_WEEK,
        forecast_hours=HOURS_PER_WEEK,
    )


def predict_row_deletion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each row live on 2024-01-22 is deleted within a week."""
    return models.predict_deletion_risk(
        Dataset(spark, sf_dir).history(), PREDICTION_CUTOFF_MS, WEEK_MS
    )


def cluster_change_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster rows into four change patterns, such as low-churn, high-churn or short-lived."""
    return models.change_patterns(Dataset(spark, sf_dir).history(), clusters=4)
