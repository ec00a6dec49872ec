"""Tests that models beat baselines on held-out data, avoid data leakage and are deterministic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR_MS, WEEK_MS
from rowtide.inventory import Dataset
from rowtide.plans import models
from rowtide.queries import estimates as queries
from rowtide.queries import sql
from rowtide.queries.estimates import PREDICTION_CUTOFF_MS, TRAINING_FROM_MS
from rowtide.schemas import RECORD_SCHEMA
from tests.building import make_df, record, collect_rows, collect_values
from tests.comparing import assert_same_table, run_sql


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, data_root, odd_folder) -> str:
    return odd_folder if request.param == "odd" else f"{data_root}/{request.param}"


def read_history_before_cutoff(spark, folder: str):
    history_df = Dataset(spark, folder).history()
    return history_df.where(F.col("source_ts_ms") < PREDICTION_CUTOFF_MS).repartition(3)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, data_root):
    folder = f"{data_root}/sf0.1"
    hourly = f"""SELECT topic, (source_ts_ms - {TRAINING_FROM_MS}) // {HOUR_MS} AS n,
            count(*) AS changes
        FROM {sql.CHANGES} WHERE op <> 'r' AND source_ts_ms >= {TRAINING_FROM_MS} GROUP BY ALL"""
    hourly = run_sql(hourly, folder).to_pandas().set_index(["topic", "n"]).changes
    forecast_df = queries.forecast_hourly_changes(spark, folder)
    for topic, week in forecast_df.toPandas().sort_values("hour_ms").groupby("topic"):
        counts = hourly[topic].reindex(range(672), fill_value=0).to_numpy()
        assert week.actual.tolist() == counts[504:].tolist()
        baseline_mae = (week.actual - counts[:504].mean()).abs().mean()
        assert (week.actual - week.predicted).abs().mean() < 0.8 * baseline_mae
    train_only_forecast_df = models.forecast_hourly_changes(
        read_history_before_cutoff(spark, folder), TRAINING_FROM_MS, 504, 168
    )
    assert collect_rows(train_only_forecast_df.drop("actual")) == collect_rows(
        forecast_df.drop("actual")
    )


def test_seasonal_pattern_is_forecast_exactly_despite_outlier(spark):
    def get_seasonal_count(hour: int) -> int:
        return (hour % 24 // 8) * (2 if hour // 24 % 7 < 5 else 1)

    timestamps = [
        hour * HOUR_MS
        for hour in range(672)
        for _ in range(get_seasonal_count(hour) + 500 * (hour == 40))
    ]
    records = [record(n, 1, ts_ms) for n, ts_ms in enumerate(timestamps)]
    records += [
        record(0, 1, 5, "r", topic="snapshots"),
        record(0, 1, 600 * HOUR_MS, topic="new"),
    ]
    forecast_df = models.forecast_hourly_changes(
        make_df(spark, records, RECORD_SCHEMA), 0, 504, 168
    )
    assert collect_rows(forecast_df) == [
        ("customers", h * HOUR_MS, get_seasonal_count(h), get_seasonal_count(h))
        for h in range(504, 672)
    ]


def test_deletion_risk_ranks_deleted_rows_higher(spark, folder):
    risk_df = queries.predict_row_deletion(spark, folder)
    labels_sql = f"""SELECT topic, id, EXISTS (
            FROM sink_history AS later WHERE later.topic = live.topic AND later.id = live.id
                AND is_deleted <> 0
                AND source_ts_ms - {PREDICTION_CUTOFF_MS} BETWEEN 0 AND {WEEK_MS - 1}
        ) AS was_deleted
        FROM {sql.latest_records(f"source_ts_ms < {PREDICTION_CUTOFF_MS}")} AS live
        WHERE id <> 0 AND is_deleted = 0"""
    assert_same_table(risk_df.drop("probability"), run_sql(labels_sql, folder))
    pdf = risk_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    positive_count = pdf.was_deleted.sum()
    negative_count = (~pdf.was_deleted).sum()
    if min(positive_count, negative_count) >= 200:
        roc_auc = (
            pdf.probability.rank()[pdf.was_deleted].mean() - (positive_count + 1) / 2
        ) / negative_count
        assert roc_auc > 0.7
    train_only_risk_df = models.predict_deletion_risk(
        read_history_before_cutoff(spark, folder), PREDICTION_CUTOFF_MS, WEEK_MS
    )
    assert collect_rows(train_only_risk_df.drop("was_deleted")) == collect_rows(
        risk_df.drop("was_deleted")
    )


def test_deletion_risk_falls_back_to_base_rate_without_positive_labels(spark):
    history_df = make_df(spark, [record(n, n, 1) for n in range(1, 9)], RECORD_SCHEMA)
    assert set(
        collect_values(models.predict_deletion_risk(history_df, 100, 10), "probability")
    ) == {0.1}


def test_deletion_risk_uses_rare_feature_among_many_common_features(spark):
    common_fields = {f"field{n}": 1 for n in range(300)}
    records = [
        record(n, n, 1, data=common_fields | ({"flag": 1} if n <= 5 else {}))
        for n in range(1, 41)
    ]
    records += [record(100 + n, n, 95, "d") for n in range(1, 5)]
    risk_df = models.predict_deletion_risk(
        make_df(spark, records, RECORD_SCHEMA), 100, 10
    )
    (flagged_id, flagged_risk), (_, unflagged_risk), *_ = collect_rows(
        risk_df, "id", "probability"
    )
    assert flagged_id == 5 and flagged_risk > 0.5 and unflagged_risk < 0.05


def test_clusters_are_compact_and_deterministic(spark, folder):
    clustered_df = queries.cluster_change_patterns(spark, folder)
    counts_sql = f"""SELECT topic, id, count(*) AS changes,
            count(DISTINCT {sql.utc_date("_ingestion_time")}) AS active_days,
            count(*) FILTER (is_deleted <> 0) AS deletes
        FROM {sql.CHANGES} WHERE id <> 0 GROUP BY ALL"""
    assert_same_table(clustered_df.drop("cluster_no"), run_sql(counts_sql, folder))
    pdf = clustered_df.toPandas()
    features = np.column_stack(
        [np.log(pdf.changes), np.log(pdf.active_days), pdf.deletes / pdf.changes]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.cluster_no) == {0, 1, 2, 3}
    centroids = np.array([features[pdf.cluster_no == n].mean(axis=0) for n in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.cluster_no].sum() <= 0.5 * (features**2).sum()
    )
    repartitioned_df = Dataset(spark, folder).history().repartition(3)
    assert collect_rows(models.change_patterns(repartitioned_df, 4)) == collect_rows(
        clustered_df
    )


@pytest.mark.parametrize("ids, groups", [([], 0), ([1, 2, 3], 1), ([1, 2, 2], 2)])
def test_cluster_count_is_capped_by_distinct_patterns(spark, ids, groups):
    history_df = make_df(
        spark, [record(n, row_id, 1) for n, row_id in enumerate(ids)], RECORD_SCHEMA
    )
    assert (
        len(set(collect_values(models.change_patterns(history_df, 4), "cluster_no")))
        == groups
    )
