"""Models trained on the history: hourly volume, deletion risk and change patterns.

The history is first aggregated to counts per hour or per distinct feature combination, so training
cost is independent of the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.json import Json, json_type, parse_json
from rowtide.functions.text import ascii_lower
from rowtide.functions.times import DAY_MS, HOUR_MS, WEEK_MS, floor_to
from rowtide.operators.latest import deduplicate_deliveries, is_live, latest_value
from rowtide.schemas import ROW_KEY, SNAPSHOT, INVALID_ID
from rowtide.session import configure, new_scratch_dir
from rowtide.sources.files import materialize, materialize_counted

# Features are hashed into this many buckets, so the model size is fixed.
_NUM_HASHED_FEATURES = 2**16
_ROWS_PER_FITTING_TASK = 500_000
# Maximum number of k-means runs; restarts stop once the explained variance reaches the target.
_CLUSTER_ATTEMPTS = 5
_TARGET_EXPLAINED_VARIANCE = 0.6


def forecast_hourly_changes(
    history: DataFrame, from_ms: int, training_hours: int, forecast_hours: int
) -> DataFrame:
    """Forecast each topic's hourly change count as an hour-of-day profile times a weekday factor.

    Both are medians, making them robust to bulk statements and outages in the training period.
    Returns the `actual` and `predicted` counts for the hours after that period.
    """
    split_ms = from_ms + training_hours * HOUR_MS
    last_ms = split_ms + (forecast_hours - 1) * HOUR_MS
    hour_ms = F.col("hour_ms")
    observed = F.col("seen")
    counts = (
        deduplicate_deliveries(history)
        .withColumn("hour_ms", floor_to("source_ts_ms", HOUR_MS))
        .filter((F.col("op") != SNAPSHOT) & hour_ms.between(from_ms, last_ms))
        .groupBy("topic", hour_ms)
        .count()
        .groupBy("topic")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(hour_ms, "count"))).alias(
                "counts"
            )
        )
    )
    all_hours = F.sequence(
        *(F.lit(ms).cast("bigint") for ms in (from_ms, last_ms, HOUR_MS))
    )
    hourly_series = (
        counts.filter(F.array_min(F.map_keys("counts")) < split_ms)
        .select("topic", "counts", F.explode(all_hours).alias("hour_ms"))
        .select(
            "topic", hour_ms, F.zeroifnull(F.col("counts")[hour_ms]).alias("actual")
        )
        .withColumn("seen", F.when(hour_ms < split_ms, F.col("actual")))
    )
    hour_window = Window.partitionBy("topic", F.pmod(hour_ms, F.lit(DAY_MS)))
    weekday_window = Window.partitionBy(
        "topic", floor_to(F.pmod(hour_ms, F.lit(WEEK_MS)), DAY_MS)
    )
    factor = F.coalesce(
        F.median(F.try_divide(observed, "rough")).over(weekday_window), F.lit(1.0)
    )
    fitted = (
        hourly_series.withColumn("rough", F.median(observed).over(hour_window))
        .withColumn("factor", factor)
        .withColumn(
            "profile", F.median(F.try_divide(observed, "factor")).over(hour_window)
        )
    )
    predicted = F.zeroifnull(F.col("profile") * F.col("factor")).alias("predicted")
    return fitted.filter(hour_ms >= split_ms).select(
        "topic", hour_ms, "actual", predicted
    )


def predict_deletion_risk(
    history: DataFrame, cutoff_ms: int, horizon_ms: int
) -> DataFrame:
    """Predict the `probability` of deletion within the horizon for each row live at the cutoff.

    Trains a logistic regression on rows that were live one horizon earlier, labeled by whether they
    were deleted before the cutoff. Later records only populate `was_deleted`, for evaluation.
    """
    dataset = materialize(
        _build_deletion_dataset(history, cutoff_ms, horizon_ms), "deletion-cases"
    )
    label = F.col("was_deleted").cast("double").alias("label")
    training_df = _repartition_deterministically(
        dataset.filter("is_training").groupBy("traits", label).count()
    )
    scored = _fit_and_predict(dataset.filter("not is_training"), training_df)
    return scored.select(
        *ROW_KEY, "was_deleted", F.round("probability", 6).alias("probability")
    )


def change_patterns(history: DataFrame, clusters: int) -> DataFrame:
    """Cluster rows with k-means on their change count, active days and delete ratio."""
    configure(history.sparkSession)
    count_cols = ("changes", "active_days", "deletes")
    row_stats = (
        deduplicate_deliveries(history)
        .filter(F.col("id") != INVALID_ID)
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct(F.to_date("_ingestion_time")).alias("active_days"),
            F.count_if(~is_live()).alias("deletes"),
        )
    )
    row_stats = materialize(row_stats, "change-counts")
    patterns = _repartition_deterministically(row_stats.groupBy(*count_cols).count())
    raw_features = (
        F.ln("changes"),
        F.ln("active_days"),
        F.col("deletes") / F.col("changes"),
    )
    scaled_features, total_sum_squares = _standardize_features(patterns, raw_features)
    if not scaled_features:
        return row_stats.withColumn("cluster_no", F.lit(0))
    features = array_to_vector(F.array(*scaled_features))
    training_df = patterns.withColumn("features", features)
    models = []
    for seed in range(_CLUSTER_ATTEMPTS):
        kmeans = KMeans(k=clusters, seed=seed, weightCol="count", maxIter=100)
        models.append(kmeans.setPredictionCol("cluster_no").fit(training_df))
        if (
            models[-1].summary.trainingCost
            <= (1 - _TARGET_EXPLAINED_VARIANCE) * total_sum_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(row_stats.withColumn("features", features)).drop(
        "features"
    )


def _build_deletion_dataset(
    history: DataFrame, cutoff_ms: int, horizon_ms: int
) -> DataFrame:
    """Build features and labels as of the cutoff and one horizon earlier, in one aggregation."""
    event_time = F.col("source_ts_ms")

    def build_example(as_of_ms: int) -> Column:
        is_past = event_time < as_of_ms
        return F.struct(
            F.lit(as_of_ms < cutoff_ms).alias("is_training"),
            latest_value(F.when(is_live(), F.col("data")), is_past).alias("data"),
            ((as_of_ms - F.min(F.when(is_past, event_time))) / DAY_MS).alias(
                "age_days"
            ),
            ((as_of_ms - F.max(F.when(is_past, event_time))) / DAY_MS).alias(
                "idle_days"
            ),
            F.max(~is_live() & ~is_past & (event_time < as_of_ms + horizon_ms)).alias(
                "was_deleted"
            ),
        )

    examples = (
        history.filter(
            (F.col("id") != INVALID_ID) & (event_time < cutoff_ms + horizon_ms)
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.array(
                build_example(cutoff_ms - horizon_ms), build_example(cutoff_ms)
            ).alias("cases")
        )
        .select(*ROW_KEY, F.inline("cases"))
    )
    parsed, image = parse_json(examples.filter(F.col("data").isNotNull()), "data")
    age_buckets = (
        F.concat(F.lit(n), F.floor(F.log2(F.col(n) + 1)))
        for n in ("age_days", "idle_days")
    )
    features = F.concat(
        F.array(F.lit("any"), *age_buckets), _extract_payload_features(image)
    )
    topic_features = F.transform(
        features, lambda feature: F.concat_ws(" ", "topic", feature)
    )
    return parsed.select(
        *ROW_KEY, "is_training", "was_deleted", topic_features.alias("traits")
    )


def _fit_and_predict(scoring_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on all features of `training_df` and score `scoring_df`."""
    label_counts = dict(training_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        # A classifier needs at least two classes; fall back to the smoothed base rate.
        base_rate = (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        return scoring_df.withColumn("probability", F.lit(base_rate))
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-4
    )
    # Save and reload to drop the training summary, whose session reference cannot be serialized.
    path = new_scratch_dir(scoring_df.sparkSession, "deletion-model")
    regression.fit(encoder.transform(training_df)).save(path)
    scored = LogisticRegressionModel.load(path).transform(encoder.transform(scoring_df))
    return scored.withColumn("probability", vector_to_array("probability")[1])


def _extract_payload_features(image: Json) -> Column:
    """Build a feature per field from its name, JSON type and, for emails, top-level domain."""

    def to_feature(field: Column) -> Column:
        domain = F.regexp_extract(
            Json(field["value"]).string(), r"@[^@\s]*(\.\w+)\s*\z", 1
        )
        return F.concat_ws(
            " ", field["key"], json_type(field["value"]), ascii_lower(domain)
        )

    return F.coalesce(F.transform(F.map_entries(image.fields()), to_feature), F.array())


def _repartition_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort a DataFrame so that its layout depends only on its content.

    This makes seeded sampling and floating-point sums reproducible across runs.
    """
    df, row_count = materialize_counted(df, "fitting")
    num_partitions = row_count // _ROWS_PER_FITTING_TASK + 1
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def _standardize_features(
    patterns: DataFrame, features: Sequence[Column]
) -> tuple[list[Column], int]:
    """Return the z-scores of the non-constant features and their total sum of squares."""
    weight = F.col("count")

    def compute_moments(col: Column) -> Column:
        mean = F.sum(weight * col) / F.sum(weight)
        variance = F.sum(weight * col * col) / F.sum(weight) - mean * mean
        return F.when(
            (F.min(col) < F.max(col)) & (variance > 0), F.struct(mean, variance)
        )

    row_count, *moments = patterns.agg(
        F.sum(weight), *map(compute_moments, features)
    ).first()
    scaled = [
        (col - stats[0]) / stats[1] ** 0.5
        for col, stats in zip(features, moments)
        if stats
    ]
    return scaled, len(scaled) * (row_count or 0)
