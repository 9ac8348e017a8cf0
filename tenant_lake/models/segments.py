"""Cluster viewers by when they use reports, for planning capacity and maintenance windows."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, floor, hour, lit, weekday

from tenant_lake.session import materialize, run_concurrently

# Six-hour periods of a UTC day, starting at midnight.
DAY_PARTS = ["night", "morning", "afternoon", "evening"]

# K-means can converge to a poor local optimum, so keep the best of several runs.
NUM_KMEANS_RUNS = 3


def build_viewing_features(views: DataFrame, min_views: int = 5) -> DataFrame:
    """Compute the share of each user's views in each part of the day and on weekends."""
    day_part = floor(hour("creation_time") / 6)
    conditions = {name: day_part == index for index, name in enumerate(DAY_PARTS)}
    conditions["weekend"] = weekday("creation_time") >= 5
    return (
        views.filter(col("user_id").isNotNull())
        .groupBy("client", "user_id")
        .agg(
            count("*").alias("view_count"),
            *(
                avg(condition.cast("int")).alias(f"{name}_share")
                for name, condition in conditions.items()
            ),
        )
        .filter(col("view_count") >= min_views)
    )


def segment_viewers(views: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each viewer's features and ``segment_no``, from k-means fitted across all tenants."""
    viewer_features = materialize(build_viewing_features(views))
    if viewer_features.isEmpty():
        return viewer_features.withColumn("segment_no", lit(0))
    share_cols = [name for name in viewer_features.columns if name.endswith("_share")]
    training = viewer_features.withColumn(
        "features", array_to_vector(array(*share_cols))
    )
    estimators = (
        KMeans(k=n_segments, seed=seed, predictionCol="segment_no")
        for seed in range(NUM_KMEANS_RUNS)
    )
    models = run_concurrently(
        views.sparkSession,
        [partial(estimator.fit, training) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(training).drop("features")
