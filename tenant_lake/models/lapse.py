"""Predict viewer churn (no report views in the coming weeks), so that licences can be reclaimed.

A logistic regression is trained on the previous period: features are computed as of one horizon
before the cutoff, and the label is whether the viewer then stayed inactive until the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    to_date,
    when,
)

from tenant_lake.keys import USER_KEY
from tenant_lake.session import materialize

# Scores are rounded so that they do not depend on the order in which gradients are aggregated.
SCORE_DIGITS = 6


def predict_churn(views: DataFrame, cutoff: date, horizon_days: int = 14) -> DataFrame:
    """Return a ``lapse_score`` for each user with a view before ``cutoff``.

    ``has_lapsed`` is the outcome observed in ``views`` over the horizon starting at the cutoff.
    It never affects the score.
    """
    user_days = materialize(
        views.filter(col("user_id").isNotNull())
        .groupBy(*USER_KEY, to_date("creation_time").alias("day"))
        .count()
    )
    history = user_days.filter(col("day") < cutoff)
    training = materialize(
        _build_labeled_examples(
            history, cutoff - timedelta(days=horizon_days), horizon_days
        )
    )
    viewers = _build_labeled_examples(user_days, cutoff, horizon_days)
    if training.select("has_lapsed").distinct().count() == 2:
        labeled = training.withColumn("label", col("has_lapsed").cast("double"))
        viewers = (
            LogisticRegression(regParam=0.01, maxIter=25)
            .fit(labeled)
            .transform(viewers)
        )
        score = vector_to_array("probability")[1]
    else:
        # Training requires both classes, so fall back to a recency-based score.
        score = col("days_away") / (col("days_away") + horizon_days)
    lapse_score = F.round(score, SCORE_DIGITS).alias("lapse_score")
    return viewers.select(*USER_KEY, "earlier_views", lapse_score, "has_lapsed")


def _build_labeled_examples(
    user_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each viewer's ``features`` from before ``cutoff`` and label from the next horizon."""
    age = datediff(lit(cutoff), "day")
    pre_cutoff_age = when(age > 0, age)
    viewers = (
        user_days.groupBy(*USER_KEY)
        .agg(
            F.sum(when(age > 0, col("count"))).alias("earlier_views"),
            F.min(pre_cutoff_age).alias("days_away"),
            F.max(pre_cutoff_age).alias("days_known"),
            count(pre_cutoff_age).alias("active_days"),
            count_if(age.between(1, 7)).alias("active_last_week"),
            count_if(age.between(1, 28)).alias("active_last_month"),
            (count_if(age.between(1 - horizon_days, 0)) == 0).alias("has_lapsed"),
        )
        .filter(col("active_days") > 0)
    )
    visit_rate = col("active_days") / (col("days_known") - col("days_away") + 7)
    missed_visits = visit_rate * (col("days_away") - 1)
    count_cols = ["days_away", "earlier_views", "active_last_week", "active_last_month"]
    features = array(
        *(log1p(column) for column in (*count_cols, missed_visits)), visit_rate
    )
    return viewers.withColumn("features", array_to_vector(features))
