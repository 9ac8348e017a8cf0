"""Rank user-days by how far they deviate from the user's own baseline, for security review.

Each day is compared with a leave-one-out baseline, so an anomaly cannot mask itself. Each signal is
scored as a log-likelihood ratio, which makes the scores additive:

``volume``       more events than on the user's average active day
``hours``        events at times of day when the user is rarely active
``new_reports``  reports that the user opens on no other day
``exports``      more exports than usual
``no_grant``     access to reports for which the user has no grant in the scan then in effect
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    greatest,
    hour,
    lit,
    log,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from tenant_lake.analytics.access import flag_missing_grants
from tenant_lake.functions.expressions import with_columns_no_pushdown
from tenant_lake.keys import USER_KEY
from tenant_lake.operators import events
from tenant_lake.operators.merge import union_by_name
from tenant_lake.operators.ranking import number_rows
from tenant_lake.session import materialize

USER_DAY_KEY = [*USER_KEY, "day"]

HOURS_PER_BAND = 3
BANDS = [f"band_{band}" for band in range(24 // HOURS_PER_BAND)]

# Maps each count-based signal to its feature column.
SIGNAL_COUNT_COLUMNS = {
    "volume": "event_count",
    "new_reports": "one_off_reports",
    "exports": "export_count",
    "no_grant": "ungranted_uses",
}

# Additive smoothing for historical counts, so unseen behaviour has a non-zero probability.
PRIOR_COUNT = 0.5


def rank_anomalous_days(
    raw_events: DataFrame, scans: DataFrame, min_history_days: int = 5
) -> DataFrame:
    """Rank each tenant's user-days by descending anomaly score, with counts and the main reason.

    Users with fewer than ``min_history_days`` other days are flagged, as their scores are less
    reliable.
    """
    scored = materialize(score_days(build_daily_features(raw_events, scans)))
    score = col("score")
    bucket = struct(-ceil(score * 100), when(score == 0, unix_date("day")).otherwise(0))
    ranked = number_rows(
        scored, ["client"], bucket, [score.desc(), "day", "user_id"], "number"
    )
    return ranked.select(
        "client",
        (col("number") + 1).alias("day_rank"),
        "user_id",
        col("day").alias("activity_date"),
        "score",
        "main_reason",
        *SIGNAL_COUNT_COLUMNS.values(),
        "usual_events",
        "other_days",
        (col("other_days") < min_history_days).alias("has_short_history"),
    )


def build_daily_features(raw_events: DataFrame, scans: DataFrame) -> DataFrame:
    """Return one row per user and active day, with the counts for each signal."""
    is_export = col("activity") == events.EXPORT
    activity = materialize(
        events.deduplicate_events(raw_events)
        .filter(col("user_id").isNotNull())
        .groupBy(
            *USER_KEY,
            to_date("creation_time").alias("day"),
            floor(hour("creation_time") / HOURS_PER_BAND).alias("band"),
            when(events.is_view() | is_export, col("object_id")).alias("object_id"),
        )
        .agg(
            F.count("*").alias("event_count"), count_if(is_export).alias("export_count")
        )
    )
    report_usage = activity.filter(col("object_id").isNotNull())
    one_off_reports = (
        report_usage.groupBy(*USER_KEY, "object_id")
        .agg(F.min("day").alias("day"), F.max("day").alias("last_day"))
        .filter(col("day") == col("last_day"))
        .select(*USER_DAY_KEY, lit(1).alias("one_off_reports"))
    )
    ungranted_usage = (
        flag_missing_grants(
            report_usage.select(*USER_DAY_KEY, "object_id", "event_count"), scans
        )
        .filter(col("reason") == "no_grant")
        .select(*USER_DAY_KEY, col("event_count").alias("ungranted_uses"))
    )
    band_counts = {
        name: when(col("band") == band, col("event_count"))
        for band, name in enumerate(BANDS)
    }
    return (
        union_by_name(
            [activity.withColumns(band_counts), one_off_reports, ungranted_usage]
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*SIGNAL_COUNT_COLUMNS.values(), *BANDS)
            )
        )
        .fillna(0)
    )


def score_days(daily_features: DataFrame) -> DataFrame:
    """Add each day's anomaly ``score`` and, for positive scores, its ``main_reason``."""
    user_window = Window.partitionBy(*USER_KEY)
    count_cols = (*SIGNAL_COUNT_COLUMNS.values(), *BANDS)
    other_day_totals = {
        f"other_{name}": F.sum(name).over(user_window) - col(name)
        for name in count_cols
    }
    daily_features = daily_features.withColumns(
        {**other_day_totals, "other_days": F.count("*").over(user_window) - 1}
    )

    def expected_daily_count(name: str) -> Column:
        return (col(f"other_{name}") + PRIOR_COUNT) / greatest("other_days", lit(1))

    def expected_band_count(band: str) -> Column:
        smoothed_total = col("other_event_count") + PRIOR_COUNT * len(BANDS)
        return (
            col("event_count") * (col(f"other_{band}") + PRIOR_COUNT) / smoothed_total
        )

    signals = {
        signal: _poisson_excess_score(col(name), expected_daily_count(name))
        for signal, name in SIGNAL_COUNT_COLUMNS.items()
    }
    signals["hours"] = reduce(
        add,
        (_poisson_excess_score(col(band), expected_band_count(band)) for band in BANDS),
    )
    named_scores = (
        struct(col(signal).alias("score"), lit(signal).alias("sign"))
        for signal in signals
    )
    return (
        with_columns_no_pushdown(daily_features, **signals)
        .withColumn("score", F.round(reduce(add, map(col, signals)), 4))
        .withColumn(
            "main_reason", when(col("score") > 0, greatest(*named_scores)["sign"])
        )
        .withColumn("usual_events", try_divide("other_event_count", "other_days"))
    )


def _poisson_excess_score(count: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio if ``count`` exceeds ``expected``, otherwise 0."""
    return when(
        count > expected, count * log(count / expected) - count + expected
    ).otherwise(0)
