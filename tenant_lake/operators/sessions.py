"""Sessionize each user's report views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lag,
    when,
    zeroifnull,
)

from tenant_lake.functions import dates
from tenant_lake.functions.expressions import explode_with_index
from tenant_lake.keys import USER_KEY
from tenant_lake.operators.joins import join_on
from tenant_lake.session import materialize

SESSION_GAP = timedelta(minutes=30)


def sessionize(views: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, where consecutive views are at most ``gap`` apart.

    Views in the same ``gap``-sized time bucket always share a session, so only buckets are sorted.
    With the default gap that is at most 48 per user per day, even for a bot that generates a third
    of all views. The session start is joined back only to buckets that continue a session.
    """
    bucket_key = [*USER_KEY, "slot"]
    event_time = col("creation_time")
    buckets = materialize(
        views.groupBy(*USER_KEY, dates.time_bucket(event_time, gap).alias("slot")).agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            count("*").alias("views"),
            collect_set("object_id").alias("reports"),
        )
    )
    user_window = Window.partitionBy(*USER_KEY).orderBy("slot")
    continues_session = col("first") <= lag("last").over(user_window) + gap
    continuations = (
        buckets.withColumn(
            "opening", when(continues_session, None).otherwise(col("first"))
        )
        .withColumn("session_start", F.max("opening").over(user_window))
        .filter(col("opening").isNull())
        .select(*bucket_key, "session_start")
    )
    sessionized = join_on(buckets, continuations, bucket_key, "left")
    sessionized = sessionized.withColumn(
        "session_start", coalesce("session_start", "first")
    )
    return (
        explode_with_index(sessionized, "reports", "index", "object_id", outer=True)
        .groupBy(*USER_KEY, "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum(when(zeroifnull("index") == 0, col("views"))).alias("view_count"),
            count_distinct("object_id").alias("report_count"),
        )
    )
