"""Recommend the reports that each user is likely to open next.

Users tend to return to workspaces they already use. A report's score for a user is therefore the
number of reports the user has opened in its workspace, times the fraction of that workspace's
viewers who open the report. A small tenant-wide popularity term breaks ties and provides a fallback
for users with no unseen reports in their workspaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tenant_lake.keys import REPORT_KEY, USER_KEY, WORKSPACE_KEY
from tenant_lake.operators.joins import join_on
from tenant_lake.operators.ranking import (
    first_row_per_group,
    number_rows,
    top_n_per_group,
)
from tenant_lake.session import materialize

POPULARITY_WEIGHT = 0.01
_TIE_BLOCKS = 64


def recommend(views: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` unseen reports for each viewer, within their tenant.

    Within a workspace, and within the tenant, scores increase with a report's viewer count. For a
    user who has seen n reports, the best unseen ones are therefore among the n + ``k`` most viewed.
    Scoring only those gives the exact result without a cross join of users and reports.
    """
    view_counts = materialize(
        views.dropna(subset=["user_id", "object_id"])
        .groupBy(*USER_KEY, col("object_id").alias("report_id"), "workspace_id")
        .count()
    )
    reports = materialize(_compute_report_stats(view_counts))
    seen = materialize(
        join_on(
            view_counts.select(*USER_KEY, "report_id").distinct(), reports, REPORT_KEY
        )
    )
    has_workspace = col("workspace_id").isNotNull()
    workspace_candidates = _generate_candidates(
        seen.filter(has_workspace), reports.filter(has_workspace), WORKSPACE_KEY, k
    )
    tenant_candidates = _generate_candidates(seen, reports, ["client"], k)

    affinity = col("known") * col("viewers") / col("audience")
    tenant_user_counts = seen.groupBy("client").agg(
        count_distinct("user_id").alias("users")
    )
    candidates = (
        workspace_candidates.withColumn("affinity", affinity)
        .unionByName(tenant_candidates.withColumn("affinity", lit(0.0)))
        .groupBy(*USER_KEY, "report_id")
        .agg(F.max("affinity").alias("affinity"), F.max("viewers").alias("viewers"))
        .join(seen, [*USER_KEY, "report_id"], "left_anti")
    )
    score = col("affinity") + POPULARITY_WEIGHT * col("viewers") / col("users")
    scored = join_on(candidates, tenant_user_counts, ["client"]).withColumn(
        "score", score
    )
    ranked = top_n_per_group(
        scored, USER_KEY, [desc("score"), "report_id"], k, "suggestion_rank"
    )
    return ranked.select(*USER_KEY, "suggestion_rank", "report_id", "score")


def _compute_report_stats(view_counts: DataFrame) -> DataFrame:
    """Return each report's number of ``viewers`` and the workspace where it is viewed most."""
    workspace_views = (
        view_counts.dropna()
        .groupBy(*REPORT_KEY, "workspace_id")
        .agg(F.sum("count").alias("views"))
    )
    primary_workspaces = first_row_per_group(
        workspace_views, REPORT_KEY, [desc("views"), "workspace_id"]
    ).drop("views")
    viewer_counts = view_counts.groupBy(*REPORT_KEY).agg(
        count_distinct("user_id").alias("viewers")
    )
    return viewer_counts.join(primary_workspaces, REPORT_KEY, "left")


def _generate_candidates(
    seen: DataFrame, reports: DataFrame, group_keys: Sequence[str], k: int
) -> DataFrame:
    """Select enough of the most viewed reports per user and group to include ``k`` unseen ones."""
    bucket = (
        pmod(xxhash64("report_id"), lit(_TIE_BLOCKS)) - col("viewers") * _TIE_BLOCKS
    )
    ranked_reports = number_rows(reports, group_keys, bucket, ["report_id"], "place")
    users = seen.groupBy(*group_keys, "user_id").agg(count("*").alias("known"))
    audience_sizes = users.groupBy(*group_keys).agg(count("*").alias("audience"))
    ranks = explode(sequence(lit(0), col("known") + k - 1))
    candidate_ranks = join_on(users, audience_sizes, group_keys).withColumn(
        "place", ranks
    )
    candidates = join_on(candidate_ranks, ranked_reports, [*group_keys, "place"])
    return candidates.select(*USER_KEY, "report_id", "viewers", "known", "audience")
