"""Entry points that run each model on a directory of input tables.

Predictive models train on data up to two weeks before the run date. The remaining data is held out
for evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenant_lake.functions import dates
from tenant_lake.models import anomalies, forecast, lapse, recommendations, segments
from tenant_lake.operators import events
from tenant_lake.sources.inputs import DEFAULT_RUN_DATE, Inputs

HOLDOUT_PERIOD = timedelta(weeks=2)


def report_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recommend five reports per user, based on views before the holdout period."""
    views = events.get_view_events(Inputs(spark, data_dir)["activity_events"])
    is_before_holdout = col("creation_time") < dates.midnight(run_date - HOLDOUT_PERIOD)
    return recommendations.recommend(views.filter(is_before_holdout))


def spend_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the forecast, baseline and actual daily costs for the holdout period."""
    return forecast.backtest(
        Inputs(spark, data_dir)["usage_records"], run_date - HOLDOUT_PERIOD
    )


def viewer_lapse_prediction(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each viewer's churn score and actual outcome for the holdout period."""
    views = events.get_view_events(Inputs(spark, data_dir)["activity_events"])
    return lapse.predict_churn(views, run_date - HOLDOUT_PERIOD)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into four segments by the hours and days on which they view reports."""
    return segments.segment_viewers(
        events.get_view_events(Inputs(spark, data_dir)["activity_events"])
    )


def unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tenant's user-days by their deviation from the user's baseline."""
    inputs = Inputs(spark, data_dir)
    return anomalies.rank_anomalous_days(
        inputs["activity_events"], inputs["workspace_scans"]
    )
