"""Count rows during a write, without an extra job or pass over the data."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tenant_lake.sources.schemas import empty_dataframe


def write_and_count(
    rows: DataFrame,
    write_fn: Callable[[DataFrameWriter], object],
    condition: Column | None = None,
) -> int:
    """Write ``rows`` with ``write_fn`` and return the count of all rows, or of ``condition`` matches.

    Rows are counted in the write tasks, after the last shuffle, so retries are not double-counted.
    """
    observation = Observation()
    count = F.count("*") if condition is None else count_if(condition)
    isolated_rows = empty_dataframe(
        _get_observation_session(rows.sparkSession), rows.schema
    ).union(rows)
    write_fn(isolated_rows.observe(observation, count.alias("rows")).write)
    return observation.get["rows"]


def _get_observation_session(spark: SparkSession) -> SparkSession:
    """Return a separate session with the same settings, for running observations.

    In Spark 4.1 a session that has used an observation can no longer be serialised, which breaks
    MLlib's classifiers. Using a clone leaves the caller's session unaffected.
    """
    return _clone_session(spark, spark._jsparkSession.conf().getAll().toString())


@lru_cache(maxsize=8)
def _clone_session(spark: SparkSession, _settings: str) -> SparkSession:
    """Clone the session. Copying settings is slow, so clones are cached by ``_settings``."""
    clone = spark.newSession()
    for name, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            clone.conf.set(name, value)
    return clone
