"""Test that merges do not rely on Spark's size estimate for the existing keys."""

from __future__ import annotations

from pyspark.sql.functions import explode, lit, sequence

from tenant_lake.operators import merge
from tenant_lake.session import materialize
from tests.plans import explain_plan


def test_existing_keys_exploded_from_one_row_are_not_broadcast(spark):
    keys = explode(sequence("id", lit(99_999))).alias("id")
    target_df = materialize(spark.range(1).select(keys))
    merged_df = merge.merge_new_rows(target_df, spark.range(99_990, 100_010), ["id"])
    assert "Broadcast" not in explain_plan(merged_df)
    assert merged_df.count() == 100_010
