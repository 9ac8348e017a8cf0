"""Tests for row counts collected during writes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from tenant_lake.plans import gold, silver
from tenant_lake.plans.silver import BronzeInput
from tenant_lake.sources.counting import write_and_count
from tests.builders import DAY_1, logged_messages, make_scans, table, user


def test_counting_adds_no_spark_job_and_does_not_break_ml_models(spark, tmp_path):
    sc = spark.sparkContext
    df = spark.range(100).withColumn("label", col("id") % 2)
    sc.setJobGroup(str(tmp_path), "one write")
    row_count = write_and_count(
        df, lambda writer: writer.parquet(str(tmp_path / "rows"))
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        row_count == 100
        and len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1
    )

    train_df = df.withColumn("features", array_to_vector(array("label")))
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 100
    )


def test_row_count_excludes_cleared_partitions(spark, lake):
    target = lake.silver("t")
    schema = "client string, run_date date, n int"
    df = table(spark, schema, [("acme", DAY_1, 1), ("bolt", DAY_1, 2)])
    assert target.replace(df) == 2
    assert (
        target.replace(df.filter("n = 1"), df.drop("n")) == 1 == target.read().count()
    )


def test_logged_row_counts_match_table_row_counts(spark, lake):
    workspace = {
        "id": "w1",
        "users": [user("ann"), user("ann")],
        "reports": [{"id": "r1"}] * 3,
    }
    silver.build_silver(lake, scans=BronzeInput.of(make_scans(spark, workspace)))
    gold.load_gold(lake).raise_on_failure()
    tables = {
        name: lake.silver(name)
        for name in ("users", "user_access", "workspace_content")
    }
    tables |= {name: lake.gold(name) for name in lake.gold_names()}
    tables["dimensions/reports"], log_entries = lake.dimensions()[
        "reports"
    ], logged_messages(lake, "INFO")
    for name, target in tables.items():
        assert (
            log_entries[
                "system", f"Wrote {target.read().count()} rows in all to {name}"
            ]
            == 1
        )
    assert len(tables) == 8


def test_write_uses_current_session_config(spark, tmp_path):
    config_key = "spark.sql.files.maxRecordsPerFile"
    df = spark.range(6, numPartitions=1)
    spark.conf.set(config_key, 2)
    try:
        write_and_count(df, lambda writer: writer.parquet(str(tmp_path / "small")))
    finally:
        spark.conf.unset(config_key)
    write_and_count(df, lambda writer: writer.parquet(str(tmp_path / "whole")))
    assert [
        len(list(tmp_path.glob(f"{name}/part-*"))) for name in ("small", "whole")
    ] == [3, 1]
