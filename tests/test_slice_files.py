"""Tests that direct reads and writes of small partition files in tasks match Spark's native I/O."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tenant_lake.plans import silver
from tenant_lake.sources import partitioned
from tests.builders import DAY_1, DAY_2, at, multiset, table
from tests.plans import passed_to

ROW_SCHEMA = (
    "client string, run_date date, n int, time timestamp, day date, cost decimal(38,12)"
)
CLIENTS = ["acme", "", "a b+c", "100%41", "é/中:=", "\t\"#'*?\\{[]^}", "_x"]
VALUES = at("2024-03-01 10:00:00.000001"), date(1500, 1, 1), Decimal("-1.000000000001")


def test_tasks_write_new_partitions_to_directories_spark_overwrites_on_rerun(
    spark, lake
):
    target = lake.silver("t")
    for n, writer in enumerate(["parquet-cpp", "parquet-mr"]):
        rows = [(client, DAY_1, n, *VALUES) for client in CLIENTS]
        assert target.replace(table(spark, ROW_SCHEMA, rows)) == len(rows)
        files = list(Path(target.location.path).rglob("*.parquet"))
        assert len(files) == len(CLIENTS)
        assert all(
            pq.read_metadata(file).created_by.startswith(writer) for file in files
        )
        assert multiset(target.read()) == multiset(target.gather()) == multiset(rows)


def test_failed_initial_write_commits_no_partitions(spark, lake):
    target = lake.silver("t")
    df = table(spark, ROW_SCHEMA, [("a", DAY_1, 1), ("b", DAY_2, 0)])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        failing_df = df.repartition(4, "n").withColumn("n", (1 / col("n")).cast("int"))
        target.replace(failing_df, rebalance=False)
    assert not target.has_slices()
    assert target.replace(df) == 2 and multiset(target.gather(), "n") == multiset(
        [1, 0]
    )


def test_partition_spanning_multiple_batches_round_trips(spark, lake):
    target = lake.on(DAY_1).silver("t")
    client = when(col("id") < 25_000, "large").otherwise(col("id").cast("string"))
    assert target.replace(spark.range(25_300).withColumn("client", client)) == 25_300
    assert multiset(target.gather(), "id") == multiset(range(25_300))
    assert target.gather(col("client") != "large").count() == 300


def test_small_partitions_skip_dictionary_encoding_and_are_counted_without_staging(
    spark, lake
):
    target = lake.on(DAY_1).silver("users")
    client = when(col("id") < 3, "small").otherwise("large").alias("client")
    target.replace(spark.range(1003).select(client, lit("ann").alias("name")))
    footers = map(pq.read_metadata, Path(target.location.path).rglob("*.parquet"))
    has_dictionary = {
        footer.num_rows: footer.row_group(0).column(0).has_dictionary_page
        for footer in footers
    }
    assert has_dictionary == {3: False, 1000: True}
    with passed_to(partitioned, "stage") as staged_dfs:
        counts = silver.count_stored_rows(lake)
    assert not staged_dfs
    assert multiset(counts, "client", "row_count") == multiset(
        [("small", 3), ("large", 1000)]
    )


def test_extend_writes_new_partitions_in_tasks_and_overwrites_existing_ones(
    spark, lake
):
    bronze = lake.on(DAY_2).bronze_activities()

    def extend_and_read(*rows):
        docs = table(
            spark, "client string, activity_date date, pos int, doc string", rows
        )
        bronze.extend(docs, docs.select("client", "activity_date").distinct())
        return multiset(bronze.read(), "doc")

    extend_and_read(("a/b", DAY_1, 0, "1"), ("", DAY_1, 0, "2"))
    assert extend_and_read(("a/b", DAY_2, 0, "3"), ("new", DAY_1, 0, "4")) == multiset(
        "1234"
    )
    assert not list(Path(bronze.location.path).rglob(".*"))
    assert extend_and_read(("a/b", DAY_1, 0, "5"), ("new", DAY_2, 0, "6")) == multiset(
        "23456"
    )
    assert extend_and_read(("", DAY_1, 0, "7")) == multiset("34567")
