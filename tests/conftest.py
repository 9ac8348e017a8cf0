from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tenant_lake import Inputs, Lake, get_session
from tests.builders import write_inputs

# Test jobs are too short to benefit from the JVM's optimising JIT compiler, and on a local
# filesystem Hadoop spawns a process for every file it writes.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def make_inputs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Inputs]:
    """Return a factory that writes input tables from rows. Unspecified tables are empty."""

    def build_inputs(**tables: list[tuple]) -> Inputs:
        input_dir = tmp_path_factory.mktemp("inputs")
        write_inputs(input_dir, tables)
        return Inputs(spark, str(input_dir))

    return build_inputs
