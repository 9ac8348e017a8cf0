"""Spark session configuration and durable intermediate results in the cluster's shared folder."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, parse_json

from tenant_lake.sources.location import Location

T = TypeVar("T")

# Required for correctness: dates are in UTC, and JSON objects may contain duplicate keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # One tenant can dominate a table, so optimize skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses about 20x, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Even a small write can span hundreds of tenant partitions, too many for a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # State that is never evicted by a watermark must be kept off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each state store would otherwise preallocate megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required and default settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    # Partition discovery would otherwise launch one listing task per tenant folder.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        )
    }
    for name, value in (DEFAULT_SETTINGS | listing_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    _require_utf8(spark)
    return spark


@lru_cache(maxsize=1)
def _require_utf8(spark: SparkSession) -> None:
    """Check on an executor that the JVM's default encoding is UTF-8. Spark decodes variant strings
    with it, and any other encoding silently corrupts names. Before Java 18 it follows the locale.
    """
    text = concat(lit('"é'), col("id").cast("string"), lit('"'))
    probe = spark.range(1, numPartitions=1).select(parse_json(text).cast("string"))
    if probe.first()[0] != "é0":
        raise RuntimeError(
            "Spark's JVMs must use UTF-8. Start them with LC_ALL=C.UTF-8 or -Dfile.encoding=UTF-8."
        )


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = (
        SparkSession.builder.appName("tenant-lake")
        .config("spark.ui.enabled", "false")
        .config("spark.executorEnv.LC_ALL", "C.UTF-8")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to parallelize expensive steps with small inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The session's own folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tenant-lake-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, for steps that run Python on them."""
    _ship(spark.sparkContext, get_shared_folder(spark))


@lru_cache(maxsize=1)
def _ship(context: SparkContext, folder: str) -> None:
    package = Path(__file__).parent
    archive = io.BytesIO()
    name = f"{uuid.uuid4().hex}.zip"
    if not package.is_dir():
        return
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    shared_folder = Location(SparkSession.active(), folder)
    shared_folder.add_file(name, archive.getvalue())
    context.addPyFile((shared_folder / name).uri())


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse without recomputation. The result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write ``rows`` to Parquet and read them back.

    This enables column pruning and accurate size statistics. Iterative jobs need the latter: a
    checkpoint inherits its plan's size estimate, which is squared by every self-join.
    """
    path = scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small writes do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
