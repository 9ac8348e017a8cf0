"""Spark runtime helpers for bounded Arrow batches, file distribution and materialization."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenant_lake.llm.arrays import run_offsets
from tenant_lake.session import get_shared_folder, ship_library, stage
from tenant_lake.sources.location import Location

CHUNK_BYTES = 2**20
RESULT_ROWS = 1024

# Applied only if not already set on the session. Spark's defaults are tuned for small rows.
DEFAULT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Tune the session's batch sizes for long texts and ship this library to the executors."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_library(spark)
    return spark


def distribute_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name."""
    file = _write_shared_file(spark, suffix, content)
    spark.sparkContext.addFile(file.uri())
    return file.path.rpartition("/")[2]


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared folder and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    text_col: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most ``max_bytes`` plus one text.

    ``text_col`` may also hold token lists, in which case each token counts as one byte.
    """
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[text_col].type)
            else pc.binary_length
        )
        sizes = length_func(batch[text_col]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets((np.cumsum(sizes) - sizes) // max_bytes)
        ):
            yield batch.slice(start, end - start)


def text_udf(
    func: Callable[..., pa.Array], result_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns.

    The UDF is marked nondeterministic only to prevent Spark from evaluating it twice per row.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch({str(i): column for i, column in enumerate(columns)})
        results = [
            func(*chunk.columns) for chunk in split_batches([batch], "0", max_bytes)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, result_type).asNondeterministic()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], result_type: str
) -> DataFrame:
    """Stream each partition's rows through the generator ``func``, e.g. to process sorted groups."""
    schema = to_arrow_schema(StructType.fromDDL(result_type))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(islice(results, RESULT_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return df.mapInArrow(apply, result_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def _write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> Location:
    folder = Location(spark, get_shared_folder(spark))
    file_name = uuid.uuid4().hex + suffix
    folder.add_file(file_name, content)
    return folder / file_name
