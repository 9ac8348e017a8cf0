"""Read sources that have no Spark reader by calling a function per input row on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenant_lake.session import ship_library

Record = dict[str, Any]


def flat_map_rows(
    df: DataFrame,
    call: Callable[[Record], Iterator[Record]],
    schema: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Flat-map ``call`` over the rows, passing through input columns that appear in ``schema``.

    Each task buffers at most ``batch_rows`` results, so tune it to the size of each result.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (row | result for row in rows for result in call(row))
        while chunk := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)
