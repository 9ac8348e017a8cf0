"""Whiten embeddings, so that their components are uncorrelated and have unit variance.

The centred vectors are indexed and packed into an MLlib ``BlockMatrix``. Multiplying its transpose
by itself gives the scatter matrix, the only matrix collected to the driver. A second
multiplication, by the whitening matrix, projects the rows.

MLlib partitions a product by both the rows *and* columns of its result, and each task holds all its
blocks in memory. A single tall column of blocks would end up in one task, so both multiplications
are laid out to produce a square grid of blocks.

Null vectors and vectors with a null or non-finite element are skipped. Vectors shorter than the
longest are padded with the mean. Rows are identified by position, so ids may be null and duplicates
are counted separately. An empty input produces no components and no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    shiftright,
)

from tenant_lake.llm.arrays import (
    list_array,
    list_parts,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tenant_lake.llm.runtime import (
    configure_session,
    temp_column_name,
    materialize_to_storage,
)
from tenant_lake.llm.top_k import is_finite

BLOCK_CELLS = 2**16
BLOCKS_PER_TASK = 16

# Components below this fraction of the largest variance are treated as rounding noise.
NOISE_RATIO = 1e-11

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    The columns of ``components`` are unit eigenvectors of the covariance matrix, sorted by
    descending variance. Signs are normalized so that each one's largest-magnitude entry is
    positive. For equal variances, any orthogonal basis may be chosen.
    """

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self,
        rows: DataFrame,
        input_col: str = "embedding",
        output_col: str = "whitened",
    ) -> DataFrame:
        """Whiten new vectors. Elements beyond the fitted dimensions are ignored."""
        return CentredRows(rows, input_col, self.mean).project(self.matrix, output_col)


class CentredRows:
    """A column's valid vectors, centred on their mean or on ``centre`` and materialized as blocks.

    ``count`` is the number of vectors. ``sums`` holds per-dimension totals, exact for integers.
    """

    def __init__(
        self,
        rows: DataFrame,
        input_col: str = "embedding",
        centre: np.ndarray | None = None,
        block_cells: int = BLOCK_CELLS,
    ) -> None:
        self._spark = configure_session(rows.sparkSession)
        self._index = temp_column_name()
        self._rows, self.count = _with_row_index(
            rows.filter(is_finite(input_col)), self._index
        )
        vectors = self._rows.select(self._index, input_col).toDF("index", "vector")
        self.sums, mean = _sums_and_mean(vectors)
        self.centre = mean if centre is None else centre
        self._height = max(block_cells // max(len(self.centre), 1), 1)
        self._n_blocks = math.ceil(self.count / self._height)
        self._task_side = math.ceil(math.sqrt(self._n_blocks / BLOCKS_PER_TASK))
        self._blocks = materialize_to_storage(
            _pack_blocks(vectors, self.centre, self._height)
        )

    def covariance(self) -> np.ndarray:
        """Return the scatter matrix divided by the number of vectors.

        Block i is assigned to one column of each factor, so its Gram matrix contributes to a single
        cell of a grid with one cell per task. The cells are summed with ``treeReduce``.
        """
        width = len(self.centre)
        grid_size = self._task_side
        if not self.count or not width:
            return np.zeros((width, width))
        left = self._matrix(lambda i: (i, i % grid_size), self._n_blocks, grid_size)
        right = self._matrix(
            lambda i: (i, i // grid_size % grid_size), self._n_blocks, grid_size
        )
        cells = left.transpose().multiply(right).blocks
        return cells.map(lambda cell: cell[1].toArray()).treeReduce(add) / self.count

    def fit(self, n_components: int | None = None) -> Whitening:
        """Fit the top principal components (all by default), excluding those with no variance."""
        covariance = self.covariance()
        variances, eigenvectors = np.linalg.eigh(covariance)
        is_above_noise = variances > NOISE_RATIO * variances.max(initial=0)
        selected = np.flatnonzero(is_above_noise)[::-1][:n_components]
        components = eigenvectors[:, selected]
        for component in components.T:
            component *= np.sign(component[np.abs(component).argmax()])
        return Whitening(
            self.centre, components, variances[selected], float(covariance.trace())
        )

    def project(self, matrix: np.ndarray, output_col: str = "whitened") -> DataFrame:
        """Return the valid rows with their centred vector times ``matrix`` in ``output_col``.

        An existing ``output_col`` is replaced. The blocks are arranged in a square grid and
        multiplied by a block-diagonal matrix made of copies of ``matrix``.
        """
        if not self.count or not matrix.size:
            empty_vector = array().cast("array<double>")
            return self._rows.drop(self._index).withColumn(output_col, empty_vector)
        grid_size = math.ceil(math.sqrt(self._n_blocks))
        height = self._height
        width, n_components = matrix.shape
        diagonal_indices = self._spark.sparkContext.range(
            grid_size, numSlices=self._task_side
        )
        diagonal = diagonal_indices.map(lambda i: ((i, i), _to_dense_matrix(matrix)))
        product = self._matrix(
            lambda i: divmod(i, grid_size), grid_size, grid_size
        ).multiply(
            BlockMatrix(
                diagonal,
                width,
                n_components,
                grid_size * width,
                grid_size * n_components,
            )
        )

        def serialize_block(
            block: tuple[tuple[int, int], DenseMatrix],
        ) -> tuple[int, bytes]:
            (row, column), values = block
            return row * grid_size + column, values.toArray().tobytes()

        blocks = product.blocks.map(serialize_block).toDF("block bigint, values binary")
        projected_col = temp_column_name()
        projected = materialize_to_storage(
            _unpack_blocks(blocks, height, n_components)
        ).toDF(self._index, projected_col)
        joined = self._rows.join(projected, self._index)
        return joined.withColumn(output_col, col(projected_col)).drop(
            self._index, projected_col
        )

    def _matrix(
        self,
        get_position: Callable[[int], tuple[int, int]],
        block_rows: int,
        block_columns: int,
    ) -> BlockMatrix:
        """Build a ``BlockMatrix`` with block i at ``get_position(i)`` and zeros elsewhere."""
        height, width = self._height, len(self.centre)
        blocks = self._blocks.repartition(self._task_side**2, "block").rdd.map(
            lambda row: (
                get_position(row[0]),
                _to_dense_matrix(np.frombuffer(row[1]).reshape(height, width)),
            )
        )
        return BlockMatrix(
            blocks, height, width, block_rows * height, block_columns * width
        )


def whiten(
    rows: DataFrame,
    n_components: int | None = None,
    input_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Fit on all valid rows and add their whitened vectors. Other columns are passed through."""
    centred = CentredRows(rows, input_col)
    return centred.project(centred.fit(n_components).matrix, output_col)


def identity_error(rows: DataFrame, input_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    covariance = CentredRows(rows.select(input_col), input_col).covariance()
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _with_row_index(rows: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Return the rows with a contiguous zero-based index, and the row count.

    Only partition sizes are collected. Rows are materialized first to keep their indices stable
    across task retries.
    """
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    rows = materialize_to_storage(
        rows.withColumn(index_col, monotonically_increasing_id())
    )
    rows = rows.withColumn(partition_col, shiftright(index_col, _ROW_OFFSET_BITS))
    sizes = rows.groupBy(partition_col).count().toArrow().sort_by(partition_col)
    offsets = lengths_to_offsets(sizes["count"].to_numpy())
    offsets_df = rows.sparkSession.createDataFrame(
        pa.table({partition_col: sizes[partition_col], offset_col: offsets[:-1]})
    )
    row_index = col(offset_col) + col(index_col) % 2**_ROW_OFFSET_BITS
    indexed = rows.join(broadcast(offsets_df), partition_col).withColumn(
        index_col, row_index
    )
    return indexed.drop(partition_col, offset_col), int(offsets[-1])


def _sums_and_mean(vectors: DataFrame) -> tuple[list, np.ndarray]:
    """Return per-dimension sums and means.

    Each mean is clamped to its dimension's range, so constant dimensions centre to exactly zero.
    """
    is_integral = (
        vectors.schema["vector"].dataType.elementType.simpleString().endswith("int")
    )
    entries = vectors.select(posexplode("vector").alias("dimension", "entry"))
    entry = col("entry").cast("double")
    total = F.sum(col("entry").cast("decimal(38,0)") if is_integral else entry)
    mean = least(
        greatest(total.cast("double") / count("*"), F.min(entry)), F.max(entry)
    )
    stats = sorted(entries.groupBy("dimension").agg(total, mean).collect())
    return [row[1] for row in stats], np.array([row[2] for row in stats], float)


def _pack_blocks(vectors: DataFrame, centre: np.ndarray, height: int) -> DataFrame:
    """Pack centred vectors into blocks of ``height`` rows.

    The last block is zero-padded, which does not affect the scatter matrix.
    """

    def pack_block(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        entries, offsets = list_parts(rows["vector"].combine_chunks())
        lengths = np.diff(offsets)
        values = np.zeros((height, len(centre)))
        row_indices = (rows["index"].to_numpy() % height)[
            offsets_to_row_indices(offsets)
        ]
        dimensions = concat_ranges(np.zeros_like(lengths), lengths)
        values[row_indices, dimensions] = entries.to_numpy() - centre[dimensions]
        return pa.table({"block": [key[0].as_py()], "values": [values.tobytes()]})

    truncated_vector = F.slice("vector", 1, len(centre)).cast("array<double>")
    with_block_ids = vectors.withColumns(
        {"block": expr(f"index div {height}"), "vector": truncated_vector}
    )
    return with_block_ids.groupBy("block").applyInArrow(
        pack_block, "block bigint, values binary"
    )


def _unpack_blocks(blocks: DataFrame, height: int, width: int) -> DataFrame:
    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_indices = concat_ranges(
            batch["block"].to_numpy() * height, np.full(len(batch), height)
        )
        values = np.frombuffer(b"".join(batch["values"].to_pylist()))
        vectors = list_array(values, np.arange(len(row_indices) + 1) * width)
        return pa.record_batch({"index": row_indices, "vector": vectors})

    return blocks.mapInArrow(
        lambda batches: map(unpack_batch, batches), "index bigint, vector array<double>"
    )


def _to_dense_matrix(values: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*values.shape, values.ravel(order="F"))
