"""Whitening of embeddings with distributed block matrices.

Rows are indexed into blocks of a ``BlockMatrix``.  The transposed matrix of centred rows times
itself gives their scatter, its eigenvectors are found locally (the scatter is as wide as one
vector), and a second product projects all rows, so that their components are uncorrelated and
have variance 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import stored

BLOCK_ROWS = 512
# Row blocks whose products meet in one block of the scatter.
MEETING_BLOCKS = 16
# Components with less variance than this share of the largest one are rounding errors.
LEAST_VARIANCE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors; fitted on ``n`` distinct ones whose entries add up to ``sums``."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray  # a column per component
    explained: np.ndarray  # share of all variance per component
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity


def finite_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector has at least one entry and no null, NaN or infinite one."""
    whole = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(whole & (F.size(vector_col) > 0))


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 16) -> Whitening:
    """Fit on each distinct finite vector once.

    Vectors of another length than the most common are left out.  Components come in falling
    order of variance; those without variance are left out, so equal vectors have none.
    Sums of whole numbers are exact below 2**53.
    """
    finite = finite_vectors(vectors, vector_col).select(F.lit(0).alias("id"), F.col(vector_col).alias("vector"))
    width = finite.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    if width is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    distinct = _Blocks(finite.where(F.size("vector") == width.d).distinct(), width.d)
    n, sums = distinct.rows().map(lambda b: (len(b[1]), b[1].sum(axis=0))).treeReduce(
        lambda a, b: (a[0] + b[0], a[1] + b[1])
    )
    mean = sums / n
    covariance = _scatter(distinct.rows().mapValues(lambda x: x - mean), distinct.n_blocks, width.d) / n
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > LEAST_VARIANCE * max(variance.max(), 0)]
    matrix = axes[:, order] / np.sqrt(variance[order])
    error = 0.0
    if len(order):
        whitened = distinct.rows().mapValues(lambda x: (x - mean) @ matrix)
        error = float(np.abs(_scatter(whitened, distinct.n_blocks, len(order)) / n - np.eye(len(order))).max())
    return Whitening(n, sums, matrix, variance[order] / max(np.trace(covariance), 1e-300), error)


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, whitened)`` for every finite vector of the fitted length, as ``array<double>``.

    The first column keeps its name and may have any type.  Repeated rows are repeated.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    width, components = model.matrix.shape
    id_type = rows.schema["id"].dataType.simpleString()
    if not components:
        return spark.createDataFrame([], f"`{id_col}` {id_type}, whitened array<double>")
    blocks = _Blocks(rows.where(F.size("vector") == width), width)
    mean = model.sums / model.n
    centred = _matrix(blocks.rows().map(lambda b: ((b[0], 0), b[1] - mean)), blocks.n_blocks, width, 1)
    whitening = spark.sparkContext.parallelize([((0, 0), _dense(model.matrix))], 1)
    projected = centred.multiply(BlockMatrix(whitening, width, components, width, components))
    whitened = spark.createDataFrame(
        projected.blocks.map(lambda b: (b[0][0], b[1].toArray().tolist())), "block int, whitened array<array<double>>"
    )
    # Blocks are filled up with rows of zeros, which have no id.
    named = whitened.join(blocks.ids(), "block").select(
        F.explode(F.arrays_zip("ids", F.slice("whitened", 1, F.size("ids")).alias("whitened"))).alias("row")
    )
    return named.select(F.col("row.ids").alias(id_col), "row.whitened")


class _Blocks:
    """Vectors of one length in written blocks of up to ``BLOCK_ROWS``, numbered from 0."""

    def __init__(self, rows: DataFrame, width: int) -> None:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task, place = TaskContext.get().partitionId(), 0
            for batch in batches:
                starts = np.append(np.arange(0, batch.num_rows, BLOCK_ROWS), batch.num_rows).astype(np.int32)
                entries = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                n = len(starts) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, task, np.int32)),
                        pa.array(np.arange(place, place + n, dtype=np.int32)),
                        pa.ListArray.from_arrays(starts, batch.column(0)),
                        # Column by column, as equal values then compress well.
                        pa.array([entries[a:b].tobytes("F") for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
                    ],
                    names=["task", "place", "ids", "entries"],
                )
                place += n

        self.width = width
        kind = rows.schema["vector"].dataType.elementType.simpleString()
        self.dtype = {"tinyint": "i1", "smallint": "i2", "int": "i4", "bigint": "i8", "float": "f4"}.get(kind, "f8")
        if self.dtype == "f8":
            rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
        id_type = rows.schema["id"].dataType.simpleString()
        self.table = stored(
            rows.mapInArrow(cut, f"task int, place int, ids array<{id_type}>, entries binary"), "vector-blocks"
        )
        counts = self.table.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").collect()
        ends = np.cumsum([0, *(r.n for r in counts)]).tolist()
        self.first = dict(zip((r.task for r in counts), ends))
        self.n_blocks = ends[-1]

    def rows(self) -> RDD:
        """``(block, vectors)`` of every block."""
        first, width, dtype = self.first, self.width, self.dtype

        def read(r) -> tuple[int, np.ndarray]:
            entries = np.frombuffer(r.entries, dtype).reshape(width, -1).T
            return first[r.task] + r.place, entries.astype(np.float64)

        return self.table.select("task", "place", "entries").rdd.map(read)

    def ids(self) -> DataFrame:
        """``(block, ids)`` of every block."""
        spark = self.table.sparkSession
        first = spark.createDataFrame(list(self.first.items()), "task int, first int")
        numbered = self.table.join(F.broadcast(first), "task")
        return numbered.select((F.col("first") + F.col("place")).cast("int").alias("block"), "ids")


def _dense(rows: np.ndarray, n_rows: int = 0) -> DenseMatrix:
    """The rows as a matrix of at least ``n_rows``, filled up with zeros."""
    filled = np.zeros((max(n_rows, len(rows)), rows.shape[1]))
    filled[: len(rows)] = rows
    return DenseMatrix(*filled.shape, filled.ravel(order="F"))


def _matrix(blocks: RDD, n_blocks: int, width: int, strips: int) -> BlockMatrix:
    """A matrix of ``strips`` block columns from ``((row, column), vectors)``; other blocks are zero."""
    dense = blocks.mapValues(lambda x: _dense(x, BLOCK_ROWS))
    return BlockMatrix(dense, BLOCK_ROWS, width, n_blocks * BLOCK_ROWS, strips * width)


def _scatter(blocks: RDD, n_blocks: int, width: int) -> np.ndarray:
    """Sum of the outer products of all rows.

    Everything that adds to one block of a product meets in one task.  So a row block takes one
    block column in the left matrix and another in the right one: the products spread over a
    grid, and the blocks of the grid add up to the scatter.
    """
    side = int(np.ceil(np.sqrt(n_blocks / MEETING_BLOCKS)))
    left = _matrix(blocks.map(lambda b: ((b[0], b[0] % side), b[1])), n_blocks, width, side)
    right = _matrix(blocks.map(lambda b: ((b[0], b[0] // side % side), b[1])), n_blocks, width, side)
    return left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)
