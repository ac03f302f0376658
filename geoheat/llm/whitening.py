"""Whitened principal components of embeddings, with MLlib's BlockMatrix.

Rows are centred, dealt into the blocks of a distributed matrix, and multiplied
with their own transpose. Only the product, one row and column per dimension,
comes to the driver, where it is split into eigenvectors. A second block
multiplication projects all rows.

Embeddings are read as whole steps of 1/64, so that sums and deviations are
exact integers and don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.common import stored
from geoheat.sources.tables import read_table

#: Rows of one block. With 1,000 dimensions a block has 16 MB.
BLOCK_ROWS = 2_048
#: Row blocks that one task of a transposed product adds up.
BLOCKS_AT_ONCE = 16
STEPS, SHIFT = 64, 1_000_000
#: Larger entries can't be told apart in whole steps and count as not finite.
LARGEST = 2.0**31
#: Eigenvalues below this share of the largest are rounding errors: that direction has no spread.
NO_SPREAD = 1e-12


def steps(vector: str) -> Column:
    """Entries as whole steps, or null for a vector that is null or empty, or has an entry that is null or not finite."""
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < LARGEST))  # NaN is the largest double
    return F.when(usable & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + SHIFT))


def with_row_numbers(df: DataFrame, name: str = "row") -> DataFrame:
    """Number the rows of a stored table from 0 without gaps; only a count per task reaches the driver."""
    spread = df.withColumn("_place", F.monotonically_increasing_id())
    spread = stored(spread, "numbered")
    task = F.shiftright("_place", 33)
    counts = sorted(spread.groupBy(task.alias("task")).count().collect())
    starts = dict(zip([c["task"] for c in counts], np.cumsum([0, *[c["count"] for c in counts]]).tolist()))
    table = df.sparkSession.createDataFrame(list(starts.items()), "_task long, _start long")
    numbered = spread.join(F.broadcast(table), task == F.col("_task"))
    return numbered.withColumn(name, F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_place", "_task", "_start")


def block_matrix(rows: DataFrame, n_rows: int, n_columns: int) -> BlockMatrix:
    """A distributed matrix of ``row, values`` rows."""
    vectors = rows.select("row", array_to_vector("values").alias("vector"))
    vectors = MLUtils.convertVectorColumnsFromML(vectors, "vector")
    return IndexedRowMatrix(vectors, n_rows, n_columns).toBlockMatrix(BLOCK_ROWS, n_columns)


def squared(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix. Row blocks are added up in many tasks, not in one."""
    splits = -(-matrix.numRowBlocks // BLOCKS_AT_ONCE)
    left, right = (m._java_matrix_wrapper for m in (matrix.transpose(), matrix))
    # PySpark's own multiply() has no argument for the number of splits.
    product = left.call("multiply", right._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def multiplied(matrix: BlockMatrix, local: np.ndarray) -> DataFrame:
    """``row, values`` of the distributed matrix times a small one."""
    spark = SparkSession.getActiveSession()
    rows = spark.sparkContext.parallelize([IndexedRow(k, row) for k, row in enumerate(local)], 1)
    other = IndexedRowMatrix(rows, *local.shape).toBlockMatrix(*local.shape)
    product = matrix.multiply(other).toIndexedRowMatrix()
    vectors = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model).toDF("row", "vector")
    return vectors.select("row", vector_to_array("vector").alias("values"))


@dataclass
class Whitened:
    """``rows`` has the input row as ``source``, its whole steps ``x`` and ``values``, one per component."""

    rows: DataFrame
    n: int
    sums: list[int]
    explained: list[float]
    identity_error: float


def _sums(rows: DataFrame, column: str) -> list:
    """Sums by dimension, added up within tasks first."""
    by_dimension = rows.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("sum"))
    return [r["sum"] for r in by_dimension.orderBy("pos").collect()]


def _literal(values: list, kind: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> Whitened | None:
    """Project all usable vectors on their first principal components, each with variance 1.

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out, and so are vectors of another length than most. Repeated vectors count
    each time. Directions without any spread give no component, so equal
    vectors, or a single one, have none. None if no vector is left.
    """
    x = vectors.select(F.struct("*").alias("source"), steps(vector).alias("x")).where("x is not null")
    lengths = x.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    size, n = lengths
    x = with_row_numbers(x.where(F.size("x") == size))
    sums = _sums(x, "x")
    # The whole part of the mean is taken off in integers, so nothing is lost to rounding.
    whole, rest = _literal([s // n for s in sums], "long"), _literal([(s % n) / n for s in sums], "double")
    centred = F.zip_with(F.zip_with("x", whole, lambda a, b: a - b), rest, lambda a, b: a - b)
    matrix = block_matrix(x.select("row", centred.alias("values")), n, size)
    variances, directions = np.linalg.eigh(squared(matrix) / n)
    kept = [k for k in np.argsort(-variances)[:components] if variances[k] > variances.max() * NO_SPREAD]
    if not kept:
        return Whitened(x.withColumn("values", F.array().cast("array<double>")), n, sums, [], 0.0)
    projected = stored(multiplied(matrix, directions[:, kept] / np.sqrt(variances[kept])), "whitened")
    means = _literal([s / n for s in _sums(projected, "values")], "double")
    again = projected.select("row", F.zip_with("values", means, lambda a, b: a - b).alias("values"))
    error = np.abs(squared(block_matrix(again, n, len(kept))) / n - np.eye(len(kept))).max()
    explained = (variances[kept] / variances.sum()).tolist()
    return Whitened(x.join(projected, "row").drop("row"), n, sums, explained, float(error))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vector of ``embeddings`` and component, with the checks that the fit allows.

    ``deviation`` is null where it exceeds a long.
    """
    found = whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n = F.lit(found.n).cast("long")
    off = F.zip_with("x", _literal(found.sums, "long"), lambda a, s: F.try_subtract(F.try_multiply(n, a), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, v: F.try_add(total, F.try_multiply(v, v)))
    rows = found.rows.select("source.vec_id", deviation.alias("deviation"), F.posexplode("values").alias("k", "whitened"))
    return rows.select(
        "vec_id", (F.col("k") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(_literal(found.explained, "double"), F.col("k")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
