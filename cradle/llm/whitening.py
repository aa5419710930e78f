"""Whitening of vectors: afterwards their components are uncorrelated and of variance one.

The centred vectors become a distributed block matrix.  Its transpose times itself is
the scatter matrix, as wide as one vector, whose eigenvectors are found locally; the
block matrix times the whitening matrix made of them projects all vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators.ids import dense_index
from cradle.session import read_table, work_path, write_table

COMPONENTS = 32
# Block matrices number their rows with 32 bits and keep a list of blocks in the driver; more rows take several matrices.
ROWS_PER_MATRIX = 1 << 30
BLOCK_NUMBERS = 1 << 19  # numbers in a block: 4 MB
BLOCKS_PER_TASK = 8
_LEAST_SHARE = 1e-12  # of the largest eigenvalue; what is smaller is rounding, not variance
_STEPS, _ZERO = 64.0, 1_000_000  # of whole-number vectors


def finite_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither missing nor empty nor holds a missing or non-finite number.

    Where lengths differ, those of the most frequent length stay (the longest of several).
    """
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    sound = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(~bad)
    usual = sound.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return sound.where(F.size(vector) == (usual.width if usual else 0))


def _block_matrix(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """Blocks of ``rows`` (``index``, ``vector`` as an array of doubles)."""
    side = min(width, 1024)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(max(BLOCK_NUMBERS // side, 1), side)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix; the rows are split over tasks, whose sums are then added up."""
    across = matrix.transpose()
    splits = max(1, -(-matrix.numRowBlocks // BLOCKS_PER_TASK))
    # The number of splits can only be given to the method beneath; without it one task would get all blocks.
    product = across._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, across.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Columns that project on the leading components at variance one, and each component's share of all variance."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    used = np.flatnonzero(values > _LEAST_SHARE * max(values[0], 0))[:components]
    return vectors[:, used] / np.sqrt(values[used]), values[used] / max(np.trace(covariance), 1e-300)


def whiten(vectors: DataFrame, vector: str, order: list[Column], components: int = COMPONENTS, rows_per_matrix: int = ROWS_PER_MATRIX) -> tuple[DataFrame, np.ndarray, float]:
    """Add ``whitened`` to ``vectors``, whose column ``vector`` holds arrays of numbers of one length.

    ``whitened`` has a number for each of the leading ``components`` of the covariance,
    by falling eigenvalue; components without variance are left out, so equal vectors
    alone give empty arrays.  ``order`` numbers the rows.  Also returns the share of the
    variance that each component explains, and by how much the covariance of the whitened
    vectors misses the identity matrix at most.  Extra columns stay as they are.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "whitening")
    rows = vectors.select(F.struct("*").alias("row"), F.col(vector).alias("vector"), F.size(vector).alias("width"))
    numbered = write_table(dense_index(rows, order, "index"), f"{path}/rows")
    n, width = numbered.agg(F.count("*"), F.max("width")).first()
    if not n:
        return numbered.select("row.*", F.array().cast("array<double>").alias("whitened")), np.empty(0), 0.0
    means = numbered.select(F.posexplode("vector")).groupBy("pos").agg((F.sum("col") / n).alias("mean")).orderBy("pos")
    middle = F.array(*(F.lit(float(r.mean)) for r in means.collect()))
    centred = numbered.select("index", F.zip_with("vector", middle, lambda x, m: x - m).alias("vector"))

    def parts(rows: DataFrame) -> list[tuple[int, DataFrame]]:
        """Rows of each matrix, numbered from 0, after the first one's number."""
        return [(at, rows.where(F.col("index").between(at, at + rows_per_matrix - 1)).withColumn("index", F.col("index") - at)) for at in range(0, n, rows_per_matrix)]

    def covariance(rows: DataFrame, width: int) -> np.ndarray:
        return sum(_scatter(_block_matrix(part, min(n - at, rows_per_matrix), width)) for at, part in parts(rows)) / n

    matrix, explained = whitening_matrix(covariance(centred, width), components)
    if not len(explained):
        return numbered.select("row.*", F.array().cast("array<double>").alias("whitened")), explained, 0.0
    columns = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(matrix)], "index long, vector array<double>")
    for at, part in parts(centred):
        left = _block_matrix(part, min(n - at, rows_per_matrix), width)
        side = left.colsPerBlock
        right = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(columns.select("index", array_to_vector("vector").alias("vector")), "vector"), width, len(explained)).toBlockMatrix(side, side)
        # Taken as a table straight from the JVM, where ``rows`` would pass every row through Python.
        projected = callMLlibFunc("getIndexedRows", left.multiply(right).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
        projected.select((F.col("index") + at).alias("index"), vector_to_array("vector").alias("vector")).write.mode("append").parquet(f"{path}/whitened")
    whitened = spark.read.parquet(f"{path}/whitened")
    error = float(np.abs(covariance(whitened, len(explained)) - np.eye(len(explained))).max())
    return numbered.drop("vector").join(whitened, "index").select("row.*", F.col("vector").alias("whitened")), explained, error


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all usable rows of ``embeddings``, as whole numbers, a row per vector and component.

    ``deviation`` is the squared distance of the vector from the mean, times the square
    of the number of vectors, which keeps it whole; it is NULL where 64 bits can't hold it.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * _STEPS) + _ZERO)
    vectors = finite_vectors(read_table(spark, data_dir, "embeddings")).select("vec_id", whole.alias("x"))
    rows, explained, error = whiten(vectors, "x", [F.col("vec_id"), F.xxhash64("x")])
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n = sums[0].n if sums else 0
    apart = F.zip_with("x", F.array(*(F.lit(r.sum) for r in sums)).cast("array<bigint>"), lambda x, s: n * x - s)
    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    shares = F.array(*(F.lit(float(e)) for e in explained)).cast("array<double>")
    # Worked out before the vectors are taken apart, not again for every component.
    measured = rows.select("vec_id", F.lit(n).cast("bigint").alias("n"), square.try_cast("bigint").alias("deviation"), "whitened")
    return measured.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "whitened", shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
