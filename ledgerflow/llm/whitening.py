"""Whitening of embeddings: uncorrelated components of variance 1, the widest first.

The centred vectors become a distributed matrix of row blocks.  Its product
with its own transpose is the scatter matrix, small enough to be decomposed
on one machine; a second product projects all rows on the components.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import run_folder

COMPONENTS = 8
BLOCK_ENTRIES = 1 << 17     # numbers in a block of rows, 1 MB
BLOCKS_ADDED = 32           # blocks that one task multiplies and adds up
NO_VARIANCE = 1e-12         # part of the widest component's variance that passes for rounding


class Whitened(NamedTuple):
    """``rows`` has the columns of the input and ``whitened``; the rest describes all rows together."""

    rows: DataFrame
    count: int
    sums: list[int | float]     # per dimension
    explained: list[float]      # part of the total variance, per component
    identity_error: float       # how far the covariance of ``whitened`` is from the identity matrix, at most


def finite(vector: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
                                                      & ~F.isnan(c)), F.lit(False))


def _numbered(vectors: DataFrame, vector: str) -> DataFrame:
    """The usable ``vectors`` with a row number from 0 in ``_row``, written so that the numbers hold."""
    spark = vectors.sparkSession
    usable = vectors.where(finite(vector))
    usual = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    numbered = usable.where(F.size(vector) == (usual["n"] if usual else 0)).withColumn("_place", F.monotonically_increasing_id())
    folder = run_folder(spark, "vectors")
    numbered.write.parquet(folder)
    # a place is the task's number and, in the lower 33 bits, the row's number there
    stored = spark.read.schema(numbered.schema).parquet(folder).withColumn("_task", F.shiftright("_place", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return stored.join(F.broadcast(tasks), "_task").withColumn(
        "_row", F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_task", "_place", "_before")


def _times(left: BlockMatrix, right: BlockMatrix, cuts: int) -> BlockMatrix:
    """The product, its inner dimension cut in ``cuts`` so that no task adds up all of it.

    Spark's own ``multiply`` takes that number in Scala only.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, cuts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _components(scatter: np.ndarray, rows: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variance, part of the total, and direction (a column) of the widest components."""
    variance, directions = np.linalg.eigh(scatter / rows)
    variance, directions = variance[::-1], directions[:, ::-1]
    some = variance[:most] > max(variance[0], 0) * NO_VARIANCE
    return variance[:most][some], variance[:most][some] / variance.sum(), directions[:, :most][:, some]


def whiten(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitened:
    """Whiten the numeric array column ``vector`` over all its rows.

    Rows whose vector is NULL, empty, or holds a NULL or an entry that is not
    finite are left out, as are those of another length than most (of equally
    common lengths the longest counts).  Components without variance are left
    out too, so equal vectors have none.  Repeated rows count each; an empty
    table stays empty.  Columns of the input must not be called ``whitened``
    or begin with an underscore.
    """
    spark = vectors.sparkSession
    rows = _numbered(vectors, vector)
    totals = rows.select(F.posexplode(vector)).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    if not totals:
        return Whitened(rows.drop("_row").withColumn("whitened", F.array().cast("array<double>")), 0, [], [], 0.0)
    n, sums, width = totals[0]["n"], [t["sum"] for t in totals], len(totals)

    centred = F.zip_with(vector, F.array(*[F.lit(float(s / n)) for s in sums]), lambda x, mean: x.cast("double") - mean)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("_row", array_to_vector(centred).alias("v")), "v")
    height = max(1, BLOCK_ENTRIES // width)
    blocks = IndexedRowMatrix(indexed, n, width).toBlockMatrix(height, width)
    cuts = -(-n // (height * BLOCKS_ADDED))
    scatter = _times(blocks.transpose(), blocks, cuts).toLocalMatrix().toArray()
    variance, explained, directions = _components(scatter, n, components)
    if not len(variance):
        return Whitened(rows.drop("_row").withColumn("whitened", F.array().cast("array<double>")), n, sums, [], 0.0)

    weights = directions / np.sqrt(variance)
    single = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*weights.shape, weights.ravel(order="F")))], 1)
    projected = blocks.multiply(BlockMatrix(single, width, len(variance), *weights.shape)).toIndexedRowMatrix()
    # as a DataFrame, so that the rows stay in the JVM
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    folder = run_folder(spark, "whitened")
    rows.join(found.select(F.col("index").alias("_row"), vector_to_array("vector").alias("whitened")), "_row").drop("_row").write.parquet(folder)
    out = spark.read.parquet(folder)
    return Whitened(out, n, sums, explained.tolist(), _identity_error(out, len(variance)))


def _identity_error(rows: DataFrame, components: int) -> float:
    w = [F.col("whitened")[i] for i in range(components)]
    both = [(i, j) for i in range(components) for j in range(i + 1)]
    sums = rows.agg(*[F.avg(c) for c in w], *[F.avg(w[i] * w[j]) for i, j in both]).first()
    return max(abs(m - sums[i] * sums[j] - (i == j)) for (i, j), m in zip(both, sums[components:], strict=True))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row per embedding (vec_id, embedding) and component, of embeddings scaled to whole numbers.

    ``deviation`` is the squared distance from the mean times the number of
    rows squared, exact; it fails if that exceeds a long.
    """
    scaled = vectors.select("vec_id", F.when(finite("embedding"), F.transform(
        "embedding", lambda c: F.floor(1024 * c.cast("double")) + 100000)).alias("x"))
    result = whiten(scaled, "x")
    if not result.explained:
        result = result._replace(explained=[0.0])
    exact = "decimal(38,0)"
    apart = F.zip_with("x", F.array(*[F.lit(s) for s in result.sums]), lambda x, s: (F.lit(result.count) * x - s).cast(exact))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda total, a: (total + a * a).cast(exact)).cast("long")
    return result.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(result.count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(e) for e in result.explained])[F.col("at")].alias("explained"),
        F.lit(result.identity_error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every embedding."""
    return whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))
