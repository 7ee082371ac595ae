"""PCA whitening of vectors with distributed block matrices.

Rows that hold no usable vector are left out: a null vector, an empty one, one
with a null or non-finite entry, or one of another length than most.  What
travels to the driver is bounded by the vectors' length alone: their mean and
their scatter matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.common import stored

#: Rows and columns of a block: at most 8 MB of doubles.
BLOCK = 1024
#: Components with a smaller share of the total variance than this are rounding errors.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """rows: the input's usable rows with `whitened`, one value a component, strongest component first.
    sums: the vectors' sum in each dimension.  explained: each component's share of the variance.
    identity_error: how far the covariance of the whitened values is from the identity, at most."""

    rows: DataFrame
    count: int
    sums: list
    explained: list[float]
    identity_error: float


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is complete, finite and as long as most."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = rows.where(F.col(vector).isNotNull() & F.forall(vector, finite) & (F.size(vector) > 0))
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size(vector) == (lengths["length"] if lengths else 0))


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows, stored, with `_row` counting them from 0 without a gap.

    A task numbers its own rows; only one count for each task is summed up.
    """
    kept = stored(rows.withColumn("_place", F.monotonically_increasing_id()), "vectors")
    task = F.shiftright("_place", 33)
    counts = kept.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.col("_place") - F.shiftleft(task, 33)
    return kept.withColumn("_task", task).join(F.broadcast(starts), "_task").withColumn("_row", F.col("_start") + within).drop(
        "_place", "_task", "_start"
    )


def _indexed(rows: DataFrame, count: int, length: int) -> IndexedRowMatrix:
    """A distributed matrix of (index, array of doubles) rows, made without leaving the JVM."""
    vectors = rows.select(F.col("index"), array_to_vector("values").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), count, length)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, which fits one machine: columns by columns.

    The long middle dimension is split, so that every task multiplies a few
    blocks and only small products are added up.
    """
    splits = max(1, matrix.numRowBlocks // 4)
    other = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", other, splits)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Centres the vectors, projects them on their strongest components and scales each to variance 1.

    Covariances divide by the number of vectors.  Components without variance
    (constant or repeated vectors have fewer than dimensions) are left out.
    An empty table gives no rows and no components.
    """
    numbered = _numbered(usable_vectors(rows, vector))
    totals = (
        numbered.select(F.posexplode(vector).alias("dimension", "entry"))
        .groupBy("dimension").agg(F.sum("entry").alias("total"), F.count(F.lit(1)).alias("rows"))
        .orderBy("dimension").collect()
    )
    if not totals:
        return Whitening(numbered.drop("_row").withColumn("whitened", F.array().cast("array<double>")), 0, [], [], 0.0)
    count, sums = totals[0]["rows"], [t["total"] for t in totals]
    mean = F.lit([s / count for s in sums])
    centred = numbered.select(
        F.col("_row").alias("index"), F.zip_with(F.col(vector).cast("array<double>"), mean, lambda x, m: x - m).alias("values")
    )
    blocks = _indexed(centred, count, len(sums)).toBlockMatrix(BLOCK, BLOCK)
    variances, directions = np.linalg.eigh(_scatter(blocks) / count)
    total = float(variances.sum())
    strongest = [i for i in np.argsort(-variances)[:components] if variances[i] > NO_VARIANCE * total]
    if not strongest:
        return Whitening(numbered.drop("_row").withColumn("whitened", F.array().cast("array<double>")), count, sums, [], 0.0)
    weights = directions[:, strongest] / np.sqrt(variances[strongest])
    spark = rows.sparkSession
    weight_rows = spark.createDataFrame([(i, Vectors.dense(w)) for i, w in enumerate(weights)], ["index", "vector"])
    projected = blocks.multiply(IndexedRowMatrix(weight_rows, *weights.shape).toBlockMatrix(BLOCK, BLOCK))
    error = float(np.abs(_scatter(projected) / count - np.eye(len(strongest))).max())
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = MLUtils.convertVectorColumnsToML(found, "vector").select(
        F.col("index").alias("_row"), vector_to_array("vector").alias("whitened")
    )
    return Whitening(
        numbered.join(whitened, "_row").drop("_row"), count, sums, [float(variances[i] / total) for i in strongest], error
    )
