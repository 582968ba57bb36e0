"""Whitening of embeddings with distributed block matrices.

Entries become whole numbers, so counts and sums are exact. Rows, less their mean, are laid into blocks of a
distributed matrix. Its transpose times itself is the scatter matrix, small enough for a local eigenvalue
decomposition. Multiplying the blocks by the scaled eigenvectors projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries of this size and more count as infinite, so that whole numbers hold all others.
HUGE = float(1 << 40)
#: Fewest and most rows of a block; between them there are about BLOCKS blocks.
SMALLEST, LARGEST, BLOCKS = 250, 5_000, 50_000


@dataclass
class Whitened:
    """``rows`` (vec_id, deviation, whitened) and what holds for all of them; ``whitened`` has an entry for each component."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def whole_numbers(vectors: DataFrame, vector: str) -> DataFrame:
    """(vec_id, x) of the vectors whose entries are all finite, as whole numbers."""
    usable = F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < HUGE, F.lit(False))), F.lit(False))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    return vectors.where(usable & (F.size(vector) > 0)).select(F.col("vec_id").cast("long"), x.alias("x"))


def _laid_in_blocks(rows: DataFrame, n: int, sums: list[int], height: int) -> DataFrame:
    """One row per block: its ids and deviations, and its centred entries by column, filled up with zeros."""
    total = np.array(sums)
    in_long = np.abs(total).max() < (1 << 62)

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, height):
                part = batch.slice(at, height)
                x = part.column("x").flatten().to_numpy().reshape(len(part), len(total))
                off = np.abs(x * float(n) - total).max()
                exact = n * x - total if in_long and off * off * len(total) < 1 << 62 else n * x.astype(object) - total.astype(object)
                deviation = [d if d < 1 << 63 else None for d in (exact * exact).sum(axis=1).tolist()]
                block = np.zeros((height, len(total)))
                block[: len(part)] = x - total / n
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    "deviations": pa.array([deviation], pa.list_(pa.int64())),
                    "entries": pa.array([block.ravel("F")], pa.list_(pa.float64())),
                })

    blocks = rows.mapInArrow(lay, "ids array<long>, deviations array<long>, entries array<double>")
    # Stored, so that a lost executor can't change which rows a block holds.
    blocks = blocks.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), "*").checkpoint()
    # A row per task, not per vector.
    firsts = blocks.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("blocks")).orderBy("part").collect()
    before, offsets = 0, []
    for row in firsts:
        offsets.append((row.part, before - row.first))
        before += row.blocks
    offsets = rows.sparkSession.createDataFrame(offsets, "part int, shift long")
    return blocks.join(F.broadcast(offsets), "part").select((F.col("place") + F.col("shift")).alias("block"), "ids", "deviations", "entries")


def _times(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """The product, with the inner dimension cut over ``splits`` tasks.

    BlockMatrix.multiply has that argument in Spark but not in Python; without it all blocks meet in one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _identity_error(rows: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    w = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    got = rows.agg(*map(F.avg, w), *(F.avg(w[i] * w[j]) for i, j in pairs)).first()
    return max(abs(got[components + k] - got[i] * got[j] - (i == j)) for k, (i, j) in enumerate(pairs))


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitened:
    """Project all vectors (vec_id, ``vector``) on their first components, each scaled to a variance of 1.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are those that
    don't have the length that most have (of equally frequent ones the greatest). Repeated rows count as often as
    they occur. ``deviation`` is the exact sum of (n * x - sum of x) squared over the dimensions; null if no
    long holds it. Components without variance are left out; an empty or constant table has none, and no rows.
    """
    rows = whole_numbers(vectors, vector)
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    none = vectors.sparkSession.createDataFrame([], "vec_id long, deviation long, whitened array<double>")
    if length is None:
        return Whitened(none, 0, [], 0.0)
    n, width = length["count"], length["length"]
    rows = rows.where(F.size("x") == width)
    sums = list(rows.agg(*(F.sum(F.col("x")[i]) for i in range(width))).first())

    height = min(max(n // BLOCKS, SMALLEST), LARGEST)
    blocks = _laid_in_blocks(rows, n, sums, height)
    splits = blocks.count()
    centred = BlockMatrix(blocks.select("block", "entries").rdd.map(lambda b: ((b.block, 0), DenseMatrix(height, width, b.entries))), height, width)
    covariance = _times(centred.transpose(), centred, splits).toLocalMatrix().toArray() / n
    values, axes = np.linalg.eigh(covariance)
    kept = [i for i in range(width - 1, -1, -1) if values[i] > 1e-12 * values[-1]][:components] if values[-1] > 0 else []
    if not kept:
        return Whitened(none, n, [], 0.0)

    scaled = DenseMatrix(width, len(kept), (axes[:, kept] / np.sqrt(values[kept])).ravel("F"))
    projected = centred.multiply(BlockMatrix(vectors.sparkSession.sparkContext.parallelize([((0, 0), scaled)], 1), width, len(kept)))
    projected = projected.blocks.map(lambda b: (b[0][0], b[1].toArray().tolist())).toDF("block long, whitened array<array<double>>")
    rows = blocks.select("block", "ids", "deviations").join(projected, "block").select(F.inline(F.arrays_zip(
        F.col("ids").alias("vec_id"), F.col("deviations").alias("deviation"), F.slice("whitened", 1, F.size("ids")).alias("whitened")
    ))).toDF("vec_id", "deviation", "whitened").checkpoint()
    return Whitened(rows, n, [float(values[i] / np.trace(covariance)) for i in kept], _identity_error(rows, len(kept)))


def per_component(result: Whitened) -> DataFrame:
    """One row per vector and component, numbered from 1, with the figures that hold for all."""
    explained: Column = F.array(*map(F.lit, result.explained)).cast("array<double>")
    rows = result.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(result.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )
