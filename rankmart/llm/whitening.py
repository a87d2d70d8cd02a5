"""Embeddings turned and scaled so that their leading directions are uncorrelated.

Entries are rounded to a grid, and each distinct grid vector counts once. Every
task reduces its centred vectors to a triangular factor, block by block, and the
factors are reduced in turn, so only some factors of one vector's width squared
reach Spark's driver. Its singular values and directions give the whitening.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.llm.bidiagonal import right_singular_vectors
from rankmart.llm.graph import stored, temporary_tables

COMPONENTS = 16
STEPS = 64              # grid steps in a unit of the entries
SHIFT = 1_000_000       # keeps grid numbers positive
FACTORS = 32            # triangular factors that reach the driver at most

SCHEMA = ("vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, "
          "identity_error DOUBLE")


def on_grid(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: usable vectors as whole numbers of grid steps.

    Vectors that are null, empty or hold null or non-finite entries are dropped.
    """
    usable = vectors.filter("size(embedding) > 0 AND NOT exists(embedding, c -> c IS NULL OR isnan(c) "
                            "OR abs(c) = DOUBLE('Infinity'))")
    return usable.selectExpr("CAST(vec_id AS BIGINT) AS vec_id",
                             f"transform(embedding, c -> floor({STEPS} * CAST(c AS DOUBLE)) + {SHIFT}L) AS x")


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors ``x`` and the sums of their entries, added up within each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if len(batch):
                n, sums = n + len(batch), sums + _matrix(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([[n, *sums]], pa.list_(pa.int64()))], ["sums"])

    totals = (vectors.select("x").mapInArrow(run, "sums ARRAY<BIGINT>")
              .select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value")).collect())
    values = np.array([row[1] for row in sorted(totals)], np.int64)
    return (int(values[0]), values[1:]) if len(values) else (0, values)


def triangular_factor(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangular factor of the matrix whose rows are ``prepare`` of the vectors ``x``.

    Blocks are reduced within each task, and the tasks' factors in ``FACTORS`` tasks.
    """
    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = None
        for block in blocks:
            factor = np.linalg.qr(block if factor is None else np.vstack([factor, block]), mode="r")
        if factor is not None:
            yield pa.RecordBatch.from_arrays([pa.array(factor.tolist(), pa.list_(pa.float64()))], ["row"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(prepare(_matrix(batch.column(0))) for batch in batches if len(batch))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(_matrix(batch.column(0)) for batch in batches if len(batch))

    row = "row ARRAY<DOUBLE>"
    rows = vectors.select("x").mapInArrow(first, row).repartition(FACTORS).mapInArrow(again, row).collect()
    factor = np.linalg.qr(np.array([r[0] for r in rows]), mode="r")
    return np.vstack([factor, np.zeros((max(factor.shape[1] - len(factor), 0), factor.shape[1]))])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: the vector's whitened coordinate there.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are the directions
    of greatest variance among the distinct grid vectors, the greatest first;
    directions without variance are left out, so equal vectors alone give no
    rows. ``n`` counts the distinct vectors, ``deviation`` is the squared
    distance from their mean times n squared (null if it exceeds a long),
    ``explained`` the component's share of all variance, and ``identity_error``
    how far the whitened distinct vectors' covariance is from the identity.
    If sizes differ, only vectors of the commonest size (of those, the largest)
    remain. Rows count one by one, also where vec_id is null or repeated.
    """
    rows = on_grid(vectors)
    with temporary_tables():
        distinct = stored(rows.select("x").distinct(), "whitening")
        common = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
        if common is None:
            return vectors.sparkSession.createDataFrame([], SCHEMA)
        fit = distinct.filter(F.size("x") == common.width)
        n, sums = column_sums(fit)

        def centred(x: np.ndarray) -> np.ndarray:
            return (n * x - sums) / n

        factor = triangular_factor(fit, centred)
        squares, directions = right_singular_vectors(factor, components)
        if not len(squares):
            return vectors.sparkSession.createDataFrame([], SCHEMA)
        scaled = directions / np.sqrt(squares / n)
        check = triangular_factor(fit, lambda x: centred(x) @ scaled)
    error = float(np.abs(check.T @ check / n - np.eye(len(squares))).max())
    explained = squares / (factor ** 2).sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, k = _matrix(batch.column(1)), len(squares)
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(k * len(x), n)), deviation.take(each), pa.array((apart / n @ scaled).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(k * len(x), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.filter(F.size("x") == common.width).mapInArrow(run, SCHEMA)
