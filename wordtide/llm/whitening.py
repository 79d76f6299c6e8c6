"""Whitening of embeddings along their leading directions.

Entries become whole numbers first, so their sums are exact and the same however
the rows are dealt to tasks. The covariance is centred before it is multiplied. Its
leading eigenvalues come from slicing its spectrum (see ``spectrum``), and each
vector is projected on their directions and scaled to unit variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.spectrum import EPS, leading_eigenpairs
from wordtide.llm.vectors import matrix, scatter, usable, usual_length

# Larger entries are taken for damage, as non-finite ones are; below it no batch's sum leaves 64 bits.
LIMIT = float(1 << 36)
ROWS = 4096  # taken from Arrow at once


def whole(x: np.ndarray, scale: int, offset: int) -> np.ndarray:
    return np.floor(x * scale).astype(np.int64) + offset


@dataclass(frozen=True)
class Whitening:
    """What a table of vectors was found to be: ``n`` of one ``length``, their exact ``sums``, and the directions."""

    n: int
    length: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    trace: float
    scale: int
    offset: int

    @property
    def explained(self) -> list[float | None]:
        """Each direction's share of the variance; null if there is none."""
        return [float(v) / self.trace if self.trace > 0 else None for v in self.values]

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def scaled(self) -> np.ndarray:
        """The directions over their standard deviation; not a number where rounding is all that varies."""
        varies = self.values > self.length * EPS * self.values.max(initial=0)
        return self.directions / np.sqrt(np.where(varies, self.values, np.nan))


def _kept(vectors: DataFrame, column: str, length: int) -> DataFrame:
    return vectors.where(usable(F.col(column), LIMIT) & (F.size(column) == length))


def fit_whitening(vectors: DataFrame, column: str, components: int = 8, scale: int = 1024, offset: int = 100_000) -> Whitening:
    """Directions of all usable vectors: those of the usual length whose entries are numbers below 2**36."""
    length = usual_length(vectors.where(usable(F.col(column), LIMIT)), column)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(length, object)
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                x = whole(matrix(b.column(0).slice(at, ROWS), length), scale, offset)
                n, sums = n + len(x), sums + x.sum(axis=0)
        yield pa.record_batch([pa.array(range(length), pa.int32()), pa.array([n] * length, pa.int64()),
                               pa.array([str(s) for s in sums])], ["i", "n", "total"])

    kept = _kept(vectors, column, length)
    if not length:
        return Whitening(0, 0, [], np.zeros(0), np.zeros((0, 0)), 0.0, scale, offset)
    totals = (kept.select(column).mapInArrow(add_up, "i int, n long, total string")
              .groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect())
    n, sums = totals[0].n, [int(r.total) for r in totals]
    centre = np.array([s / n for s in sums])
    covariance = scatter(kept, column, centre, lambda x: whole(x, scale, offset)) / n
    values, directions = leading_eigenpairs(covariance, components)
    return Whitening(n, length, sums, values, directions, float(np.trace(covariance)), scale, offset)


def whiten(vectors: DataFrame, model: Whitening, column: str, id_col: str) -> DataFrame:
    """``id_col``, ``deviation`` and ``whitened`` of every usable vector.

    ``deviation`` is the exact sum over all dimensions of (n x - sum)^2, null
    beyond 64 bits. ``whitened`` has one number per direction, not a number for
    directions in which the vectors don't vary. Rows whose vector is null, empty, of
    another length, or has null, non-finite or huge entries are left out.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, deviation long, whitened array<double>"
    if not model.n:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    mean, scaled = model.mean, model.scaled
    sums = np.array([s % (1 << 64) for s in model.sums], np.uint64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                part = b.slice(at, ROWS)
                x = whole(matrix(part.column(1), model.length), model.scale, model.offset)
                centred = x - mean
                # Exact modulo 2**64, and so exact wherever the true sum is below 2**63.
                away = x.astype(np.uint64) * np.uint64(model.n % (1 << 64)) - sums
                exact = (away * away).sum(axis=1).astype(np.int64)
                large = (centred * centred).sum(axis=1) * float(model.n) ** 2 > (1 - 1e-6) * 2.0**63
                yield pa.record_batch([part.column(0), pa.array(exact, mask=large), pa.array(list(centred @ scaled), pa.list_(pa.float64()))],
                                      ["id", "deviation", "whitened"])

    kept = _kept(vectors, column, model.length).select(F.col(id_col).alias("id"), column)
    return kept.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def identity_error(whitened: DataFrame, model: Whitening, column: str = "whitened") -> float | None:
    """The largest difference between the covariance of whitened vectors and the identity; null without variation.

    Their mean is zero by construction.
    """
    if not model.n:
        return None
    covariance = scatter(whitened, column, np.zeros(len(model.values))) / model.n
    varies = np.isfinite(np.diag(covariance))
    return float(np.abs(covariance - np.eye(len(covariance)))[np.ix_(varies, varies)].max()) if varies.any() else None
