"""Tables of vectors: which rows can be used, and sums over all of them as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "i int, sums array<double>"


def usable(vector: Column, below: float = float("inf")) -> Column:
    """Whether a vector has entries, all of them numbers smaller than ``below`` in amount."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(below), F.lit(False)))  # NaN is above infinity
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have (ties: the longest); 0 without vectors."""
    top = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return top.length if top else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of vectors without nulls as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, length)


def sum_rows(rows: DataFrame, length: int) -> np.ndarray:
    """The sum of all tasks' matrices, given as rows ``i`` and ``sums`` of ``length`` numbers; only the sum comes to the driver."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for b in batches:
            for i, row in zip(b.column(0).to_pylist(), matrix(b.column(1), length), strict=True):
                rows[i] = rows.get(i, 0) + row
        if rows:
            yield pa.record_batch([pa.array(list(rows), pa.int32()), pa.array(list(rows.values()))], ["i", "sums"])

    found = rows.repartition("i").mapInArrow(merged, ROWS).collect()
    return np.array([r.sums for r in sorted(found, key=lambda r: r.i)]).reshape(-1, length)


def scatter(vectors: DataFrame, column: str, centre: np.ndarray, prepare=lambda x: x) -> np.ndarray:
    """The sum over all vectors of ``v v^T``, where v is ``prepare(vector) - centre``; each task adds up its own vectors."""
    length = len(centre)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for b in batches:
            x = prepare(matrix(b.column(0), length)) - centre
            total += x.T @ x
        yield pa.record_batch([pa.array(range(length), pa.int32()), pa.array(list(total))], ["i", "sums"])

    return sum_rows(vectors.select(column).mapInArrow(of_task, ROWS), length)
