"""Whitened vectors: principal directions with unit variance, from singular values instead of a covariance.

1. Entries become whole numbers, so their count and sums are exact whatever the order of rows.
2. Every task centres its rows and keeps only the triangle of their blockwise QR
   factorisation. Triangles are stacked and factored again until one is left.
3. Householder reflections make that triangle bidiagonal, the dqds iteration finds its
   singular values and twisted factorisations their directions (:mod:`singular`).
4. All rows are projected, and the covariance of the result is measured against the identity.

Squaring into a covariance first would lose half the digits of small variances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm.singular import right_singular_pairs
from topup_analytics.llm.storage import read_table, written
from topup_analytics.llm.vectors import all_finite, scaled_rows, squared_lengths, summed

_OFFSET = 100_000  # keeps usual entries positive; it cancels in all results


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector, for components numbered by falling variance."""

    count: int
    sums: np.ndarray  # of every dimension over all vectors
    directions: np.ndarray  # one row per component
    variances: np.ndarray
    explained: np.ndarray  # shares of the total variance

    def centred(self, column: pa.Array) -> np.ndarray:
        """``count * entry - sum`` of every entry, exact."""
        rows = scaled_rows(column) + _OFFSET
        largest = self.count * int(np.abs(rows).max(initial=0))
        exact = np.int64 if largest < 1 << 62 else object
        return rows.astype(exact) * self.count - self.sums.astype(exact)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        """Components without variance are NaN."""
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return (centred.astype(np.float64) / self.count) @ self.directions.T / scale


def _triangle(centred: DataFrame, vectors: Whitening, width: int) -> np.ndarray:
    """The triangular factor of all centred rows."""

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, width))
        for block in blocks:
            triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([triangle.tobytes()])], ["part", "triangle"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(vectors.centred(b.column(0)).astype(np.float64) / vectors.count for b in batches if b.num_rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(np.frombuffer(t.as_buffer()).reshape(-1, width) for b in batches for t in b.column(1))

    schema = "part int, triangle binary"
    parts = written(centred.mapInArrow(first, schema), "triangles")
    tasks = isqrt(parts.count())  # each of these tasks, and the last one, stacks about as many triangles
    if tasks > 1:
        parts = parts.repartition(tasks, "part").mapInArrow(again, schema)
    last = parts.repartition(1).mapInArrow(again, schema).first()
    found = np.frombuffer(last.triangle).reshape(-1, width)
    return np.vstack([found, np.zeros((width - len(found), width))])


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on every row of ``vectors(vector)``, all finite and equally long; None without rows."""

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        rows = scaled_rows(batch.column(0)) + _OFFSET
        return np.append(rows.sum(axis=0), len(rows))

    totals = summed(vectors, measure, "decimal(38,0)")
    if not totals:
        return None
    *sums, count = [int(t) for t in totals]
    centre = Whitening(count, np.array(sums, object), np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    squares, directions = right_singular_pairs(_triangle(vectors, centre, len(sums)), components)
    # Rounding leaves a trace of variance in directions that have none.
    squares = np.where(squares > squares.sum() * 1e-24, squares, 0.0)
    explained = squares / (squares.sum() or 1.0)
    return Whitening(count, centre.sums, directions, squares[:components] / count, explained[:components])


def _identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the covariance of ``whitened`` less the identity, over components with variance."""
    used = np.flatnonzero(fitted.variances > 0)
    if not len(used):
        return 0.0

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, used]
        return np.concatenate([rows.sum(axis=0), (rows.T @ rows).ravel()])

    totals = np.array(summed(whitened.select("whitened"), measure, "double")) / fitted.count
    means, products = totals[: len(used)], totals[len(used) :].reshape(len(used), -1)
    return float(np.abs(products - np.outer(means, means) - np.eye(len(used))).max())


def whiten(rows: DataFrame, vector: Column | str = "embedding", components: int = 8) -> DataFrame:
    """Every usable row of ``rows(vec_id, vector)`` with its whitened vector.

    Columns: ``vec_id``, ``n`` (vectors fitted on), ``deviation`` (sum over dimensions of
    ``(n * x - sum)^2`` in whole numbers, held at the largest long), ``whitened`` and
    ``explained`` (arrays over components) and ``identity_error``. Vectors that are null,
    empty or hold null or non-finite entries are left out, as are those of another length
    than most. Repeated rows each count. A component without variance has whitened values
    of NaN; an empty table gives an empty result. Other columns are ignored.
    """
    usable = rows.select("vec_id", F.col(vector).alias("vector")) if isinstance(vector, str) else rows.select("vec_id", vector.alias("vector"))
    usable = usable.filter(all_finite("vector") & (F.size("vector") > 0))
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.filter(F.size("vector") == (usual.length if usual else 0))
    fitted = fit_whitening(usable.select("vector"), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = fitted.centred(batch.column(1))
                projected = pa.array(list(fitted.whitened(centred)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(squared_lengths(centred)), projected], ["vec_id", "deviation", "whitened"])

    whitened = written(usable.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained]) if fitted else F.array().cast("array<double>")
    return whitened.select(
        "vec_id",
        F.lit(fitted.count if fitted else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(_identity_error(whitened, fitted) if fitted else 0.0).alias("identity_error"),
    )


def whiten_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight first whitened components of every embedding, a row per component."""
    found = whiten(read_table(spark, data_dir, "embeddings"))
    rows = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
