"""Clusters around whole-number centroids, most of them ruled out by projections on a simplex.

The centroids of some rounds serve as pivots. From its distances to them, every vector gets
coordinates as the apex of a simplex that the pivots span: where it lies among the pivots, and
its height above them. The distance of two apexes never exceeds the true distance of the
vectors, and with one apex turned below the base it is never less. A centroid whose lower
bound exceeds the upper bound of another cannot be the nearest, so only the others are
compared exactly, in whole numbers. Coordinates are stored and serve several rounds; the
closer the centroids stay to the pivots, the more of them the bounds rule out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm.storage import read_table, written
from topup_analytics.llm.vectors import LARGEST_LONG, all_finite, scaled_rows, squared_lengths, summed

PIVOT_ROUNDS = 4  # rounds that share pivots
_FLAT = 0.01  # a pivot adds a dimension if its squared height is more than this share of its squared distance
_ROUNDING = 1e-6  # room for rounding in bounds, as a share of the squared distances to the first pivot


class PivotSimplex:
    """Apex coordinates from squared distances to pivots."""

    def __init__(self, vectors: np.ndarray):
        self.pivots, self._base = vectors[:1], np.zeros((1, 0))
        for vector in vectors[1:]:
            *inside, height = self.apexes(vector[None])[0]
            if height**2 > _FLAT * (height**2 + np.dot(inside, inside)):
                self.pivots = np.vstack([self.pivots, vector])
                base = np.pad(self._base, ((0, 0), (0, 1)))
                self._base = np.vstack([base, [*inside, height]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """A row for each vector: its coordinates in the space of the pivots, then its height above it."""
        squares = np.array([squared_lengths(vectors - p) for p in self.pivots], np.float64)
        found = np.zeros((len(self.pivots), len(vectors)))
        for i, corner in enumerate(self._base[1:]):
            known = corner[:i] @ found[:i]
            found[i] = ((squares[0] - squares[i + 1] + corner @ corner) / 2 - known) / corner[i]
        found[-1] = np.sqrt(np.maximum(squares[0] - (found[:-1] ** 2).sum(axis=0), 0))
        return found.T


def possible_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns) may be nearest to which vectors (rows), from apexes of both."""
    own, other = (vectors**2).sum(axis=1)[:, None], (centroids**2).sum(axis=1)
    lower = own + other - 2 * vectors @ centroids.T
    upper = lower + 4 * np.outer(vectors[:, -1], centroids[:, -1])
    return lower <= upper.min(axis=1, keepdims=True) + _ROUNDING * (own + other.max())


def nearest_centroids(vectors: np.ndarray, possible: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest of the possible centroids and its squared distance; ties go to the smaller number."""
    best, least = np.zeros(len(vectors), np.int32), np.full(len(vectors), -1, np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        distance = squared_lengths(vectors[rows] - centroid)
        nearer = (distance < least[rows]) | (least[rows] < 0)
        best[rows[nearer]], least[rows[nearer]] = number, distance[nearer]
    return best, least


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _vectors(column: pa.Array) -> np.ndarray:
    """Scaled vectors from the given or the stored column."""
    return _matrix(column, np.int32).astype(np.int64) if pa.types.is_binary(column.type) else scaled_rows(column)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every usable row of ``rows(vec_id, embedding)``, and the centroids.

    Usable are vectors of ``dimensions`` finite entries; each entry becomes
    ``floor(1024 * entry)``. The first centroids are the vectors whose ids have the
    smallest hashes, so with fewer vectors there are fewer clusters. Each round assigns
    all vectors and moves every centroid to the floor of its vectors' mean; one without
    vectors stays. Repeated rows each count, equal distances go to the smaller number,
    and an empty table gives an empty result. A squared distance beyond the largest long
    is held there. Other columns are ignored.
    """
    usable = rows.select("vec_id", "embedding").filter(all_finite("embedding") & (F.size("embedding") == dimensions))
    name_hash = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(name_hash, "embedding").limit(clusters).select("embedding").toArrow().column(0)
    centroids = scaled_rows(first.combine_chunks()) if len(first) else np.zeros((0, dimensions), np.int64)
    stored, pivots, simplex = usable, centroids, None

    def with_apexes(rows: DataFrame, simplex: PivotSimplex) -> DataFrame:
        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vectors = _vectors(batch.column(1))
                    columns = [batch.column(0), _binary(vectors.astype(np.int32)), _binary(simplex.apexes(vectors))]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "apex"])

        return written(rows.mapInArrow(project, "vec_id long, vector binary, apex binary"), "apexes")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _vectors(batch.column(1))
        possible = possible_centroids(_matrix(batch.column(2), np.float64), simplex.apexes(centroids))
        return vectors, *nearest_centroids(vectors, possible, centroids)

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        """The vectors' sums and their number for each centroid."""
        vectors, cluster, _ = assigned(batch)
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        for number in np.unique(cluster):
            own = vectors[cluster == number]
            sums[number] = [*own.sum(axis=0), len(own)]
        return sums.ravel()

    for round_number in range(rounds + 1 if len(centroids) else 0):
        if round_number % PIVOT_ROUNDS == 0:
            simplex = PivotSimplex(np.vstack([centroids, pivots]))
            stored, pivots = with_apexes(stored, simplex), centroids
        if round_number < rounds:
            sums = np.array([int(s) for s in summed(stored, measure, "decimal(38,0)")], object).reshape(len(centroids), -1)
            moved = [row[:-1] // row[-1] if row[-1] else old for row, old in zip(sums, centroids)]
            centroids = np.array(moved).astype(np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return written(stored.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids


def cluster_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the spread of the clusters and the hashes of their centroids."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    spread = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()
    total = min(sum(int(row.spread) for row in spread), LARGEST_LONG)
    hashes = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = [(row.cluster, min(int(row.spread), LARGEST_LONG), total, hashes[row.cluster]) for row in spread]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
