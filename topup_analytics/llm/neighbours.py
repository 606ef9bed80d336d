"""Nearest neighbours by inner product through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into the leaf it
reaches by always taking the nearest centre. A query visits leaves best first:
a priority queue holds the open branches by the inner product with their centre.
How many leaves it visits is calibrated: sample queries are answered exactly, and
visits are widened until the wanted share of their true neighbours lies in the
visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topup_analytics.llm.storage import read_table, written

# Vectors that the tree is fitted on, and queries that its recall is calibrated on.
TREE_SAMPLE = 20_000
CALIBRATION_QUERIES = 200

BRANCHES = 8
LEAF_VECTORS = 256  # of all vectors; with more than TREE_SAMPLE / 4 leaves' worth, leaves grow instead
BRANCH_GROUPS = 32  # neighbouring leaves are searched together, in so many groups or more
BLOCK = 8192  # about so many vectors and so many queries of one group are searched together


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class CentreTree:
    """Centres of nested k-means clusters. Node 0 is the root; ``leaf[node]`` is -1 inside the tree."""

    def __init__(self, vectors: np.ndarray, leaf_size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centres, self.children, self.leaf = [vectors.mean(axis=0)], [[]], [-1]
        leaves, todo = 0, [(0, vectors)]
        while todo:
            node, own = todo.pop()
            parts = self._split(own, rng) if len(own) > leaf_size else []
            if len(parts) < 2:
                self.leaf[node], leaves = leaves, leaves + 1
                continue
            for part in parts:
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), part))
                self.centres.append(part.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres, self.leaves = np.array(self.centres), leaves

    @staticmethod
    def _split(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        centres = vectors[rng.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
        for _ in range(12):
            nearest = np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
            used = np.unique(nearest)
            centres = np.array([vectors[nearest == k].mean(axis=0) for k in used])
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
        return [vectors[nearest == k] for k in np.unique(nearest)]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by the nearest centre of every branching."""
        found, todo = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
            elif len(rows):
                centres = self.centres[self.children[node]]
                nearest = np.argmin((centres**2).sum(axis=1) - 2 * vectors[rows] @ centres.T, axis=1)
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best first."""
        near = self.centres @ query
        queue = [(-near[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            for child in self.children[node]:
                heapq.heappush(queue, (-near[child], child))


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int) -> pa.Table:
    """The ``count`` nearest of ``vectors`` to each query but itself, ties to the smaller id."""
    found = []
    vectors = vectors.astype(np.float64)
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256].astype(np.float64)
        near = some @ vectors.T
        near[query_ids[at : at + 256, None] == ids] = -np.inf
        last = np.partition(near, -min(count, near.shape[1]), axis=1)[:, -min(count, near.shape[1])]
        for i, query_id in enumerate(query_ids[at : at + 256]):
            rows = np.flatnonzero((near[i] >= last[i] - 1e-9 * (1 + abs(last[i]))) & (near[i] > -np.inf)) if last[i] > -np.inf else np.flatnonzero(near[i] > -np.inf)
            exact = (vectors[rows] * some[i]).sum(axis=1)  # the same sum for equal vectors
            best = np.lexsort((ids[rows], -exact))[:count]
            found.append((np.full(len(best), query_id), ids[rows[best]], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _best_of(found: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest of each query in ``found``."""
    query, name, score = (found[c].to_numpy() for c in found.column_names)
    order = np.lexsort((name, -score, query))
    first = np.searchsorted(query[order], query[order])
    return found.take(pa.array(order[np.arange(len(order)) - first < count]))


_FOUND = "query_id long, vec_id long, score double"


def _top(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _exact(vectors: DataFrame, queries: pa.Table, count: int) -> DataFrame:
    """The true neighbours of a few queries among all vectors."""
    query_ids, wanted = queries["vec_id"].to_numpy(), _matrix(queries["embedding"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _nearest(batch.column(0).to_numpy(), _matrix(batch.column(1)), query_ids, wanted, count).to_batches()

    return _top(vectors.select("vec_id", "embedding").mapInArrow(search, _FOUND), count)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that take part: an id and a finite vector other than zero.

    Vectors of another length than most are left out too; rows that repeat an id count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = whole.filter(F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    length = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = whole.filter(F.size("embedding") == (length.n if length else 0))
    return whole.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def group_count(vectors: int, leaves: int, block: int = BLOCK) -> int:
    """Groups of leaves, enough for a group to hold about one block."""
    return min(leaves, max(BRANCH_GROUPS, -(-vectors // block)))


def in_blocks(members: DataFrame, asked: DataFrame, groups: int, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """``members`` and ``asked``, both with ``vec_id`` and ``group``, dealt into blocks of about ``block`` rows.

    Every member meets every query of its group in exactly one pair of ``block`` and ``part``.
    """

    def blocks(rows: DataFrame) -> Column:
        sizes = {row.group: row["count"] for row in rows.groupBy("group").count().collect()}
        by_group = F.array(*[F.lit(max(1, -(-sizes.get(g, 0) // block))) for g in range(groups)])
        return F.element_at(by_group, F.col("group") + 1)

    def dealt(count: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(13)), count).cast("int")

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    block_count, part_count = blocks(members), blocks(asked)
    return (
        members.withColumn("block", dealt(block_count)).withColumn("part", each(part_count)),
        asked.withColumn("part", dealt(part_count)).withColumn("block", each(block_count)),
    )


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 20, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``count`` nearest found for each row where ``is_query`` holds.

    Scores are exact inner products in double precision. Queries get fewer rows
    only if there are fewer candidates; an empty table gives no rows.
    """
    vectors = written(usable_vectors(vectors), "vectors")
    total = vectors.count()
    if total < 2:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    by_hash = F.xxhash64("vec_id", F.lit(11))
    drawn = F.pmod(by_hash, F.lit(1 << 40)) / float(1 << 40)
    sample = vectors.filter(drawn < TREE_SAMPLE / total).toArrow()
    sample = sample if sample.num_rows else vectors.limit(1).toArrow()
    tree = CentreTree(_matrix(sample["embedding"]), max(4, LEAF_VECTORS * sample.num_rows // total))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array(tree.leaf_of(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["vec_id", "embedding", "leaf"])

    placed = written(vectors.mapInArrow(place, "vec_id long, embedding array<float>, leaf int"), "placed-vectors")
    filled = np.zeros(tree.leaves, np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        filled[leaf] = n
    # Leaves are numbered along the tree, so a group holds neighbouring ones.
    groups = group_count(total, tree.leaves)
    group_of = np.arange(tree.leaves) * groups // tree.leaves

    queries = placed.filter(is_query)
    share = CALIBRATION_QUERIES / max(1, queries.count())
    trial = queries.filter(drawn < share).select("vec_id", "embedding").toArrow()
    visits = 1
    if trial.num_rows:
        truth = _exact(vectors, trial, count).join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
        turn = {i: {leaf: k for k, leaf in enumerate(tree.visits(q))} for i, q in zip(trial["vec_id"].to_pylist(), _matrix(trial["embedding"]))}
        needed = sorted(turn[i][leaf] + 1 for i, leaf in truth)
        visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, group, leaves = [], [], []
            for i, query in enumerate(_matrix(batch.column(1)) if batch.num_rows else ()):
                seen, visited = 0, {}
                for k, leaf in enumerate(tree.visits(query)):
                    if k >= visits and seen > count:
                        break
                    seen += filled[leaf]
                    visited.setdefault(group_of[leaf], []).append(leaf)
                for g, own in visited.items():
                    row.append(i)
                    group.append(g)
                    leaves.append(own)
            taken = batch.take(pa.array(row, pa.int64()))
            columns = [*taken.columns, pa.array(group, pa.int32()), pa.array(leaves, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "group", "leaves"])

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        """The nearest of the group's vectors to each query, among the leaves that the query visits."""
        found = [_nearest(*[np.zeros(0)] * 4, count)]
        if members.num_rows and asked.num_rows:
            ids, vectors, leaf = members["vec_id"].to_numpy(), _matrix(members["embedding"]), members["leaf"].to_numpy()
            query_ids, queries = asked["vec_id"].to_numpy(), _matrix(asked["embedding"])
            wanted = asked["leaves"].combine_chunks()
            visitor, visited = wanted.value_parent_indices().to_numpy(), wanted.flatten().to_numpy()
            for one in np.unique(leaf):
                here, by = leaf == one, visitor[visited == one]
                if len(by):
                    found.append(_nearest(ids[here], vectors[here], query_ids[by], queries[by], count))
        return _best_of(pa.concat_tables(found), count)

    routed = queries.select("vec_id", "embedding").mapInArrow(route, "vec_id long, embedding array<float>, group int, leaves array<int>")
    members = placed.withColumn("group", F.floor(F.col("leaf") * F.lit(groups) / F.lit(tree.leaves)).cast("int"))
    members, asked = in_blocks(members, written(routed, "routed-queries"), groups)
    keys = ["group", "block", "part"]
    found = members.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, _FOUND)
    return _top(found, count).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
