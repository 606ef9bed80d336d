"""Vectors of a table as whole numbers, and exact sums over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
LIMIT = (1 << 31) - 1  # scaled entries beyond it are held at it
LARGEST_LONG = (1 << 63) - 1


def all_finite(vector: Column | str) -> Column:
    """Whether a vector is there and holds neither null nor NaN nor an infinite entry."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    return F.coalesce(F.forall(vector, finite), F.lit(False))


def scaled_rows(column: pa.Array) -> np.ndarray:
    """``floor(1024 * entry)`` of every entry of equally long vectors, one row each."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * entries), -LIMIT, LIMIT).astype(np.int64).reshape(len(column), -1)


def squared_lengths(rows: np.ndarray) -> np.ndarray:
    """The exact sum of squares of each row of whole numbers, held at the largest 64-bit integer."""
    largest = int(np.abs(rows).max()) if rows.size else 0
    if largest * largest * rows.shape[1] <= LARGEST_LONG:
        rows = rows.astype(np.int64)
        return np.einsum("ij,ij->i", rows, rows)
    return np.minimum((rows.astype(object) ** 2).sum(axis=1), LARGEST_LONG).astype(np.int64)


def summed(frame: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> list:
    """The sums of the arrays that ``measure`` gives for the batches of ``frame``; empty without rows.

    Every task adds up its own batches, so what is shuffled and what reaches the
    driver is as long as one array. ``kind`` is the Spark type of the sums.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(batch)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    held = "double" if kind == "double" else "long"
    parts = frame.mapInArrow(add, f"place long, total {held}")
    sums = parts.groupBy("place").agg(F.sum(F.col("total").cast(kind)).alias("total"))
    return [row.total for row in sums.orderBy("place").collect()]
