"""Sharding by histogram sort: shards of near equal bytes after a single exchange.

Every document gets a 64-bit sort key. Splitters between the shards are found by
counting: each pass sums the exact bytes below a set of candidate boundaries over
all partitions, and the candidates close in on the wanted byte ranks until every
splitter is within the tolerance. Only then are the rows exchanged, once.

The upper bits of the key come from the text and the lower ones from the doc_id:
equal texts sort next to each other, and a text that a third of all documents
share can still be divided between shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topup_analytics.llm.storage import read_table, written

# Candidates per open splitter and pass; four to five bits of every splitter are settled each time.
PROBES = 24

# Low key bits that come from the doc_id.
TIE_BITS = 20

# A shard is sorted in pieces of about this many bytes.
PIECE_BYTES = 128 << 20


def _weights_between(keys: DataFrame, probes: list[int]) -> np.ndarray:
    """Summed weight of the rows in each gap between ascending ``probes`` (one more gap than probes)."""
    bounds = np.array(probes, dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(bounds) + 1, dtype=np.int64)
        for batch in batches:
            gaps = np.searchsorted(bounds, batch.column(0).to_numpy(zero_copy_only=False), side="right")
            np.add.at(sums, gaps, batch.column(1).to_numpy(zero_copy_only=False))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["gap", "weight"])

    sums = np.zeros(len(probes) + 1, dtype=np.int64)
    counted = keys.select("key", "weight").mapInArrow(count, "gap long, weight long")
    for gap, weight in counted.groupBy("gap").agg(F.sum("weight")).collect():
        sums[gap] = weight
    return sums


def find_splitters(keys: DataFrame, parts: int, tolerance: float = 0.01) -> list[int]:
    """``parts - 1`` ascending boundaries that cut ``keys(key long, weight long)`` into near equal weights.

    The rows with ``key < boundary`` weigh ``i / parts`` of everything, off by at
    most ``tolerance`` of one part, or as near as undivided equal keys allow.
    Neither column holds nulls. An empty table gets boundaries that mean nothing.
    """
    low, high, total = keys.agg(F.min("key"), F.max("key"), F.sum("weight")).first()
    if not total:
        return [0] * (parts - 1)
    # For each splitter: a key with the weight below it, on either side of the wanted rank.
    spans = {i: ((low, 0), (high + 1, total)) for i in range(1, parts)}
    found: dict[int, int] = {}
    while spans:
        probes = set()
        for i, ((a, wa), (b, wb)) in spans.items():
            probes.update(a + (b - a) * k // (PROBES + 1) for k in range(1, PROBES + 1))
            probes.add(a + int((b - a) * ((total * i / parts - wa) / max(1, wb - wa))))
        probes = sorted(p for p in probes if low < p <= high)
        if not probes:
            found.update({i: span[1][0] for i, span in spans.items()})
            break
        below = np.cumsum(_weights_between(keys, probes))[:-1]
        at = np.array([float(p) for p in below])
        for i, ((a, wa), (b, wb)) in list(spans.items()):
            want = total * i / parts
            k = int(np.searchsorted(at, want))
            if k > 0 and probes[k - 1] > a:
                a, wa = probes[k - 1], int(below[k - 1])
            if k < len(probes) and probes[k] < b:
                b, wb = probes[k], int(below[k])
            spans[i] = ((a, wa), (b, wb))
            key, weight = min((a, wa), (b, wb), key=lambda end: abs(end[1] - want))
            if abs(weight - want) <= tolerance * total / parts or b - a <= 1:
                found[i] = key
                del spans[i]
    return [min(int(found[i]), (1 << 63) - 1) for i in range(1, parts)]


def part_of(key: Column, splitters: Sequence[int]) -> Column:
    """The part, from 0, that a key belongs to."""
    bounds = np.array(splitters, dtype=np.int64)

    @F.arrow_udf("long")
    def part(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right"), pa.int64())

    return part(key)


def shard_documents(
    docs: DataFrame, shards: int = 40, tolerance: float = 0.01, carried: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """``docs`` as a struct column ``doc``, with ``size``, ``shard`` and ``slot``.

    ``carried`` names what moves to the shards, all columns by default; it must include ``doc_id``.

    ``size`` is the text's UTF-8 bytes plus 16 (16 for a null text). ``slot``
    counts from 0 without gaps within a shard, in key order. Repeated rows
    each get a slot; an empty table gives no rows.
    """
    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + 16
    ties = (1 << TIE_BITS) - 1
    key = F.xxhash64("text").bitwiseAND(F.lit(~ties)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(ties)))
    keyed = docs.select(F.struct(*carried).alias("doc"), size.alias("size"), key.alias("key"))
    keys = written(keyed.select("key", F.col("size").alias("weight")), "shard-keys")
    total = keys.agg(F.sum("weight")).first()[0] or 0
    pieces = max(1, math.ceil(total / shards / PIECE_BYTES))
    splitters = find_splitters(keys, shards * pieces, tolerance)
    counts = keys.groupBy(part_of(F.col("key"), splitters).alias("piece")).count()
    starts = counts.select(
        "piece",
        (F.sum("count").over(Window.partitionBy(F.floor(F.col("piece") / pieces)).orderBy("piece")) - F.col("count")).alias("start"),
    )
    placed = keyed.withColumn("piece", part_of(F.col("key"), splitters))
    # One row per piece, and a piece holds about PIECE_BYTES of text: small beside any input.
    placed = placed.join(F.broadcast(starts), "piece")
    inside = Window.partitionBy("piece").orderBy("key", "doc.doc_id", "size")
    slot = F.col("start") + F.row_number().over(inside) - 1
    return placed.select("doc", "size", F.floor(F.col("piece") / pieces).cast("int").alias("shard"), slot.alias("slot"))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies among 40 shards of near equal bytes."""
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    placed = shard_documents(read_table(spark, data_dir, "documents"), carried=["doc_id", crc])
    return placed.select(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
