"""Packing documents into training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows and a rest. The
pieces are then placed from the longest to the shortest, each into the open
window with the least room that still takes it. A segment tree over the possible
amounts of room finds that window.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm.storage import read_table, written
from topup_analytics.llm.tokens import encoder

# Pieces that one task packs together. Each such group leaves about one window half full.
GROUP_PIECES = 20_000


class OpenWindows:
    """Open windows by the room they have left."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._open = [0] * (2 * self._leaves)  # by tree node: open windows below it
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window: int, room: int) -> None:
        self._by_room[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``length``, and its room."""
        node = length + self._leaves
        if not self._open[node]:
            # Up to the first subtree on the right with an open window, then down its left edge.
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return self._by_room[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window (from 0) and the offset in it of each piece."""
    places, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, made = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        place, room = windows.take(length) or (made, window)
        made = max(made, place + 1)
        places[i], offsets[i] = place, window - room
        if room > length:
            windows.add(place, room - length)
    return places, offsets


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """The pieces of ``docs(doc_id, text)``: ``doc_id, start, length, ids_crc32, doc_tokens``.

    Each document is its ids and ``end_id``; a null text is empty and has only the latter.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = []
                for doc_id, ids in zip(rows.column(0).to_pylist(), encode(rows.column(1).to_pylist())):
                    ids += end
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at : at + 4 * window]
                        found.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, ", ".join(f"{name} long" for name in names))


def pack_pieces(pieces: DataFrame, window: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces``, a stored table with a ``length`` of 1 to ``window``, with ``sequence_id`` and ``offset``.

    Pieces are dealt to groups by a hash of their columns, and each group is
    packed on its own. Sequence ids are unique but not without gaps.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack(table: pa.Table) -> pa.Table:
        places, offsets = best_fit(table["length"].to_numpy(), window)
        sequence = pa.array(places * groups + table["_group"][0].as_py())
        return table.drop_columns("_group").append_column("sequence_id", sequence).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(pack, f"{columns}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Where every token of ``docs(doc_id, text)`` lies in sequences of at most ``window`` tokens."""
    return pack_pieces(written(cut_documents(docs, tokenizer, end_id, window), "pieces"), window)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
