"""Token ids of all documents as length-delimited binary records in doc_id order.

A file holds one record per document:

    length of the payload   unsigned 64-bit
    checksum of the length  unsigned 32-bit
    payload                 flags, bytes per id, doc_id, then the ids
    checksum of the payload unsigned 32-bit

All integers are little-endian. Checksums are CRC-32, rotated and offset so that
a checksum stored within checked data stays sound. Beside each file lies an index
of the records' unsigned 64-bit offsets, for reads in any order.
"""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topup_analytics.llm.sharding import find_splitters, part_of
from topup_analytics.llm.storage import NewFile, open_store, read_table, written
from topup_analytics.llm.tokens import encoder
from topup_analytics.runtime import new_run_dir

# A record file holds the ids of about this many bytes of text.
FILE_BYTES = 32 << 20

_HEADER = struct.Struct("<BBq")  # 1 if there is a doc_id, bytes per id, doc_id
_LENGTH = struct.Struct("<QI")


def masked(data: bytes) -> int:
    """The rotated and offset CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record. Ids below 65,536 take two bytes each."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = _HEADER.pack(doc_id is not None, width, doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


class RecordFile:
    """A record file: iterate over it in order, or take record ``i`` through the index."""

    def __init__(self, folder: str, name: str):
        store, root = open_store(folder)
        self._file = store.open_input_file(f"{root}/{name}")
        self._offsets = np.frombuffer(store.open_input_file(f"{root}/{name}.index").read(), "<u8")

    def __len__(self) -> int:
        return len(self._offsets)

    def __getitem__(self, i: int) -> tuple[int | None, np.ndarray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        self._file.seek(int(self._offsets[i]))
        return self._next()

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        self._file.seek(0)
        for _ in range(len(self)):
            yield self._next()

    def _next(self) -> tuple[int | None, np.ndarray]:
        length, check = _LENGTH.unpack(self._file.read(_LENGTH.size))
        if masked(struct.pack("<Q", length)) != check:
            raise ValueError("damaged record length")
        payload = self._file.read(length)
        if masked(payload) != struct.unpack("<I", self._file.read(4))[0]:
            raise ValueError("damaged record")
        known, width, doc_id = _HEADER.unpack_from(payload)
        return (doc_id if known else None), np.frombuffer(payload, f"<u{width}", offset=_HEADER.size).astype("<u4")


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all ``docs(doc_id, text)`` to ``folder`` and return one row per file, in doc_id order.

    Rows: ``part, name, records, tokens, first_token`` (ids in all earlier files).
    Null texts are empty and hold only the end id; rows without a doc_id come
    first; rows with the same doc_id all get a record. No rows, no files.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    keys = written(keyed.select("key", (F.octet_length("text") + 1).cast("long").alias("weight")), "record-keys")
    files = max(1, math.ceil((keys.agg(F.sum("weight")).first()[0] or 0) / file_bytes))
    part = part_of(F.col("key"), find_splitters(keys, files, tolerance=0.05)).cast("int")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, current, open_file, offsets, size, tokens = encoder(tokenizer), None, None, [], 0, 0

        def close() -> pa.RecordBatch:
            index = NewFile(folder, f"part-{current:06d}.index")
            index.write(np.array(offsets, "<u8").tobytes())
            index.publish()
            open_file.publish()
            row = {"part": current, "name": f"part-{current:06d}", "records": len(offsets), "tokens": tokens}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("name", pa.string()), ("records", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = rows.column(1).to_pylist()
                for doc_id, ids, to in zip(rows.column(0).to_pylist(), encode(texts), rows.column(2).to_pylist()):
                    if to != current:
                        if open_file:
                            yield close()
                        current, open_file, offsets, size, tokens = to, NewFile(folder, f"part-{to:06d}"), [], 0, 0
                    record = frame(doc_id, np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
                    open_file.write(record)
                    offsets.append(size)
                    size, tokens = size + len(record), tokens + len(ids) // 4 + 1
        if open_file:
            yield close()

    ordered = keyed.select("doc_id", "text", part.alias("part")).repartitionById(files, F.col("part"))
    ordered = ordered.sortWithinPartitions("part", F.col("doc_id").asc_nulls_first())
    made = written(ordered.mapInArrow(write, "part int, name string, records long, tokens long"), "record-files")
    earlier = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row per file
    return made.withColumn("first_token", earlier)


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every record of ``files``, as :func:`write_records` returned them."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, ids in RecordFile(folder, name):
                    rows.append({"doc_id": doc_id, "start": start, "ids": ids.tobytes()})
                    start += len(ids)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("name", "first_token").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def write_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the record files, read back from them."""
    folder = new_run_dir(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_records(read_table(spark, data_dir, "documents"), folder, tokenizer)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_records(files, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
