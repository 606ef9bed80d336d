"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into phrases, the phrases into longer phrases, and so on.
Deterministic coin tossing decides where: each name is reduced to the position
and value of the lowest bit that tells it from its left neighbour, until few
labels are left, and a phrase starts wherever the label is a local minimum. The
cuts depend on nearby names only, so two texts that share a passage share the
phrases inside it wherever it stands.

The fingerprint keeps, for each of 128 groups of phrase names, 16 bits of the
smallest. Phrases of the first level are left out: a few bytes long, they occur
in every text of a language.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topup_analytics.llm.sharding import find_splitters, part_of
from topup_analytics.llm.shingles import mix, text_runs
from topup_analytics.llm.storage import read_table, written

GROUPS = 128
FIRST_LEVEL = 2

# A task orders about this many bytes of text.
PART_BYTES = 32 << 20

_U64 = np.uint64
_ODD = _U64(0x9E3779B97F4A7C15)


def _toss(labels: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Twice the position of the lowest bit that differs from the left neighbour's, plus its value."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[starts] = ~labels[starts]
    differs = labels ^ left
    lowest = differs & (~differs + labels.dtype.type(1))
    position = np.bitwise_count(lowest - labels.dtype.type(1))
    return (2 * position + ((labels & lowest) != 0)).astype(np.uint8)


def _names(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each phrase, from the names in it and their order."""
    place = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    return mix(np.add.reduceat(mix(values + place.astype(_U64) * _ODD), starts))


def next_level(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrase names of texts given as names, and the offsets between the texts, none of them empty."""
    begins = np.zeros(len(values), bool)
    begins[offsets[:-1]] = True
    # Repeats of one name become a single name first, so neighbours always differ.
    new = begins.copy()
    new[1:] |= values[1:] != values[:-1]
    runs = np.flatnonzero(new)
    length = np.diff(runs, append=len(values))
    values = values[runs]
    if len(runs) < len(new):
        values = np.where(length > 1, mix(values.astype(_U64) + length.astype(_U64) * _ODD), values.astype(_U64))
    begins = begins[runs]
    starts = np.flatnonzero(begins)
    labels = _toss(_toss(_toss(values, starts), starts), starts)
    cut = begins.copy()
    # A text's last name starts no phrase; what follows it belongs to another text.
    cut[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:]) & ~begins[2:]
    # Neither does its second name, so phrases have two names at least.
    second = starts[starts + 1 < len(cut)] + 1
    cut[second] &= begins[second]
    phrases = np.flatnonzero(cut)
    return _names(values.astype(_U64), phrases), np.append(np.searchsorted(phrases, starts), len(phrases))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of GROUPS 16-bit values for each text; an empty text has only zeros."""
    rows = []
    for data, offsets in text_runs(texts):
        smallest = np.full((len(offsets) - 1) * GROUPS, ~_U64(0))
        filled = np.flatnonzero(np.diff(offsets))
        values, offsets, level = data, np.append(offsets[filled], len(data)), 0
        while len(filled):
            values, offsets = next_level(values, offsets)
            level += 1
            size = np.diff(offsets)
            done = size == 1
            if level >= FIRST_LEVEL or done.any():
                text = np.repeat(filled, size)
                used = np.repeat(done | (level >= FIRST_LEVEL), size)
                group = text[used] * GROUPS + (values[used] >> _U64(57)).astype(np.int64)
                np.minimum.at(smallest, group, values[used] & _U64((1 << 57) - 1))
            values = values[np.repeat(~done, size)]
            filled, offsets = filled[~done], np.append(0, np.cumsum(size[~done]))
        codes = (smallest % _U64(65535) + _U64(1)).astype(np.uint16)
        codes[smallest == ~_U64(0)] = 0
        rows.append(codes.reshape(-1, GROUPS))
    return np.concatenate(rows) if rows else np.zeros((0, GROUPS), np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of phrases that texts have in common, from 0 to 1; two empty texts are alike."""
    filled = ((a != 0) | (b != 0)).sum(axis=-1)
    same = ((a == b) & (a != 0)).sum(axis=-1)
    union = np.where(filled == 0, 1.0, same / np.maximum(filled, 1))
    return 2 * union / (1 + union)


def with_next_text(docs: DataFrame, function, schema: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Apply ``function(ids, texts, next_texts)`` to batches of ``docs(doc_id, text)`` in doc_id order.

    The text after the last is the first. Null texts are empty; rows with equal
    ids are ordered by text, and a missing id comes first. Texts move once: each
    task sorts a range of ids, at whose end stands a copy of the next range's first row.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    keys = written(rows.select("key", (F.octet_length("text") + 1).cast("long").alias("weight")), "order-keys")
    parts = max(1, math.ceil((keys.agg(F.sum("weight")).first()[0] or 0) / part_bytes))
    part = part_of(F.col("key"), find_splitters(keys, parts, tolerance=0.05)).cast("int")
    firsts = keys.groupBy(part.alias("part")).agg(F.min("key").alias("key"))  # one row per range
    order = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy(F.lit(0))))
    firsts = written(firsts.select("key", before.alias("part")), "range-starts")
    heads = rows.join(F.broadcast(firsts), "key").groupBy("part", "doc_id").agg(F.min("text").alias("text"))
    both = rows.select("doc_id", "text", part.alias("part"), F.lit(False).alias("head"))
    both = both.union(heads.select("doc_id", "text", "part", F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            ids, texts, nexts = [], [], []
            for doc_id, text, head in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if held:
                    ids.append(held[0])
                    texts.append(held[1])
                    nexts.append(text)
                held = None if head else (doc_id, text)
            if ids:
                yield function(ids, texts, nexts)

    ordered = both.repartitionById(parts, F.col("part"))
    ordered = ordered.sortWithinPartitions("part", "head", F.col("doc_id").asc_nulls_first(), "text")
    return ordered.select("doc_id", "text", "head").mapInArrow(run, schema)


def fingerprint_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a fingerprint survives an edit that replaces a text's second half by the next text's start.

    ``near_edited`` is the likeness of a text to its edited form, ``near_next`` that to the next text.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(ids: list, texts: list[str], nexts: list[str]) -> pa.RecordBatch:
        edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, nexts)]
        own, changed, after = (fingerprints(pa.array(t, pa.string())) for t in (texts, edited, nexts[-1:]))
        # All but the last text's successor are in the batch themselves, unless a range starts in between.
        after = np.concatenate([own[1:], after])
        columns = [
            pa.array(ids, pa.int64()),
            pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([row.tobytes().hex() for row in own]),
            pa.array([row.tobytes().hex() for row in changed]),
            pa.array(likeness(own, changed)),
            pa.array(likeness(own, after)),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_text(read_table(spark, data_dir, "documents"), compare, schema)
