"""Log-probabilities of whole texts under a neural language model with an open vocabulary.

The most frequent words are entries of their own, the more of them the larger the corpus;
all others share entries by their first two bytes. A log-bilinear model gives the
probability of an entry from the two before it, and corpus counts that of a word within a
shared entry, so every text, unseen words included, has a proper probability.

The model learns from every training token. In each of a few rounds, tasks train replicas on
the texts they hold, and the replicas are averaged. Counts cover all training documents too.
Texts are stored in chunks, each with a dictionary of its distinct words; only dictionaries
are exchanged, in one piece per chunk and hash range, and come back with the corpus counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm.log_bilinear import LogBilinear
from topup_analytics.llm.shingles import mix, text_runs, word_hashes
from topup_analytics.llm.storage import read_table, written

# Words with entries of their own, for each unit of the cube root of the training tokens.
OWN_WORDS = 16
SHARED_CLASSES = 256

# Sixteenths of the chunks that the replicas have learned from after each round.
ROUNDS = (1, 4, 8, 16)

CHUNK_BYTES = 4 << 20
RANGE_WORDS = 1_000_000  # dictionary entries that one task counts together

END = np.uint64(0x454E44)  # stands for the end of a text

_CHUNK = "chunk long, docs array<struct<doc_id:long,trains:boolean,tokens:int>>, tokens binary, words binary, classes binary, counts binary"


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in their chunk's sorted dictionary; ``counts`` are those in training texts."""
    task, made = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        first = 0
        for data, offsets in text_runs(batch.column(2), CHUNK_BYTES):
            rows = batch.slice(first, len(offsets) - 1)
            first += rows.num_rows
            words, starts, before = word_hashes(data, offsets)
            # The first two bytes, with capitals as small letters, choose the shared class.
            second = data[np.minimum(starts + 1, len(data) - 1)] if len(starts) else starts
            classes = mix(((data[starts] | 0x20).astype(np.uint64) << np.uint64(8)) + (second | 0x20).astype(np.uint64)) % np.uint64(SHARED_CLASSES)
            words, classes = np.insert(words, before[1:], END), np.insert(classes, before[1:], 0)
            names, places = np.unique(words, return_inverse=True)
            shared = np.zeros(len(names), np.uint16)
            shared[places] = classes
            lengths = np.diff(before) + 1
            trains = rows.column(1).to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(places[np.repeat(trains, lengths)], minlength=len(names))
            docs = [{"doc_id": i, "trains": t, "tokens": n} for i, t, n in zip(rows.column(0).to_pylist(), trains.tolist(), lengths.tolist())]
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("trains", pa.bool_()), ("tokens", pa.int32())]))
            blobs = [places.astype("<u4"), names, shared, counts.astype("<u4")]
            yield pa.RecordBatch.from_arrays([pa.array([task + made]), pa.array([docs], kind), *(pa.array([b.tobytes()], pa.binary()) for b in blobs)], ["chunk", "docs", "tokens", "words", "classes", "counts"])
            made += 1


def _count_words(chunks: DataFrame, entries: int, own_words: int) -> DataFrame:
    """Corpus counts of every chunk's dictionary by hash range, and statistics of each range.

    Rows with a ``chunk`` hold ``counts`` in dictionary order. Rows without one hold
    the range's sums by shared class and its most frequent words.
    """
    ranges = 1 << max(0, math.ceil(math.log2(max(1, entries / RANGE_WORDS))))
    shift = np.uint64(64 - int(math.log2(ranges)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *blobs in zip(*(batch.column(i).to_pylist() for i in range(4))):
                words, classes, counts = (np.frombuffer(b, t) for b, t in zip(blobs, ("<u8", "<u2", "<u4")))
                own = (words >> shift).astype(np.int64) if ranges > 1 else np.zeros(len(words), np.int64)
                edges = np.searchsorted(own, np.arange(ranges + 1))
                rows = [(r, chunk, *(x[a:b].tobytes() for x in (words, classes, counts))) for r, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["range", "chunk", "words", "classes", "counts"])

    top = pa.list_(pa.struct([("word", pa.int64()), ("class", pa.int32()), ("n", pa.int64())]))

    def count(table: pa.Table) -> pa.Table:
        pieces = [[np.frombuffer(b, t) for b in table[k].to_pylist()] for k, t in (("words", "<u8"), ("classes", "<u2"), ("counts", "<u4"))]
        words, classes, counts = (np.concatenate(p) for p in pieces)
        names, first, places = np.unique(words, return_index=True, return_inverse=True)
        sums = np.bincount(places, counts, len(names)).astype(np.int64)
        found = np.split(sums[places].astype("<u8"), np.cumsum([len(p) for p in pieces[0]])[:-1])
        shared, seen = classes[first].astype(np.int64), sums > 0
        best = np.argsort(-sums, kind="stable")[:own_words]
        common = [{"word": w, "class": c, "n": n} for w, c, n in zip(names[best].view(np.int64).tolist(), shared[best].tolist(), sums[best].tolist()) if n]
        n = len(found)
        return pa.table(
            {
                "range": pa.array([table["range"][0].as_py()] * (n + 1), pa.int64()),
                "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
                "counts": pa.array([*(f.tobytes() for f in found), None], pa.binary()),
                "tokens": pa.array([None] * n + [np.bincount(shared, sums, SHARED_CLASSES).astype(np.int64)], pa.list_(pa.int64())),
                "distinct": pa.array([None] * n + [np.bincount(shared, seen, SHARED_CLASSES).astype(np.int64)], pa.list_(pa.int64())),
                "common": pa.array([None] * n + [common], top),
            }
        )

    pieces = chunks.select("chunk", "words", "classes", "counts").mapInArrow(split, "range long, chunk long, words binary, classes binary, counts binary")
    schema = "range long, chunk long, counts binary, tokens array<long>, distinct array<long>, common array<struct<word:long,class:int,n:long>>"
    return written(pieces.groupBy("range").applyInArrow(count, schema), "word-counts")


class _Vocabulary:
    """Entries of words, numbered by falling frequency, and the size of each in the corpus."""

    def __init__(self, common: list[tuple[int, int, int]], tokens: np.ndarray, distinct: np.ndarray):
        words = np.array([w for w, _, _ in common], np.int64).view(np.uint64)
        order = np.argsort(words)
        self._words = words[order]
        own = np.array([n for _, _, n in common], np.int64)[order]
        for _, shared, n in common:
            tokens[shared] -= n
            distinct[shared] -= 1
        tokens, distinct = np.concatenate([own, tokens]), np.concatenate([np.ones(len(own), np.int64), distinct])
        falling = np.argsort(-tokens, kind="stable")
        self.tokens, self.distinct, self.own = tokens[falling], distinct[falling], falling < len(own)
        self._number = np.empty_like(falling)
        self._number[falling] = np.arange(len(falling))

    def entries(self, words: np.ndarray, shared: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self._words, words), max(0, len(self._words) - 1))
        known = self._words[place] == words if len(self._words) else np.zeros(len(words), bool)
        return self._number[np.where(known, place, len(self._words) + shared.astype(np.int64))]


def _contexts(classes: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two tokens before; before a text stand ends."""
    last, before = np.empty_like(classes), np.empty_like(classes)
    last[1:], before[2:] = classes[:-1], classes[:-2]
    starts = np.cumsum(lengths) - lengths
    last[starts], before[starts] = end, end
    second = starts[lengths > 1] + 1
    before[second] = end
    return last, before


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The documents' structs and the other columns' buffers, one chunk at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            docs, *others = (column[i] for column in batch.columns)
            yield [docs.as_py(), *(o.as_buffer() if isinstance(o, pa.BinaryScalar) else o for o in others)]


def _average(replicas: DataFrame) -> np.ndarray | None:
    """The mean of ``replicas(tokens, packed)``, weighted by the tokens they learned from."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = 0, 0.0
        for batch in batches:
            for tokens, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                weight, total = weight + tokens, total + tokens * np.frombuffer(packed.as_buffer(), np.float32).astype(np.float64)
        if weight:
            yield pa.RecordBatch.from_arrays([pa.array([weight]), pa.array([(total / weight).astype(np.float32).tobytes()])], ["tokens", "packed"])

    schema = "tokens long, packed binary"
    replicas = written(replicas, "replicas")
    tasks = math.isqrt(replicas.count())  # each of these tasks, and the last one, adds about as many
    if tasks > 1:
        replicas = replicas.repartition(tasks, "packed").mapInArrow(add, schema)
    found = replicas.repartition(1).mapInArrow(add, schema).first()
    return found and np.frombuffer(found.packed, np.float32)


def _fit(chunks: DataFrame, vocabulary: _Vocabulary, end: int) -> LogBilinear:
    """A model that has learned from every training text of ``chunks``, in rounds of averaged replicas."""
    model = LogBilinear(vocabulary.tokens)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, learned = model, 0
        for docs, places, words, shared in _rows(batches):
            lengths, trains = np.array([d["tokens"] for d in docs]), [d["trains"] for d in docs]
            entries = vocabulary.entries(np.frombuffer(words, "<u8"), np.frombuffer(shared, "<u2"))[np.frombuffer(places, "<u4")]
            used = np.repeat(trains, lengths)
            replica.train(*(column[used] for column in (*_contexts(entries, lengths, end), entries)), seed=learned)
            learned += int(used.sum())
        if learned:
            yield pa.RecordBatch.from_arrays([pa.array([learned]), pa.array([replica.packed().tobytes()])], ["tokens", "packed"])

    part, done = F.pmod(F.xxhash64("chunk"), F.lit(16)), 0
    for until in ROUNDS:
        own = chunks.filter((part >= done) & (part < until)).select("docs", "tokens", "words", "classes")
        packed, done = _average(own.mapInArrow(learn, "tokens long, packed binary")), until
        if packed is not None:
            model.unpack(packed)
    return model


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs(doc_id, text)``.

    The model learns from the rows where ``trains`` holds. Tokens are words
    (capitals A-Z lowered) and one end per text, the only token of a null or empty
    text. ``base_score`` is the log10 probability under add-one word counts,
    ``score`` under the neural model. Without any training row both are uniform guesses.
    """
    texts = docs.select("doc_id", F.coalesce(trains, F.lit(False)), "text")
    chunks = written(texts.mapInArrow(_chunk_texts, _CHUNK), "text-chunks")
    trained = F.expr("aggregate(filter(docs, d -> d.trains), 0L, (n, d) -> n + d.tokens)")
    entries, total = chunks.agg(F.sum(F.octet_length("words") / 8), F.sum(trained)).first()
    own_words = OWN_WORDS * math.ceil(np.cbrt(total or 1))
    counted = _count_words(chunks, entries or 0, own_words)
    statistics = counted.filter("chunk is null")
    sums = statistics.select(F.posexplode(F.arrays_zip("tokens", "distinct"))).groupBy("pos").agg(F.sum("col.tokens"), F.sum("col.distinct"))
    tokens, distinct = np.zeros(SHARED_CLASSES, np.int64), np.zeros(SHARED_CLASSES, np.int64)
    for shared, n, v in sums.collect():
        tokens[shared], distinct[shared] = n, v
    total, size = int(tokens.sum()), int(distinct.sum())
    common = statistics.select(F.inline("common")).orderBy(F.desc("n"), "word").limit(own_words).collect()
    vocabulary = _Vocabulary([tuple(row) for row in common], tokens, distinct)
    end = int(vocabulary.entries(np.array([END]), np.zeros(1, np.uint16))[0])
    model = _fit(chunks, vocabulary, end)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, places, words, shared, pieces in _rows(batches):
            counts = np.concatenate([np.frombuffer(p["counts"].as_buffer(), "<u8") for p in pieces.values]).astype(np.float64)
            places, lengths = np.frombuffer(places, "<u4"), np.array([d["tokens"] for d in docs])
            own = vocabulary.entries(np.frombuffer(words, "<u8"), np.frombuffer(shared, "<u2"))
            base = np.log10((counts + 1) / (total + size + 1))
            # A shared entry keeps room for one unseen word, as the base does for all of them.
            within = np.log10((counts + 1) / (vocabulary.tokens[own] + vocabulary.distinct[own] + 1))
            within[vocabulary.own[own]] = 0
            entries = own[places]
            logs = model.log(*_contexts(entries, lengths, end), entries) / math.log(10) + within[places]
            starts = np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(x, starts) for x in ((counts > 0)[places].astype(np.int64), base[places], logs.astype(np.float64))]
            columns = [pa.array([d["doc_id"] for d in docs], pa.int64()), pa.array(lengths.astype(np.int64)), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    found = counted.filter("chunk is not null").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "counts"))).alias("pieces"))
    whole = chunks.join(found, "chunk").select("docs", "tokens", "words", "classes", "pieces")
    scored = whole.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from the six sevenths that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
