"""Near-duplicate documents by HyperMinHash.

1. Every text becomes the set of its hashed word shingles, and equal sets become
   one class. A class has 256 registers: the smallest hash in each bucket, cut to
   its leading-zero count and ten mantissa bits.
2. Classes that agree in a band of registers are candidates. Each is compared
   with the band's hub first, the class that agrees with most others. The Jaccard
   estimate from the registers, corrected for chance agreement, rules out most
   candidates; the others are confirmed on their full shingle sets.
3. Bands whose classes are not all connected by then are compared in full, block
   by block, so no link depends on the choice of the first partner. A block gives
   only links that join two components, so never more of them than it has classes.

A class with Jaccard similarity 0.8 misses all 42 bands of another with a
probability of about three in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm.components import connected_components
from topup_analytics.llm.shingles import mix, shingle_sets
from topup_analytics.llm.storage import read_table, written

BUCKET_BITS = 8
MANTISSA_BITS = 10
EMPTY = 0xFFFF
BAND = 6  # registers in a band

# Classes of one band that are compared with one another at a time, and their shingles together.
BLOCK = 512
BLOCK_SHINGLES = 1 << 20

# Lists of wanted texts up to this many rows (of 16 bytes) are broadcast to the documents.
BROADCAST_TEXTS = 500_000


def registers(hashes: np.ndarray) -> np.ndarray:
    """The compressed registers of a sorted array of distinct 64-bit hashes."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    # As a double, a number is its exponent, which tells the leading zeros, and its mantissa.
    smallest = ((hashes[first] << np.uint64(BUCKET_BITS)) >> np.uint64(11)).astype(np.float64)
    codes = (smallest.view(np.int64) >> (52 - MANTISSA_BITS)) - (1023 << MANTISSA_BITS)
    found = np.full(1 << BUCKET_BITS, EMPTY, np.uint16)
    found[buckets[first]] = np.maximum(codes, 0)
    return found


def estimate(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Jaccard estimates of register rows, and the registers each rests on."""
    filled = ((a != EMPTY) | (b != EMPTY)).sum(axis=-1)
    both = ((a != EMPTY) & (b != EMPTY)).sum(axis=-1)
    same = ((a == b) & (a != EMPTY)).sum(axis=-1)
    # Different minima share a code with this probability.
    chance = 0.17 / (1 << MANTISSA_BITS)
    return np.maximum(same - both * chance, 0) / np.maximum(filled, 1), filled


def _plausible(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the similarity may reach ``percent``, 4.5 standard errors allowed.

    ``sizes`` are the summed sizes of both sets. Filled registers sample the union
    without replacement, so the fewer elements they leave out, the surer the estimate.
    """
    near, filled = estimate(a, b)
    filled, least = np.maximum(filled, 1), percent / 100
    union = np.maximum(sizes / (1 + least), filled)
    error = np.sqrt(least * (1 - least) / filled * (union - filled + 1) / union)
    return near >= least - 4.5 * error - 1 / filled


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _arrow_map(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return frame.mapInArrow(run, schema)


def _keep(batch: pa.RecordBatch, where: np.ndarray) -> pa.RecordBatch:
    return batch.select([0, 1]).filter(pa.array(where))


def text_key(text: Column | str) -> Column:
    return F.xxhash64(text)


def sign_texts(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, class, registers`` of every row; no class for texts without words."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [(len(s), s) for s in shingle_sets(batch.column(2), words)]
        names = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if n else None for n, s in sets]
        signs = [registers(s).tobytes() if n else None for n, s in sets]
        columns = [batch.column(0), batch.column(1), pa.array([n for n, _ in sets], pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.int64()), pa.array(signs, pa.binary())], ["doc_id", "text_key", "n_shingles", "class", "registers"])

    texts = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    return _arrow_map(texts, sign, "doc_id long, text_key long, n_shingles long, class long, registers binary")


def _band_names(signs: np.ndarray) -> np.ndarray:
    """A name for each band of register rows, 0 for a band without a filled register."""
    bands = signs[:, : signs.shape[1] // BAND * BAND].reshape(len(signs), -1, BAND)
    turns = mix(np.arange(1, BAND + 1, dtype=np.uint64)) | np.uint64(1)
    names = mix((bands.astype(np.uint64) * turns).sum(axis=2) + mix(np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(99)))
    return np.where((bands != EMPTY).any(axis=2), names | np.uint64(1), np.uint64(0)).view(np.int64)


def _bands(classes: DataFrame) -> DataFrame:
    """``band, class`` for every band with a filled register."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = _band_names(_rows(batch.column(1)))
        row, band = np.nonzero(names)
        return pa.RecordBatch.from_arrays([pa.array(names[row, band]), batch.column(0).take(pa.array(row))], ["band", "class"])

    return _arrow_map(classes.select("class", "registers"), cut, "band long, class long")


def _plausible_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose sizes and registers allow the similarity."""
    own = classes.select(F.col("class").alias("a"), F.col("n_shingles").alias("n"), F.col("registers").alias("x"))
    other = classes.select(F.col("class").alias("b"), F.col("n_shingles").alias("m"), F.col("registers").alias("y"))
    sized = pairs.join(own, "a").join(other, "b").filter(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
    return _arrow_map(
        sized.select("a", "b", "x", "y", (F.col("n") + F.col("m")).alias("sizes")),
        lambda batch: _keep(batch, _plausible(_rows(batch.column(2)), _rows(batch.column(3)), batch.column(4).to_numpy(), percent)),
        "a long, b long",
    )


def _full_sets(wanted: DataFrame, classes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``class, shingles`` of the wanted classes, from one text of each."""
    wanted = written(classes.join(wanted, "class").select("class", "sample.*"), "wanted-texts")
    side = F.broadcast(wanted) if wanted.count() <= BROADCAST_TEXTS else wanted
    texts = docs.select(F.col("doc_id").alias("id"), text_key("text").alias("key"), "text")
    texts = texts.join(side, (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))

    def shingle(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["class", "shingles"])

    sets = written(_arrow_map(texts.select("class", "text"), shingle, "class long, shingles binary"), "shingles")
    return sets.dropDuplicates(["class"])  # a row that occurs twice comes twice


def _similar(x: pa.Scalar, y: pa.Scalar, percent: int) -> bool:
    x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The stored ``pairs(a, b)`` whose full shingle sets reach the similarity."""
    sets = _full_sets(pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct(), classes, docs, words)

    def confirm(batch: pa.RecordBatch) -> pa.RecordBatch:
        near = [_similar(x, y, percent) for x, y in zip(batch.column(2), batch.column(3))]
        return _keep(batch, np.array(near, bool))

    own = sets.select(F.col("class").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("class").alias("b"), F.col("shingles").alias("y"))
    return _arrow_map(pairs.join(own, "a").join(other, "b").select("a", "b", "x", "y"), confirm, "a long, b long")


def _map_units(units: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each value of the first column, ``unit``."""

    def whole(table: pa.Table) -> Iterator[pa.RecordBatch]:
        unit = table.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(unit)) + 1).tolist(), len(unit)]
        for a, b in zip(edges, edges[1:]):
            yield from function(table.slice(a, b - a).combine_chunks()).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the unit that the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column(0).to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(units, units[-1]))
            if last or (held and held[0].column(0)[0].as_py() != units[0]):
                yield from whole(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from whole(pa.Table.from_batches(held))

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, schema)


def _joining_links(shared: DataFrame, roots: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between classes of one band that lie in different components; enough of them to join these."""
    placed = shared.join(roots, shared["class"] == roots["node"], "left")
    placed = placed.select("band", "class", F.coalesce("root", "class").alias("root")).join(classes.select("class", "n_shingles"), "class")
    placed = written(placed, "band-members")
    open_bands = placed.groupBy("band").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    # With two members, the pair was compared before.
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    open_bands = open_bands.filter("members > 2 and low <> high").select("band", blocks.alias("blocks"))
    members = placed.join(open_bands, "band").join(classes.select("class", "registers"), "class")
    own = F.pmod(F.xxhash64("class", "band"), F.col("blocks"))
    units = members.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    unit = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    units = units.select(unit.alias("unit"), "class", "root", "n_shingles", "registers", "band")

    def partners(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Each row of a unit and the later rows that may be linked with it."""
        root, size, band = (table.column(i).to_numpy() for i in (2, 3, 5))
        signs = _rows(table.column(4))
        names = _band_names(signs)
        for i in range(len(root) - 1):
            j = np.arange(i + 1, len(root))
            j = j[(root[j] != root[i]) & (np.minimum(size[j], size[i]) * 100 >= np.maximum(size[j], size[i]) * percent)]
            # A pair is left to the first band that it shares.
            j = j[names[i][((names[j] == names[i]) & (names[i] != 0)).argmax(axis=1)] == band[i]] if len(j) else j
            yield i, j[_plausible(signs[j], signs[i], size[j] + size[i], percent)]

    def with_partners(table: pa.Table) -> pa.Table:
        used = np.zeros(len(table), bool)
        for i, j in partners(table):
            used[j] = True
            used[i] |= len(j) > 0
        return table.filter(pa.array(used))

    def join(table: pa.Table) -> pa.Table:
        root, name, sets = table.column(2).to_numpy().copy(), table.column(1).to_numpy(), table.column(6)
        links = []
        for i, others in partners(table):
            for k in others.tolist():
                if root[i] != root[k] and _similar(sets[i], sets[k], percent):
                    root[root == root[k]] = root[i]
                    links.append((int(name[i]), int(name[k])))
        return pa.table([pa.array([f(p) for p in links], pa.int64()) for f in (max, min)], names=["a", "b"])

    schema = "unit long, class long, root long, n_shingles long, registers binary, band long"
    units = written(_map_units(units, with_partners, schema), "open-units")
    sets = _full_sets(units.select("class").distinct(), classes, docs, words)
    return _map_units(units.join(sets, "class").select(*units.columns, "shingles"), join, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` of every row of ``docs(doc_id, text)``.

    Documents are linked when they share at least ``percent`` of all their
    distinct shingles of ``words`` words (capitals A-Z lowered). The component
    is the smallest doc_id reachable over links. Texts without words, null
    included, are linked with nothing; repeated rows are each returned; a
    missing doc_id takes part but never names a component unless alone.
    """
    signed = written(sign_texts(docs, words), "signatures")
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.first("n_shingles").alias("n_shingles"),
        F.min("doc_id").alias("first_doc"),
        F.min(F.struct("text_key", "doc_id")).alias("sample"),
        F.first("registers").alias("registers"),
    )
    classes = written(classes, "classes")
    # Smaller sets are only similar enough when equal.
    bands = _bands(classes.filter(F.col("n_shingles") * (100 - percent) >= percent))
    filled = bands.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    shared = written(bands.join(filled, "band"), "shared-bands")
    reach = shared.groupBy("class").agg(F.sum("members").alias("reach"))
    hubs = shared.join(reach, "class").groupBy("band").agg(F.max_by("class", "reach").alias("hub"))
    pairs = shared.join(hubs, "band").filter("class <> hub").select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = _plausible_pairs(pairs, classes, percent)

    # The hubs first, then everyone else.
    links = written(_confirmed(written(pairs, "pairs"), classes, docs, words, percent), "links")
    roots = connected_components(links)
    links = links.union(written(_joining_links(shared.select("band", "class"), roots, classes, docs, words, percent), "joining-links"))
    roots = connected_components(links)
    placed = classes.join(roots, classes["class"] == roots["node"], "left")
    placed = placed.select("class", "first_doc", F.coalesce("root", "class").alias("root"))
    names = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    names = placed.join(names, "root").select("class", "component_id")
    found = signed.select("doc_id", "text_key", "n_shingles", "class").join(names, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id."""
    found = near_duplicates(docs, words, percent).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = written(found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct(), "kept-documents")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_key("text").alias("key"))
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["key"] == kept["key"])
    once = rows.join(kept, same, "left_semi").dropDuplicates(["id", "key"])
    return once.select("doc.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate component, on shingles of four words."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
