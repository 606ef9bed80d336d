"""Language of whole texts, from a recurrent network over bytes trained on labelled documents.

The network reads a text's bytes (in small letters) in both directions and labels
every position. Long texts are read in windows that overlap, so that each position
has its neighbours in view and is labelled once. A document's probabilities are
the mean over the bytes of its letters. Beside the labelled languages the network
knows one more label, for writing unlike any of them; it learns that from training
windows whose letters are swapped for others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm.gru import ByteTagger
from topup_analytics.llm.storage import read_table

UNKNOWN = "und"

# Windows of each language that the network learns from, drawn from all labelled texts.
TRAINING_WINDOWS = 3000

# Bytes that a window labels, and bytes on either side that it only reads.
WINDOW, CONTEXT = 112, 8

# Windows that are read together.
_TOGETHER = 512

_letter = re.compile(r"[^\W\d_]").search
# Bytes of letters: a to z, and all of other scripts.
_LETTER_BYTES = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def text_windows(text: str) -> np.ndarray:
    """All bytes of a text in small letters, one window a row."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    rows = -(-len(data) // WINDOW)
    padded = np.zeros(rows * WINDOW + 2 * CONTEXT, np.uint8)
    padded[CONTEXT : CONTEXT + len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 2 * CONTEXT)[::WINDOW]


def _strange(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Windows in which each letter byte stands for another one, of the same or of another script."""
    found = np.empty_like(windows)
    for i, own in enumerate(windows):
        swap = np.arange(256, dtype=np.uint8)
        swap[97:123] = rng.permutation(np.arange(97, 123)) if i % 2 else rng.integers(128, 256, 26)
        swap[128:] = rng.integers(128, 256, 128)
        found[i] = swap[own]
    return found


class LanguageModel:
    """Pools the network's byte labels over texts."""

    def __init__(self, languages: list[str], tagger: ByteTagger | None):
        self.languages, self._tagger = languages, tagger

    def shares(self, texts: Sequence[str | None]) -> np.ndarray:
        """For each text the mean probability of every language, then of none; zeros without letters."""
        sums = np.zeros((len(texts), len(self.languages) + 1))
        waiting, owners, count = [], [], 0

        def read() -> None:
            windows, rows = np.concatenate(waiting), np.concatenate(owners)
            for at in range(0, len(rows), _TOGETHER):
                some = windows[at : at + _TOGETHER]
                counted = _LETTER_BYTES[some]
                counted[:, :CONTEXT] = counted[:, -CONTEXT:] = False
                np.add.at(sums, rows[at : at + _TOGETHER], self._tagger.pooled(some, counted))

        for i, text in enumerate(texts if self.languages else []):
            if text and _letter(text):
                waiting.append(text_windows(text))
                owners.append(np.full(len(waiting[-1]), i))
                count += len(waiting[-1])
                if count >= _TOGETHER:
                    read()
                    waiting, owners, count = [], [], 0
        if waiting:
            read()
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability among them; ``und`` and 0 without letters."""
        known = self.shares(texts)[:, :-1]
        return [(self.languages[int(own.argmax())], float(own.max() / own.sum())) if own.any() else (UNKNOWN, 0.0) for own in known]


def train_language_model(docs: DataFrame, windows: int = TRAINING_WINDOWS) -> LanguageModel:
    """Learn from ``docs(text, lang)``; rows without a language or letters teach nothing.

    About ``windows`` windows of each language are drawn from all its texts, every
    window with the same chance.
    """
    labelled = docs.filter("lang is not null and text rlike '\\\\p{L}'").select("lang", "text")
    totals = labelled.groupBy("lang").agg(F.sum(F.ceil(F.octet_length("text") / WINDOW)).alias("n")).collect()
    if not totals:
        return LanguageModel([], None)
    share = {row.lang: windows / row.n for row in totals}

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, drawn = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = text.encode()
                rng = np.random.default_rng(zlib.crc32(data))
                if (picked := rng.random(-(-len(data) // WINDOW)) < share[lang]).any():
                    own = text_windows(text)
                    own = own[np.flatnonzero(picked[: len(own)])]
                    drawn += [row.tobytes() for row in own]
                    langs += [lang] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(drawn, pa.binary())], ["lang", "window"])

    rows = sorted((lang, bytes(window)) for lang, window in labelled.mapInArrow(draw, "lang string, window binary").collect())
    languages = sorted(share)
    own = np.frombuffer(b"".join(window for _, window in rows), np.uint8).reshape(len(rows), WINDOW + 2 * CONTEXT)
    labels = np.array([languages.index(lang) for lang, _ in rows])
    rng = np.random.default_rng(7)
    strange = _strange(own[rng.permutation(len(own))[: max(windows, len(own) // len(languages))]], rng)
    own, labels = np.concatenate([own, strange]), np.concatenate([labels, np.full(len(strange), len(languages))])
    tagger = ByteTagger(len(languages) + 1)
    tagger.train(own, _LETTER_BYTES[own], labels, passes=max(2, 25_000 // len(own)))
    return LanguageModel(languages, tagger)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` as a struct column ``doc``, with ``lang_pred`` and ``score``."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [x for i in range(0, len(batch), 500) for x in model.predict(batch.slice(i, 500).to_pylist())]
            names, scores = [x[0] for x in found], [x[1] for x in found]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("doc"), predict("text").alias("found"))
    return found.select("doc", "found.lang_pred", "found.score")


def held_out() -> Column:
    """Documents that a model is tested on: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def keep_known_languages(docs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """``docs`` without the texts that have no letters or are unlike every language of the labelled ones.

    A text stays if the network finds ``min_share`` of it in labelled languages, so one
    in several languages does too. Without labels every text with letters stays.
    """
    model = train_language_model(docs)

    @F.arrow_udf("boolean")
    def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for i in range(0, len(batch), 500):
                texts = batch.slice(i, 500).to_pylist()
                if model.languages:
                    found += (model.shares(texts)[:, :-1].sum(axis=1) >= min_share).tolist()
                else:
                    found += [bool(text and _letter(text)) for text in texts]
            yield pa.array(found, pa.bool_())

    return docs.filter(known("text"))


def predict_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.filter(~held_out()))
    found = predict_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")
