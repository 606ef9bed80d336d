"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes, so arrays stay small whatever the batch.
RUN_BYTES = 2 << 20

_U64 = np.uint64
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def _byte_codes() -> np.ndarray:
    """A random value per byte; capitals share that of their small letters, white space has 0."""
    codes = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
    codes[65:91] = codes[97:123]
    codes[_SPACES] = 0
    return codes


_CODES = _byte_codes()
_BASE = 0x100000001B3  # odd, so its powers have inverses modulo 2**64
_PIECE = 1 << 18  # bytes that are hashed at a time


def _powers(base: int) -> np.ndarray:
    found = np.full(_PIECE, base, _U64)
    found[0] = 1
    return np.cumprod(found)


_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS, _UNDO = _powers(_BASE), _powers(_INVERSE)


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts and the offsets between them, in runs of about ``run_bytes``."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash per word, the place of its first byte, and the number of words before each text (and in all)."""
    inside = (_CODES != 0)[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    starts[begins] = inside[begins]
    starts = np.flatnonzero(starts)
    words = np.zeros(len(starts), _U64)
    # A word's hash is the sum of its codes times powers of the base that rise from 1 at its first byte.
    for at in range(0, len(data), _PIECE):
        codes = _CODES[data[at : at + _PIECE]] * _POWERS[: len(data) - at]
        a, b = np.searchsorted(starts, [at, at + _PIECE])
        if a:  # the rest of a word that began in an earlier piece
            rest = codes[: starts[a] - at if a < b else None].sum(keepdims=True)
            words[a - 1 : a] += rest * _U64(pow(_BASE, at - int(starts[a - 1]), 1 << 64))
        if a < b:
            words[a:b] = np.add.reduceat(codes, starts[a:b] - at) * _UNDO[starts[a:b] - at]
    return mix(words), starts, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``length`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    turns = mix(np.arange(1, length + 1, dtype=_U64)) | _U64(1)
    for data, offsets in text_runs(texts):
        words, _, before = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(words) - length + 1), _U64)
        for k in range(length):
            rolled += words[k : k + len(rolled)] * turns[k]
        rolled = mix(rolled)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= length:
                yield np.unique(rolled[a : b - length + 1])
            elif b > a:
                yield mix((words[a:b] * turns[: b - a]).sum(keepdims=True) + _U64(b - a))
            else:
                yield words[:0]
