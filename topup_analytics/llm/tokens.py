"""Token ids of whole texts with a public tokenizer, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

# Distinct words that a worker keeps before it starts over; about 200 bytes each.
KEPT_WORDS = 1_000_000

# A space before anything but white space always starts a new word of a byte-level tokenizer.
_WORD_START = re.compile(r" (?=\S)")

# Stands before the first word of a text, which has no space before it.
_MARK = "\0"


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, from remembered encodings of their words.

    BPE tokenizers cut a text into words before they merge symbols, so the ids
    of a text are those of its words in a row. ``spaced`` tells that a word
    keeps the space before it (byte-level BPE); otherwise spaces only separate
    words. Ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self._tokenizer = Tokenizer.from_file(path)
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.spaced = self._ids(" a") != self._ids("a")
        # Stands between words that are encoded in one go, and is a single token there.
        self._gap = "\n\n" if self.spaced else " \x01 "
        self._gap_ids = self._ids(f"a{self._gap} a")[1:-1]
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        # Unlike ``encode``, this leaves out where each token lies in the text.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words as they are after a space, or without one after the mark."""
        if self.spaced:
            odd = {w for w in words if not w or w[0] in _MARK or w[0].isspace() or w[-1].isspace() or "\n\n" in w}
            joined = [" " + w for w in words.difference(odd)]
        else:
            odd = {w for w in words if "\x01" in w}
            joined = list(words.difference(odd))
        ids = np.array(self._ids(self._gap.join(joined)), "<u4")
        gaps = np.flatnonzero(ids == self._gap_ids[0]) * 4
        if len(self._gap_ids) == 1 and len(gaps) == len(joined) - 1:
            data, starts, ends = ids.tobytes(), [0, *(gaps + 4).tolist()], [*gaps.tolist(), len(ids) * 4]
            plain = [w[1:] for w in joined] if self.spaced else joined
            self._known.update(zip(plain, map(data.__getitem__, map(slice, starts, ends))))
        else:
            odd = words
        for word in odd:
            if not self.spaced or word[:1] == _MARK:
                self._known[word] = np.array(self._ids(word.removeprefix(_MARK)), "<u4").tobytes()
            elif not word or word[0].isspace():
                self._known[word] = None  # the space before it belongs to a run of white space
            else:
                self._known[word] = np.array(self._ids(" " + word), "<u4").tobytes()

    def _learn_all(self, cut: list[list[str]]) -> None:
        words = set().union(*cut)
        new = words.difference(self._known)
        if len(self._known) + len(new) > KEPT_WORDS:
            self._known, new = {}, words
        if new:
            self._learn(new)

    def _whole(self, text: str) -> bytes:
        return np.array(self._ids(text), "<u4").tobytes()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        texts = list(texts)
        cut = [text.split(" ") for text in texts]
        if self.spaced:
            for words in cut:
                words[0] = _MARK + words[0]
        self._learn_all(cut)
        known, found = self._known.__getitem__, []
        for text, words in zip(texts, cut):
            if _MARK in text or any(s in text for s in self._specials):
                found.append(self._whole(text))
                continue
            try:
                found.append(b"".join(map(known, words)))
            except TypeError:
                words = _WORD_START.split(_MARK + text)
                found.append(b"".join([self._known.get(w) or self._whole(w[1:] if w[0] == _MARK else " " + w) for w in words]))
        return found


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> Callable[[Iterable[str]], list[bytes]]:
    """The worker's encoder for a tokenizer file, loaded once and kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path].encode
