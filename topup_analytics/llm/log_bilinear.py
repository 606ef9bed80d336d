"""A log-bilinear model over a vocabulary in two levels, trained by noise-contrastive estimation in numpy.

Entries of similar frequency form groups of about the square root of the vocabulary. The
probability of an entry is that of its group times that within the group, so normalising
costs little however large the vocabulary is.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

DIMENSIONS = 16
BATCH = 4096
GROUP_NOISE = 16  # noise groups that the examples of a batch share
WORD_NOISE = 2  # noise entries of its own group for each example
RATE = 0.05


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_softmax(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    top = scores.max(axis=1)
    return scores[np.arange(len(scores)), chosen] - top - np.log(np.exp(scores - top[:, None]).sum(axis=1))


class LogBilinear:
    """Predicts an entry from the two before it.

    The expected vector is the sum of a linear map of either vector before; a group or an
    entry scores its inner product with that, and the last column of its vector is a bias.
    """

    def __init__(self, counts: np.ndarray, seed: int = 9):
        """``counts`` of the entries, falling; they give the biases to start from and the noise."""
        rng, n = np.random.default_rng(seed), len(counts)
        self._size = isqrt(n - 1) + 1
        starts = np.arange(0, n, self._size)
        self._sums = np.concatenate([[0.0], np.cumsum(counts + 1.0)])
        in_group = np.diff(self._sums[[*starts, n]])
        self._log_group = np.log(in_group / self._sums[-1]).astype(np.float32)
        self._log_word = np.log((counts + 1.0) / np.repeat(in_group, self._size)[:n]).astype(np.float32)
        self.weights = {
            "context": rng.normal(0, 0.3, (n, DIMENSIONS)).astype(np.float32),
            "word": np.column_stack([rng.normal(0, 0.1, (n, DIMENSIONS)), self._log_word]).astype(np.float32),
            "group": np.column_stack([rng.normal(0, 0.1, (len(starts), DIMENSIONS)), self._log_group]).astype(np.float32),
            "first": np.eye(DIMENSIONS, dtype=np.float32),
            "second": 0.5 * np.eye(DIMENSIONS, dtype=np.float32),
        }
        self._seen = {name: np.full(v.shape, 1e-2, np.float32) for name, v in self.weights.items()}  # squared gradients

    def _expected(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        w = self.weights
        found = w["context"][last] @ w["first"] + w["context"][before] @ w["second"]
        return np.column_stack([found, np.ones(len(found), np.float32)])

    def train(self, last: np.ndarray, before: np.ndarray, target: np.ndarray, seed: int = 2) -> None:
        """Tell each ``target`` after ``before`` and ``last`` from noise, once."""
        rng, w, seen = np.random.default_rng(seed), self.weights, self._seen

        def step(name: str, rows: np.ndarray, gradient: np.ndarray) -> None:
            """An Adagrad step of the given rows, each of which may occur often."""
            if len(w[name]) <= 1 << 16:
                rows = rows.astype(np.uint16)  # sorted by digits, not by comparison
            order = np.argsort(rows, kind="stable")
            firsts = np.flatnonzero(np.diff(rows[order].astype(np.int64), prepend=-1))
            sums, rows = np.add.reduceat(gradient[order], firsts), rows[order][firsts]
            seen[name][rows] += sums**2
            w[name][rows] -= RATE * sums / np.sqrt(seen[name][rows])

        for at in range(0, len(target), BATCH):
            a, b, own = last[at : at + BATCH], before[at : at + BATCH], target[at : at + BATCH]
            expected, group = self._expected(a, b), own // self._size
            # How probable the true group is noise, and a noise group true; both should vanish.
            noise = (np.searchsorted(self._sums, rng.random(GROUP_NOISE) * self._sums[-1], side="right") - 1) // self._size
            offset = self._log_group + np.log(GROUP_NOISE)
            real = _sigmoid((expected * w["group"][group]).sum(axis=1) - offset[group]) - 1
            drawn = _sigmoid(expected @ w["group"][noise].T - offset[noise])
            error = real[:, None] * w["group"][group] + drawn @ w["group"][noise]
            # The same for entries within the group.
            low, high = self._sums[group * self._size], self._sums[np.minimum((group + 1) * self._size, len(self._log_word))]
            others = np.searchsorted(self._sums, low + rng.random((WORD_NOISE, len(own))) * (high - low), side="right") - 1
            words = np.vstack([own, np.minimum(others, len(self._log_word) - 1)])
            vectors = w["word"][words]
            wrong = _sigmoid(np.einsum("kbd,bd->kb", vectors, expected) - self._log_word[words] - np.float32(np.log(WORD_NOISE)))
            wrong[0] -= 1
            error = (error + np.einsum("kb,kbd->bd", wrong, vectors))[:, :-1]
            x, y = w["context"][a], w["context"][b]
            back = np.concatenate([error @ w["first"].T, error @ w["second"].T])
            step("group", np.concatenate([group, noise]), np.concatenate([real[:, None] * expected, drawn.T @ expected]))
            step("word", words.ravel(), (wrong[:, :, None] * expected).reshape(-1, DIMENSIONS + 1))
            step("first", np.arange(DIMENSIONS), x.T @ error)
            step("second", np.arange(DIMENSIONS), y.T @ error)
            step("context", np.concatenate([a, b]), back)

    def log(self, last: np.ndarray, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The normalised log-probability of each ``target`` after ``before`` and ``last``."""
        found = np.zeros(len(target), np.float32)
        for at in range(0, len(target), 1 << 16):
            own = target[at : at + (1 << 16)]
            expected, group = self._expected(last[at : at + (1 << 16)], before[at : at + (1 << 16)]), own // self._size
            logs = _log_softmax(expected @ self.weights["group"].T, group)
            order = np.argsort(group, kind="stable")
            edges = np.searchsorted(group[order], np.arange(len(self._log_group) + 1))
            for g, (a, b) in enumerate(zip(edges, edges[1:])):
                if b > a:
                    rows, first = order[a:b], g * self._size
                    logs[rows] += _log_softmax(expected[rows] @ self.weights["word"][first : first + self._size].T, own[rows] - first)
            found[at : at + (1 << 16)] = logs
        return found

    def packed(self) -> np.ndarray:
        """All that training changes, as one array that may be averaged with those of other replicas."""
        return np.concatenate([v.ravel() for part in (self.weights, self._seen) for v in part.values()])

    def unpack(self, values: np.ndarray) -> None:
        at = 0
        for part in (self.weights, self._seen):
            for name, old in part.items():
                part[name] = values[at : at + old.size].reshape(old.shape).astype(np.float32)
                at += old.size
