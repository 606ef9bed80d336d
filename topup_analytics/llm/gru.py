"""A bidirectional gated recurrent network that labels every byte of a window of text, in numpy."""

from __future__ import annotations

import numpy as np

from topup_analytics.llm.adam import Adam


class ByteTagger:
    """Reads a window's bytes forwards and backwards; both states at a byte give its label probabilities.

    Windows are rows of equal length; byte 0 stands where a text has not begun or has ended.
    """

    def __init__(self, labels: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        # For each direction: what a byte adds to the gates and the candidate, and what the state adds.
        self.weights = {f"{side}_{name}": value for side in ("ahead", "back") for name, value in (
            ("input", normal(256, 3 * hidden)), ("state", normal(hidden, 3 * hidden)), ("out", normal(hidden, labels)))}
        self.weights["bias"] = np.zeros(labels, np.float32)

    def _read(self, side: str, grid: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The state after each byte of ``grid`` (by position and window), in reading order of ``side``."""
        h, n = np.zeros((grid.shape[1], self.hidden), np.float32), self.hidden
        # A gate is a sigmoid, taken here as a tanh of half its sum.
        half = np.repeat(np.float32([0.5, 0.5, 1]), n)
        added, turn = self.weights[f"{side}_input"] * half, self.weights[f"{side}_state"] * half
        states = np.empty((*grid.shape, n), np.float32)
        for t in range(len(grid)) if side == "ahead" else reversed(range(len(grid))):
            x, u = added.take(grid[t], axis=0), h @ turn
            gates = x[:, : 2 * n] + u[:, : 2 * n]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:, :n], gates[:, n:]
            new = reset * u[:, 2 * n :]
            new += x[:, 2 * n :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((t, h, keep, reset, new, u[:, 2 * n :]))
            states[t] = h = new + keep * (h - new)
        return states

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        scores = ahead @ self.weights["ahead_out"] + back @ self.weights["back_out"] + self.weights["bias"]
        # Far apart as they are at these bounds, scores beyond them would change nothing.
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= scores @ np.ones((scores.shape[-1], 1), np.float32)
        return scores

    def pooled(self, windows: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """For each window the label probabilities summed over its ``counted`` bytes."""
        grid = np.ascontiguousarray(windows.T)
        found = self._probabilities(self._read("ahead", grid), self._read("back", grid))
        return np.einsum("tbl,bt->bl", found, counted.astype(np.float32))

    def _gradients(self, windows: np.ndarray, counted: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all counted bytes."""
        grid = np.ascontiguousarray(windows.T)
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = {side: self._read(side, grid, trace) for side, trace in traces.items()}
        error = self._probabilities(states["ahead"], states["back"])
        error[:, np.arange(len(labels)), labels] -= 1
        error *= counted.T[:, :, None] / np.float32(max(1, counted.sum()))
        found, n = {"bias": error.sum(axis=(0, 1))}, self.hidden
        order = np.argsort(grid, axis=None, kind="stable")
        values, first = np.unique(grid.ravel()[order], return_index=True)
        for side, trace in traces.items():
            turn = self.weights[f"{side}_state"]
            found[f"{side}_out"] = np.einsum("tbh,tbl->hl", states[side], error)
            inputs, turns = np.empty((*grid.shape, 3 * n), np.float32), np.zeros_like(turn)
            to_states, later = error @ self.weights[f"{side}_out"].T, np.zeros((grid.shape[1], n), np.float32)
            for t, h, keep, reset, new, u in reversed(trace):
                here = to_states[t] + later
                d_new = here * (1 - keep) * (1 - new * new)
                d_keep = here * (h - new) * keep * (1 - keep)
                d_reset = d_new * u * reset * (1 - reset)
                inputs[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
                d_state = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                turns += h.T @ d_state
                later = here * keep + d_state @ turn.T
            learned = np.zeros_like(self.weights[f"{side}_input"])
            learned[values] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], first)
            found[f"{side}_input"], found[f"{side}_state"] = learned, turns
        return found

    def train(self, windows: np.ndarray, counted: np.ndarray, labels: np.ndarray, passes: int = 2, batch: int = 128, rate: float = 0.01) -> None:
        """Fit to one label per window with Adam."""
        rng = np.random.default_rng(1)
        adam = Adam(self.weights, rate, passes * -(-len(windows) // batch))
        for _ in range(passes):
            order = rng.permutation(len(windows))
            for at in range(0, len(windows), batch):
                rows = order[at : at + batch]
                adam.update(self._gradients(windows[rows], counted[rows], labels[rows]))
