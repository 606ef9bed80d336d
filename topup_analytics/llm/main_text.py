"""Main text of web pages: a bidirectional LSTM labels every block from the whole page's context.

Each block is read as the hashed names on its path, its hashed words and its
length. The network learns from pages that name their parts: blocks inside an
``article`` or ``main`` element, or one of such a class, count as main text unless
a menu, form, advert, comment section or the like encloses them. During training, part names are
swapped for neutral ones and stray parts are put in, so the network also has to
go by order, length and words. If no page names its main part, all blocks outside
such side parts count as main text.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup_analytics.llm.adam import Adam
from topup_analytics.llm.page_blocks import page_blocks
from topup_analytics.llm.storage import read_table

# Pages that the network learns from, drawn by a hash of their html.
TRAINING_PAGES = 400

HIDDEN = 16
PATH_NAMES, WORDS = 1024, 1024  # hash buckets
_TOGETHER = 1 << 17  # names and words whose weights are added up at a time

_MAIN = frozenset(["article", "main", ".main", ".article", ".content", ".post"])
_SIDE_ELEMENTS = frozenset("nav header footer aside form menu button dialog head".split())
_SIDE_NAMES = re.compile(
    r"\.(.*[-_])?(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|header|footer|sidebar|side|widget|breadcrumbs?"
    r"|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|login|search)([-_].*)?"
)
# Parts of pages that are put into training pages.
_STRAY = [
    ("div", ".comments"), ("section", ".comment"), ("div", ".sidebar"), ("aside",), ("div", ".advert"), ("div", ".ad"), ("form",),
    ("div", ".cookie-notice"), ("div", ".notice"), ("div", ".menu"), ("nav", "ul", "li"), ("header",), ("footer",), ("div", ".related"),
    ("div", ".share"), ("div", ".newsletter"), ("ul", ".nav", "li"), ("div", ".banner"), ("div", ".popup"), ("div", ".footer"),
]


def named_label(path: Sequence[str]) -> bool | None:
    """Whether the names on a path mark a block as main text; None if they say nothing."""
    if any(n in _SIDE_ELEMENTS or _SIDE_NAMES.fullmatch(n) for n in path):
        return False
    return True if any(n in _MAIN for n in path) else None


def _bucket(text: str, buckets: int) -> int:
    return zlib.crc32(text.encode()) % buckets


class BlockLabeller:
    """Two LSTMs read the blocks of a page in either direction; both states label a block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float = HIDDEN**-0.5) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {"out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in ("ahead", "back"):
            # What names, words and length add to the input, forget and output gates and the candidate.
            self.weights[f"{side}_input"] = normal(PATH_NAMES + WORDS + 2, 4 * HIDDEN)
            self.weights[f"{side}_state"] = normal(HIDDEN, 4 * HIDDEN)
        self.trained = False

    def features(self, blocks: Sequence[tuple[tuple[str, ...], str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block number, feature number and weight of everything that is known of the blocks."""
        rows, columns, values = [], [], []
        for i, (path, text) in enumerate(blocks):
            names = [_bucket(n, PATH_NAMES) for n in path]
            words = text.split(" ")
            some = [PATH_NAMES + zlib.crc32(w.encode()) % WORDS for w in words]
            weights = [0.3 / len(words)] * len(words)
            if len(some) > WORDS:
                counts = Counter(some)
                some, weights = list(counts), [0.3 * n / len(words) for n in counts.values()]
            columns += [*names, *some, PATH_NAMES + WORDS, PATH_NAMES + WORDS + 1]
            values += [1.0] * len(names) + weights + [np.log1p(len(words)) / 4, float(text[-1] in ".!?")]
            rows += [i] * (len(names) + len(some) + 2)
        return np.array(rows, np.int64), np.array(columns, np.int64), np.array(values, np.float32)

    def _inputs(self, side: str, columns: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What each block adds to the gates; its features start at ``first``."""
        found = np.empty((len(first), 4 * HIDDEN), np.float32)
        cuts = np.unique([*np.searchsorted(first, np.arange(0, len(columns), _TOGETHER)), len(first)])
        ends = np.append(first, len(columns))
        for a, b in itertools.pairwise(cuts):
            some = slice(ends[a], ends[b])
            found[a:b] = np.add.reduceat(self.weights[f"{side}_input"][columns[some]] * values[some, None], first[a:b] - ends[a])
        return found

    def _read(self, side: str, inputs: np.ndarray, inside: np.ndarray, trace: list | None = None) -> np.ndarray:
        h = c = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, turn = np.zeros((*inputs.shape[:2], HIDDEN), np.float32), self.weights[f"{side}_state"]
        for t in range(len(inputs)) if side == "ahead" else reversed(range(len(inputs))):
            x = inputs[t] + h @ turn
            gates = 0.5 * np.tanh(0.5 * x[:, : 3 * HIDDEN]) + 0.5
            add, keep, show = np.split(gates, 3, axis=1)
            new, live = np.tanh(x[:, 3 * HIDDEN :]), inside[t][:, None]
            cell = keep * c + add * new
            seen = np.tanh(cell)
            if trace is not None:
                trace.append((t, h, c, add, keep, show, new, seen, live))
            h, c = np.where(live, show * seen, h), np.where(live, cell, c)
            states[t] = h
        return states

    def _forward(self, pages: list, traces: dict[str, list] | None = None):
        """Main-text probabilities by position and page, and what led to them."""
        lengths = np.array([n for n, _ in pages])
        inside = np.arange(lengths.max())[:, None] < lengths
        place = np.concatenate([f[0] * len(pages) + i for i, (_, f) in enumerate(pages)])
        columns, values = (np.concatenate([f[k] for _, f in pages]) for k in (1, 2))
        order = np.argsort(place, kind="stable")
        place, columns, values = place[order], columns[order], values[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        states = {}
        for side in ("ahead", "back"):
            inputs = np.zeros((inside.size, 4 * HIDDEN), np.float32)
            inputs[place[first]] = self._inputs(side, columns, values, first)
            states[side] = self._read(side, inputs.reshape(*inside.shape, -1), inside, traces and traces[side])
        both = np.concatenate([states["ahead"], states["back"]], axis=2)
        main = 0.5 * np.tanh(0.5 * (both @ self.weights["out"] + self.weights["bias"])) + 0.5
        return main, both, inside, (place, columns, values)

    def _gradients(self, pages: list, labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        traces: dict[str, list] = {"ahead": [()], "back": [()]}
        main, both, inside, (place, columns, values) = self._forward(pages, traces)
        wanted = np.zeros_like(main)
        for i, own in enumerate(labels):
            wanted[: len(own), i] = own
        error = (main - wanted) * inside / np.float32(inside.sum())
        found = {"out": np.einsum("tbh,tb->h", both, error), "bias": error.sum(keepdims=True)[0]}
        for k, (side, trace) in enumerate(traces.items()):
            turn = self.weights[f"{side}_state"]
            turns, inputs = np.zeros_like(turn), np.zeros((*inside.shape, 4 * HIDDEN), np.float32)
            to_states = error[:, :, None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
            d_h = d_c = np.zeros((inside.shape[1], HIDDEN), np.float32)
            for t, h, c, add, keep, show, new, seen, live in reversed(trace[1:]):
                total = to_states[t] + d_h
                here = np.where(live, total, 0)
                cell = np.where(live, d_c, 0) + here * show * (1 - seen * seen)
                gates = [cell * new * add * (1 - add), cell * c * keep * (1 - keep), here * seen * show * (1 - show)]
                inputs[t] = np.concatenate([*gates, cell * add * (1 - new * new)], axis=1)
                turns += h.T @ inputs[t]
                d_h = np.where(live, inputs[t] @ turn.T, total)
                d_c = np.where(live, cell * keep, d_c)
            learned = np.zeros_like(self.weights[f"{side}_input"])
            np.add.at(learned, columns, inputs.reshape(-1, 4 * HIDDEN)[place] * values[:, None])
            found[f"{side}_state"], found[f"{side}_input"] = turns, learned
        return found

    def train(self, pages: list, passes: int = 4, batch: int = 16, rate: float = 0.02) -> None:
        """Fit to pages given as blocks and labels, with Adam and changed part names."""
        self.trained = True
        rng, adam = np.random.default_rng(1), Adam(self.weights, rate, passes * -(-len(pages) // batch))
        for _ in range(passes):
            changed = [_changed(*pages[i], rng) for i in rng.permutation(len(pages))]
            changed.sort(key=lambda page: len(page[0]) // 16)
            batches = [changed[i : i + batch] for i in range(0, len(changed), batch)]
            for i in rng.permutation(len(batches)):
                read = [(len(blocks), self.features(blocks)) for blocks, _ in batches[i]]
                adam.update(self._gradients(read, [np.array(labels, np.float32) for _, labels in batches[i]]))

    def main_blocks(self, pages: Sequence[Sequence[tuple[tuple[str, ...], str]]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text; before training, all that no side part encloses."""
        if not self.trained:
            return [np.array([named_label(path) is not False for path, _ in blocks], bool) for blocks in pages]
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        at = 0
        while at < len(order):
            # Pages of like length, about 8,000 blocks at a time.
            some = order[at : at + max(1, 8000 // len(pages[order[min(at + 127, len(order) - 1)]]))]
            main = self._forward([(len(pages[i]), self.features(pages[i])) for i in some])[0]
            for k, i in enumerate(some):
                found[i] = main[: len(pages[i]), k] > 0.5
            at += len(some)
        return found


def _changed(blocks: list, labels: list[bool], rng: np.random.Generator) -> tuple[list, list[bool]]:
    """A training page with stray parts put in and, at times, its main element named neutrally."""
    blocks, labels = list(blocks), list(labels)
    for _ in range(rng.integers(0, 4)):
        at, text = int(rng.integers(0, len(blocks) + 1)), blocks[int(rng.integers(0, len(blocks)))][1]
        around = blocks[at - 1][0][:3] if at and rng.random() < 0.5 else ("html", "body")
        part = [((*around, *_STRAY[rng.integers(0, len(_STRAY))]), text)] * int(rng.integers(1, 4))
        blocks[at:at], labels[at:at] = part, [False] * len(part)
    if rng.random() < 0.3:
        other = [("div",), ("main",), ("div", ".content"), ("div", ".post"), ("section",)][rng.integers(0, 5)]
        blocks = [(tuple(x for n in path for x in (other if n in ("article", "main") else (n,))), text) for path, text in blocks]
    return blocks, labels


def train_block_labeller(pages: DataFrame, count: int = TRAINING_PAGES) -> BlockLabeller:
    """Learn from up to ``count`` of ``pages(html)`` that name their main part.

    More pages are read until about so many are found or none is left.
    """

    @F.arrow_udf("boolean")
    def names_main(htmls: pa.Array) -> pa.Array:
        return pa.array([any(named_label(path) for path, _ in page_blocks(html or "")) for html in htmls.to_pylist()], pa.bool_())

    share = count / max(1, pages.count())
    draw = F.pmod(F.xxhash64("html"), F.lit(1 << 40)) / float(1 << 40)
    while True:
        named = pages.filter(draw < share).select("html", draw.alias("draw")).filter(names_main("html"))
        drawn = [page_blocks(row.html) for row in named.orderBy("draw", "html").limit(count).collect()]
        if share >= 1 or len(drawn) >= count / 2:
            break
        share *= 8
    labeller = BlockLabeller()
    examples = sorted((blocks, [bool(named_label(path)) for path, _ in blocks]) for blocks in drawn)
    if examples:
        labeller.train(examples, passes=max(4, 1600 // len(examples)))
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``pages`` as a struct column ``page``, with ``blocks``, the main text's blocks in page order.

    Null and empty pages, and pages without text, have no blocks.
    """

    @F.arrow_udf("array<string>")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for i in range(0, len(batch), 256):
                read = [page_blocks(html or "") for html in batch.slice(i, 256).to_pylist()]
                for blocks, main in zip(read, labeller.main_blocks(read)):
                    texts.append([text for (_, text), own in zip(blocks, main) if own])
            yield pa.array(texts, pa.list_(pa.string()))

    return pages.select(F.struct("*").alias("page"), extract("html").alias("blocks"))


def extract_main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    text = F.array_join("blocks", " ")
    found = extract_main_text(pages, train_block_labeller(pages)).select("page.page_id", "page.url", text.alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
