"""Whitening, centroid clusters and chat texts against brute force and round trips.

All vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from topup_analytics.llm import centroids, chat, singular, vectors, whitening

VECTOR_ROWS = "vec_id long, embedding array<float>, cluster string, n string"


@pytest.fixture(scope="module")
def embeddings():
    """Vectors of 64 entries around a few points, with copies, and rows that cannot be used."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(5, 64))
    good = [(points[i % 5] + 0.3 * rng.normal(size=64)).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, v, "x", "y") for i, v in enumerate([*good, *good[:20]])]
    rows += [rows[7], rows[7]]
    nan, infinite = [*good[0][:-1], float("nan")], [float("inf"), *good[0][1:]]
    return rows + [(400 + i, v, None, None) for i, v in enumerate([None, [], [None, *good[0][1:]], nan, infinite, [1.0, 2.0]])]


def _scaled(rows: list[tuple]) -> tuple[list[int], np.ndarray]:
    good = [r for r in rows if r[1] and len(r[1]) == 64 and None not in r[1] and np.isfinite(r[1]).all()]
    return [r[0] for r in good], np.floor(1024 * np.array([r[1] for r in good], np.float64)).astype(np.int64)


@pytest.mark.parametrize("kind", ["random", "graded", "low rank", "repeated", "zero", "single"])
def test_singular_pairs_solve_the_eigenproblem(kind):
    rng = np.random.default_rng(2)
    matrix = {
        "random": rng.normal(size=(40, 40)),
        "graded": rng.normal(size=(30, 30)) * 10.0 ** -np.arange(30),
        "low rank": rng.normal(size=(20, 3)) @ rng.normal(size=(3, 20)),
        "repeated": np.linalg.qr(rng.normal(size=(12, 12)))[0] * 3,
        "zero": np.zeros((4, 4)),
        "single": np.array([[2.0]]),
    }[kind]
    values, rows = singular.right_singular_pairs(matrix, 6)
    scale = max(values[0], 1e-300)
    assert np.allclose(values / scale, np.linalg.svd(matrix, compute_uv=False) ** 2 / scale, atol=1e-13)
    assert np.allclose(rows @ rows.T, np.eye(len(rows)), atol=1e-13)
    assert np.allclose(matrix.T @ matrix @ rows.T / scale, rows.T * values[: len(rows)] / scale, atol=1e-13)


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark, embeddings):
    table = spark.createDataFrame(embeddings, VECTOR_ROWS).repartition(7)
    found = sorted(whitening.whiten(table).collect(), key=lambda r: r.vec_id)
    ids, x = _scaled(embeddings)
    order = np.argsort(ids, kind="stable")
    assert [r.vec_id for r in found] == [ids[i] for i in order]
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))[order]
    got = np.array([r.whitened for r in found])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-10)
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)[order]
    assert [r.deviation for r in found] == deviation.tolist() and {r.n for r in found} == {len(x)}
    assert np.allclose(found[0].explained, values[::-1][:8] / values.sum(), rtol=1e-10)
    assert found[0].identity_error < 1e-12


def test_whitening_of_tables_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")).collect()
    assert len(same) == 2 and same[0].deviation == 0 and same[0].identity_error == 0 and np.isnan(same[0].whitened).all()
    flat = [(i, [float(i % 4), 5.0]) for i in range(8)]
    flat = whitening.whiten(spark.createDataFrame(flat, "vec_id long, embedding array<double>")).collect()
    assert all(abs(r.whitened[0]) < 2 and np.isnan(r.whitened[1]) for r in flat) and list(flat[0].explained) == [1.0, 0.0]


def test_sums_of_squares_stay_exact_beyond_float_precision():
    rows = np.array([[3, -4], [1 << 30, (1 << 30) + 1], [1 << 40, 1]])
    assert vectors.squared_lengths(rows).tolist() == [25, (1 << 60) + ((1 << 30) + 1) ** 2, vectors.LARGEST_LONG]


def _clusters(ids: list[int], x: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centres = x[order[:k]]
    for step in range(rounds + 1):
        distance = ((x[:, None] - centres) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < rounds:
            centres = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return nearest, distance.min(axis=1), centres


@pytest.mark.parametrize("take", [None, 3, 0])
def test_clusters_equal_brute_force(spark, embeddings, take):
    rows = embeddings[:take]
    found, centres = centroids.cluster_vectors(spark.createDataFrame(rows, VECTOR_ROWS).repartition(5))
    got = sorted((r.vec_id, r.cluster, r.distance) for r in found.collect())
    if take == 0:
        assert got == [] and len(centres) == 0
        return
    ids, x = _scaled(rows)
    nearest, distance, expected = _clusters(ids, x, 8, 10)
    assert got == sorted(zip(ids, nearest.tolist(), distance.tolist()))
    assert centres.tolist() == expected.tolist()


def test_bounds_keep_the_nearest_centroid_and_rule_out_others(embeddings):
    _, x = _scaled(embeddings)
    centres = x[:40:5]
    simplex = centroids.PivotSimplex(np.vstack([centres, centres[:2], x[41:45]]))
    possible = centroids.possible_centroids(simplex.apexes(x), simplex.apexes(centres + 3))
    distance = ((x[:, None] - centres - 3) ** 2).sum(axis=2)
    assert possible[distance == distance.min(axis=1, keepdims=True)].all()
    assert possible.mean() < 0.5


def _turns(*turns: tuple[str, str]) -> list[dict]:
    return [{"role": role, "text": text} for role, text in turns]


def test_records_of_all_layouts_become_turns(spark):
    schema = (
        "conv_id long, messages array<struct<role:string,content:string,id:int>>, conversations array<struct<from:string,value:string>>,"
        " instruction string, input string, output string, prompt string, response string, completion string, system string, turns int, text string"
    )
    names = [f.split(" ")[0] for f in "conv_id messages conversations instruction input output prompt response completion system turns text".split()]
    records = [
        ({"messages": [("user", "hi", 1), ("assistant", None, 2), (None, "x", 3)]}, "messages", _turns(("user", "hi"), ("assistant", ""), ("", "x"))),
        ({"messages": []}, "messages", []),
        ({"conversations": [("human", "hi"), ("gpt", "ho"), ("tool", "1")]}, "shared chat", _turns(("user", "hi"), ("assistant", "ho"), ("tool", "1"))),
        ({"instruction": "add", "input": "1 2", "output": "3"}, "instruction", _turns(("user", "add\n\n1 2"), ("assistant", "3"))),
        ({"instruction": "go", "turns": 7, "text": "extra"}, "instruction", _turns(("user", "go"))),
        ({"system": "be kind", "prompt": "a", "response": "b"}, "response", _turns(("system", "be kind"), ("user", "a"), ("assistant", "b"))),
        ({"prompt": "a", "completion": ""}, "completion", _turns(("user", "a"), ("assistant", ""))),
        ({"prompt": "a", "messages": []}, None, None),
        ({"text": "only extra"}, None, None),
    ]
    rows = [tuple({"conv_id": i, **record}.get(n) for n in names) for i, (record, _, _) in enumerate(records)]
    found = chat.canonical_turns(spark.createDataFrame(rows, schema)).orderBy("conv_id").collect()
    assert [(r.layout, r.turns and [t.asDict() for t in r.turns]) if r.turns != [] else (r.layout, []) for r in found] == [(layout, turns) for _, layout, turns in records]


def test_any_text_survives_formatting(spark):
    rng = random.Random(3)
    pieces = ["<", "|", "<|", "|>", "im_end", "<|im_end|>", "<|im_start|>", "assistant", "\n", "<||", "line", "<|line|>", " ", "ü", "日", " ", ""]
    roles = ["user", "assistant", "a\nb", "<|im_start|>", None]
    rows = [(c, t, rng.choice(roles), "".join(rng.choices(pieces, k=rng.randint(0, 9)))) for c in range(60) for t in range(4)]
    rows += [(60, None, "assistant", "no number"), (60, 2, "assistant", None), (60, 1, "user", "x" * 300_000), (60, 1, "user", "x" * 300_000)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).cache()
    text = chat.whole_text(formatted["segments"])
    found = formatted.select("conv_id", text.alias("text"), chat.read_turns(text).alias("turns"), chat.learned_text(formatted["segments"]).alias("learned"))
    assert found.count() == 61
    for row in found.collect():
        own = sorted((r for r in rows if r[0] == row.conv_id), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = [(r[2] or "", r[3] or "") for r in own]
        assert [(t.role, t.text) for t in row.turns] == turns
        assert row.learned == "".join(t for role, t in turns if role == "assistant")
        assert row.text.count("<|im_end|>") == row.text.count("<|im_start|>") == len(turns)


def test_formatting_an_empty_table_gives_an_empty_result(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_conversations(chat.format_conversations(rows)).count() == 0
