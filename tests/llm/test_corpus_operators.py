"""Corpus operators on small rows, odd ones included, against brute force, round trips and held-out rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from topup_analytics.llm import components, fingerprints, language, language_model, log_bilinear, main_text, mixing
from topup_analytics.llm import near_duplicates, neighbours, packing, records, sharding, shingles
from topup_analytics.llm.page_blocks import page_blocks
from topup_analytics.llm.tokens import WordEncoder

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def _texts(count: int) -> list[str]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.choice([3, 5, 40, 90]))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, null and empty texts, a very long one, and a column that clashes."""
    texts = _texts(40)
    near = [t.rsplit(" ", 1)[0] + f" new{i}" for i, t in enumerate(texts[:12])]
    odd = [None, "", "  \n ", "x", texts[5] * 300, "Ünï çodé 日本語 テキスト", "a  b\n\n c \n"]
    rows = [(i, t, "en" if i % 2 else "xx", f"s{i % 3}", "kept") for i, t in enumerate([*texts, *texts[:6], *near, *odd])]
    rows += [rows[3], rows[3], (None, "no id at all here", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _shingles(text: str | None, n: int) -> set:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.filter("doc_id is not null").distinct().collect()
    sets = {r.doc_id: _shingles(r.text, 4) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(docs, words=4).filter("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert len(found) == docs.filter("doc_id is not null").count()


def test_drop_near_duplicates_keeps_one_of_each_group_and_all_columns(docs, empty):
    kept = near_duplicates.drop_near_duplicates(docs, words=4)
    groups = {r.component_id for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_register_estimate_is_near_the_true_similarity():
    rng = np.random.default_rng(0)
    values = np.unique(rng.integers(0, 2**63, 6000).astype(np.uint64) * np.uint64(2))
    a, b = values[:4000], values[1000:5000]
    near, _ = near_duplicates.estimate(near_duplicates.registers(a), near_duplicates.registers(b))
    assert abs(near - 0.6) < 0.15


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 120)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in root.items() if any(a != b and n in (a, b) for a, b in links)}


def test_fingerprints_follow_shared_passages():
    base, other = (" ".join(_texts(400)[k::2]) for k in (0, 1))
    half = len(base) // 2
    rows = fingerprints.fingerprints(pa.array([base, base, "shift " + base[:half] + other[:half], other, "", None, "aaaa" * 50]))
    assert (rows[0] == rows[1]).all() and not rows[4].any() and not rows[5].any()
    assert 0.3 < fingerprints.likeness(rows[0], rows[2]) < 0.7
    assert fingerprints.likeness(rows[0], rows[3]) < 0.2


def test_next_text_in_id_order(docs, empty):
    def pairs(ids, texts, nexts):
        return pa.RecordBatch.from_pydict({"text": texts, "after": nexts})

    found = fingerprints.with_next_text(docs, pairs, "text string, after string", part_bytes=5000).collect()
    rows = sorted(((r.doc_id if r.doc_id is not None else -1), r.text or "") for r in docs.collect())
    texts = [t for _, t in rows]
    assert sorted((r.text, r.after) for r in found) == sorted(zip(texts, texts[1:] + texts[:1]))
    assert fingerprints.with_next_text(empty, pairs, "text string, after string").count() == 0


def test_next_text_is_compared_with_the_text_itself(spark, tmp_path):
    base, other = (" ".join(_texts(400)[k::2])[:4000] for k in (0, 1))
    rows = [(0, base), (1, other), (2, other), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits_job(spark, str(tmp_path)).collect()}
    own = fingerprints.fingerprints(pa.array([text for _, text in rows]))
    assert [found[i].near_next for i in range(4)] == [fingerprints.likeness(own[i], own[(i + 1) % 4]) for i in range(4)]
    assert found[0].near_next < 0.2 and found[1].near_next == 1 and found[2].near_next == found[3].near_next == 0


def test_shards_have_equal_bytes_and_gapless_slots(docs, empty):
    rows = sharding.shard_documents(docs.filter("length(text) < 1000 or text is null"), shards=4, tolerance=0.05).collect()
    by_shard = {k: list(g) for k, g in itertools.groupby(sorted(rows, key=lambda r: r.shard), lambda r: r.shard)}
    totals = [sum(r["size"] for r in g) for g in by_shard.values()]
    assert len(totals) == 4 and max(totals) - min(totals) < 1500
    assert all(sorted(r.slot for r in g) == list(range(len(g))) for g in by_shard.values())
    assert sharding.shard_documents(empty).count() == 0


def test_encoder_equals_plain_tokenization(tokenizer):
    texts = ["", " a", "a  b   c", "it's 's <|endoftext|>", "a\n \n b\t\tc  ", "日本 語 x\x00y \x01", *_texts(30)]
    for path in (tokenizer, tokenizer.replace("byte_bpe_50k", "word_bpe_49k")):
        encoder = WordEncoder(path)
        plain = [encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == plain


def test_records_round_trip_in_any_order(docs, empty, tokenizer, tmp_path):
    folder = f"file://{tmp_path}/records"
    files = records.write_records(docs, folder, tokenizer, file_bytes=20_000)
    found = records.read_records(files, folder).orderBy("start").collect()
    encoder = WordEncoder(tokenizer)
    rows = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())
    plain = [encoder.encode([text])[0] + b"\0\0\0\0" for _, text in rows]
    assert [bytes(r.ids) for r in found] == plain
    assert [r.start for r in found] == [0, *itertools.accumulate(len(p) // 4 for p in plain)][:-1]
    first = records.RecordFile(folder, "part-000000")
    assert [first[i][0] for i in reversed(range(len(first)))] == [i for i, _ in first][::-1]
    assert records.write_records(empty, folder + "-none", tokenizer).count() == 0


def test_damaged_record_is_noticed(docs, tokenizer, tmp_path):
    records.write_records(docs.limit(1), str(tmp_path / "r"), tokenizer).collect()
    path = tmp_path / "r" / "part-000000"
    data = bytearray(path.read_bytes())
    data[-6] ^= 1
    path.write_bytes(data)
    with pytest.raises(ValueError):
        list(records.RecordFile(str(tmp_path / "r"), "part-000000"))


def test_packing_places_every_token_once(docs, empty, tokenizer):
    rows = packing.pack_documents(docs, tokenizer, window=128).collect()
    encoder = WordEncoder(tokenizer)
    ids = {r.doc_id: encoder.encode([r.text or ""])[0] + b"\1\0\0\0" for r in docs.collect()}
    assert all(zlib.crc32(ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32 for r in rows)
    assert sum(r.length for r in rows) == sum(len(ids[r.doc_id]) // 4 for r in docs.collect())
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 128
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(3).integers(1, 60, 500)
    places, offsets = packing.best_fit(lengths, 60)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(60 - lengths[i])
    assert places.max() + 1 == len(room)


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, "w " * (i % 9 + 1), None, s, None) for i in range(6000) for s in [["a", "b", "c", None][i % 4 if i % 3 else 0]]]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, targets, taken = {}, {}, {}
    for r in mixed:
        sizes[r.doc.source], targets[r.doc.source] = r.source_size, r.target
        taken[r.doc.source] = taken.get(r.doc.source, 0) + r.copies * r["size"]
        assert r.copies <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 and taken[s] == pytest.approx(targets[s], rel=0.1) for s in sizes)
    free = {s: targets[s] / w for s, w in zip(["a", "b", "c", None], [3, 1, 2, 3]) if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_language_is_learned(spark, docs, empty):
    rng = random.Random(2)
    made = {"aa": ["kor", "tuk", "wak", "okkar"], "bb": ["lima", "seli", "mile", "ali"]}
    rows = [(i, " ".join(rng.choices(made[lang], k=rng.randint(2, 30))), lang, "s", None) for i in range(400) for lang in [["aa", "bb"][i % 2]]]
    rows += [(900, None, "aa", "s", None), (901, "12 !! 7", "bb", "s", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    model = language.train_language_model(frame.filter("doc_id % 4 <> 1"))
    found = {r.doc.doc_id: r for r in language.predict_languages(frame, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows[:400])
    assert [found[i].lang_pred for i in (900, 901)] == ["und", "und"] and found[900].score == 0
    assert language.keep_known_languages(frame).count() == 400
    assert language.keep_known_languages(empty).count() == 0
    assert language.predict_languages(empty, language.train_language_model(empty)).count() == 0


def test_texts_in_several_languages_or_without_labels_are_kept(spark):
    made = {"aa": "kor tuk wak okkar", "bb": "lima seli mile ali", "cc": "zhyx vyzh xyvy"}
    rows = [(i, made[lang], lang, "s", None) for i in range(90) for lang in [["aa", "bb", "cc"][i % 3]]]
    rows += [(900, " ".join(made.values()), None, "s", None), (901, "это другой язык", None, "s", None), (902, "12 !! 7", None, "s", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id for r in language.keep_known_languages(frame).collect()} == {*range(90), 900}
    unlabelled = frame.withColumn("lang", mixing.F.lit(None).cast("string"))
    assert {r.doc_id for r in language.keep_known_languages(unlabelled).collect()} == {*range(90), 900, 901}


def test_every_position_of_a_text_is_labelled_once():
    texts = ["x", "é" * 56, "Ab " * 200, "हिन्दी " * 40]
    for text in texts:
        windows = language.text_windows(text)
        data = text.lower().encode()
        assert windows[:, language.CONTEXT : -language.CONTEXT].tobytes().rstrip(b"\0") == data
        if len(windows) > 1:
            assert (windows[1:, : language.CONTEXT] == windows[:-1, -2 * language.CONTEXT : -language.CONTEXT]).all()


def test_vowel_signs_tell_languages_of_one_script_apart(spark):
    """Made-up words of one consonant skeleton; only combining vowel signs differ."""
    rng = random.Random(3)
    made = {"aa": ["कि", "ति", "मि", "रि"], "bb": ["कु", "तु", "मु", "रु"]}
    rows = [(i, " ".join(rng.choices(made[lang], k=rng.randint(3, 40))), lang, "s", None) for i in range(300) for lang in [["aa", "bb"][i % 2]]]
    frame = spark.createDataFrame(rows, SCHEMA)
    model = language.train_language_model(frame.filter("doc_id < 200"))
    assert [lang for lang, _ in model.predict([row[1] for row in rows[200:]])] == [row[2] for row in rows[200:]]


def test_network_gradients_equal_finite_differences():
    rng = np.random.default_rng(2)
    windows, labels = rng.integers(0, 200, (6, 9)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])
    counted = language._LETTER_BYTES[windows]
    tagger = language.ByteTagger(3, hidden=4)
    tagger.weights = {name: value.astype(np.float64) for name, value in tagger.weights.items()}

    def loss() -> float:
        grid = windows.T
        found = tagger._probabilities(tagger._read("ahead", grid), tagger._read("back", grid))
        return float(-(np.log(found[:, np.arange(6), labels]) * counted.T).sum() / counted.sum())

    for name, learned in tagger._gradients(windows, counted, labels).items():
        at = np.unravel_index(np.abs(learned).argmax(), learned.shape)
        own = tagger.weights[name]
        own[at] += 1e-2
        above = loss()
        own[at] -= 2e-2
        assert (above - loss()) / 2e-2 == pytest.approx(learned[at], rel=0.02, abs=1e-4)
        own[at] += 1e-2


def test_text_scores(docs, empty):
    found = language_model.score_texts(docs, mixing.F.col("doc_id") % 5 != 0).collect()
    words = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), None] for r in docs.collect()}
    trains = [w for r in docs.collect() if r.doc_id is not None and r.doc_id % 5 for w in words[r.doc_id]]
    counts = {w: trains.count(w) for w in {w for own in words.values() for w in own}}
    size = len(set(trains))
    for r in found:
        base = sum(np.log10((counts[w] + 1) / (len(trains) + size + 1)) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(words[r.doc_id]) and r.score < 0
        assert r.n_known == sum(counts[w] > 0 for w in words[r.doc_id]) and r.train_tokens == len(trains)
    assert len(found) == docs.count()
    assert language_model.score_texts(empty, mixing.F.lit(True)).count() == 0


def test_probabilities_of_all_entries_sum_to_one_after_training():
    rng = np.random.default_rng(4)
    model = log_bilinear.LogBilinear(np.sort(rng.integers(0, 900, 150))[::-1])
    model.train(*rng.integers(0, 150, (3, 9000)))
    every = np.arange(150)
    for last, before in [(0, 0), (7, 149), (149, 3)]:
        assert np.exp(model.log(np.full(150, last), np.full(150, before), every).astype(float)).sum() == pytest.approx(1, abs=1e-5)


def test_context_makes_held_out_texts_likelier_than_counts_do(spark):
    """Made-up texts in which the word before tells most of the next."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for doc in range(1500):
        at, text = rng.randrange(200), []
        for _ in range(60):
            text.append(words[at])
            at = (7 * at + rng.randrange(3)) % 200
        rows.append((doc, " ".join(text)))
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), mixing.F.col("doc_id") % 5 != 0)
    held_out = found.filter("doc_id % 5 = 0").agg({"score": "sum", "base_score": "sum", "n_tokens": "sum"}).first()
    assert (held_out["sum(score)"] - held_out["sum(base_score)"]) / held_out["sum(n_tokens)"] > 0.3


def test_page_blocks_of_broken_markup():
    html = "<nav><a href='x>y'>Go</a></nav><article><p>One &amp; <b>two<br>three<p>a < b<script>var t='</p>'</script></article><footer>End"
    assert [text for _, text in page_blocks(html)] == ["Go", "One & two", "three", "a < b", "End"]
    assert page_blocks("") == [] and page_blocks("<p>") == []


@pytest.mark.parametrize("piece", ["<a ", "<div>x", "<script ", "<a \"", "<!", "<p class='", "</", "<div class=a><p>x</span>"])
def test_a_megabyte_of_broken_markup_is_read_in_linear_time(piece):
    """Made-up pages of one broken piece over and over."""
    started = time.process_time()
    found = page_blocks("<nav>menu</nav>" + piece * (1_000_000 // len(piece)))
    assert found[0] == (("nav",), "menu") and time.process_time() - started < 8
    if "x" in piece:
        assert "".join(text for _, text in found[1:]) == "x" * (1_000_000 // len(piece))


def test_words_tell_comments_from_the_article_in_neutral_markup(spark):
    """Made-up pages whose comments differ from the article by a few of their many words only."""
    rng = random.Random(5)

    def text(own: list[str]) -> str:
        words = [f"w{rng.randrange(60)}" for _ in range(80)] + own * 6
        rng.shuffle(words)
        return " ".join(words)

    def blocks() -> list:
        kinds = [rng.random() < 0.5 for _ in range(8)]
        return [[(("body", "div"), text(["thus", "hence"] if main else ["lol", "thx"])) for main in kinds], kinds]

    labeller = main_text.BlockLabeller()
    labeller.train([blocks() for _ in range(200)], passes=8)
    tested = [blocks() for _ in range(50)]
    found = labeller.main_blocks([page for page, _ in tested])
    assert np.mean([own.tolist() == kinds for own, (_, kinds) in zip(found, tested)]) > 0.9


def test_main_text(spark):
    texts = _texts(240)
    page = "<html><body><nav><ul><li>{0}</li></ul></nav><div class='ad'>{1}</div><article><h1>{1}</h1><p>{2}<p>{3}</article><footer>{0}</footer>"
    rows = [(i, page.format(*texts[4 * i : 4 * i + 4])) for i in range(60)] + [(60, None), (61, ""), (62, "<p></p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page.page_id: r.blocks for r in main_text.extract_main_text(pages, main_text.train_block_labeller(pages)).collect()}
    assert all(found[i] == texts[4 * i + 1 : 4 * i + 4] for i in range(60))
    assert [found[i] for i in (60, 61, 62)] == [[], [], []]


def test_main_text_keeps_repeated_rows_and_clashing_columns(spark):
    html = "<nav>menu</nav><article><p>One.</p></article>"
    pages = spark.createDataFrame([(1, html, "b", 7), (1, html, "b", 7), (None, None, None, None)], "page_id long, html string, blocks string, page int")
    found = main_text.extract_main_text(pages, main_text.BlockLabeller()).collect()
    assert sorted((r.page.page_id or 0, r.page.blocks or "", r.page.page or 0, r.blocks) for r in found) == [(0, "", 0, []), *[(1, "b", 7, ["One."])] * 2]
    none = pages.limit(0)
    assert main_text.extract_main_text(none, main_text.train_block_labeller(none)).count() == 0


def test_main_text_of_pages_without_article_elements(spark):
    texts = _texts(240)
    page = "<html><body><nav><ul><li>{0}</li></ul></nav><div class='ad'>{1}</div><div class='%s'><h1>{1}</h1><p>{2}<p>{3}</div><footer>{0}</footer>"
    for name in ("content", "c7"):
        rows = [(i, (page % name).format(*texts[4 * i : 4 * i + 4])) for i in range(60)] + [(60, None)]
        pages = spark.createDataFrame(rows, "page_id long, html string")
        labeller = main_text.train_block_labeller(pages)
        found = {r.page.page_id: r.blocks for r in main_text.extract_main_text(pages, labeller).collect()}
        assert labeller.trained == (name == "content")
        assert all(found[i] == texts[4 * i + 1 : 4 * i + 4] for i in range(60)) and found[60] == []


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[700:900] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] * 12), (None, [1.0] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, mixing.F.col("vec_id") % 20 == 0, count=10).collect()
    near = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    hits = 0
    for q in range(0, 1500, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(near[q, i], 9), i))[:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(near[q, r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 750 and {r.query_id for r in found} == set(range(0, 1500, 20))
    assert neighbours.nearest_neighbours(frame.limit(0), mixing.F.lit(True)).count() == 0


def test_neighbour_search_is_dealt_into_bounded_blocks(spark):
    assert neighbours.group_count(50_000, 200) == 32 and neighbours.group_count(8192 * 1000, 5000) == 1000
    members = spark.range(2000).selectExpr("id as vec_id", "cast(id % 7 = 0 as int) as group")
    asked = spark.range(900).selectExpr("id as vec_id", "cast(id % 3 = 0 as int) as group")
    left, right = neighbours.in_blocks(members, asked, 2, block=100)
    keys = ["group", "block", "part"]
    assert all(side.groupBy(*keys).count().agg({"count": "max"}).first()[0] < 160 for side in (left, right))
    pairs = left.join(right.withColumnRenamed("vec_id", "query_id"), keys).select("vec_id", "query_id")
    wanted = members.join(asked.withColumnRenamed("vec_id", "query_id"), "group").count()
    assert pairs.count() == pairs.distinct().count() == wanted


def test_links_found_beside_the_hub_grow_with_the_members_of_a_block(spark):
    """Copies that share a base but differ in places of their own: many are just below the threshold to one another."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]

    def copy() -> str:
        own = list(words)
        for at in rng.sample(range(400), 11):
            own[at] = f"x{rng.random()}"
        return " ".join(own)

    rows = [(i, copy()) for i in range(120)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4)
    sets, root = {i: _shingles(t, 4) for i, t in rows}, {i: i for i, _ in rows}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: find(i) for i in root}


def test_word_hashes_do_not_depend_on_where_a_text_is_cut():
    long_word = "x" * 600_000
    texts = ["a b", long_word + " tail " + "word " * 60_000 + long_word]
    together = list(shingles.shingle_sets(pa.array(texts), 1))
    assert together[1].tolist() == sorted({int(next(iter(s))) for w in (long_word, "tail", "word") for s in [list(shingles.shingle_sets(pa.array([w]), 1))[0]]})
    assert together[0].tolist() == next(shingles.shingle_sets(pa.array(["A  b"]), 1)).tolist()
