"""Each operator against a plain version of what it promises, on small rows made up for the tests.

The rows hold nulls, empty and long texts, repeated rows and columns whose names
operators might use themselves.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerobrief.llm import language, mixing, near_duplicates, packing, quality, repetition, secret_scan, sharding, token_files, top_scores
from aerobrief.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, size long, row long, key string, rep long, found string, n long, _id long"
KEY = "ab12" * 10  # a made-up credential


def _words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = _words(1, 200).split()
    edited = [*base[:100], "other", *base[101:]]
    return {
        1: " ".join(base), 2: " ".join(edited), 3: " ".join(base).upper(), 4: _words(4, 90), 5: "", 6: None, 7: "one two",
        8: "One  TWO", 9: "again and again " * 60, 10: _words(10, 9000), 11: f'x\ntoken = "{KEY}" é', 12: f"{KEY} and AKIA{'Z' * 16}", 13: " \n\t",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 4 else "en", None if i % 5 == 0 else f"s{i % 3}", *[None] * 7) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None, texts[1], None, None, *[1] * 2, "x", 1, "y", 1, 1)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates(docs, nothing, texts):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items() if i} == {i: {2: 1, 3: 1, 8: 7}.get(i, i) for i in texts}
    assert got[None]["component_id"] is None and got[None]["kept"]
    assert got[1]["n_shingles"] == 196 and got[7]["n_shingles"] == 1 and got[5]["n_shingles"] == got[6]["n_shingles"] == 0
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == docs.count() - 5
    assert near_duplicates.near_duplicate_groups(nothing).isEmpty()


def test_one_row_of_each_group_stays(spark):
    a, b, c = (_words(i, 50) for i in (21, 22, 23))
    rows = [(5, a), (5, a), (5, b), (3, a), (None, a), (None, c), (None, c), (8, ""), (8, ""), (9, ""), (8, None), (8, None)]
    docs = spark.createDataFrame([(*r, *[None] * 9) for r in rows], SCHEMA)
    left = Counter((r["doc_id"], r["text"]) for r in near_duplicates.drop_near_duplicates(docs).collect())
    assert left == Counter([(3, a), (5, b), (None, c), (8, ""), (9, ""), (8, None)])


def test_blocks_lose_no_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 4)
    base = _words(2, 150).split()
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:150 - i % 9]), "en", "s", *[None] * 7) for i in range(40)]
    sets = [near_duplicates.word_runs(t.encode()) for _, t, *_ in rows]
    root = near_duplicates.linked_groups(sets, np.zeros(len(sets), bool))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == root.tolist() and len(set(root.tolist())) < 40


def test_corpus_keeps_no_copies_of_four_fifths(spark):
    words = _words(7, 204).split()
    # One other word changes five of 200 runs on either side; four make 180 of 220 shared, which is 0.82.
    edited = [f"other{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words), *[None] * 9), (2, " ".join(edited), *[None] * 9)], SCHEMA)
    assert near_duplicates.drop_near_duplicates(docs, percent=85).count() == 2
    assert [r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()] == [1]


@pytest.mark.parametrize("percent", [80, 85])
def test_bands_find_pairs_at_the_limit(percent):
    assert (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.bands_for(percent) < 1e-6


def test_repetition(docs, nothing):
    got = {r["doc_id"]: r for r in repetition.repetition_report(docs).collect()}
    assert [i for i, r in sorted(got.items(), key=lambda x: x[0] or 0) if r["kept"]] == [None, 1, 2, 3, 4, 10]
    assert got[9]["n_repeat_words"] == 180 and got[6]["n_words"] == 0 and got[11]["word_chars"] == 50
    assert repetition.keep_varied(docs).columns == docs.columns and repetition.repetition_report(nothing).isEmpty()


def test_secrets(docs, nothing):
    got = {r["doc_id"]: r for r in secret_scan.secret_report(docs).collect()}
    assert got[11]["spans"] == "assign:2:51,hex:11:51" and got[12]["spans"] == "hex:0:40,access:45:65" and got[6]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[11] == 'x\ntoken = "[secret]" é' and masked[12] == "[secret] and [secret]" and masked[6] is None
    assert secret_scan.mask_secrets(docs).count() == docs.count() and secret_scan.secret_report(nothing).isEmpty()


def test_widely_copied_values_are_examples(spark):
    rows = [(i, f"token = {KEY}", "en", f"s{i}", *[None] * 7) for i in range(secret_scan.EXAMPLE_OWNERS)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r["n_live"] for r in secret_scan.secret_report(docs).collect()} == {0}
    assert {r["n_live"] for r in secret_scan.secret_report(docs.where("doc_id < 2")).collect()} == {2}


def test_mixing(spark, nothing):
    rng = random.Random(3)
    rows = [(i, _words(i, rng.randint(0, 60)), "en", ["a", "b", "c", None][min(3, i // 150)], *[None] * 7) for i in range(500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.mix_sources(docs).collect()
    taken, target = Counter(), {r["source"]: r["target"] for r in plan}
    for r in plan:
        taken[r["source"]] += r["copies"] * r["size"]
    total = sum(r["size"] for r in plan)
    assert len(plan) == 500 and abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 60 for s in target) and {r["copies"] for r in plan} <= {0, 1, 2, 3}
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)
    assert mixing.mix_sources(nothing).isEmpty()


def test_mixing_rows_without_own_ids(spark):
    rows = [(None if i % 2 else 7, _words(i, 5 + i % 40), "en", "ab"[i // 300], *[None] * 7) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.mix_sources(docs).collect()
    assert {r["copies"] for r in plan} >= {0, 1, 2}
    want, got = Counter(), Counter()
    for r in plan:
        want[r["source"], r["doc_id"], r["size"]] += r["copies"]
    for r in mixing.apply_mix(docs).collect():
        got[r["source"], r["doc_id"], len(r["text"].split())] += 1
    assert got == +want


def test_packing_holds_every_token_once(docs, nothing):
    rows = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json")).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096
    once = {}
    for r in rows:
        if r["doc_id"] not in (None, 4):
            once.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
    assert len(once) == 12
    for pieces in once.values():
        assert sum(n for _, n, _ in pieces) == pieces[0][2] and sorted(s for s, *_ in pieces)[0] == 0
    assert packing.pack_documents(nothing, _tokenizer("word_bpe_49k.json")).isEmpty()


def test_packing_fills_sequences():
    rng, packer = random.Random(5), packing.SquarePacker(64, max_open=20)
    sizes = [rng.randint(1, 90) for _ in range(3000)]
    for i, n in enumerate(sizes):
        packer.add(i, np.full(n, i, "<u4").tobytes())
    packer.close()
    assert sum(r[2] for r in packer.rows) == sum(sizes)
    assert len({r[5] for r in packer.rows}) <= sum(sizes) // 64 + 1


def test_token_files(spark, docs, nothing, texts):
    path = fresh_dir(spark, "test-tokens")
    token_files.write_tokens(docs, path, _tokenizer("byte_bpe_50k.json"))
    rows = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 4, *range(5, 14)]
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:])) and rows[0]["start"] == 0
    block = spark.read.parquet(path).orderBy("part", "block").first().asDict()
    first = token_files.document_ids(block, 1 if len(block["doc_ids"]) > 1 else 0)
    assert first[-1] == 0 and len(first) == rows[1 if len(block["doc_ids"]) > 1 else 0]["n_tokens"]
    empty = fresh_dir(spark, "test-tokens")
    token_files.write_tokens(nothing, empty, _tokenizer("byte_bpe_50k.json"))
    assert token_files.read_documents(spark, empty).isEmpty()


def test_sharding(docs, nothing):
    rows = sharding.assign_shards(docs, 3).collect()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == docs.count() and len({r["shard"] for r in rows if r["doc_id"] in (1, None)}) == 1
    assert sharding.longest_first({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
    assert sharding.assign_shards(nothing, 3).isEmpty()


def test_top_scores(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (300, None), (301, [1.0, None]), (302, [float("nan")])], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, top_scores.top_scores(table, F.col("vec_id") % 50 == 0).collect())) == want
    assert top_scores.top_scores(table.limit(0), F.col("vec_id") % 50 == 0).isEmpty()


def test_repeated_queries_get_all_places(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), *[(i, [i / 8, -i / 8]) for i in range(1, 8)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = Counter((r["rank"], r["vec_id"]) for r in top_scores.top_scores(table, F.col("vec_id") == 0).collect())
    assert got == Counter([*enumerate([7, 6, 5, 4, 3], 1), *enumerate([1, 2, 3, 4, 5], 1)])


def test_quality_of_unseen_texts(spark, nothing):
    good = [(i, _words(i, 80), "en", "s", *[None] * 7) for i in range(200)]
    bad = [(i, " ".join(w + "&&&" for w in _words(i, 80).split()), "en", "s", *[None] * 7) for i in range(200, 300)]
    docs = spark.createDataFrame([*good, *bad, (300, None, None, None, *[None] * 7)], SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality")).where("doc_id < 300")
    model = quality.train_quality_model(docs, labels.where("doc_id % 4 > 0"))
    got = {r["doc_id"]: r for r in quality.score_quality(docs, model).collect()}
    assert all(got[i]["predicted"] == (i < 200) for i in range(0, 300, 4)) and 0 <= got[300]["score"] <= 1
    untaught = quality.train_quality_model(nothing, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(docs.limit(3), untaught).collect()} == {0.5}


def test_words_are_described_by_parts_of_up_to_four():
    whole = {language._PLACES[part] for part in (" wor", "word", "ord ")}
    assert whole <= set(language.word_parts("word").tolist()) and len(language.word_parts("word")) == 6 + 5 + 4 + 3


def test_languages_of_unseen_texts(spark, nothing):
    letters = {"en": "thewasingo", "de": "derschungi", "fr": "éleauxqion", "es": "ñolasciónu"}
    rows = [(i, _words(i, 40, letters[x]), x, "s", *[None] * 7) for i, x in enumerate([*letters] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en", *[None] * 8), (901, "12 %", None, *[None] * 8)], SCHEMA)
    model = language.train_language_model(docs.where("doc_id % 5 > 0"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, model).collect()}
    assert sum(got[i] == x for i, _, x, *_ in rows if i % 5 == 0) >= 47 and got[900] == got[901] == "und"
    untaught = language.train_language_model(nothing)
    assert {r["lang_pred"] for r in language.identify_language(docs.limit(3), untaught).collect()} == {"und"}
