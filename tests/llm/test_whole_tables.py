"""The ready-to-run jobs over whole tables, against plain versions of what they promise."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aerobrief.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet").collect()


def _ids(texts, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


def test_token_files(spark, tables_dir, docs):
    rows, start, want = sorted(docs, key=lambda r: r["doc_id"]), 0, []
    for r, ids in zip(rows, _ids([r["text"] for r in rows], "byte_bpe_50k.json", 0)):
        want.append((r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_files(spark, tables_dir).collect())) == want


def test_packed_sequences(spark, tables_dir, docs):
    ids = dict(zip([r["doc_id"] for r in docs], _ids([r["text"] for r in docs], "word_bpe_49k.json", 2)))
    pieces = queries.packed_sequences(spark, tables_dir).collect()
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own = ids[p["doc_id"]]
        assert p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == zlib.crc32(own[p["start"]:p["start"] + p["length"]].tobytes())
        covered[p["doc_id"]].append((p["start"], p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for spans, size in [*((s, len(ids[i])) for i, s in covered.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at == size if size else at <= 4096
    assert covered.keys() == ids.keys()


def test_near_duplicates(spark, tables_dir, docs):
    sets, holders = {}, defaultdict(list)
    for r in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r["text"] or "")]
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
        for shingle in sets[r["doc_id"]]:
            holders[shingle].append(r["doc_id"])
    shared = Counter(pair for ids in holders.values() for pair in combinations(sorted(ids), 2))
    component = {i: i for i in sets}
    for (a, b), n in shared.items():
        if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()} if old != new else component
    got = {tuple(r)[:4] for r in queries.near_duplicates(spark, tables_dir).select("doc_id", "n_shingles", "component_id", "kept").collect()}
    assert got == {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}


KINDS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
}


def test_secrets(spark, tables_dir, docs):
    want = set()
    for r in docs:
        found = {k: [m.span() for m in re.finditer(p, r["text"] or "", f) if ok(m)] for k, (p, f, ok) in KINDS.items()}
        spans = sorted((a, i, f"{k}:{a}:{b}") for i, k in enumerate(KINDS) for a, b in found[k])
        want.add((r["doc_id"], *map(len, found.values()), hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest()))
    got = queries.secrets(spark, tables_dir).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert {tuple(r) for r in got} == want


def test_repetition(spark, tables_dir, docs):
    want = set()
    for r in docs:
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.add((r["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    got = queries.repetition(spark, tables_dir).collect()
    assert {tuple(r)[:7] for r in got} == want
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_source_mix(spark, tables_dir, docs):
    sizes = {r["doc_id"]: (len(WORD.findall(r["text"] or "")), r["source"]) for r in docs}
    totals = Counter()
    for size, source in sizes.values():
        totals[source] += size
    order = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, rest = {}, float(sum(totals.values())), set(order)
    while rest:
        share = left / sum(weight[s] for s in rest)
        full = {s for s in rest if weight[s] * share > 3 * totals[s]} or rest
        for s in full:
            target[s] = min(weight[s] * share, 3.0 * totals[s])
        left -= sum(target[s] for s in full)
        rest = rest - full
    taken, largest = Counter(), Counter()
    for r in queries.source_mix(spark, tables_dir).collect():
        size, source = sizes[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size, totals[source]) and r["target"] == pytest.approx(target[source])
        assert r["taken"] in (0, size, 2 * size, 3 * size)
        taken[source] += r["taken"]
        largest[source] = max(largest[source], size)
    assert all(abs(taken[s] - target[s]) <= max(0.01 * target[s], largest[s]) for s in order)


def test_shards(spark, tables_dir, docs):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs}
    rows, shard_of, slots, load = queries.shards(spark, tables_dir).collect(), defaultdict(set), defaultdict(list), Counter()
    assert {r["doc_id"] for r in rows} == texts.keys() and len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        shard_of[text].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in shard_of.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    group = max(Counter({t: sum(len(x) + 8 for x in texts.values() if x == t) for t in set(texts.values())}).values())
    assert max(load.values()) - min(load[i] for i in range(24)) <= group


@pytest.mark.parametrize("name, folds, fold", [("quality_scores", 5, 0), ("languages", 3, 1)])
def test_held_out_rows(spark, tables_dir, docs, name, folds, fold):
    rows = getattr(queries, name)(spark, tables_dir).collect()
    assert len(rows) == len(docs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold) and 0 <= r["score"] <= 1 for r in rows)
    if name == "languages":
        truth = {r["doc_id"]: r["lang"] for r in docs if r["lang"] and len((r["text"] or "").split()) > 5}
        right = [r["lang_pred"] == truth[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in truth]
    else:
        truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect() if r["quality"] is not None}
        assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows)
        right = [r["predicted"] == truth[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert sum(right) >= 0.9 * len(right)


def test_pipeline(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    kept = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    varied = {r["doc_id"] for r in queries.repetition(spark, sf0001).where("kept").select("doc_id").collect()}
    assert kept and kept <= varied
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").isEmpty()
