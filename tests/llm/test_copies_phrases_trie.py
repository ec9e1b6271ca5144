"""Exact copies, phrases and the prefix tree against plain Python versions, on made-up texts and conversations."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wardline.llm import exact_copies, phrases, prefix_trie

ODD = [None, "", "", " ", "Some Text", "some text", "SOME text ", "École", "école", "x" * 100_000, "X" * 100_000]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies(spark):
    texts = ODD + ["copied everywhere"] * 3000 + [f"alone {i}" for i in range(2000)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(7)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower(t)].append(i)
    want = {(i, g[-1], len(g), i == g[-1], hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for i in g}
    assert {(*r[:4], bytes(r[4])) for r in exact_copies.mark_copies(df).collect()} == want
    kept = exact_copies.without_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(g[-1] for g in groups.values())


def test_copies_of_repeated_rows_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a"), (1, "A"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = exact_copies.mark_copies(df).collect()
    assert sorted((r.group_size, r.kept) for r in rows) == [(2, False), (2, True), (3, False), (3, False), (3, True)]
    assert {r.keep_id for r in rows if r.group_size == 3} == {1}
    assert sorted(map(str, (r.doc_id for r in exact_copies.without_copies(df).collect()))) == ["1", "None"]
    assert exact_copies.mark_copies(df.where("false")).count() == exact_copies.without_copies(df.where("false")).count() == 0


def best_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for n in range(1, 6):
                counts[lang].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    for lang, f in counts.items():
        n, found = words[lang], []
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {q[i : i + k] for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i : i + k]]}
        for p in candidates:
            a = f[p]
            score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.fixture(scope="module")
def prose():
    random = np.random.default_rng(1)
    vocabulary = ["the", "The", "of", "new", "york", "city", "hall", "é", "日本", "a-b", "#", "of.", "x,", "end\n", "tab\t", "\r", "\x0b?"]
    share = np.arange(len(vocabulary), 0, -1.0)
    rows = []
    for i in range(300):
        text = " ".join(random.choice(vocabulary, random.integers(0, 80), p=share / share.sum()))
        rows.append((["en", "fr", None][i % 3], text + " new york city hall" * (i % 4)))
    return rows + [("en", None), ("", "lonely words here"), ("en", "the " * 5000), ("de", "")]


def test_phrases(spark, prose):
    df = spark.createDataFrame([(*r, 1) for r in prose], "lang string, text string, phrase int").repartition(3)
    got = phrases.mine_phrases(df, least=20, top=25)
    assert {tuple(r) for r in got.collect()} == set(best_phrases(prose, 20, 25))
    assert phrases.mine_phrases(df.where("false")).count() == 0


@pytest.mark.parametrize("chunk", [50, 1000, phrases.CHUNK_BYTES])
@pytest.mark.parametrize("prints", [0, 7, -1])  # bits of the fingerprints that are used: most collide, or none
def test_counts_hold_for_any_chunks_and_fingerprints(prose, monkeypatch, chunk, prints):
    full = phrases.Words.fingerprints
    monkeypatch.setattr(phrases.Words, "fingerprints", lambda self, at, size: full(self, at, size) & prints)
    texts = [(lang or "und", text or "") for lang, text in prose[:60]]
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in texts]), pa.array([lang for lang, _ in texts])], names=["text", "lang"])
    everything = np.full(2**10, 255, np.uint8)
    got, want = Counter(), Counter()
    for words, languages in phrases.words_of([batch.slice(0, 20), batch.slice(20)], chunk):
        for row in phrases.spelled_out(words, languages, {1: everything, 3: everything}).to_pylist():
            got[row["lang"], row["phrase"]] += row["n"]
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            want.update((lang, " ".join(w[i : i + n])) for n in (1, 3) for i in range(len(w) - n + 1))
            want[lang, None] += len(w)
    assert +got == +want


def plain_trie(convs):
    nodes = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    for path, members in nodes.items():
        below = {p: m for p, m in nodes.items() if p[: len(path)] == path}
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(m) - 1) * len(p[-1][1].encode()) for p, m in below.items() if p)
        ends = ",".join(map(str, sorted(c for c in members if len(convs[c]) == len(path))))
        parent = min(nodes[path[:-1]]) if path else None
        yield min(members), len(path), parent, len(members), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("range_turns", [20, prefix_trie.RANGE_TURNS])  # many ranges, or one
def test_trie(spark, range_turns):
    random = np.random.default_rng(2)
    convs = {}
    for c in random.permutation(150).tolist():
        turns = [(["user", "assistant"][i % 2], random.choice(["yes", "nö", ""])) for i in range(random.integers(0, 9))]
        convs[c] = turns if c % 3 else [("user", "hello"), ("assistant", "hello")]
    for c, own in ((500, 70), (501, 48), (502, 47), (503, 40), (504, 48)):  # longer than what is compared at once
        convs[c] = [("user", str(i)) for i in range(own)] + [("user", "on my own")] * (c % 3)
    rows = [(c, i if i else None, role if role != "user" else "user", text or None, "clash") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_trie.prefix_trie(df, ids, range_turns).collect()
    assert Counter(map(tuple, got)) == Counter(plain_trie(convs))


def test_trie_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    ids = spark.createDataFrame([(3,), (10,), (None,)], "conv_id long")
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(turns, ids).collect()] == [(3, 0, None, 2, 0, 1, 0)]
