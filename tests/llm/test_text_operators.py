"""The text operators on small rows, against plain Python versions and the tokenizers' own libraries."""

import os
import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardline.llm import licenses, packing, piece_tokens, quality_rules, repeated_lines, secrets, text_links, token_files, toxicity, vector_links
from wardline.llm.credential_formats import BASE64, CREDENTIALS, ORDINARY, made_up
from wardline.llm.license_texts import KNOWN_TEXTS, TEXTS
from wardline.llm.pairs import connected_components

# Made-up texts: odd white space, empty and null ones, and one very long word.
ODD = [None, "", " \n\t\n", "one", "a b a b a b a b", "Same line here\nother\n\n same LINE here ", "Same line here\n" * 3, "x" * 20_000, "é 日本 😀 ▁ \x00 <s>"]


@pytest.fixture()
def docs(spark):
    """Rows with extra columns named like the operators' own."""
    rows = [(i, t, "clash", 1) for i, t in enumerate(ODD)] + [(None, "Same line here", None, None), (3, "one", "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")


@pytest.fixture()
def nothing(docs):
    return docs.where("false")


def test_quality_measurements(spark, docs, nothing):
    got = {r.doc_id: r for r in quality_rules.quality_ledger(docs).collect()}
    for i, t in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        many = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(again))
    assert quality_rules.keep_good(nothing).count() == 0


def test_very_long_texts_repeat_only_what_they_repeat(spark, scratch):
    words = [f"{i:x}" for i in range(4_190_000)]
    pq.write_table(pa.table({"doc_id": [0], "text": [" ".join(words + words[1000:1050])]}), f"{scratch}/long.parquet")
    assert quality_rules.quality_ledger(spark.read.parquet(f"{scratch}/long.parquet")).select("n_words", "n_repeat_words").first() == (4_190_050, 100)


def test_policies_and_ablation(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    df = spark.createDataFrame([(1, good), (2, good + " ###" * 20), (3, "few words")], "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.keep_good(df).collect()] == [1]
    assert quality_rules.keep_good(df).columns == ["doc_id", "text"]
    counts = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(quality_rules.quality_ledger(df)).collect()}
    assert counts["few_words"] == (1, 1) and counts["many_symbols"] == (1, 1)


@pytest.mark.parametrize("bits", [2**20, 2**6])  # the small filter suspects every line; the result is the same
def test_repeated_lines_stay_once(spark, docs, nothing, bits):
    got = {(r.doc.doc_id, r.doc.kept): r for r in repeated_lines.drop_repeated_lines(docs, filter_bits=max(bits, 2**12)).collect()}
    assert got[5, "clash"].kept == ODD[5] and got[5, "clash"].n_dropped == 0
    assert (got[6, "clash"].kept, got[6, "clash"].n_dropped, got[6, "clash"].n_lines) == ("", 3, 4)
    assert got[None, None].kept == "" and got[None, None].n_dropped == 1
    assert got[0, "clash"].n_lines == 1
    assert repeated_lines.without_repeated_lines(docs).columns == docs.columns
    assert repeated_lines.drop_repeated_lines(nothing).count() == 0


def test_piece_ids_equal_the_library(spark, docs):
    import sentencepiece

    model = piece_tokens.piece_bpe()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    random = np.random.default_rng(0)
    texts = ODD + ["".join(random.choice(list("aabetinhos  =0"), n)) for n in random.integers(1, 60, 3000)]
    tokenizer = piece_tokens.PieceTokenizer(model)
    ids, ends = tokenizer.encode(pa.array(texts, pa.string()))
    want = [library.encode(t or "") for t in texts]
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == want
    assert tokenizer.decode(ids, ends) == [library.decode(x) for x in want]
    assert piece_tokens.encode_and_decode(docs, model).count() == docs.count()


def library_ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_token_files_round_trip(spark, docs, nothing, scratch):
    definition = token_files.word_bpe()
    token_files.write_token_files(docs, f"{scratch}/files", definition, 1)
    rows = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, 9)]
    want = library_ids(["Same line here", *ODD[:4], ODD[3], *ODD[4:]])
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    one = token_files.read_token_files(spark, f"{scratch}/files", 4, 5).collect()
    assert sorted(r.doc_id for r in one) == [4, 5]
    token_files.write_token_files(nothing, f"{scratch}/none", definition, 1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_is_gapless_and_whole(spark, docs, nothing):
    packed = packing.pack_documents(docs, token_files.word_bpe(), 1, room=64)
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert sum(r.length for r in rows) == sum(map(len, library_ids([*ODD, "Same line here", "one"])))
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert {r.sequence_id: r.n_tokens for r in packing.sequences(packed).collect()} == ends
    assert packing.pack_documents(nothing, token_files.word_bpe(), 1).count() == 0


def test_plans_come_close_to_full_sequences():
    lengths = np.minimum(np.random.default_rng(1).lognormal(6, 1, 5000).astype(int) + 1, 4096)
    plan = packing.plan_packing(np.bincount(lengths, minlength=4097), 4096)
    assert (plan["sequence"] + plan["repeats"]).max() <= 1.01 * lengths.sum() / 4096 + 1


def test_secret_spans(spark, nothing):
    # Made-up credentials.
    texts = ["token = abcdef1 end", "secret=token: abcdefgh", "AKIA" + "Q7" * 8, "AKIAQ7", "a" * 24, "ſecret=abcdefgh", "API_KEY: 'x.y-z/1'"]
    kinds = [[secrets.KINDS[k] for _, k, _ in secrets.base_spans(t)] for t in texts]
    assert kinds == [["assign"], [], ["access"], [], ["hex"], [], ["assign"]]
    assert secrets.scan_secrets(nothing).count() == 0
    df = spark.createDataFrame([(1, "my token=abcdef99 is here", 5), (2, None, 5)], "doc_id long, text string, spans int")
    assert sorted(map(tuple, secrets.redact_secrets(df).collect())) == [(1, "my [secret] is here", 5), (2, None, 5)]


def test_learned_formats_tell_credentials_from_words():
    random = np.random.default_rng(2)
    key = lambda n: "".join(random.choice(list("0123456789abcdef"), n))
    word = lambda n: "".join(random.choice(list("etaoinshrdlu"), n))
    samples = {"assign": [key(32) for _ in range(300)], "other": [word(random.integers(16, 30)) for _ in range(300)]}
    model = secrets.FormatModel(samples)
    assert sum(model.is_secret(key(22)) for _ in range(200)) >= 180  # held out
    assert sum(model.is_secret(word(22)) for _ in range(200)) == 0


def test_documented_formats_are_told_from_identifiers(spark):
    # Made-up tokens that the automata haven't seen, among made-up words.
    words = spark.createDataFrame([(f"Some ordinary-looking words/{i} and under_scored names.",) for i in range(300)], "text string")
    model = secrets.learn_formats(words)
    tokens = lambda form: [f"see {t} here" for t in made_up(form, 100, seed=999)]
    for name, form in CREDENTIALS.items():
        assert sum(len(model.spans(t)) == 1 for t in tokens(form)) >= 90, name
    for name, form in {**ORDINARY, "encoded": [(BASE64, 72, 76)]}.items():
        assert sum(len(model.spans(t)) for t in tokens(form)) <= 2, name


def test_short_credentials_of_a_learned_format():
    # Made-up credentials, words, telephone numbers and dates.
    random = np.random.default_rng(8)
    text = lambda chars, n: "".join(random.choice(list(chars), n))
    number = lambda: f"555-{random.integers(1000, 9999)}" if random.random() < 0.5 else f"20{random.integers(10, 99)}-0{random.integers(1, 9)}-{random.integers(10, 28)}"
    words = [text("etaoinshrdlu", random.integers(6, 15)) for _ in range(600)]
    numbers = [number() for _ in range(600)]
    samples = {"hex": [text("0123456789abcdef", 32) for _ in range(300)], "word": words[:300], "number": numbers[:300]}
    model = secrets.FormatModel(samples)
    bare = ["7f" + text("0123456789abcdef", 10) for _ in range(100)]
    assert sum(len(model.spans(f"use {x} here")) for x in bare) >= 90
    assert not model.spans(" ".join(words[300:] + numbers[300:]))


def test_very_long_values_are_found_but_not_learned_from(spark):
    # Made-up hexadecimal runs.
    texts = ["0123456789abcdef" * 2, "0123456789abcdef" * 5_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.value for r in secrets.labelled_values(df).collect()] == texts[:1]
    assert {r.spans[0].end for r in secrets.scan_secrets(df).collect()} == {len(t) for t in texts}


def test_licenses(spark, nothing):
    mit = next(t for name, t in KNOWN_TEXTS if name == "MIT")
    texts = ["Copyright (c) 2020 A. Body\n" + mit.upper(), "some text\nReleased under the MIT Licence!", "The licence is a topic.", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.scope, r.line, r.license) for r in licenses.find_licenses(df).collect()}
    assert got == {(0, "text", None, "MIT"), (1, "line", 1, "MIT")}
    assert licenses.find_licenses(nothing).count() == 0
    marked = spark.createDataFrame(KNOWN_TEXTS, "license string, known string").where(~F.col("known").rlike(licenses.MARKER))
    assert marked.count() == 0


def test_complete_long_licenses(spark):
    files = sorted((Path(licenses.__file__).parent / "license_files").glob("*.txt"))
    texts = [(f.stem, f.read_text()) for f in files]
    # Other line breaks say the same; a line that starts with "copyright" can be the middle of a sentence.
    texts += [(name, "\n".join(textwrap.wrap(t, width))) for name, t in texts if name in ("MPL-2.0", "Unlicense", "CC0-1.0") for width in (50, 61, 72)]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.find_licenses(df).where("scope = 'text'").collect()}
    assert got == {i: name for i, (name, _) in enumerate(texts)}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "Unlicense"} <= set(got.values())


def test_licenses_inside_documents(spark):
    texts = [(name, t.strip("\n")) for name, t in TEXTS]
    around = [f"A tool\nby somebody\n{t}\nint main() {{}}\n" for _, t in texts]
    commented = ["#!/bin/sh\n" + "\n".join("# " + x for x in t.split("\n")) + "\necho" for _, t in texts]
    mit, apache = (next(t for name, t in texts if name == n) for n in ("MIT", "Apache-2.0"))
    several = f"{mit}\n\n{mit} And more.\n{apache}\n{mit.replace('free of charge', 'for a fee')}"
    df = spark.createDataFrame(list(enumerate([*around, *commented, several])), "doc_id long, text string")
    got = {}
    for r in licenses.find_licenses(df).where("scope = 'passage'").collect():
        got.setdefault(r.doc_id, []).append((r.line, r.license))
    n, size = len(texts), mit.count("\n") + 1
    assert [got.get(i) for i in range(n)] == [[(2, name)] for name, t in texts]
    assert [[x[1] for x in got.get(n + i, [])] for i in range(n)] == [[name] for name, _ in texts]
    assert sorted(got[2 * n]) == [(0, "MIT"), (size + 1, "MIT"), (2 * size + 1, "Apache-2.0")]


def test_similar_texts(spark, docs, nothing):
    words = [f"w{i}" for i in range(200)]
    near = [" ".join(words), " ".join([*words[:100], "changed", *words[101:]]), " ".join(words).upper(), " ".join(words[:120])]
    more = spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(near)], docs.schema)
    got = {r.doc_id: r for r in text_links.link_texts(docs.union(more)).collect()}
    assert [got[100 + i].component_id for i in range(4)] == [100, 100, 100, 103]
    assert [got[100 + i].n_links for i in range(4)] == [2, 2, 2, 0]
    assert got[1].component_id == 0 and got[None].kept  # texts without words are copies; no id, no links
    assert text_links.one_of_each(more).count() == 2
    assert text_links.link_texts(nothing).count() == 0


def test_similar_vectors(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    x = np.concatenate([base, base + 0.02 * random.normal(size=base.shape), base[:5]])
    rows = [(i, [float(v) for v in r], i % 2) for i, r in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 0), (904, rows[0][1], None), (None, rows[0][1], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vector_links.link_vectors(df).collect()}
    unit = np.array(x, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x))[None] % 2)
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i in range(len(x)))
    assert 0.9 * linked.sum() <= found <= linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 905))
    assert vector_links.link_vectors(df.where("false")).count() == 0


@pytest.mark.parametrize("shared", [0.0, 0.5, 0.7, 0.8, 0.9])  # the mean cosine of any two vectors
@pytest.mark.parametrize("cosine", [0.98, 0.985])
def test_codes_bring_pairs_at_the_threshold_together(shared, cosine):
    random = np.random.default_rng(5)
    x = random.normal(size=(3000, 64))
    x[:, 0] = 0
    x *= np.sqrt(1 - shared) / np.linalg.norm(x, axis=1, keepdims=True)
    x[:, 0] = np.sqrt(shared)
    codes, bits = vector_links.fitting_codes([x[:2000]], 0.98)
    assert vector_links.share_met(x[2000:], codes[64], cosine, seed=6).mean() > 0.9
    assert bits == 64 or shared > 0.5  # no longer than needed


def test_linked_vectors_that_share_a_direction(spark):
    random = np.random.default_rng(7)
    x = random.normal(size=(300, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:, 0] += 2.0
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = random.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    x = np.concatenate([x, 0.981 * x + np.sqrt(1 - 0.981**2) * away])
    linked = (x @ x.T >= 0.98).sum() - len(x)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert 0.9 * linked < vector_links.link_vectors(df).agg(F.sum("n_links")).first()[0] <= linked


def test_components(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 99)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(31)}, 99: 99, 100: 99, 101: 99}


def test_components_of_a_centre_with_most_links(spark):
    links = [(7, i) for i in range(10, 3000)] + [(2999, 5), (4000, 4001)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 5 for i in (5, 7, *range(10, 3000))} | {4000: 4000, 4001: 4000}


def test_vectors_that_codes_cannot_tell_apart_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "MOST_SEGMENTS", 8)
    random = np.random.default_rng(11)
    x = 6 * np.eye(16)[0] + random.normal(size=(900, 16))  # made-up vectors that share a direction
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert vector_links.fitting_codes([x], 0.98) is None
    near = (x @ x.T >= 0.98).sum(1) - 1
    df = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], "vec_id long, embedding array<double>, label string")
    assert {r.vec_id: r.n_links for r in vector_links.link_vectors(df).collect()} == dict(enumerate(near.tolist()))


def test_more_segments_agree_among_very_many_vectors():
    assert [vector_links.segments_to_agree(n) for n in (0, 1_000_000, 2**25, 2**26, 2**34)] == [2, 2, 2, 3, 4]


def test_toxicity_chain_on_held_out_texts(spark):
    # Made-up words stand for harmless and harmful ones.
    random = np.random.default_rng(4)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = [f"plain{'abcdefgh'[k]}" for k in random.integers(0, 8, 20)] + (["harmfulword"] if toxic else [])
        rows.append((i, " ".join(words), int(toxic), int(toxic and i % 2)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, severe int")
    chain = toxicity.fit_chain(df, df.where("doc_id < 400").select("doc_id", "toxic", "severe"), ["toxic", "severe"])
    held = toxicity.score_toxicity(df.where("doc_id >= 400"), chain).select("doc.toxic", "is_toxic").collect()
    assert sum(bool(r[0]) == r[1] for r in held) >= 0.98 * len(held)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert not any(r.is_toxic for r in toxicity.score_toxicity(empty, chain).collect())
