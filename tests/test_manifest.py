"""Digests, manifest order, manifest files and verification on staged files."""

import os

import pytest

from wardline.operators import manifest

ABC = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
EMPTY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def files(spark, items):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in items], "path string, content binary")


def test_digests(spark):
    got = {r.path: r.sha256 for r in manifest.with_digest(files(spark, [("a", b"abc"), ("e", b"")])).collect()}
    assert got == {"a": ABC, "e": EMPTY}


def test_targets_and_order(spark):
    fs_ = files(
        spark,
        [
            ("data/B.csv", b"1"),
            ("data/a.csv", b"2"),
            ("data/.dot.csv", b"3"),
            ("data/archive/old.csv", b"4"),
            ("data/UPPER.CSV", b"5"),
            ("data_dictionary.md", b"6"),
            ("docs/data_dictionary.md", b"7"),
            ("data/notes.txt", b"8"),
        ],
    )
    lines = manifest.manifest_lines(fs_).orderBy("line_no").collect()
    assert [r.path for r in lines] == ["data/.dot.csv", "data/a.csv", "data/B.csv", "data_dictionary.md"]
    assert [r.line_no for r in lines] == [1, 2, 3, 4]
    assert lines[1].line == f"{lines[1].sha256}  data/a.csv"


def test_write_read_and_verify(spark, scratch):
    published = files(spark, [("data/a.csv", b"abc"), ("data/b.csv", b"x"), ("data/gone.csv", b"g"), ("data_dictionary.md", b"")])
    target = manifest.write_manifest(spark, manifest.manifest_lines(published), scratch)
    text = open(target.replace("file:", ""), encoding="utf-8").read()
    assert text.endswith("\n") and text.count("\n") == 4
    assert text.splitlines()[0] == f"{ABC}  data/a.csv"
    stored = manifest.read_manifest(spark, target)
    assert stored.count() == 4
    current = files(spark, [("data/a.csv", b"abc"), ("data/b.csv", b"y"), ("data/new.csv", b"n"), ("data_dictionary.md", b"")])
    result = {r.path: r.status for r in manifest.compare(stored, manifest.with_digest(manifest.manifest_targets(current))).collect()}
    assert result == {"data/a.csv": "ok", "data/b.csv": "changed", "data/gone.csv": "missing", "data/new.csv": "added", "data_dictionary.md": "ok"}
    assert manifest.verification_code(spark, scratch, current) == 1
    assert manifest.verification_code(spark, scratch, published) == 0
    assert manifest.verification_code(spark, os.path.join(scratch, "nothing"), current) == 2


def test_malformed_and_repeated_lines_are_rejected(spark, scratch):
    bad = os.path.join(scratch, "bad.sha256")
    with open(bad, "w", encoding="utf-8") as f:
        f.write(f"{ABC}  data/a.csv\nnot a manifest line\n")
    with pytest.raises(manifest.ManifestError):
        manifest.read_manifest(spark, bad)
    rep = os.path.join(scratch, "repeated.sha256")
    with open(rep, "w", encoding="utf-8") as f:
        f.write(f"{ABC}  data/a.csv\n{EMPTY}  data/a.csv\n")
    with pytest.raises(manifest.ManifestError):
        manifest.read_manifest(spark, rep)


def test_release_folder_includes_empty_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "data"))
    with open(os.path.join(scratch, "data", "a.csv"), "wb") as f:
        f.write(b"abc")
    open(os.path.join(scratch, "data", "empty.csv"), "wb").close()
    folder = manifest.read_release_folder(spark, scratch)
    got = {r.path: (r.size_bytes, r.sha256) for r in manifest.with_digest(folder).collect()}
    assert got == {"data/a.csv": (3, ABC), "data/empty.csv": (0, EMPTY)}
