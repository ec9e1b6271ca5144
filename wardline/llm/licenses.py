"""Recognising licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright lines and spelling variants don't change
what a licence says. With those normalised, a text either is a known licence or
notice or it isn't, and one hash join answers that for a whole corpus. The known
digests are a fixed table of a few hundred rows, so they are broadcast and the
corpus is never shuffled.

Inside a document, a text can only be a licence where it starts like one. From each
such place, as much is digested as the licences with that start are long.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.common import text_of
from wardline.llm.license_texts import NOTICES, TEXTS

#: Lines that only name the holder, not those where a sentence about copyright goes on.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*((?i:copyright)[^\p{L}\p{N}\n]*((?i:\(c\)|by\b)|[©0-9\[{<])"
    r"|Copyright[^\p{L}\p{N}\n]+(?!Treaty|Holder|Owner|Law|Notice)\p{Lu}|©|(?i:\(c\)\s*(copyright\b|[0-9]{4})))[^\n]*$"
)
#: Spellings that mean the same, applied in this order to lower-case words between single blanks.
SAME_WORDS = [
    ("licen[cs]e", "license"),
    ("licen[cs]ed", "licensed"),
    ("licen[cs]es", "licenses"),
    ("v ?([0-9])", "version $1"),
    ("version ([0-9]) 0", "version $1"),
    ("(mit|apache|bsd|isc) license version", "$1 version"),
    ("(apache) ([0-9])", "$1 version $2"),
    ("gpl|gnu gpl", "gnu general public license"),
    ("creative commons", "cc"),
    ("merchantibility", "merchantability"),
    ("non commercial|noncommercial", "nc"),
    ("attribution", "by"),
    ("organisation", "organization"),
    ("favour", "favor"),
]
#: Every known text has one of these words in any of its spellings, so a text without them needs no digest.
MARKER = r"(?i)licen[cs]e|permission|redistribution|gpl|released|distributed"

#: Words that tell where a licence text could start, and canonical words that its sizes are looked up by.
START_WORDS, KEY_WORDS = 6, 5


def canonical(text: Column) -> Column:
    """A text reduced to what tells licences apart."""
    out = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for spelling, word in SAME_WORDS:
        out = F.regexp_replace(out, rf"\b(?:{spelling})\b", word)
    return out


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def start_pattern() -> str:
    """Matches the empty string wherever a licence text could start."""
    starts = {r"[^\p{L}\p{N}]+".join(re.findall(r"[^\W_]+", text)[:START_WORDS]) for _, text in TEXTS}
    spellings = sorted({re.sub(r"(?i)\blicen[cs]e", "licen[cs]e", s) for s in starts})
    return rf"(?i)(?<![\p{{L}}\p{{N}}])(?=(?:{'|'.join(spellings)})(?![\p{{L}}\p{{N}}]))"


def split_at_starts(text: Column, starts: str) -> Column:
    """The parts between possible starts: canonical text and number of line breaks."""
    return F.transform(
        F.split(text, starts), lambda x: F.struct(canonical(x).alias("plain"), F.regexp_count(x, F.lit("\n")).alias("breaks"))
    )


def _key(plain: Column) -> Column:
    return F.substring_index(plain, " ", KEY_WORDS)


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per licence text found: doc_id, scope, line, license.

    Scope ``text``: the whole document is the licence (line null). Scope ``passage``:
    a licence text or a notice of several sentences starts in that line, counted from
    0, whatever stands around it and however its lines are broken or commented out.
    Scope ``line``: the line is a short notice. What a found text quotes isn't reported
    again. Null and empty texts have none. Repeated rows are reported as often as they occur.
    """
    spark, starts = docs.sparkSession, start_pattern()
    texts = [(name, re.sub(r"^[\W_]+", "", t), True) for name, t in TEXTS] + [(name, t, False) for name, t in NOTICES]
    known = (
        spark.createDataFrame(texts, "license string, known string, long boolean")
        .select("license", "long", canonical(F.col("known")).alias("plain"), split_at_starts(F.col("known"), starts).alias("parts"))
        .select("license", "long", F.sha2("plain", 256).alias("digest"), F.length("plain").alias("size"), F.size("parts").alias("n_parts"), _key(F.col("parts")[0]["plain"]).alias("key"))
        .collect()  # a few hundred rows without the texts
    )
    sizes: dict[str, set[int]] = {}
    for r in known:
        if r["long"]:
            sizes.setdefault(r["key"], set()).add(r["size"])
    sizes_of = F.create_map(*(F.lit(x) for key, found in sizes.items() for x in (key, sorted(found))))
    most = 1 + max(r["n_parts"] for r in known)  # a text's last words can be the start of another

    def unit(scope: str, at: Column, line: Column, size: Column, digested: Column) -> Column:
        names = {"scope": F.lit(scope), "at": at, "line": line, "size": size, "digest": digested}
        return F.struct(*(c.cast("string" if k in ("scope", "digest") else "int").alias(k) for k, c in names.items()))

    def passages(part: Column, at: Column) -> Column:
        body = F.concat_ws(" ", F.slice("parts", at + 1, F.lit(most))["plain"])
        line = F.aggregate(F.slice("parts", F.lit(1), at), F.lit(0), lambda n, x: n + x["breaks"])
        whole = lambda n: F.substring(body, n + 1, F.lit(1)).isin("", " ")
        return F.transform(
            F.coalesce(F.try_element_at(sizes_of, _key(part["plain"])), F.array().cast("array<int>")),
            lambda n: unit("passage", at, line, n, F.when(whole(n), F.sha2(F.substring(body, F.lit(1), n), 256))),
        )

    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("i"), x.alias("x"))), lambda s: s["x"].rlike(MARKER))
    zero = F.lit(0)
    found = (
        docs.select("doc_id", text_of(text).alias("text"))
        .where(F.col("text").rlike(MARKER))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("parts", F.when(F.col("text").rlike(starts), split_at_starts(F.col("text"), starts)))
        .select(
            "doc_id",
            "row",
            F.explode(
                F.concat(
                    F.array(unit("text", F.lit(-1), F.lit(None), zero, digest(F.col("text")))),
                    F.transform(lines, lambda s: unit("line", s["i"], s["i"], zero, digest(s["x"]))),
                    F.coalesce(F.flatten(F.transform("parts", passages)), F.array().cast("array<struct<scope:string,at:int,line:int,size:int,digest:string>>")),
                )
            ).alias("u"),
        )
        .select("doc_id", "row", "u.*")
    )
    table = {r["digest"]: (r["digest"], r["license"], r["long"], r["n_parts"]) for r in reversed(known)}
    table = spark.createDataFrame(list(table.values()), "digest string, license string, long boolean, n_parts int")
    # Long texts on one line are passages too.
    hits = found.join(F.broadcast(table), "digest").where((F.col("scope") != "line") | ~F.col("long"))
    # Of the texts with the same start the longest counts, and none that starts inside it.
    last = F.when(F.col("scope") == "text", F.lit(2**31 - 1)).otherwise(F.col("at") + F.col("n_parts") - 1)
    before = Window.partitionBy("row", F.col("scope") == "line").orderBy("at", F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        hits.withColumn("covered", F.max(last).over(before))
        .where(F.col("covered").isNull() | (F.col("covered") < F.col("at")))
        .select("doc_id", "scope", "line", "license")
    )
