"""Removing lines that several documents share, keeping each where it occurs first.

Most lines of a corpus occur once, so shuffling all of them to find the others is
wasted. Two Bloom filters hold the hashes seen in one document and in two or more.
Each task fills a pair of its own; pairs merge bit by bit, where bits that both
"once" filters have count as seen twice. The merged "twice" filter has no false
negatives: a line it doesn't know is unique and stays where it is. Only the
suspected repeats are shuffled, as 128-bit keys, to confirm them and to find the
smallest document id of each. A filter too small for its corpus suspects more
lines and shuffles more, but the result is the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.bloom import has, repeated_filter
from wardline.llm.common import LOWER, UPPER, WHITE, staged, text_of

#: Bits of each filter (a power of two). Ten a distinct line suspect about 1 % of
#: the unique ones. The driver and every Python worker hold an eighth of it in bytes.
FILTER_BITS = 2**27
#: Lines of fewer characters are left alone.
MIN_CHARS = 10
LAST_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """Lines with equal keys count as the same line."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def drop_repeated_lines(
    docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Columns ``doc`` (the input row), ``n_lines``, ``n_dropped`` and ``kept`` (the text that stays).

    A line whose key has ``min_chars`` characters and occurs in two documents or
    more stays only in the document with the smallest id, there as often as it was.
    Null and empty texts are one empty line. Rows with equal ids are one document.
    Rows without an id are one document too, behind all others.
    """
    spark = docs.sparkSession
    whole = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        text_of(text).alias("text"),
    )
    keys = F.array_distinct(
        F.filter(F.transform(F.split("text", "\n"), line_key), lambda k: F.char_length(k) >= min_chars)
    )
    hashed = whole.select("id", keys.alias("keys")).select(
        "id", "keys", F.transform("keys", lambda k: F.xxhash64(k)).alias("hashes")
    )
    sent = spark.sparkContext.broadcast(repeated_filter(hashed, filter_bits))

    @F.pandas_udf("array<int>")
    def suspects(hashes: pd.Series) -> pd.Series:
        """Places in the array of the hashes that may be repeats."""
        sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
        flat = np.concatenate(hashes.to_list()) if len(hashes) else np.zeros(0, np.int64)
        found = has(sent.value, flat)
        ends = np.cumsum(sizes)
        place = np.flatnonzero(found)
        row = np.searchsorted(ends, place, side="right")
        cuts = np.searchsorted(row, np.arange(1, len(sizes)))
        return pd.Series(np.split((place - (ends - sizes)[row]).astype(np.int32), cuts)[: len(sizes)])

    # Two independent 64-bit hashes tell lines apart for certain in practice, and are shorter than the lines.
    pair = F.transform("places", lambda i: F.struct(F.get("hashes", i).alias("a"), F.xxhash64(F.lit(1), F.get("keys", i)).alias("b")))
    found = hashed.withColumn("places", suspects("hashes"))
    occurrences = staged(found.select("id", F.explode(pair).alias("k")).select("id", "k.a", "k.b"), "suspected-lines")
    repeats = staged(
        occurrences.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"),
        "repeated-lines",
    )
    drops = (
        occurrences.join(repeats, ["a", "b"]).where("id > first").groupBy("id").agg(F.collect_set("a").alias("drop"))
    )

    @F.pandas_udf("array<boolean>")
    def dropped(hashes: pd.Series, drop: pd.Series) -> pd.Series:
        """Which of a document's lines go; null where none does."""
        return pd.Series([None if d is None else np.isin(h, d) for h, d in zip(hashes, drop)])

    # Documents that lose nothing, most of them, are spared the second look at their lines.
    lines = F.when(F.col("drop").isNotNull(), F.split("text", "\n"))
    return (
        whole.join(drops, "id", "left")
        .withColumn("lines", lines)
        .withColumn("hashes", F.transform("lines", lambda x: _long_key_hash(x, min_chars)))
        .withColumn("gone", dropped("hashes", "drop"))
        .select(
            "doc",
            (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
            F.coalesce(F.size(F.filter("gone", lambda g: g)), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("gone").isNull(), F.col("text"))
            .otherwise(F.array_join(F.filter("lines", lambda x, i: ~F.get("gone", i)), "\n"))
            .alias("kept"),
        )
    )


def _long_key_hash(line: Column, min_chars: int) -> Column:
    """The hash of a line's key, or 0 for a line too short to be dropped."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.xxhash64(key)).otherwise(F.lit(0).cast("long"))


def without_repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with repeated lines dropped from ``text``, and their other columns unchanged."""
    kept = drop_repeated_lines(docs, text)
    return kept.select(*(F.col("kept").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))
