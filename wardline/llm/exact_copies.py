"""Exact duplicates: of documents with the same text one stays.

Texts are the same when they are identical after lower-casing A-Z. Two passes over
their digests keep the work small where most texts occur once: the first fills a
Bloom filter with hashes that occur twice or more, the second asks it about each
document. Only documents that it suspects are shuffled, to confirm the copies and to
choose the one that stays; all others pass straight through.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.bloom import fitting_bits, has, repeated_filter
from wardline.llm.common import LOWER, UPPER, staged, text_of

#: Groups that hold more than this share of all documents are joined by a broadcast, which has at most as many rows as such groups fit.
HOT_SHARE = 1 / 1000


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; null counts as the empty text."""
    return F.unhex(F.sha2(F.translate(text_of(text), UPPER, LOWER), 256))


def _suspicion(digests: DataFrame, n: int):
    """A function of column ``digest``'s hash: whether another row may have the same digest."""
    known = digests.sparkSession.sparkContext.broadcast(
        repeated_filter(digests.select(F.array(F.xxhash64("digest")).alias("hashes")), fitting_bits(n))
    )

    @F.pandas_udf("boolean")
    def suspected(hashes: pd.Series) -> pd.Series:
        return pd.Series(has(known.value, hashes.to_numpy()))

    return suspected(F.xxhash64("digest"))


def mark_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, digest.

    Of rows with the same text the one with the largest id stays; ``keep_id`` names it
    and ``group_size`` counts them all. An id of null is smaller than any other, and of
    repeated rows exactly one stays.
    """
    rows = staged(docs.select("doc_id", text_digest(text).alias("digest"), F.monotonically_increasing_id().alias("row")), "text-digests")
    n = rows.count()
    rows = staged(rows.withColumn("suspected", _suspicion(rows, n)), "suspected-copies")
    suspects = rows.where("suspected").drop("suspected")
    groups = staged(
        suspects.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("size")), "copied-texts"
    )
    hot = F.col("size") > n * HOT_SHARE
    large = groups.where(hot)
    joined = suspects.join(F.broadcast(large), "digest")
    others = suspects.join(F.broadcast(large.select("digest")), "digest", "left_anti").join(groups.where(~hot), "digest")
    shape = ["doc_id", F.col("last.doc_id").alias("keep_id"), F.col("size").alias("group_size"), (F.col("last.row") == F.col("row")).alias("kept"), "digest"]
    alone = rows.where("not suspected").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return alone.unionByName(joined.select(*shape)).unionByName(others.select(*shape))


def without_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that ``mark_copies`` keeps, with their columns unchanged.

    Each task sends on only the last of the copies it has, so a text that fills a large
    part of the corpus is no burden to the task that decides on it.
    """
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_digest(text).alias("digest"))
    digests = staged(whole.select("digest"), "text-digests")
    whole = whole.withColumn("suspected", _suspicion(digests, digests.count()))
    last = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
    chosen = whole.where("suspected").withColumn("place", F.row_number().over(last)).where("place = 1")
    return whole.where("not suspected").select("doc.*").unionByName(chosen.select("doc.*"))
