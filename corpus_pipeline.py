"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, folder), works on all
that the step before it kept, and returns a DataFrame. ``run`` writes every step's
result as Parquet below ``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import packing, quality_rules, repeated_lines, secrets, text_links, token_files
from wardline.llm.common import staged
from wardline.llm.queries import END_ID, SEQUENCE_TOKENS
from wardline.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only documents that pass the current quality policy go on."""
    return quality_rules.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that several documents share stay only where they occur first."""
    return repeated_lines.without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents with similar word sequences one stays."""
    return text_links.one_of_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Credentials in the texts are replaced by a mark."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's ids, placed in training sequences."""
    return packing.pack_documents(docs, token_files.word_bpe(), END_ID, SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("secret scans", secret_scan),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a dataset folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
