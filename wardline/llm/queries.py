"""The text operators over the tables of a dataset folder, with production settings.

Each function takes (spark, folder), reads the whole table it is for, and returns
the operator's full result, with texts and ids given as digests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    exact_copies,
    licenses,
    packing,
    phrases,
    piece_tokens,
    quality_rules,
    repeated_lines,
    secrets,
    text_links,
    token_files,
    toxicity,
    vector_links,
)
from wardline.session import OUTPUT_FOLDER, shared_dir
from wardline.sources.tables import read_table

#: The id that ends every document in packed sequences and token files.
END_ID = 1
SEQUENCE_TOKENS = 4096


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeats, and the digest of what stays."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select(F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    docs = read_table(spark, folder, "documents")
    packed = packing.pack_documents(docs, token_files.word_bpe(), END_ID, SEQUENCE_TOKENS)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number and digest of its SentencePiece ids, and the digest of the text they decode to."""
    coded = piece_tokens.encode_and_decode(read_table(spark, folder, "documents"), piece_tokens.piece_bpe())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: measurements, failed rules, and whether the current policy keeps it."""
    return quality_rules.quality_ledger(read_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place and checksum."""
    path = f"{shared_dir(spark)}/{OUTPUT_FOLDER}/llm/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, token_files.word_bpe(), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _joined(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the secrets that fixed patterns find, and with them those of learned formats."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "format")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.withColumn("base", base).select(
        F.col("doc.doc_id").alias("doc_id"),
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_joined("base"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
        count("format").alias("n_format"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text and notice in the documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the chain's probabilities of low quality and toxicity, and whether it is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])
    return toxicity.score_toxicity(docs, chain).select(F.col("doc.doc_id").alias("doc_id"), "low_quality", "toxic", "is_toxic")


def text_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its near duplicates' number, their group, and whether it stands for the group."""
    return text_links.link_texts(read_table(spark, folder, "documents"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its near duplicates' number, their group, and whether it stands for the group."""
    return vector_links.link_vectors(read_table(spark, folder, "embeddings"))


def exact_copies_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the one that stays of those with the same text, how many there are, and the text's digest."""
    marked = exact_copies.mark_copies(read_table(spark, folder, "documents"))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest phrases of two to five words."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
