"""SHA-256 manifests of a dataset's files, as Spark jobs.

A file set is a DataFrame of ``(path, content)``: POSIX paths relative to the
release root and the raw bytes. Executors hash files in parallel with the
built-in ``sha2``; only (path, digest) pairs are shuffled. A manifest is one line
per target file, ``<digest>  <path>``, sorted by lower-cased path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.ordering import with_position
from wardline.sources import fs

# Manifest targets: CSV files directly under data/ (case-sensitive, so .CSV and
# data/archive/ are out, while names starting with a dot are in) and the root
# data dictionary.
TARGET_PATTERN = r"^data/[^/]+\.csv$"
TARGET_FILES = ("data_dictionary.md",)
LINE_PATTERN = r"^([0-9a-f]{64})  (.+)$"
MANIFEST_NAME = "checksums.sha256"


def manifest_targets(files: DataFrame) -> DataFrame:
    """The files a manifest covers."""
    return files.where(F.col("path").rlike(TARGET_PATTERN) | F.col("path").isin(*TARGET_FILES))


def with_digest(files: DataFrame) -> DataFrame:
    """Lower-case hex SHA-256 of each file's raw bytes."""
    return files.withColumn("sha256", F.sha2(F.col("content"), 256))


def manifest_lines(files: DataFrame) -> DataFrame:
    """(line_no, path, sha256, line) of the targets, numbered in manifest order."""
    return lines_of(manifest_targets(files))


def lines_of(files: DataFrame) -> DataFrame:
    """The manifest lines of all the given files."""
    digests = with_digest(files).select("path", "sha256")
    numbered = with_position(digests, [F.lower(F.col("path")), F.col("path")], "line_no")
    return numbered.select(
        F.col("line_no").cast("int").alias("line_no"),
        "path",
        "sha256",
        F.concat_ws("  ", "sha256", "path").alias("line"),
    )


def write_manifest(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Write the manifest as one UTF-8 text file ``<root>/checksums.sha256``.

    The lines (one per file, so bounded by the file count) are written by a single
    task in line order into a staging folder of this run, and the part file then
    replaces the manifest in one rename, so readers never see a half-written or
    missing manifest.
    """
    staging = f"{root}/_manifest_staging_{uuid.uuid4().hex}"
    (
        lines.select("line_no", "line")
        .repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(staging)
    )
    part = next(n for n in fs.list_names(spark, staging) if n.startswith("part-"))
    target = f"{root}/{MANIFEST_NAME}"
    fs.replace(spark, f"{staging}/{part}", target)
    fs.delete_own(spark, staging)
    return target


class ManifestError(ValueError):
    """The stored manifest has malformed or repeated lines."""


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """(path, sha256) of a stored manifest; raises on malformed or repeated lines."""
    text = spark.read.text(path)
    parsed = text.select(
        F.regexp_extract("value", LINE_PATTERN, 1).alias("sha256"),
        F.regexp_extract("value", LINE_PATTERN, 2).alias("path"),
        F.col("value").rlike(LINE_PATTERN).alias("_ok"),
    )
    problems = parsed.agg(
        F.count_if(~F.col("_ok")).alias("malformed"),
        (F.count_if(F.col("_ok")) - F.count_distinct(F.when(F.col("_ok"), F.col("path")))).alias("repeated"),
    ).first()
    if problems["malformed"] or problems["repeated"]:
        raise ManifestError(
            f"{path}: {problems['malformed']} malformed and {problems['repeated']} repeated lines"
        )
    return parsed.select("path", "sha256")


def compare(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per path in either manifest: ok, changed, missing (stored only) or added."""
    s = stored.select("path", F.col("sha256").alias("published_sha256"))
    f = fresh.select("path", F.col("sha256").alias("current_sha256"))
    j = s.join(f, "path", "full_outer")
    status = (
        F.when(F.col("current_sha256").isNull(), F.lit("missing"))
        .when(F.col("published_sha256").isNull(), F.lit("added"))
        .when(F.col("published_sha256") == F.col("current_sha256"), F.lit("ok"))
        .otherwise(F.lit("changed"))
    )
    return j.select("path", status.alias("status"), "published_sha256", "current_sha256")


def verification_code(spark: SparkSession, root: str, fresh_files: DataFrame) -> int:
    """0 when every file matches the stored manifest, 1 otherwise, 2 without one."""
    target = f"{root}/{MANIFEST_NAME}"
    if not fs.exists(spark, target):
        return 2
    result = compare(read_manifest(spark, target), with_digest(manifest_targets(fresh_files)))
    bad = result.where(F.col("status") != "ok").limit(1).count()
    return 0 if bad == 0 else 1


def read_release_folder(spark: SparkSession, root: str) -> DataFrame:
    """A release folder as a file set ``(path, content, size_bytes)``.

    Files are listed recursively and read with the ``binaryFile`` source, one row
    per file; each file is held whole in memory, so very large files belong in a
    chunked store. The source returns no row for an empty file, so files the
    listing found without a row are added back with empty content. Spark's file
    listing skips names that start with ``_`` or ``.``; such files are not seen
    here (read them from a table of file contents instead).
    """
    base = fs.qualified(spark, root.rstrip("/")) + "/"
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listed = spark.createDataFrame(
        [(fs.qualified(spark, p),) for p in df.inputFiles()], "path string"
    )
    full = listed.join(df.select("path", "content"), "path", "left")
    content = F.coalesce(F.col("content"), F.lit(b"").cast("binary"))
    rel = F.when(F.col("path").startswith(base), F.substring(F.col("path"), len(base) + 1, 1 << 30))
    return full.select(
        rel.alias("path"), content.alias("content"), F.octet_length(content).cast("long").alias("size_bytes")
    )
