"""Helpers that the text operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import OUTPUT_FOLDER, shared_dir

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WHITE = " \t\n\x0b\x0c\r"
#: The same as a Java regular expression.
WHITE_PATTERN = "[\\x20\\x09-\\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Text handled at once inside a Python task, in characters; bounds its memory whatever the batch holds.
SLICE_CHARS = 8_000_000


def text_of(column: str | Column) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage with files that every executor reaches, so that a lost
    executor costs no recomputation of earlier steps. Each call has its own folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{OUTPUT_FOLDER}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that ``TOKENIZER_DIR`` names.

    It is read once by the driver and sent to the tasks (at most a few MB), so
    executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def broadcast_bytes(spark: SparkSession, data):
    """Send a small object to the tasks."""
    return spark.sparkContext.broadcast(data)


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each part hold about ``SLICE_CHARS`` bytes; one text is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - 1) // SLICE_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i] : starts[i] + lengths[i]]`` one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]
