"""Token ids in compressed files that give single documents back quickly.

Short documents compress badly on their own, so all share one zstandard
dictionary, trained on serialized id arrays. Every document is a zstandard frame
of its own. Rows of the file ("segments") hold the frames of neighbouring
documents one after the other, with the documents' ids, byte offsets and token
offsets as an index, and the hash of the dictionary they need. A reader picks a
segment by its range of document ids, and decompresses only the frame it wants.

Layout below the output path, all Parquet, so any store that Spark writes to will do:

- ``segments``: shard, first_doc, last_doc, first_token, doc_ids, byte_ends, token_ends, dictionary, frames
  (tokens count from the start of the shard, bytes from the start of the segment)
- ``shards``: shard, start (ids in all earlier shards); written last, so a folder without it is unfinished
- ``dictionaries``: dictionary (its hash), data
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.common import text_slices, tokenizer_file
from wardline.llm.word_tokens import ids_as_binary, word_tokenizer

#: Documents whose ids train the dictionary, and its size. Both bound the driver's work.
DICTIONARY_DOCS = 1_000
DICTIONARY_BYTES = 64 * 1024
#: Longer texts don't train it: they compress well without one.
DICTIONARY_CHARS = 20_000
#: A segment closes at this many documents or compressed bytes; a longer document has its own.
SEGMENT_DOCS = 1_024
SEGMENT_BYTES = 4 * 1024 * 1024

_SEGMENT = pa.schema(
    [
        ("shard", pa.int32()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("first_token", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("byte_ends", pa.list_(pa.int64())),
        ("token_ends", pa.list_(pa.int64())),
        ("dictionary", pa.string()),
        ("frames", pa.binary()),
    ]
)
_SEGMENT_TYPE = (
    "shard int, first_doc long, last_doc long, first_token long, doc_ids array<long>, byte_ends array<long>, "
    "token_ends array<long>, dictionary string, frames binary"
)


def train_dictionary(docs: DataFrame, definition: bytes, end_id: int | None, text: str = "text") -> bytes:
    """A zstandard dictionary for id arrays, or no bytes when there is too little to train on.

    Trained on the documents whose ids hash lowest, ``DICTIONARY_DOCS`` at most:
    the dictionary only affects the size of the files, never their content.
    """
    short = docs.select("doc_id", F.col(text).alias("text")).where(F.char_length("text").between(1, DICTIONARY_CHARS))
    chosen = short.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCS).distinct()
    found = short.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(DICTIONARY_DOCS)
    texts = [r["text"] for r in found.collect()]
    ids, ends = word_tokenizer(definition).encode(pa.array(texts, pa.string()), end_id)
    samples = [x for x in ids_as_binary(ids, ends).to_pylist() if len(x) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples
        return b""


def _dictionary_name(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def write_token_files(
    docs: DataFrame,
    path: str,
    definition: bytes,
    end_id: int | None = None,
    text: str = "text",
) -> None:
    """Tokenize every whole text and write the ids to ``path`` in ascending ``doc_id`` order.

    Null texts count as empty; null ids come first; rows with equal ids all stay,
    ordered by their text. ``path`` must not exist yet.
    """
    spark = docs.sparkSession
    data = train_dictionary(docs, definition, end_id, text)
    name = _dictionary_name(data)
    sent = spark.sparkContext.broadcast((definition, data))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, data = sent.value
        tokenizer = word_tokenizer(definition)
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(data) if data else None, write_dict_id=False
        )
        shard = TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        frames: list[bytes] = []
        token_ends: list[int] = []
        first = total = size = 0

        def segment() -> pa.RecordBatch:
            known = [x for x in doc_ids if x is not None]
            row = {
                "shard": shard,
                "first_doc": min(known, default=None),
                "last_doc": max(known, default=None),
                "first_token": first,
                "doc_ids": doc_ids,
                "byte_ends": np.cumsum([len(f) for f in frames]),
                "token_ends": token_ends,
                "dictionary": name,
                "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        for batch in text_slices(batches, "text"):
            ids, ends = tokenizer.encode(batch.column("text"), end_id)
            view, at = memoryview(ids.tobytes()), 0
            for doc_id, end in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                frame = compressor.compress(view[4 * at : 4 * end])
                if frames and (len(frames) == SEGMENT_DOCS or size + len(frame) > SEGMENT_BYTES):
                    yield segment()
                    doc_ids, frames, token_ends, size, first = [], [], [], 0, total
                total += end - at
                at = end
                size += len(frame)
                doc_ids.append(doc_id)
                frames.append(frame)
                token_ends.append(total)
        if frames:
            yield segment()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInArrow(segments, _SEGMENT_TYPE).write.option("compression", "none").parquet(f"{path}/segments")
    spark.createDataFrame([(name, bytearray(data))], "dictionary string, data binary").coalesce(1).write.parquet(f"{path}/dictionaries")
    totals = (
        spark.read.parquet(f"{path}/segments")
        .groupBy("shard")
        .agg(F.max(F.element_at("token_ends", -1)).alias("ids"))
    )
    # One row per shard file, so this window stays small however long the corpus is.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """Rows doc_id, start (ids of all documents before it), n_tokens, ids (little-endian 32-bit integers).

    With a range of document ids, Parquet statistics skip the other segments, and
    only the frames in the range are decompressed.
    """
    kept = {r["dictionary"]: bytes(r["data"]) for r in spark.read.parquet(f"{path}/dictionaries").collect()}
    for name, data in kept.items():
        if _dictionary_name(data) != name:
            raise ValueError(f"dictionary {name} of {path} is damaged")
    sent = spark.sparkContext.broadcast(kept)
    low, high = first_doc, last_doc

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {
            name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
            for name, data in sent.value.items()
        }
        for batch in batches:
            for row in batch.to_pylist():
                read, frames = readers[row["dictionary"]], memoryview(row["frames"])
                out: dict[str, list] = {"doc_id": [], "start": [], "n_tokens": [], "ids": []}
                byte, token = 0, row["first_token"]
                for doc_id, byte_end, token_end in zip(row["doc_ids"], row["byte_ends"], row["token_ends"]):
                    if (low is None or (doc_id is not None and doc_id >= low)) and (high is None or (doc_id is not None and doc_id <= high)):
                        out["doc_id"].append(doc_id)
                        out["start"].append(row["start"] + token)
                        out["n_tokens"].append(token_end - token)
                        out["ids"].append(read.decompress(frames[byte:byte_end]) if token_end > token else b"")
                    byte, token = byte_end, token_end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["doc_id"], pa.int64()), pa.array(out["start"], pa.int64()), pa.array(out["n_tokens"], pa.int64()), pa.array(out["ids"], pa.binary())],
                    names=list(out),
                )

    segments = spark.read.parquet(f"{path}/segments")
    if low is not None:
        segments = segments.where(F.col("last_doc") >= low)
    if high is not None:
        segments = segments.where(F.col("first_doc") <= high)
    return (
        segments.join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")  # one row per file
        .select("start", "first_token", "doc_ids", "byte_ends", "token_ends", "dictionary", "frames")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )


def word_bpe(folder: str | None = None) -> bytes:
    """The definition of the word-level vocabulary that the token files use."""
    return tokenizer_file("word_bpe_49k.json", folder)
