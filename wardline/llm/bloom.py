"""Bloom filters filled by Spark tasks: a few bits for every 64-bit hash of a large set.

A filter never misses a hash that it was given; now and then it takes another one
for known. Tasks fill filters of their own, which travel in compressed segments and
merge bit by bit on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PROBES = 3
#: A filter travels in segments of this many bytes.
SEGMENT_BYTES = 2**16
#: The largest filter that ``fitting_bits`` chooses: 128 MB in the driver and every Python worker.
MOST_BITS = 2**30


def fitting_bits(hashes: int) -> int:
    """Bits (a power of two) for a number of hashes: ten each, which takes about 1 % of others for known.

    Beyond ``MOST_BITS`` filters take more for known; whoever asks them must check anyway.
    """
    return min(MOST_BITS, max(8 * SEGMENT_BYTES, 1 << (10 * hashes).bit_length()))


def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The bits that stand for each hash."""
    h = hashes.view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return [(h + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)]


def _has(filter_: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    found = np.ones(len(places[0]), dtype=bool)
    for p in places:
        found &= (filter_[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def _add(filter_: np.ndarray, places: list[np.ndarray]) -> None:
    for p in places:
        np.bitwise_or.at(filter_, p >> np.uint64(3), np.uint8(1) << (p & np.uint64(7)).astype(np.uint8))


def has(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the filter knows."""
    return _has(filter_, _places(hashes, len(filter_) * 8))


def _filters(hashes: DataFrame, bits: int) -> DataFrame:
    """Segments of two filters: of the hashes in array column ``hashes``, and of those in two rows or more."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            values, counts = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False), return_counts=True)
            places = _places(values, bits)
            seen = _has(once, places) | (counts > 1)
            _add(twice, [p[seen] for p in places])
            _add(once, places)
        squeeze = zstandard.ZstdCompressor(level=1).compress  # mostly zeros
        for a in range(0, len(once), SEGMENT_BYTES):
            pair = once[a : a + SEGMENT_BYTES], twice[a : a + SEGMENT_BYTES]
            if pair[0].any():
                row = [pa.array([a // SEGMENT_BYTES], pa.int32()), *(pa.array([squeeze(x.tobytes())]) for x in pair)]
                yield pa.RecordBatch.from_arrays(row, names=["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # a few segments, whatever the number of tasks
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for segment, *pair in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(expand(x), np.uint8) for x in pair)
                if segment in held:
                    o, t = held[segment]
                    once, twice = o | once, t | twice | (o & once)
                held[segment] = once, twice
        columns = [pa.array([pair[i].tobytes() for pair in held.values()], pa.binary()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), *columns], names=["segment", "once", "twice"])

    parts = hashes.select("hashes").mapInArrow(fill, "segment int, once binary, twice binary")
    return parts.repartition("segment").mapInArrow(merge, "segment int, once binary, twice binary")


def _whole(segments: DataFrame, column: str, bits: int) -> np.ndarray:
    out = np.zeros(bits // 8, np.uint8)
    for segment, part in segments.select("segment", column).collect():
        a = segment * SEGMENT_BYTES
        out[a : a + len(part)] = np.frombuffer(part, np.uint8)
    return out


def repeated_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A filter with every hash that occurs in two or more rows of array column ``hashes``.

    Each row's own hashes must be distinct. The result has ``bits / 8`` bytes.
    """
    return _whole(_filters(hashes, bits), "twice", bits)


def member_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A filter with every hash of array column ``hashes``."""
    return _whole(_filters(hashes, bits), "once", bits)
