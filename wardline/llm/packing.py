"""Packing documents into training sequences by length patterns.

A pattern is a set of a few piece lengths that fills a sequence exactly. How often
to use each pattern follows from non-negative least squares against the histogram
of piece lengths; rounding leaves a rest, which goes best-fit into further
sequences, longest pieces first. The histogram has at most as many entries as a
sequence has tokens, so planning costs the same for any corpus. Pieces of equal
length are interchangeable: each gets its number among those of its length, and the
plan says where that number goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.common import staged, text_slices
from wardline.llm.word_tokens import ids_as_binary, word_tokenizer

#: Patterns offered to the fit, and its rounds.
MAX_PATTERNS = 60_000
FIT_ROUNDS = 300


def fill_patterns(lengths: np.ndarray, room: int, most: int = MAX_PATTERNS) -> np.ndarray:
    """Rows of up to four present lengths that add up to ``room``; 0 stands for no piece.

    Takes all patterns of one and two pieces, then those of three and four spread
    evenly over the pairs of lengths that begin them.
    """
    present = np.zeros(room + 1, dtype=bool)
    present[lengths] = True
    present[0] = True
    a = np.sort(lengths)[::-1]
    found = [np.stack([a, room - a, 0 * a, 0 * a], 1)]
    for pieces in (3, 4):
        each = max(1, int((most / 2 / max(1, len(a))) ** (1 / (pieces - 2)) + 0.5))
        steps = np.unique(np.linspace(0, len(a) - 1, min(len(a), each)).astype(int))
        grids = np.meshgrid(a, *[a[steps]] * (pieces - 2), indexing="ij")
        cols = [g.ravel() for g in grids]
        found.append(np.stack([*cols, room - sum(cols), *[0 * cols[0]] * (4 - pieces)], 1))
    rows = np.concatenate(found)
    rows = rows[(rows >= 0).all(1)]
    rows = rows[present[rows].all(1)]
    return np.unique(-np.sort(-rows, 1), axis=0)[::-1]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """x >= 0 that brings the pieces used by x[i] copies of pattern i near ``counts``, by least squares.

    Multiplicative updates keep x non-negative. Each squared miss is divided by the
    length's count, so that rare lengths are met as closely as common ones.
    """
    weight = np.where(counts > 0, 1.0 / np.maximum(counts, 1), 0.0)
    weight[0] = 0.0
    x = np.full(len(patterns), counts[1:].sum() / max(1, len(patterns)) / 4 + 1e-9)
    target = (weight * counts)[patterns].sum(1)
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts))
        x *= target / np.maximum((weight * used)[patterns].sum(1), 1e-12)
    return x


def plan_packing(counts: np.ndarray, room: int) -> pd.DataFrame:
    """Where the pieces of each length go, for ``counts[l]`` pieces of length l.

    Each row says: pieces ``first`` up to ``first + repeats`` of ``length`` go to
    sequences ``sequence`` onwards, one each, at ``offset``.
    """
    left = counts.astype(np.int64).copy()
    taken = np.zeros(room + 1, dtype=np.int64)
    rows: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def place(pieces: list[int], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for n in pieces:
            rows.append((n, int(taken[n]), repeats, sequence, offset))
            taken[n] += repeats
            left[n] -= repeats
            offset += n
        sequence += repeats

    present = np.flatnonzero(left[1:]) + 1
    if len(present):
        patterns = fill_patterns(present, room)
        if len(patterns):
            repeats = np.floor(fit_repeats(patterns, counts) + 1e-6).astype(np.int64)
            for i in np.argsort(-repeats, kind="stable"):
                if repeats[i] < 1:
                    break
                pieces = [int(n) for n in patterns[i] if n]
                n = min(int(repeats[i]), *(int(left[p]) // pieces.count(p) for p in set(pieces)))
                if n:
                    place(pieces, n)
    # The rest: the longest piece opens a sequence, the longest that still fits joins it,
    # and equal sequences are filled in one step.
    while left.any():
        rest = left.copy()
        pieces: list[int] = []
        free = room
        while len(fitting := np.flatnonzero(rest[: free + 1])):
            n = int(fitting[-1])
            times = min(free // n, int(rest[n]))  # a run of short pieces takes one step
            pieces += [n] * times
            rest[n] -= times
            free -= times * n
        place(pieces, min(int(left[n]) // pieces.count(n) for n in set(pieces)))
    plan = pd.DataFrame(rows, columns=["length", "first", "repeats", "sequence", "offset"], dtype=np.int64)
    return plan.sort_values(["length", "first"], ignore_index=True)


def token_pieces(docs: DataFrame, definition: bytes, end_id: int, room: int, text: str = "text") -> DataFrame:
    """Every document's ids with the end id, in pieces of at most ``room`` ids.

    Columns doc_id, piece, start, length, ids, and ``part`` and ``nth``: the writing
    task and the piece's number among those of its length there.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(sent.value)
        seen = np.zeros(room + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in text_slices(batches, "text"):
            ids, ends = tokenizer.encode(batch.column("text"), end_id)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // room)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * room
            length = np.minimum(sizes[row] - start, room)
            order = np.argsort(length, kind="stable")
            same = np.bincount(length, minlength=room + 1)
            nth = np.empty(len(row), dtype=np.int64)
            nth[order] = np.arange(len(row)) - (np.cumsum(same) - same)[length[order]]
            nth += seen[length]
            seen += same
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    ids_as_binary(ids, np.cumsum(length)),
                    pa.array(np.full(len(row), part), pa.int32()),
                    pa.array(nth, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids", "part", "nth"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, nth long"
    )


def pack_documents(docs: DataFrame, definition: bytes, end_id: int, room: int = 4096, text: str = "text") -> DataFrame:
    """Assign every piece of every document a place in a sequence of ``room`` tokens.

    Returns doc_id, piece, start, length, ids (little-endian 32-bit integers),
    sequence_id and offset. Null texts count as empty and leave the end id alone;
    repeated rows are packed as often as they occur; no document gives no rows.
    Only documents longer than ``room`` are cut.
    """
    pieces = staged(token_pieces(docs, definition, end_id, room, text), "pieces")
    by_part = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    counts = np.zeros(room + 1, dtype=np.int64)
    for r in by_part.groupBy("length").agg(F.sum("count").alias("count")).collect():  # at most `room` rows
        counts[r["length"]] = r["count"]
    plan = plan_packing(counts, room)
    sent = docs.sparkSession.sparkContext.broadcast({c: plan[c].to_numpy() for c in plan.columns})

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        p = sent.value
        # Rows are sorted by length, then first number: one search finds the run that holds a piece.
        big = int(p["first"].max(initial=0) + p["repeats"].max(initial=0) + 1)
        at = np.searchsorted(p["length"] * big + p["first"], length.to_numpy() * big + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": p["sequence"][at] + number.to_numpy() - p["first"][at], "offset": p["offset"][at]})

    return (
        pieces.join(bases, ["length", "part"])
        .withColumn("place", placed("length", F.col("nth") + F.col("base")))
        .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens, ids and doc_ids in order."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("p")).select(
        "sequence_id",
        F.aggregate("p", F.lit(0).cast("long"), lambda s, x: s + x["length"]).alias("n_tokens"),
        F.expr("aggregate(p, cast('' as binary), (s, x) -> concat(s, x.ids))").alias("ids"),
        F.col("p.doc_id").alias("doc_ids"),
    )
