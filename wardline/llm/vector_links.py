"""Near duplicates among embeddings: binary codes for finding them, the vectors for deciding.

Iterative quantisation learns a rotation after which the signs of a vector's
coordinates are balanced and keep most of its direction. Vectors that are close
differ in few bits. The code is cut into segments of eight bits, and tables keyed by
each choice of two segments bring together what agrees in both (multi-index hashing);
for very many vectors more segments have to agree, so that tables' buckets stay small.
Those that meet are compared by their original vectors in double precision.

Pairs that meet in no table aren't found. How many that are depends on the vectors:
where all share a direction, less is left to tell them apart by. Codes therefore get
longer until nearly all pairs planted right at the threshold meet. Where even the
longest codes fall short, all vectors of a label are compared with each other, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import staged
from wardline.llm.pairs import LINKS, block_tasks, comparable, found_links, groups, with_groups

THRESHOLD = 0.98
#: Vectors that the rotation is learned from, at most: those whose ids hash lowest.
TRAINING_VECTORS = 10_000
ROUNDS = 30
BITS = 64
#: Segments of a code that must agree, at least, and the unrelated vectors that may share a bucket before it takes one more.
AGREEING, UNRELATED = 2, 512
#: Share of the pairs at the threshold that must meet, and the most segments that codes may have for it.
RECALL, MOST_SEGMENTS = 0.95, 32


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; first by their largest value, so that none overflows."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def learn_codes(vectors: np.ndarray, bits: int = BITS, rounds: int = ROUNDS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A centre and a projection whose signs are the code of a vector.

    Each block of as many bits as the vectors have dimensions gets a rotation of its own.
    """
    random = np.random.default_rng(seed)
    centre = vectors.mean(0)
    x = vectors - centre
    size = min(vectors.shape[1], bits)
    main = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :size]
    x = x @ main
    blocks = []
    for _ in range(-(-bits // size)):
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):  # the nearest signs, then the rotation that brings the vectors nearest to them
            u, _, v = np.linalg.svd(np.where(x @ turn >= 0, 1.0, -1.0).T @ x)
            turn = (u @ v).T
        blocks.append(main @ turn)
    return centre, np.concatenate(blocks, 1)[:, :bits]


def share_met(vectors: np.ndarray, code: tuple[np.ndarray, np.ndarray], threshold: float, agreeing: int = AGREEING, seed: int = 0) -> np.ndarray:
    """For each unit vector, whether a random one with a cosine of ``threshold`` to it would meet it in a table."""
    centre, turn = code
    away = np.random.default_rng(seed).normal(size=vectors.shape)
    away -= (away * vectors).sum(1, keepdims=True) * vectors
    away /= np.maximum(np.sqrt((away * away).sum(1, keepdims=True)), 1e-300)
    near = threshold * vectors + np.sqrt(max(0.0, 1 - threshold**2)) * away
    differ = ((vectors - centre) @ turn >= 0) != ((near - centre) @ turn >= 0)
    return (~differ.reshape(len(vectors), -1, 8).any(2)).sum(1) >= agreeing


def segments_to_agree(n: int) -> int:
    """How many segments of eight bits must agree among ``n`` vectors for buckets of about ``UNRELATED`` at most."""
    return max(AGREEING, math.ceil(math.log2(max(n, 1) / UNRELATED) / 8))


def fitting_codes(
    vectors: list[np.ndarray], threshold: float, agreeing: int = AGREEING
) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], int] | None:
    """Codes by dimension for blocks of unit vectors, and their length in bits: the shortest that reaches ``RECALL``.

    None if not even ``MOST_SEGMENTS`` segments do.
    That is tested on every fifth vector, which the codes aren't learned from: they suit those they know better.
    """
    bits = BITS
    learned = [x[np.arange(len(x)) % 5 > 0] if len(x) > 1 else x for x in vectors]
    while True:
        codes = {x.shape[1]: learn_codes(x, bits) for x in learned}
        met = [share_met(x[::5], codes[x.shape[1]], threshold, agreeing) for x in vectors]
        if not met or np.concatenate(met).mean() >= RECALL:
            return codes, bits
        if bits >= 8 * MOST_SEGMENTS:
            return None
        bits += 32


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: no null, no infinite or undefined value, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors of the same label and dimension with a
    cosine of at least ``threshold``, ``component_id`` is the smallest id that links
    lead to, and ``kept`` marks its row. Vectors without a label, an id or a direction
    link with nothing. Equal vectors are compared once, however many there are.
    Of the pairs right at the threshold about ``RECALL`` are found, of closer ones more.
    """
    vector = F.col("embedding").cast("array<double>")
    alone = F.xxhash64(F.lit("alone"), "own_id")
    usable = F.col("own_id").isNotNull() & F.col("label").isNotNull() & _usable("v")
    rows = (
        vectors.select(F.col("vec_id").cast("long").alias("own_id"), "label", vector.alias("v"))
        .withColumn("usable", usable)
        # Equal vectors have equal keys; a row that can't link has its own.
        .withColumn("k1", F.when(F.col("usable"), F.xxhash64("label", "v")).otherwise(alone))
        .withColumn("k2", F.when(F.col("usable"), F.xxhash64(F.lit(1), "label", "v")).otherwise(alone))
    )
    distinct = rows.where("usable").groupBy("k1", "k2").agg(
        F.min("own_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"), F.first("label").alias("label")
    )
    distinct = staged(distinct, "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).select("v").toPandas()["v"]
    agreeing = segments_to_agree(distinct.count())
    blocks = [_unit(np.stack([x for x in sample if len(x) == size])) for size in sorted(set(map(len, sample)))]
    fitted = fitting_codes(blocks, threshold, agreeing)
    if fitted:
        members, coded, choices = _in_tables(distinct, *fitted, agreeing)
    else:
        # One bucket for each label and dimension: every pair is compared.
        members = distinct.select(F.xxhash64("label", F.size("v")).alias("bucket"), "id", F.lit(0).alias("table"))
        coded, choices = distinct.withColumn("code", F.array(F.lit(0).cast("short"))), [(0,)]
    tasks = block_tasks(members, coded.select("id", "copies", "v", "code"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "task"):
            unit = _unit(table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1))
            linked = comparable(table) & (unit @ unit.T >= threshold)
            if linked.any():
                # A pair that meets in several tables counts in the first.
                code, chosen = table["code"].combine_chunks().flatten().to_numpy().reshape(len(table), -1), choices[table["table"][0].as_py()]
                for s in set(range(chosen[-1])) - set(chosen):
                    part = code[:, s]
                    linked &= part[:, None] != part[None]
                if (found := found_links(table, linked)) is not None:
                    yield found

    links = staged(tasks.mapInArrow(compare, LINKS), "vector-links")
    return with_groups(staged(rows.select("own_id", "k1", "k2"), "vector-keys"), distinct, links).withColumnRenamed("own_id", "vec_id")


def _in_tables(
    distinct: DataFrame, codes: dict[int, tuple[np.ndarray, np.ndarray]], bits: int, agreeing: int
) -> tuple[DataFrame, DataFrame, list[tuple[int, ...]]]:
    """The vectors' places in the tables (bucket, id, table), the vectors with their codes, and each table's segments."""
    sent = distinct.sparkSession.sparkContext.broadcast(codes)
    choices = list(combinations(range(bits // 8), agreeing))

    @F.pandas_udf("array<short>")
    def code(v: pd.Series) -> pd.Series:
        out = np.zeros((len(v), bits // 8), np.int16)
        sizes = v.map(len).to_numpy()
        for size in np.unique(sizes):
            # A dimension that the sample lacks gets a random rotation.
            centre, turn = sent.value.get(size) or learn_codes(np.eye(size), bits, rounds=0)
            at = np.flatnonzero(sizes == size)
            signs = (_unit(np.stack(v.iloc[at].to_list())) - centre) @ turn >= 0
            out[at] = np.packbits(signs, axis=1)
        return pd.Series(list(out))

    coded = staged(distinct.withColumn("code", code("v")), "vector-codes")
    tables = [F.struct(F.lit(t).alias("t"), *(F.col("code")[s].alias(f"s{i}") for i, s in enumerate(chosen))) for t, chosen in enumerate(choices)]
    keyed = coded.select("id", "label", F.size("v").alias("size"), F.explode(F.array(*tables)).alias("k"))
    members = keyed.select(F.xxhash64("label", "size", "k").alias("bucket"), "id", F.col("k.t").alias("table"))
    return members, coded, choices
