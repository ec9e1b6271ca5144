"""Near-duplicate texts: a join on the Jaccard similarity of their five-word shingles.

Candidates come from a MinHash LSH forest. Each tree labels a text with a few
MinHash values; sorted, the labels form a prefix tree, and texts that are alike tend
to share long prefixes. Within each tree, texts with long common prefixes are
compared first; then prefixes are shortened for those not yet brought together,
down to the length at which the forest as a whole finds a pair at the threshold with
the target recall. Signatures only say which texts may belong together: the links
themselves come from the exact shingle sets, compared once per pair.

Texts with equal shingle sets are one item throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import staged, text_of, text_slices
from wardline.llm.pairs import LINKS, block_tasks, comparable, connected_components, found_links, groups, smallest_reached, with_groups

WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH = 16, 8
#: Share of the pairs at exactly the threshold that the forest has to bring together.
RECALL = 0.999
#: Columns of shingles that are compared at once, which bounds a task's memory.
COLUMNS = 4096

_RANDOM = np.random.default_rng(5)
FACTORS = _RANDOM.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _RANDOM.integers(0, 2**63, TREES * DEPTH, dtype=np.uint64)


def shortest_prefix(threshold: float, recall: float = RECALL) -> int:
    """The longest prefix at which the trees together still reach the recall."""
    fits = [d for d in range(1, DEPTH + 1) if 1 - (1 - threshold**d) ** TREES >= recall]
    return max(fits, default=1)


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Each text's set of shingles as sorted 64-bit hashes.

    Words are split at white space and compared in lower case. A text of fewer than
    five words is one shingle; one without words has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    words = lists.flatten().dictionary_encode()
    table = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in words.dictionary.to_pylist()], np.uint64)
    hashes = table[words.indices.to_numpy(zero_copy_only=False)]
    prime = np.uint64(0x9E3779B185EBCA87)
    n = len(hashes) - WORDS + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(WORDS if n > 0 else 0):
        rolled = (rolled ^ hashes[k : k + n]) * prime
        rolled ^= rolled >> np.uint64(29)
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    out = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(rolled[a : b - WORDS + 1]))
        elif b - a == 1 and not hashes[a]:
            out.append(np.zeros(0, np.uint64))
        else:
            out.append(np.array([xxhash.xxh64_intdigest(hashes[a:b].tobytes())], np.uint64))
    return out


def signature(items: np.ndarray) -> np.ndarray:
    """MinHash values of a set, 16 bits each."""
    low = np.full(len(FACTORS), np.uint64(2**64 - 1))
    for a in range(0, len(items), 4096):
        low = np.minimum(low, (items[a : a + 4096, None] * FACTORS + TERMS).min(0))
    return ((low * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.uint16)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """own_id, two keys of the shingle set, and its signature."""
    for batch in text_slices(batches, "text"):
        sets = shingles(batch.column("text"))
        keys = [divmod(xxhash.xxh128_intdigest(s.tobytes()), 2**64) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("own_id"),
                *(pa.array(np.array([k[i] for k in keys], np.uint64).view(np.int64)) for i in (0, 1)),
                pa.array([signature(s).tobytes() for s in sets], pa.binary()),
            ],
            names=["own_id", "k1", "k2", "signature"],
        )


def _candidates(items: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between items that may be similar, as few as hold their groups together."""
    floor = shortest_prefix(threshold)
    # Four standard deviations below the threshold: what the signature alone can't rule out.
    enough = threshold - 4 * (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5
    prefixes = F.array(
        *(F.struct(F.lit(t).alias("tree"), F.substring("signature", 2 * DEPTH * t + 1, 2 * floor).alias("prefix")) for t in range(TREES))
    )
    members = items.select("id", F.explode(prefixes).alias("p")).select(F.xxhash64("p").alias("bucket"), "id", "p.tree")
    tasks = block_tasks(members, items.select("id", "signature"))

    def join_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "task"):
            table = table.sort_by("id")
            marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(table), -1)
            own = marks[:, DEPTH * table["tree"][0].as_py() :][:, :DEPTH]
            wanted = comparable(table)
            group = np.arange(len(table))
            for depth in range(DEPTH, floor - 1, -1):
                _, node = np.unique(own[:, :depth], axis=0, return_inverse=True)
                order = np.argsort(node, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                    if len(np.unique(group[rows])) < 2:
                        continue  # alone, or brought together by longer prefixes
                    same = np.zeros((len(rows), len(rows)), np.int16)
                    for k in range(marks.shape[1]):
                        same += marks[rows, k][:, None] == marks[rows, k][None]
                    linked = wanted[np.ix_(rows, rows)] & (same >= enough * marks.shape[1])
                    linked |= group[rows][:, None] == group[rows][None]
                    group[rows] = group[rows][smallest_reached(linked)]
            ids = table["id"].to_numpy()
            # Follow groups that were joined through others.
            while (group != group[group]).any():
                group = group[group]
            moved = group != np.arange(len(group))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[group[moved]])], names=["a", "b"])

    return tasks.mapInArrow(join_prefixes, "a long, b long")


def similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have at least the Jaccard similarity, from exact intersections."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = many > 1  # the others are in no intersection
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for a in range(0, int(shared.sum()), COLUMNS):
        i, j = np.searchsorted(column, [a, a + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - a)), np.float32)
        part[row[i:j], column[i:j] - a] = 1
        common += part @ part.T
    common = common.astype(np.float64)
    return common / (sizes[:, None] + sizes[None] - common) >= threshold


def link_texts(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_links, component_id, kept.

    ``n_links`` counts the other documents with a similarity of at least
    ``threshold``, ``component_id`` is the smallest id that links lead to, and ``kept``
    marks its row. Texts without words, null ones included, are copies of each other.
    Rows without an id link with nothing; rows with equal ids count as copies.
    """
    whole = docs.select(F.col("doc_id").cast("long").alias("own_id"), text_of(text).alias("text"))
    signed = staged(whole.mapInArrow(_signed, "own_id long, k1 long, k2 long, signature binary"), "signatures")
    usable = F.col("own_id").isNotNull()
    distinct = signed.where(usable).groupBy("k1", "k2").agg(
        F.min("own_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")
    )
    distinct = staged(distinct, "distinct-texts")
    together = connected_components(_candidates(distinct, threshold))
    # Each item that has a possible partner is read once more, for its exact shingles.
    members = staged(together.select(F.col("component").alias("bucket"), "id"), "possible-groups")
    texts = whole.join(members.select(F.col("id").alias("own_id")), "own_id", "left_semi").select(F.col("own_id").alias("id"), "text")

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingles(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    sets = staged(texts.mapInArrow(exact, "id long, shingles array<long>"), "exact-shingles")
    tasks = block_tasks(members, distinct.select("id", "copies"), sets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "task"):
            alike = similar_sets([x.values.to_numpy() for x in table["shingles"]], threshold)
            if (found := found_links(table, comparable(table) & alike)) is not None:
                yield found

    links = staged(tasks.mapInArrow(compare, LINKS), "text-links")
    alone = F.xxhash64(F.lit("alone"), "own_id")
    rows = signed.select("own_id", *(F.when(usable, F.col(k)).otherwise(alone).alias(k) for k in ("k1", "k2")))
    return with_groups(rows, distinct, links).withColumnRenamed("own_id", "doc_id")


def one_of_each(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays, with all its columns."""
    gone = link_texts(docs, text, threshold).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
