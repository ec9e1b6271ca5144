"""The prefix tree of conversations: which openings they share, and what that saves.

A node is a sequence of turns with which one or more conversations start. Every
distinct turn gets two 64-bit ids, and a conversation is its ids in order. Sorted,
conversations that start alike are neighbours, so each node is a run of them.

The sorted order is cut into ranges that tasks handle on their own. Within one, the
ids form matrices padded to a number of columns at a time: sorting their rows and
accumulating where a column differs from the row above gives the length of the opening
that each conversation shares with the one before it, and from that the runs of every
depth. All measures of a node are sums over its conversations, also those that
describe its subtree, so nodes that continue in another range are just added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.common import ragged_take, staged, text_of

#: Turns that a range holds on average.
RANGE_TURNS = 50_000
#: Turns of a conversation that are compared at once.
COLUMNS = 16
NOTHING = hashlib.sha256(b"").hexdigest()

SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
MEASURES = ("conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256")
NODE = pa.schema(
    [(c, pa.int64()) for c in MEASURES[:-1]] + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())]
)
#: What a range knows of a node: of one that continues elsewhere also the ids that end there, as text.
PART = pa.schema([*NODE, ("range", pa.int32()), ("ends", pa.string())])


def _common(a: str, b: str):
    """The number of turns that two sequences of ids begin with alike; each turn has two ids."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    ends = F.array_position(same, F.lit(False))
    return F.floor(F.when(ends == 0, F.size(same)).otherwise(ends - 1) / 2).cast("int")


def sort_rows(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sequences of turns (two ``ids`` each), shorter ones first, equal ones as given;
    and how many turns each shares with the one before it (the first: none)."""
    order = np.arange(len(lengths))
    starts = 2 * (np.cumsum(lengths) - lengths)
    shared = np.zeros(len(lengths), np.int64)
    at, group = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    done = 0
    while len(at):
        rows = order[at]
        width = np.clip(lengths[rows] - done, 0, COLUMNS)
        padded = np.zeros((len(rows), 3 * COLUMNS), np.int64).reshape(len(rows), COLUMNS, 3)
        real = np.arange(COLUMNS) < width[:, None]
        padded[real, 0] = 1  # sorts what has ended before what goes on
        padded[real, 1:] = ragged_take(ids, starts[rows] + 2 * done, 2 * width).reshape(-1, 2)
        padded = padded.reshape(len(rows), -1)
        sort = np.lexsort([*padded.T[::-1], group])
        order[at], padded, group, width = rows[sort], padded[sort], group[sort], width[sort]
        new_group = np.diff(group, prepend=-1) != 0
        differs = np.ones((len(rows), COLUMNS), bool)
        differs[1:] = (padded[1:] != padded[:-1]).reshape(len(rows) - 1, COLUMNS, 3).any(2)
        differs[new_group] = True
        differs = np.logical_or.accumulate(differs, axis=1)
        inside = ~new_group
        shared[at[inside]] = done + np.minimum((~differs[inside]).sum(1), width[inside])
        # Only sequences that are alike so far, and go on, need another look.
        run = np.cumsum(differs[:, -1])
        goes_on = (width == COLUMNS) & (np.bincount(run)[run] > 1)
        at, group = at[goes_on], run[goes_on]
        done += COLUMNS
    return order, shared


def _opening_keys(ids: np.ndarray, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns, which names a node in every range alike."""
    seen, keys = hashlib.blake2b(digest_size=16), []
    for d in range(depth + 1):
        keys.append(seen.digest())
        seen.update(ids[2 * d : 2 * d + 2].tobytes())
    return keys


def _range_nodes(range_: int, table: pa.Table, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one range. ``before`` and ``after`` count the turns that its first and last
    conversation share with those next to them in other ranges (-1: there are none).

    Nodes that continue elsewhere have a ``key``; nodes below one have its key as ``parent_key``.
    """
    table = table.sort_by("id").combine_chunks()
    convs = table["id"].to_numpy()
    column = table["ids"].combine_chunks()
    ids, sizes = (table[c].combine_chunks().flatten().to_numpy() for c in ("ids", "sizes"))
    lengths = np.diff(column.offsets.to_numpy()) // 2
    order, shared = sort_rows(ids, lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    convs, lengths = convs[order], lengths[order]
    shared[0] = before
    following = np.append(shared[1:], after)
    leaf = following < lengths  # the next one doesn't go on from here
    total = np.concatenate([[0], np.cumsum(sizes)])
    known = total[starts + np.maximum(shared, 0)] - total[starts]  # bytes shared with the one before
    first_keys = _opening_keys(ids[2 * starts[0] :], before)
    last_keys = _opening_keys(ids[2 * starts[-1] :], after)

    at, parent, parent_key = np.arange(len(convs)), np.zeros(len(convs), np.int64), np.full(len(convs), None, object)
    depth = 0
    while len(at):
        new = shared[at] < depth
        new[0] = True
        heads = np.flatnonzero(new)
        counts = np.diff(np.append(heads, len(at)))
        spent = total[starts[at] + max(depth - 1, 0)] - total[starts[at]]
        ended = lengths[at] == depth
        conv = np.minimum.reduceat(convs[at], heads)
        keys = np.full(len(heads), None, object)
        if depth <= before:
            keys[0] = first_keys[depth]
        if depth <= after:
            keys[-1] = last_keys[depth]
        ends = np.add.reduceat(ended.astype(np.int64), heads)
        lists = [",".join(map(str, convs[at[h : h + n]].tolist())) if n else "" for h, n in zip(heads.tolist(), ends.tolist())]
        yield pa.RecordBatch.from_pydict(
            {
                "conv_id": conv,
                "depth": np.full(len(heads), depth),
                "parent_conv_id": pa.array(parent[heads], mask=np.full(len(heads), depth == 0)),
                "n_convs": counts,
                "n_children": np.add.reduceat(((lengths[at] > depth) & (shared[at] <= depth)).astype(np.int64), heads),
                "n_leaves": np.add.reduceat(leaf[at].astype(np.int64), heads),
                "saved_bytes": np.add.reduceat(np.maximum(known[at] - spent, 0), heads),
                "ends_sha256": [(hashlib.sha256(x.encode()).hexdigest() if x else NOTHING) if k is None else None for x, k in zip(lists, keys)],
                "key": pa.array(keys, pa.binary()),
                "parent_key": pa.array(parent_key[heads], pa.binary()),
                "range": np.full(len(heads), range_, np.int32),
                "ends": pa.array([x if k is not None else None for x, k in zip(lists, keys)], pa.string()),
            },
            PART,
        )
        parent, parent_key = np.repeat(conv, counts)[~ended], np.repeat(keys, counts)[~ended]
        at = at[~ended]
        depth += 1


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node for each run of equal keys: the parts that ranges, in order, have of it."""
    rows = (r for batch in batches for r in batch.to_pylist())
    for _, parts in groupby(rows, lambda r: r["key"]):
        node, digest, some = None, hashlib.sha256(), False
        for part in parts:
            if part["ends"]:
                digest.update(("," if some else "").encode() + part["ends"].encode())
                some = True
            if node is None:
                node = part
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for c in SUMS:
                    node[c] += part[c]
        node["ends_sha256"] = digest.hexdigest()
        yield pa.RecordBatch.from_pylist([node], NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns are equal when role and text are; null counts as empty. Conversations go by
    turn, null first; turns with equal numbers follow each other in an order that depends
    only on what they say. ``conversations`` (conv_id) can name some without turns, which
    end at the root. Rows without a conv_id are left out. Without conversations there is no
    node, not even a root.

    ``conv_id`` is the smallest of the conversations that start with the node, so it names
    the node together with ``depth``; ``parent_conv_id`` is its parent's (root: null).
    ``n_convs`` counts those conversations, ``n_children`` the turns that follow,
    ``n_leaves`` the nodes at and below it that nothing follows. ``saved_bytes`` is what
    storing every node at and below it once saves: the bytes of its last text, times the
    other conversations that share it. ``ends_sha256`` is the digest of the ascending,
    comma-joined ids of conversations that end here.

    A conversation's ids are held in one row, 24 bytes for each turn.
    """
    spark = turns.sparkSession
    said = F.col("role"), F.col("text")
    item = F.struct("turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), F.octet_length("text").cast("long").alias("size"))
    clean = turns.select(F.col("conv_id").cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), text_of("role").alias("role"), text_of("text").alias("text"))
    items = clean.select("id", item.alias("item"))
    if conversations is not None:
        items = items.unionByName(conversations.select(F.col("conv_id").cast("long").alias("id")), allowMissingColumns=True)
    sequences = (
        items.where("id is not null")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("item")).alias("t"))
        .select("id", F.flatten(F.transform("t", lambda x: F.array(x["a"], x["b"]))).alias("ids"), F.col("t.size").alias("sizes"))
    )
    sequences = staged(sequences, "turn-ids")
    n = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranged = sequences.repartitionByRange(int(n // range_turns) + 1, "ids", "id")
    ranged = staged(ranged.withColumn("range", F.spark_partition_id()), "turn-id-ranges")

    # Two conversations a range say how ranges hang together; only three numbers of each reach the driver.
    edges = ranged.groupBy("range").agg(F.min(F.struct("ids", "id")).alias("first"), F.max(F.struct("ids", "id")).alias("last"))
    edges = edges.select("range", F.col("first.ids").alias("first"), F.col("last.ids").alias("last"))
    edges = edges.withColumn("previous", F.lag("last").over(Window.orderBy("range")))
    common = {r["range"]: r["n"] for r in edges.select("range", _common("first", "previous").alias("n")).orderBy("range").collect()}
    before = {r: -1 if n is None else n for r, n in common.items()}
    after = dict(zip(before, [*list(before.values())[1:], -1]))

    def nodes(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = key[0].as_py()
        yield from _range_nodes(k, pa.Table.from_batches(batches), before[k], after[k])

    found = staged(ranged.groupBy("range").applyInArrow(nodes, from_arrow_schema(PART)), "trie-nodes")
    across = found.where("key is not null").repartition("key").sortWithinPartitions("key", "range")
    across = staged(across.mapInArrow(_added_up, from_arrow_schema(NODE)), "trie-nodes-across-ranges")
    within = found.where("key is null").drop("range", "ends")
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("of_parent"))
    below = within.where("parent_key is not null").unionByName(across.where("parent_key is not null")).join(parents, "parent_key")
    rest = within.where("parent_key is null").unionByName(across.where("parent_key is null"))
    return rest.select(*MEASURES).unionByName(below.withColumn("parent_conv_id", F.col("of_parent")).select(*MEASURES))
