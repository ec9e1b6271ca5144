"""Comparing the members of groups with each other at scale, and following the links found.

A group may hold a large part of all rows. ``block_pairs`` cuts it into blocks and
makes one small task of every pair of blocks, so no task grows with the group.
Tasks report counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import staged

#: Members of a block. A task compares two blocks at a time.
BLOCK = 512
#: Rows and comparisons that a partition of such tasks should have, about.
PART_ROWS, PART_PAIRS = 50_000, 64 * BLOCK**2
#: Keys that hold more than one row in this many are joined by a broadcast, so at most this many keys are.
HOT = 1000


def block_pairs(members: DataFrame, sizes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deal out the members of each ``bucket`` to pairs of blocks.

    Takes columns bucket, id and others, and adds task (a key of the block pair), side
    (0 or 1) and crossed. ``sizes`` has the count of each bucket that is wanted. Every
    pair of members meets in exactly one task: in one that holds a single block, or on
    different sides of one that crosses two.
    """
    own, n = F.col("own"), F.col("n")
    return (
        members.join(sizes, "bucket")
        .withColumn("n", F.ceil(F.col("count") / block).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("id", "bucket"), "n").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
        .select(
            F.xxhash64("bucket", F.least(own, "other"), F.greatest(own, "other")).alias("task"),
            (own > F.col("other")).cast("int").alias("side"),
            (own != F.col("other")).alias("crossed"),
            *members.columns,
        )
    )


def block_tasks(members: DataFrame, *facts: DataFrame, block: int = BLOCK) -> DataFrame:
    """The members of buckets of two or more, sorted by their pair of blocks, with ``facts`` about each id.

    The number of partitions follows from the comparisons and rows to come, not from
    bytes: a few large buckets are little data and most of the work.
    """
    sizes = staged(members.groupBy("bucket").count().where("count > 1"), "bucket-sizes")
    n = F.col("count").cast("double")
    rows, pairs = sizes.agg(F.sum(n * F.ceil(n / block)), F.sum(n * n)).first()
    parts = math.ceil((rows or 0) / PART_ROWS + (pairs or 0) / PART_PAIRS)
    tasks = block_pairs(members, sizes, block)
    for fact in facts:
        tasks = tasks.join(fact, "id")
    return tasks.repartition(max(parts, members.sparkSession.sparkContext.defaultParallelism), "task").sortWithinPartitions("task")


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in sorted batches, those of two rows or more."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        keys = rest[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if not len(cuts):
            continue
        bounds = np.concatenate([[0], cuts])
        for i in np.flatnonzero(np.diff(bounds) > 1):
            yield rest.slice(bounds[i], bounds[i + 1] - bounds[i])
        rest = rest.slice(cuts[-1]).combine_chunks()
    if rest is not None and len(rest) > 1:
        yield rest


def comparable(table: pa.Table) -> np.ndarray:
    """Which pairs of a task's rows it has to compare."""
    side, crossed = table["side"].to_numpy(), table["crossed"].to_numpy(zero_copy_only=False)
    bucket = table["bucket"].to_numpy()
    wanted = (side[:, None] != side[None]) | ~crossed[:, None]
    wanted &= bucket[:, None] == bucket[None]
    np.fill_diagonal(wanted, False)
    return wanted


def smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the lowest row that its links lead to."""
    n = len(linked)
    reached = np.arange(n)
    while True:
        lower = np.minimum(reached, np.where(linked, reached[None], n).min(1))
        lower = lower[lower]
        if (lower == reached).all():
            return reached
        reached = lower


def found_links(table: pa.Table, linked: np.ndarray) -> pa.RecordBatch | None:
    """Per row with links: id, the documents it links to (each row stands for ``copies``), and the smallest id reached."""
    some = np.flatnonzero(linked.any(1))
    if not len(some):
        return None
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    order = np.argsort(ids[some], kind="stable")
    some = some[order]
    linked = linked[np.ix_(some, some)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[some]), pa.array(linked @ copies[some]), pa.array(ids[some][smallest_reached(linked)])], names=["id", "links", "root"]
    )


LINKS = "id long, links long, root long"


def with_groups(rows: DataFrame, distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Bring links between distinct items back to all rows.

    ``rows`` has own_id, k1, k2; ``distinct`` has k1, k2, id (the smallest of its
    rows) and copies; ``links`` is what ``found_links`` gave. Returns own_id, n_links,
    component_id and kept (whether the row stands for its component).
    """
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = staged(
        distinct.select("k1", "k2", "id", "copies").join(counted, "id", "left").join(reached, "id", "left"), "linked-items"
    )
    component = F.coalesce("component", "id", "own_id")
    return join_facts(rows, known, ["k1", "k2"], "copies").select(
        "own_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("own_id")).alias("kept"),
    )


def join_facts(rows: DataFrame, facts: DataFrame, on: list[str], n_rows: str) -> DataFrame:
    """Left join to ``facts``, which has one row per key and in ``n_rows`` the number of rows with that key.

    Rows of the keys that hold more than one row in ``HOT`` stay where they are and get
    their facts by a broadcast, of fewer than ``HOT`` rows; only the others are shuffled.
    """
    total = facts.agg(F.sum(n_rows)).first()[0] or 0
    hot = F.col(n_rows) > total / HOT
    names = [c for c in facts.columns if c not in on]
    few = facts.where(hot).select(*on, F.struct(*names).alias("hot"))
    met = rows.join(F.broadcast(few), on, "left")
    plain = met.where("hot is null").select(rows.columns).join(facts.where(~hot), on, "left")
    return plain.unionByName(met.where("hot is not null").select(*rows.columns, "hot.*"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns id and component: the smallest id that links (columns a, b) lead to.

    Alternates two steps that tie every id's neighbours to the smallest of them,
    until each component is a star. The number of rounds grows with the logarithm
    of the longest chain. Ids without links aren't listed.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        # Larger neighbours go to the smallest neighbour, the id itself included.
        both = links.union(links.select("b", "a"))
        least = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n")), "least-neighbours")
        large = join_facts(both, least, ["a"], "n").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(large.distinct(), "larger-neighbours")
        # Then the id and its smaller neighbours go to the smallest of those.
        least = staged(large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "least-neighbours")
        small = join_facts(large, least, ["a"], "n").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        links = staged(small.union(least.select("a", "m")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
