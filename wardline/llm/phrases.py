"""Phrase collocations: sequences of words that occur together more often than their parts suggest.

Counting every sequence of words as text would shuffle far more than the corpus. Here
each has a fingerprint, made from prefix polynomials over the hashes of its words, and
only fingerprints are counted. A phrase can't be frequent unless all its parts are, so
Bloom filters of the frequent words, then of the frequent pairs, keep most sequences out
of the next count.

Fingerprints only say what may be frequent. In a last pass each of those points to an
occurrence in the text at hand, all its other occurrences are compared with that one
word by word, and the counts are summed by the phrase itself. So phrases exist as text
only if they are frequent, and no collision can change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.bloom import fitting_bits, has, member_filter
from wardline.llm.common import staged, text_of, text_slices

#: Words of the longest phrase.
WORDS = 5
MIN_COUNT = 100
#: Phrases reported for each language.
TOP = 2000
NO_LANGUAGE = "und"
#: Bytes of text whose fingerprints are counted at once.
CHUNK_BYTES = 4_000_000

#: Counts that a task adds up before it sends them on.
HELD_ROWS = 2_000_000

#: Bytes that end a piece of text: . , ; : ! ? and line feed to carriage return. Phrases don't cross them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Bytes between words.
BLANKS = b" \t"

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


ENDS_PIECE, ENDS_WORD = _table(PIECE_ENDS), _table(PIECE_ENDS + BLANKS)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a stretch of text: numbers in a list of distinct words, their pieces and their documents."""

    distinct: pa.Array
    number: np.ndarray
    piece: np.ndarray
    doc: np.ndarray
    language: np.ndarray

    def __post_init__(self) -> None:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.distinct.to_pylist()], np.uint64)
        powers = np.full(len(self.number) + 1, BASE, np.uint64)
        powers[0] = 1
        back = np.full(len(self.number) + 1, UNBASE, np.uint64)
        back[0] = 1
        powers, self._back = np.multiply.accumulate(powers), np.multiply.accumulate(back)
        self._prefix = np.zeros(len(self.number) + 1, np.uint64)
        if len(self.number):
            np.cumsum(hashes[self.number] * powers[:-1], out=self._prefix[1:])

    def starts(self, size: int) -> np.ndarray:
        """Where sequences of ``size`` words begin that lie within one piece."""
        n = len(self.number) - size + 1
        return np.flatnonzero(self.piece[: max(n, 0)] == self.piece[size - 1 :]) if n > 0 else np.zeros(0, np.int64)

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        """Of the sequences of ``size`` words at these places; languages count separately."""
        polynomial = (self._prefix[at + size] - self._prefix[at]) * self._back[at]
        return _mixed(polynomial ^ _mixed(self.language[self.doc[at]] + np.uint64(size))).view(np.int64)


def _cuts(data: np.ndarray, docs: np.ndarray, chunk_bytes: int) -> list[int]:
    """Cut text about every ``chunk_bytes`` bytes, only where a document or a piece ends."""
    cuts = [0]
    while len(data) - cuts[-1] > chunk_bytes:
        least = cuts[-1] + chunk_bytes
        end = int(docs[np.searchsorted(docs, least)])
        step = 2**16
        for a in range(least, end, step):
            found = np.flatnonzero(ENDS_PIECE[data[a : min(a + step, end)]])
            if len(found):
                end = a + int(found[0]) + 1
                break
        cuts.append(end)
    return cuts if cuts[-1] == len(data) else [*cuts, len(data)]


def words_of(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[Words, list[str]]]:
    """The words of columns text and lang, chunk by chunk, with the languages of the documents."""
    for batch in text_slices(batches, "text"):
        column, languages = batch.column("text").cast(pa.large_binary()), batch.column("lang").to_pylist()
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in languages], np.uint64)
        cuts = _cuts(data, bounds, chunk_bytes)
        for a, b in zip(cuts, cuts[1:]):
            part = data[a:b]
            part = np.where((part >= 65) & (part <= 90), part + np.uint8(32), part)
            word = ~ENDS_WORD[part]
            begins = np.zeros(len(part) + 1, bool)  # a document begins here
            begins[bounds[(bounds >= a) & (bounds <= b)] - a] = True
            first = np.flatnonzero(word & (np.append(True, ~word[:-1]) | begins[:-1]))
            last = np.flatnonzero(word & (np.append(~word[1:], True) | begins[1:]))
            offsets = np.append(0, np.cumsum(last - first + 1)).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(part[word])]
            coded = pa.Array.from_buffers(pa.binary(), len(first), buffers).dictionary_encode()
            piece = np.cumsum(ENDS_PIECE[part] | begins[:-1])[first]
            doc = np.searchsorted(bounds, first + a, side="right") - 1
            yield Words(coded.dictionary, coded.indices.to_numpy(), piece, doc, seeds), languages


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts with ``n`` added up over a task's chunks, as far as ``HELD_ROWS`` rows reach."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) > HELD_ROWS:
            held = [_added(held)]
            if len(held[0]) > HELD_ROWS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _added(held).to_batches()


def _added(tables: list[pa.Table]) -> pa.Table:
    names = tables[0].column_names
    summed = pa.concat_tables(tables).group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
    return summed.rename_columns({"n_sum": "n"}).select(names).combine_chunks()


def _counted(hashes: np.ndarray) -> pa.RecordBatch:
    values, counts = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["fingerprint", "n"])


def _frequent(texts: DataFrame, sizes: range, known: Broadcast | None, known_size: int, least: int) -> Broadcast:
    """A filter of the fingerprints of ``sizes`` words that occur ``least`` times, among the
    sequences whose parts of ``known_size`` words are all in the filter ``known``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in words_of(batches):
            usable = None
            if known:
                usable = np.zeros(len(words.number) + 1, bool)
                at = words.starts(known_size)
                usable[at[has(known.value, words.fingerprints(at, known_size))]] = True
            found = []
            for size in sizes:
                at = words.starts(size)
                for k in range(size - known_size + 1 if known else 0):
                    at = at[usable[at + k]]
                found.append(words.fingerprints(at, size))
            yield _counted(np.concatenate(found))

    counts = texts.mapInArrow(count, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    frequent = staged(counts.where(F.col("n") >= least).select(F.array("fingerprint").alias("hashes")), "frequent-fingerprints")
    return texts.sparkSession.sparkContext.broadcast(member_filter(frequent, fitting_bits(frequent.count())))


SPELLED = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


def spelled_out(words: Words, languages: list[str], filters: dict[int, np.ndarray]) -> pa.RecordBatch:
    """The sequences whose fingerprints the filter of their size knows, as text, with their exact
    counts; and the number of words of each document, without a phrase."""
    docs, counts = np.unique(words.doc, return_counts=True)
    rows = [(languages[d], 0, None, n) for d, n in zip(docs.tolist(), counts.tolist())]
    for size, known in filters.items():
        at = words.starts(size)
        prints = words.fingerprints(at, size)
        likely = has(known, prints)
        at, prints = at[likely], prints[likely]
        _, pointer, member = np.unique(prints, return_index=True, return_inverse=True)
        pointer = at[pointer]
        same = words.language[words.doc[at]] == words.language[words.doc[pointer[member]]]
        for k in range(size):
            same &= words.number[at + k] == words.number[pointer[member] + k]
        # Occurrences that only share the fingerprint of another text speak for themselves.
        places = np.append(pointer, at[~same])
        counts = np.append(np.bincount(member[same], minlength=len(pointer)), np.ones((~same).sum(), np.int64))
        text = words.distinct.take(pa.array(words.number[places[:, None] + np.arange(size)].ravel())).to_pylist()
        for i, (doc, n) in enumerate(zip(words.doc[places].tolist(), counts.tolist())):
            rows.append((languages[doc], size, b" ".join(text[i * size : (i + 1) * size]).decode(), n))
    columns = zip(*rows) if rows else ([],) * 4
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, SPELLED)], schema=SPELLED)


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", most_words: int = WORDS, least: int = MIN_COUNT) -> DataFrame:
    """Columns lang, size, phrase, n: how often each sequence of up to ``most_words`` words occurs, if ``least`` times
    or more; and per language a row without a phrase that counts all words."""
    texts = docs.select(text_of(text).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    single = _frequent(texts, range(1, 2), None, 0, least)
    pairs = _frequent(texts, range(2, 3), single, 1, least)
    longer = _frequent(texts, range(3, most_words + 1), pairs, 2, least) if most_words > 2 else pairs
    filters = {size: single if size == 1 else pairs if size == 2 else longer for size in range(1, most_words + 1)}

    def materialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {size: f.value for size, f in filters.items()}
        return _summed(spelled_out(words, languages, known) for words, languages in words_of(batches))

    counts = texts.mapInArrow(materialise, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return staged(counts.where((F.col("n") >= least) | F.col("phrase").isNull()), "frequent-phrases")


def _part(first: Column | int, size: Column | int) -> Column:
    """Some of the words of a phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _runs(n: int) -> Column:
    """All runs of ``n`` words inside a phrase."""
    return F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _part(i, n))


def mine_phrases(
    docs: DataFrame, text: str = "text", language: str = "lang", most_words: int = WORDS, least: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase is two to ``most_words`` words that follow each other ``least`` times or more
    (``a``), A-Z in lower case, with only blanks and tabs between them. Cut in two parts that
    occur ``l`` and ``r`` times, it scores 1000 a n / (l r), rounded down, with n the words
    of the language: 1000 is what chance would give. The cut with the lowest score counts,
    of equal ones the first. A phrase that always occurs inside the same longer one is
    left out. Ties in score go to the more frequent phrase, then by spelling.

    Null texts are empty, and documents without a language are taken as ``und``. Repeated
    rows count repeatedly.
    """
    counts = phrase_counts(docs, text, language, most_words, least)
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    parts = counts.where("phrase is not null").select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    # Each phrase meets the counts of its two parts at every cut.
    size = F.col("size")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    sides = cuts.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "part", F.when(F.col("side") == 0, _part(F.lit(1), F.col("k"))).otherwise(_part(F.col("k") + 1, size - F.col("k")))
    )
    halves = (
        sides.join(parts, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("side") == 0, F.col("of_part"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("of_part"))).alias("r"))
    )
    words = counts.where("phrase is null").select("lang", F.col("n"))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    exact = {"over": (whole["a"] * 1000 * whole["n"]).cast("decimal(38,0)"), "under": whole["l"] * whole["r"]}
    scored = halves.join(words, "lang").withColumns(exact).withColumn("score", F.expr("over div under"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # What longer phrases hold: every shorter run of their words.
    held = [
        phrases.where(size > n).select("lang", F.explode(_runs(n)).alias("phrase"), F.col("a").alias("longer")) for n in range(2, most_words)
    ]
    ranked = best
    if held:
        longest = reduce(DataFrame.unionByName, held).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        ranked = best.join(longest, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        ranked.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
