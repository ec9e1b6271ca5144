"""SentencePiece BPE encoding and decoding with whole-array merge rounds.

A slice of texts becomes flat numpy arrays of symbols. Each round finds, per word,
the best-ranked pair of neighbours, merges its occurrences from the left at once,
and drops the words that have no pair left, until none remains. Words are encoded
once per slice, however often they occur.

Exactness: the library merges one pair at a time, best score first, leftmost among
equals. A merge can create a pair that is as good as the one being merged, and
that pair then comes first; so a round stops in a word behind the first merge that
creates one, and the next round goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import ragged_take, text_slices, tokenizer_file

SPACE = "\u2581"  # stands for a blank inside pieces
NORMAL, BYTE = 1, 6  # piece types of the model format
NO_RANK = np.int64(2**40)


class PairTable:
    """A hash table from pairs of symbols to (rank, merged symbol), probed for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        self._levels = []
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        rest = np.arange(len(keys))
        self._shift = np.uint64(64 - max(4, int(np.ceil(np.log2(len(keys) + 1))) + 2))
        salt = 0x9E3779B97F4A7C15
        while len(rest):  # pairs whose place is taken go to a further, mostly empty table
            factor = np.uint64(salt)
            place = (keys[rest] * factor) >> self._shift
            _, first = np.unique(place, return_index=True)
            table = np.full(1 << (64 - int(self._shift)), np.uint64(2**64 - 1))
            value = np.zeros(len(table), np.int64)
            table[place[first]] = keys[rest[first]]
            value[place[first]] = rank[rest[first]] << 32 | merged[rest[first]]
            self._levels.append((factor, table, value))
            rest = np.delete(rest, first)
            salt = (salt * 0xD1342543DE82EF95 + 2) % 2**64 | 1

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_RANK``: they don't merge) and merged symbol of each pair."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        found = np.full(len(keys), NO_RANK << 20)
        rest = slice(None)
        for factor, table, value in self._levels:
            place = (keys[rest] * factor) >> self._shift
            hit = table[place] == keys[rest]
            if isinstance(rest, slice):
                found[hit] = value[place[hit]]
                rest = np.flatnonzero(~hit & (table[place] != np.uint64(2**64 - 1)))
            else:
                found[rest[hit]] = value[place[hit]]
                rest = rest[~hit & (table[place] != np.uint64(2**64 - 1))]
            if not len(rest):
                break
        rank = found >> 32
        return np.where(found == NO_RANK << 20, NO_RANK, rank), found & 0xFFFFFFFF


class PieceTokenizer:
    """Encodes and decodes like ``sentencepiece`` with a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normal, trained = proto.normalizer_spec, proto.trainer_spec
        if trained.model_type != 2 or not trained.byte_fallback or normal.name != "identity" or normal.remove_extra_whitespaces:
            raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
        self._prefix = SPACE if normal.add_dummy_prefix else ""
        names = [p.piece for p in proto.pieces]
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(SPACE in name.lstrip(SPACE) for name in pieces):
            raise ValueError("pieces that reach over the start of a word are not supported")
        self._n = len(names)
        self._bytes = np.zeros(256, np.int64)
        texts = []
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self._bytes[int(p.piece[3:5], 16)] = i
                texts.append(bytes([int(p.piece[3:5], 16)]))
            else:
                texts.append(p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"")
        self._texts = np.frombuffer(b"".join(texts), np.uint8)
        self._text_lengths = np.array([len(x) for x in texts], np.int64)
        self._text_starts = np.cumsum(self._text_lengths) - self._text_lengths
        # Symbols: piece ids, then n + code point for characters that are no piece.
        self._char = np.arange(0x110000, dtype=np.int64) + self._n
        for name, i in pieces.items():
            if len(name) == 1:
                self._char[ord(name)] = i
        scores = np.array([p.score for p in proto.pieces])
        ranks = np.unique(-scores, return_inverse=True)[1]

        def symbol(x: str) -> int | None:
            return int(self._char[ord(x)]) if len(x) == 1 else pieces.get(x)

        pairs = [
            (a, b, ranks[i], i)
            for name, i in pieces.items()
            for cut in range(1, len(name))
            if (a := symbol(name[:cut])) is not None and (b := symbol(name[cut:])) is not None
        ]
        self._pairs = PairTable(*np.array(pairs, dtype=np.int64).reshape(-1, 4).T)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word to the end. ``word`` numbers the words, ascending."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = self._pairs.look_up(symbols[:-1], symbols[1:])
        rank[word[:-1] != word[1:]] = NO_RANK
        rank, merged = np.append(rank, NO_RANK), np.append(merged, 0)
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(first, append=len(word))
            best = np.minimum.reduceat(rank, first)
            over = best == NO_RANK
            if over.any():  # compaction: finished words leave the arrays
                out = np.repeat(over, size)
                done.append((symbols[out], word[out]))
                symbols, word, rank, merged = symbols[~out], word[~out], rank[~out], merged[~out]
                if not len(symbols):
                    break
                best, size = best[~over], size[~over]
            at = np.flatnonzero(rank == np.repeat(best, size))
            # Occurrences that overlap: every second one of a run, from its left end.
            fresh = np.diff(at, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            own = word[at]
            again = np.flatnonzero(own[1:] == own[:-1]) + 1
            if len(again):
                # As it is when this merge happens: left neighbour merged already, right one not yet.
                new, limit = merged[at], rank[at]
                left = np.where(np.append(False, at[1:] == at[:-1] + 2), np.append(0, new[:-1]), symbols[np.maximum(at - 1, 0)])
                left_rank = self._pairs.look_up(left, new)[0]
                left_rank[(at == 0) | (word[np.maximum(at - 1, 0)] != own)] = NO_RANK
                after = np.minimum(at + 2, len(symbols) - 1)
                right_rank = self._pairs.look_up(new, symbols[after])[0]
                right_rank[(at + 2 >= len(symbols)) | (word[after] != own)] = NO_RANK
                better = np.cumsum(np.minimum(left_rank, right_rank) <= limit)
                before = np.append(0, better[:-1])
                start = np.flatnonzero(np.diff(own, prepend=-1))
                at = at[before == np.repeat(before[start], np.diff(start, append=len(own)))]
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.cumsum(keep)[at] - 1
            symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
            redo = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
            nxt = np.minimum(redo + 1, len(symbols) - 1)
            r, m = self._pairs.look_up(symbols[redo], symbols[nxt])
            r[(redo + 1 >= len(symbols)) | (word[redo] != word[nxt])] = NO_RANK
            rank[redo], merged[redo] = r, m
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each has."""
        code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy(zero_copy_only=False))
        symbols, word = self._merge(self._char[code_points], word)
        lengths = np.ones(len(symbols), np.int64)
        foreign = np.flatnonzero(symbols >= self._n)
        if len(foreign):  # characters that are no piece become the bytes of their UTF-8 form
            chars = [chr(c).encode() for c in (symbols[foreign] - self._n).tolist()]
            lengths[foreign] = [len(c) for c in chars]
            ids = np.repeat(symbols, lengths)
            ids[np.repeat(symbols >= self._n, lengths)] = self._bytes[np.frombuffer(b"".join(chars), np.uint8)]
        else:
            ids = symbols
        return ids, np.bincount(word, lengths, len(words)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other and, per text, where they end. Null counts as empty."""
        texts = pc.fill_null(texts, "")
        empty = pc.equal(pc.binary_length(texts), 0)
        spaced = pc.replace_substring(pc.binary_join_element_wise(pa.scalar(self._prefix), texts, ""), " ", SPACE)
        spaced = pc.if_else(empty, "", spaced)
        # A word is a run of spaces with what follows: no piece goes on into the next run.
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(spaced, c)).as_py())
        lists = pc.split_pattern(pc.replace_substring_regex(spaced, f"([^{SPACE}]){SPACE}", f"\\1{mark}{SPACE}"), mark)
        words = lists.flatten().dictionary_encode()
        flat, lengths = self._word_ids(words.dictionary)
        starts = np.cumsum(lengths) - lengths
        index = words.indices.to_numpy(zero_copy_only=False)
        per_word = lengths[index]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        offsets = lists.offsets.to_numpy()
        return ragged_take(flat, starts[index], per_word), ends[offsets[1:] - offsets[0]]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of id runs that end at ``ends``."""
        lengths = self._text_lengths[ids]
        data = ragged_take(self._texts, self._text_starts[ids], lengths).tobytes()
        stops = np.concatenate([[0], np.cumsum(lengths)])[ends].tolist()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *stops], stops)]
        return [t[1:] if t[:1] == " " and self._prefix else t for t in texts]


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, the ids of its whole text, and the text that the ids decode to.

    Null and empty texts have no ids and decode to the empty text. Rows are
    handled alone, so repeated ones and extra columns make no difference.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(sent.value)
        for batch in text_slices(batches, "text"):
            ids, ends = tokenizer.encode(batch.column("text"))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                    pa.array(tokenizer.decode(ids, ends), pa.string()),
                ],
                names=["doc_id", "ids", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def piece_bpe(folder: str | None = None) -> bytes:
    """The SentencePiece model that the corpus is encoded with."""
    return tokenizer_file("piece_bpe_32k.model", folder)
