"""Token ids of whole texts from the ``tokenizers`` library, encoding each distinct word once.

The vocabulary's splitting rules never join characters across white space, so the
ids of a text are the ids of its words in turn. A corpus repeats its words, and
encoding the distinct ones of a slice costs a fraction of encoding every text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.common import ragged_take

#: Letters, then perhaps punctuation: the words that can be encoded many at a time.
PLAIN_WORD = r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+[.,;:!?]*$"
#: Words per encoded line.
LINE_WORDS = 500
#: Words whose ids a Python process remembers; beyond that it starts again with the latest text's.
KNOWN_WORDS = 1_000_000


class WordTokenizer:
    """Encodes Arrow string arrays with a vocabulary whose tokens mark the ends of words."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._starts, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text, one after the other, and how many each has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words' ids in some order, and where each word's begin and how many they are.

        A plain word is one run of letters, and perhaps one of punctuation; each
        run ends with a token that says so. Lines of plain words, encoded at once,
        can therefore be taken apart again.
        """
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        some = words.filter(pa.array(plain))
        runs = 1 + pc.match_substring_regex(some, r"[.,;:!?]$").to_numpy(zero_copy_only=False).astype(np.int64)
        texts = some.to_pylist()
        ids, _ = self._encode([" ".join(texts[i : i + LINE_WORDS]) for i in range(0, len(texts), LINE_WORDS)])
        ends = np.flatnonzero(self._ends_word[ids])[np.cumsum(runs) - 1] + 1 if len(texts) else np.zeros(0, np.int64)
        lengths[plain] = np.diff(ends, prepend=0)
        starts[plain] = ends - lengths[plain]
        others, sizes = self._encode(words.filter(pa.array(~plain)).to_pylist())
        lengths[~plain] = sizes
        starts[~plain] = len(ids) + np.cumsum(sizes) - sizes
        return np.concatenate([ids, others]), starts, lengths

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct words stands among the known ones; unknown ones are encoded and kept."""
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        at = pc.index_in(words, value_set=self._known)
        new = at.is_null()
        unknown = words.filter(new)
        ids, starts, lengths = self._word_ids(unknown)
        place = pc.fill_null(at, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        place[new.to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(unknown))
        self._known = pa.concat_arrays([self._known, unknown])
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids])
        return place

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other and, per text, where they end.

        A null text counts as empty. ``end_id`` is appended to every text.
        """
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        index = self._learn(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
        per_word = self._lengths[index]
        ids = ragged_take(self._ids, self._starts[index], per_word)
        word_ends = np.concatenate([[0], np.cumsum(per_word)])
        offsets = lists.offsets.to_numpy()
        ends = word_ends[offsets[1:] - offsets[0]]
        if end_id is not None:
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
        return ids.astype("<u4", copy=False), ends


@lru_cache(maxsize=1)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    """The process's tokenizer, which later tasks in the same Python worker find with its known words."""
    return WordTokenizer(definition)


def ids_as_binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian 32-bit integers."""
    offsets = np.concatenate([[0], ends]) * 4
    data = pa.py_buffer(np.ascontiguousarray(ids, dtype="<u4").tobytes())
    if offsets[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), data])
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), data])
