"""Finding credentials in texts: fixed patterns, and formats learned from what they find.

The patterns know assignments ("password = ..."), access key ids and long
hexadecimal runs. Their finds are labelled credentials, and so are made-up ones of
documented formats. From a bounded sample of each kind a probabilistic automaton is
inferred: the credentials' prefix tree, whose states are merged wherever their outgoing
frequencies don't differ significantly. Automata of ordinary tokens are the counterweight:
words, numbers and long tokens of the corpus, and identifiers that are no secret. Every
other token is scored, and one that is far likelier as a credential than as an ordinary
token is reported with kind ``format``.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import staged, text_of
from wardline.llm.credential_formats import CREDENTIALS, ORDINARY, made_up

KINDS = ("assign", "access", "hex", "format")
#: What the automata learn from.
SAMPLED = (*KINDS[:3], "other", "word", "number")
#: Letters match in either case, but only ASCII ones.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Characters of the shortest credential.
SHORTEST = 6
#: Tokens that could be credentials of a format without a pattern.
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{{{SHORTEST},}}")
LETTER = re.compile(r"[A-Za-z]")
DIGIT = re.compile(r"[0-9]")
#: From this length on, tokens are compared with long ordinary ones, otherwise with words or numbers.
LONG = 16
#: Short tokens whose verdict a task remembers, at most: words recur.
REMEMBERED = 200_000

#: Values of each kind that the automata learn from, at most: those whose hashes are lowest.
SAMPLE = 1_000
#: Made-up tokens of each known format that they learn from besides.
MADE_UP = 150
#: Longer values aren't learned from, as each character can take a state of the driver's memory. They are scored whole.
LEARNED_CHARS = 256
#: Significance below which two states count as different.
ALPHA = 0.01
#: How much likelier a reported token must be as a credential (natural logarithm).
MIN_GAIN = 12.0

#: Characters by class; within a class all are equally likely.
CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+", "/", "_", ".", "=", "-")
CLASS_OF = {c: k for k, chars in enumerate(CLASSES) for c in chars}
CHAR_COST = [math.log(len(chars)) for chars in CLASSES]

SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[int, int, int]  # start, kind, end


def base_spans(text: str) -> list[Span]:
    """What the patterns find: leftmost matches that don't overlap within a kind, too short ones dropped."""
    found: list[Span] = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        # The length is tested afterwards: a value that is too short still uses up its text.
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Tokens that no span touches and that are long enough for a credential."""
    if not spans:
        yield from (m.span() for m in CANDIDATE.finditer(text))
        return
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][2] <= m.start():
            at += 1
        if not any(a < m.end() and b > m.start() for a, _, b in spans[at : at + 8]):
            yield m.start(), m.end()


class Automaton:
    """A probabilistic automaton over character classes, inferred from sample strings."""

    def __init__(self, strings: list[str], alpha: float = ALPHA):
        # Prefix tree: per state the strings that pass, those that end, and (count, next state) per class.
        self.passed, self.ended, self.next = [0], [0], [{}]
        for s in strings:
            at = 0
            for c in s:
                self.passed[at] += 1
                edge = self.next[at].get(CLASS_OF[c])
                if edge is None:
                    self.passed.append(0)
                    self.ended.append(0)
                    self.next.append({})
                    edge = self.next[at][CLASS_OF[c]] = [0, len(self.next) - 1]
                edge[0] += 1
                at = edge[1]
            self.passed[at] += 1
            self.ended[at] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no frequency below the two states differs significantly."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(c), self.next[b].get(c)
                if self._differ(x[0] if x else 0, n, y[0] if y else 0, m):
                    return False
                if x and y:
                    todo.append((x[1], y[1]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below b to state a."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for c, (count, child) in self.next[b].items():
                if c in self.next[a]:
                    self.next[a][c][0] += count
                    todo.append((self.next[a][c][1], child))
                else:
                    self.next[a][c] = [count, child]

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            fringe = [(child, a, c) for a in kept for c, (_, child) in self.next[a].items() if child not in kept]
            if not fringe:
                return
            child, a, c = min(fringe)
            for k in kept:
                if self._compatible(k, child):
                    self.next[a][c][1] = k
                    self._fold(k, child)
                    break
            else:
                kept.append(child)

    def log_likelihood(self, s: str) -> float:
        """The natural logarithm of the string's probability; unseen steps are unlikely, not impossible."""
        at, total = 0, 0.0
        for c in s:
            k = CLASS_OF[c]
            count, then = self.next[at].get(k, (0, 0))
            total += math.log((count + 0.01) / (self.passed[at] + 0.12)) - CHAR_COST[k]
            at = then
        return total + math.log((self.ended[at] + 0.01) / (self.passed[at] + 0.12))


def ordinary_kind(token: str) -> str:
    """Long tokens, words, and short ones without letters: numbers, dates and addresses, rare among words."""
    if len(token) >= LONG:
        return "other"
    return "word" if LETTER.search(token) else "number"


class FormatModel:
    """Automata of credentials, and of ordinary tokens: long ones, words and numbers."""

    def __init__(self, samples: dict[str, list[str]]):
        self.secret = [Automaton(samples[k]) for k in KINDS[:3] if samples.get(k)]
        self.documented = [(set(map(len, samples[k])), Automaton(samples[k])) for k in CREDENTIALS if samples.get(k)]
        self.ordinary = {k: Automaton(samples.get(k, [])) for k in SAMPLED[3:]}
        self._verdicts: dict[str, bool] = {}

    def gain(self, token: str) -> float:
        """How much likelier the token is as a credential than as an ordinary token (natural logarithm)."""
        ordinary = self.ordinary[ordinary_kind(token)].log_likelihood(token)
        best = max((a.log_likelihood(token) for a in self.secret), default=-math.inf)
        if best - ordinary < MIN_GAIN and DIGIT.search(token) and LETTER.search(token):
            # Documented formats have fixed lengths, which tells keys from encoded data.
            best = max([best, *(a.log_likelihood(token) for sizes, a in self.documented if len(token) in sizes)])
        return best - ordinary

    def is_secret(self, token: str) -> bool:
        if len(token) >= LONG:
            return self.gain(token) >= MIN_GAIN
        known = self._verdicts.get(token)
        if known is None:
            if len(self._verdicts) >= REMEMBERED:
                self._verdicts.clear()
            known = self._verdicts[token] = self.gain(token) >= MIN_GAIN
        return known

    def spans(self, text: str) -> list[Span]:
        """All spans of a text by start, then kind."""
        found = base_spans(text)
        return sorted(found + [(a, 3, b) for a, b in other_tokens(text, found) if self.is_secret(text[a:b])])


def labelled_values(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """Columns kind and value: the patterns' finds and other tokens, long and short, ``sample`` of each kind.

    Every text is searched; values over ``LEARNED_CHARS`` are left out. The sample is that of the lowest hashes, so each task
    hands on no more than it may contain, and any split of the corpus gives the same.
    """

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, dict[str, int]] = {k: {} for k in SAMPLED}

        def trim(kind: str) -> None:
            best[kind] = dict(heapq.nsmallest(sample, best[kind].items(), key=lambda x: (x[1], x[0])))

        for batch in batches:
            for t in batch.column(0).to_pylist():
                spans = base_spans(t)
                values = [(KINDS[k], ASSIGN.match(t, a)[2] if k == 0 else t[a:b]) for a, k, b in spans]
                for kind, value in [*values, *((ordinary_kind(t[a:b]), t[a:b]) for a, b in other_tokens(t, spans))]:
                    if len(value) > LEARNED_CHARS or value in best[kind]:
                        continue
                    best[kind][value] = xxhash.xxh64_intdigest(value) >> 1
                    if len(best[kind]) > 8 * sample:
                        trim(kind)
        for kind in best:
            trim(kind)
        rows = [(k, v, h) for k, values in best.items() for v, h in values.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))], names=["kind", "value", "hash"])

    found = docs.select(text_of(text).alias("text")).mapInArrow(lowest, "kind string, value string, hash long")
    found = staged(found.distinct(), "labelled-values")
    parts = [found.where(F.col("kind") == k).orderBy("hash", "value").limit(sample) for k in SAMPLED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "value")


def learn_formats(docs: DataFrame, text: str = "text") -> FormatModel:
    """Infer the automata from the corpus's own labelled credentials and from made-up tokens."""
    samples = {name: made_up(form, MADE_UP, seed) for seed, (name, form) in enumerate(CREDENTIALS.items())}
    for seed, form in enumerate(ORDINARY.values(), len(samples)):
        for token in made_up(form, MADE_UP, seed):
            samples.setdefault(ordinary_kind(token), []).append(token)
    for r in labelled_values(docs, text).collect():  # at most SAMPLE values a kind
        samples.setdefault(r["kind"], []).append(r["value"])
    return FormatModel(samples)


def secret_spans(docs: DataFrame, model: FormatModel, text: str = "text") -> Column:
    """A column with the spans of a text's secrets: kind, start and end in characters, by start, then kind."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        found = sent.value.spans
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found(t)] for t in texts])

    return spans(text_of(text))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``doc`` (the input row) and ``spans``. Null and empty texts have none; repeated rows are found alike."""
    model = learn_formats(docs, text)
    return docs.select(F.struct("*").alias("doc"), secret_spans(docs, model, text).alias("spans"))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``mark``; spans that touch become one."""
    sent = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, text))

    def redacted(t: str) -> str:
        parts, end = [], 0
        for a, _, b in sent.value.spans(t):
            if a > end or not end:
                parts += [t[end:a], mark]
            end = max(end, b)
        return "".join([*parts, t[end:]])

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return docs.select(*(clean(F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns))
