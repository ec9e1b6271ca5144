"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per rule (set: the document fails it). A policy is a named, versioned
set of rules; applying one, or asking what a policy would do without one of its
rules, only combines bits and never reads the texts again.

Everything is built from DataFrame functions and needs no shuffle but the one of
a few hundred counts in ``ablation``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import WHITE, WHITE_PATTERN, text_of

#: Rules as conditions that a document fails on, over the measurements. The place
#: in the list is the rule's bit: append new rules, never reorder them.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines"),
    ("few_letters", "100 * n_alpha_words < 70 * n_words"),
    ("short_words", "2 * word_chars < 5 * n_words"),
    ("long_words", "word_chars > 15 * n_words"),
]

#: The rules that each policy applies. A published policy stays as it is; a change gets a new name.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "corpus-1": tuple(name for name, _ in RULES),
}
DEFAULT_POLICY = "corpus-1"

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_alpha_words")


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    wanted = set(POLICIES[policy])
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in wanted)


def rejected(failed_bits: str | Column, policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    bits = F.col(failed_bits) if isinstance(failed_bits, str) else failed_bits
    return bits.bitwiseAND(F.lit(policy_mask(policy))) != 0


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is evaluated once and never written to a row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated(places: str, seed: int) -> str:
    """SQL for those of some places in ``w`` whose three-word windows are equal by a hash.

    Each window becomes a long, the hash above its place. Sorted, equal ones are neighbours.
    """
    windows = f"sort_array(transform({places}, i -> shiftleft(xxhash64({seed}, w[i], w[i + 1], w[i + 2]), bits) | cast(i as bigint)))"
    near = " or ".join(f"coalesce(shiftright(x, bits) = shiftright(get(windows, j {side} 1), bits), false)" for side in "-+")
    return _let("windows", windows, f"transform(filter(windows, (x, j) -> {near}), x -> x & (shiftleft(1L, bits) - 1))")


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """Columns ``doc`` (the whole input row) and the measurements.

    Words in repeated windows are found by sorting, in n log n steps however long or
    repetitive a text is. The more words there are, the fewer bits are left for a hash, so
    windows that look equal are compared again by another one.
    """
    body = F.btrim(F.col("text"), F.lit(WHITE))
    every = "if(size(w) < 4, cast(array() as array<int>), sequence(0, size(w) - 3))"
    covered = f"""aggregate(sort_array({_repeated(_repeated(every, 0), 1)}), named_struct('words', 0L, 'end', 0L),
        (s, p) -> named_struct('words', s.words + p + 3 - greatest(p, s.end), 'end', p + 3), s -> s.words)"""
    return (
        docs.select(F.struct("*").alias("doc"), text_of(text).alias("text"))
        .select(
            "doc",
            F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, WHITE_PATTERN)).alias("w"),
            F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        )
        .select(
            "doc",
            F.size("w").cast("long").alias("n_words"),
            F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_let("bits", "int(ceil(log2(size(w) + 1)))", covered)).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.filter("w", lambda x: x.rlike("\\p{L}"))).cast("long").alias("n_alpha_words"),
        )
    )


def with_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``doc`` (the input row), the measurements, and ``failed_bits``.

    Null and empty texts have no words and fail ``few_words``. Repeated rows are
    judged alike. Extra columns stay inside ``doc``, so their names cannot clash.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, condition) in enumerate(RULES)]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return _measured(docs, text).withColumn("failed_bits", total.cast("long"))


def quality_ledger(docs: DataFrame, text: str = "text", policy: str = DEFAULT_POLICY) -> DataFrame:
    """The ledger by ``doc_id``, with the policy's verdict in ``kept``."""
    return with_ledger(docs, text).select(
        F.col("doc.doc_id").alias("doc_id"),
        *MEASUREMENTS,
        "failed_bits",
        rejected("failed_bits", "base-1").alias("base_failed"),
        (~rejected("failed_bits", policy)).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", policy: str = DEFAULT_POLICY) -> DataFrame:
    """The documents that pass the policy, with their columns unchanged.

    Adding a zero that the optimiser can't foresee keeps the filter above the ledger.
    Pushed below, it would hold a copy of every measurement for each mention of it.
    """
    bits = F.col("failed_bits") + F.floor(F.rand())
    return with_ledger(docs, text).withColumn("bits", bits).where(~rejected("bits", policy)).select("doc.*")


def ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The second number is what leaving the rule out would bring back. Documents
    are first counted per combination of bits, of which there are few.
    """
    mask = policy_mask(policy)
    combos = ledger.select(F.col("failed_bits").bitwiseAND(F.lit(mask)).alias("bits")).groupBy("bits").count()
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
            for bit, (name, _) in enumerate(RULES)
            if mask >> bit & 1
        )
    )
    return (
        combos.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )
