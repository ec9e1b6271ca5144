"""Data-quality checks as DataFrame operators.

Row rules of a table are fused into one aggregate (one ``count_if`` per rule), so
a table is scanned once for all of them. Key rules work on a per-key count of
both series, computed once: surplus rows, alignment, foreign keys, coverage,
length and bounds all come from that reduced table. Only counts and bounded
samples ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import nan_to_null, with_nan_as_null
from wardline.operators.versions import current_patients
from wardline.rules import Rule
from wardline.schema import ENTITY, HOUR

#: Rows of both series that one task counts by patient and hour.
ROWS_PER_TASK = 1_000_000
#: Hours of a patient that are counted in the same task.
HOURS_TOGETHER = 96


def row_rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """(rule_id, n_violations) for row rules over ``df``: one scan, one aggregate."""
    needed = sorted({c for r in rules for c in r.needs})
    cleaned = with_nan_as_null(df.select(*needed))
    agg = cleaned.agg(
        *[F.count_if(F.expr(r.violation)).cast("long").alias(r.rule_id) for r in rules]
    )
    return agg.unpivot([], [r.rule_id for r in rules], "rule_id", "n_violations")


def violated_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """``df`` unchanged plus ``reasons``: the ascending ids of the row rules each row
    breaks, empty when none. Predicates see NaN as null; output values keep NaN."""
    hidden = {c: f"__value_{i}" for i, c in enumerate(df.columns)}
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    staged = df.select(
        *[F.col(c).alias(hidden[c]) for c in df.columns],
        *[(nan_to_null(c) if c in doubles else F.col(c)).alias(c) for c in df.columns],
    )
    flags = [F.when(F.expr(r.violation), F.lit(r.rule_id)) for r in sorted(rules, key=lambda r: r.rule_id)]
    reasons = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return staged.select(*[F.col(hidden[c]).alias(c) for c in df.columns], reasons.alias("reasons"))


def key_counts(series: DataFrame) -> DataFrame:
    """Rows per (patient, hour) of a series; null parts form their own key.

    A series without an hour column counts as one whose hours are all null.
    """
    if HOUR not in series.columns:
        series = series.withColumn(HOUR, F.lit(None).cast("int"))
    return series.groupBy(ENTITY, HOUR).agg(F.count(F.lit(1)).alias("n"))



def surplus_from_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("n_violations"))


def profile_from_counts(counts: DataFrame) -> DataFrame:
    """Per non-null patient: row count, least and greatest non-null hour."""
    return (
        counts.where(F.col(ENTITY).isNotNull())
        .groupBy(ENTITY)
        .agg(
            F.sum("n").cast("long").alias("n_rows"),
            F.min(HOUR).alias("first_hour"),
            F.max(HOUR).alias("last_hour"),
        )
    )


def series_profile(series: DataFrame) -> DataFrame:
    return profile_from_counts(key_counts(series))


def patient_summary(patients: DataFrame) -> DataFrame:
    """Per patient id (null ids form one group): rows, and the stay length of the
    latest version. One hash aggregation serves the surplus-row count, the set of
    parent ids and the stay lengths of the key rules."""
    if "updated_at" in patients.columns and "los_hours" in patients.columns:
        los = F.max_by("los_hours", "updated_at")
    elif "los_hours" in patients.columns:
        los = F.first("los_hours")
    else:
        los = F.lit(None).cast("int")
    return patients.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("n"), los.alias("los_hours"))


def patient_ids(patients: DataFrame) -> DataFrame:
    return patients.select(ENTITY).where(F.col(ENTITY).isNotNull()).distinct()


def stay_lengths(patients: DataFrame) -> DataFrame:
    """(patient_id, los_hours) of each patient's latest version."""
    if "updated_at" in patients.columns:
        latest = current_patients(patients.select(ENTITY, "los_hours", "updated_at"))
    else:
        latest = patients.select(ENTITY, "los_hours").dropDuplicates([ENTITY])
    return latest.select(ENTITY, "los_hours").where(F.col(ENTITY).isNotNull())


def missing_parents(child_ids: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Distinct child ids absent from the parent (a set difference via anti join)."""
    return child_ids.join(parent_ids, ENTITY, "left_anti")


def side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two one-row frames into one row with the columns of both.

    The rows are stacked (each padded with nulls for the other's columns) and
    folded by one tiny aggregate, so no join, let alone a cross join, is planned.
    """
    types = {f.name: f.dataType for f in [*a.schema.fields, *b.schema.fields]}
    names = [*a.columns, *[c for c in b.columns if c not in a.columns]]

    def padded(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in names])

    stacked = padded(a).unionByName(padded(b))
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def foreign_key_summary(child_ids: DataFrame, parent_ids: DataFrame, samples: int = 10) -> DataFrame:
    """One row: the number of missing ids and the ``samples`` smallest of them.

    The sample is a top-k (each task keeps its k smallest ids), so no task ever
    gathers all missing ids.
    """
    missing = missing_parents(child_ids, parent_ids)
    count = missing.agg(F.count(F.lit(1)).cast("long").alias("n_violations"))
    smallest = missing.orderBy(ENTITY).limit(samples)
    ids = smallest.agg(F.sort_array(F.collect_list(ENTITY)).alias("sample_ids"))
    return side_by_side(count, ids)


def hour_counts(vitals: DataFrame | None, labs: DataFrame | None, n_rows: int) -> DataFrame:
    """Rows of each series (``vitals``, ``labs``) per (patient, hour) found in either; null = null.

    ``n_rows``, about how many rows there are, sets the number of tasks, so a task's
    memory stays the same however large the tables are. Hours are dealt in blocks: a stay
    mostly lies in one task, which makes later counts per patient cheap, while an id with
    rows at very many hours is still spread over several tasks.
    """

    def placed(series: DataFrame, name: str) -> DataFrame:
        hour = F.col(HOUR) if HOUR in series.columns else F.lit(None).cast("int")
        flags = [F.lit(int(name == n)).cast("long").alias(n) for n in ("vitals", "labs")]
        return series.select(ENTITY, hour.alias(HOUR), *flags)

    parts = [placed(s, name) for name, s in (("vitals", vitals), ("labs", labs)) if s is not None]
    block = F.floor(F.col(HOUR) / HOURS_TOGETHER).alias("_block")
    dealt = reduce(DataFrame.unionByName, parts).select("*", block).repartition(n_rows // ROWS_PER_TASK + 1, ENTITY, "_block")
    return dealt.groupBy(ENTITY, "_block", HOUR).agg(F.sum("vitals").alias("vitals"), F.sum("labs").alias("labs")).drop("_block")


def key_alignment(counts: DataFrame) -> DataFrame:
    """Rows of each series whose (patient, hour) never occurs in the other, from :func:`hour_counts`."""
    return counts.agg(
        F.coalesce(F.sum(_unmatched("vitals", "labs")), F.lit(0)).cast("long").alias("vitals_only"),
        F.coalesce(F.sum(_unmatched("labs", "vitals")), F.lit(0)).cast("long").alias("labs_only"),
    ).withColumn("n_violations", F.col("vitals_only") + F.col("labs_only"))


def _unmatched(name: str, other: str) -> Column:
    return F.when(F.col(other) == 0, F.col(name))


def entity_coverage(series_ids: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Ids only in the series and ids only in the parent (a symmetric difference)."""
    s = series_ids.select(F.col(ENTITY).alias("s"))
    p = parent_ids.select(F.col(ENTITY).alias("p"))
    joined = s.join(p, F.col("s") == F.col("p"), "full_outer")
    return joined.agg(
        F.count_if(F.col("p").isNull()).cast("long").alias("series_only"),
        F.count_if(F.col("s").isNull()).cast("long").alias("patients_only"),
    ).withColumn("n_violations", F.col("series_only") + F.col("patients_only"))


def series_facts(counts: DataFrame, summary: DataFrame | None) -> DataFrame:
    """All key rules of both series as one row, from :func:`hour_counts` and the patient summary.

    ``unaligned`` counts the rows that the other series has no match for. For each series
    (``vitals_...``, ``labs_...``) there are the surplus rows and, given a summary, the ids
    only in the series (the foreign-key violations), the ids only in the patients, and the
    patients whose row count, first hour or last hour disagree with the stay length.

    One profile per patient id and one full outer join with the patient summary feed a
    single aggregate, so both series' key rules cost one shuffle of keys and one of patients.
    """
    names = ("vitals", "labs")
    unaligned = F.coalesce(_unmatched("vitals", "labs"), _unmatched("labs", "vitals"), F.lit(0))
    profile = [F.sum(unaligned).alias("unaligned")]
    for s in names:
        hour = F.when(F.col(s) > 0, F.col(HOUR))
        profile += [
            F.sum(s).alias(f"{s}_rows"),
            F.min(hour).alias(f"{s}_first"),
            F.max(hour).alias(f"{s}_last"),
            F.sum(F.greatest(F.col(s) - 1, F.lit(0))).alias(f"{s}_surplus"),
        ]
    found = counts.groupBy(ENTITY).agg(*profile)
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("unaligned", *(f"{s}_surplus" for s in names))]
    if summary is None:
        return found.agg(*totals)
    parents = summary.where(F.col(ENTITY).isNotNull()).select(ENTITY, "los_hours", F.lit(True).alias("_parent"))
    in_parent = F.col("_parent").isNotNull()
    last = F.col("los_hours").cast("long") - 1
    for s in names:
        in_series = F.coalesce(F.col(f"{s}_rows") > 0, F.lit(False))
        both = in_series & in_parent
        rules = {
            "series_only": in_series & F.col(ENTITY).isNotNull() & ~in_parent,
            "patients_only": in_parent & ~in_series,
            "length": both & ~F.col(f"{s}_rows").eqNullSafe(F.col("los_hours")),
            "first_hour": both & ~F.col(f"{s}_first").eqNullSafe(F.lit(0)),
            "last_hour": both & ~F.col(f"{s}_last").cast("long").eqNullSafe(last),
        }
        totals += [F.count_if(broken).cast("long").alias(f"{s}_{rule}") for rule, broken in rules.items()]
    return found.join(parents, ENTITY, "full_outer").agg(*totals)
