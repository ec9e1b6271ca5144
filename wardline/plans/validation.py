"""Dataset validation: the 54 rules, individual checks, samples and quarantine.

Every rule is evaluated in one run; a failure never stops it. The lowest failing
error rule is the verdict a fail-fast validator would stop at. A rule whose
table or column is missing is reported as skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators import checks
from wardline.operators.joins import skew_safe_left_join
from wardline.operators.versions import current_patients, merged_labs, merged_vitals
from wardline.plans import reference_sql
from wardline.rules import RULES, RULES_BY_ID, Rule, columns_needed, row_rules, tables_needed
from wardline.schema import ENTITY, HOUR, KEY, VITALS_COLUMNS
from wardline.session import job_dir
from wardline.sources.tables import read_optional, read_table

_COUNT_SCHEMA = "rule_id string, n_violations bigint"


@dataclass
class Tables:
    """The three inputs of a validation run; ``None`` marks an absent table."""

    patients: DataFrame | None
    vitals: DataFrame | None
    labs: DataFrame | None
    #: What merged tables were made from.
    unmerged: Tables | None = None

    def get(self, name: str) -> DataFrame | None:
        return getattr(self, name)

    def series_rows(self) -> int:
        """Rows of both series before any merge, which Parquet files tell without being read."""
        given = self.unmerged or self
        return sum(df.count() for df in (given.vitals, given.labs) if df is not None)


def raw_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(
        read_optional(spark, folder, "patients"),
        read_optional(spark, folder, "vitals"),
        read_optional(spark, folder, "labs"),
    )


def curated_tables(spark: SparkSession, folder: str) -> Tables:
    """The merged tables. One that lacks a column its merge needs stays as it is, for the rules to report."""

    def merged(name: str, merge: Callable[[DataFrame], DataFrame], needs: set[str]) -> DataFrame | None:
        df = read_optional(spark, folder, name)
        return merge(df) if df is not None and needs <= set(df.columns) else df

    return Tables(
        merged("patients", current_patients, {ENTITY, "updated_at"}),
        merged("vitals", merged_vitals, {*KEY, "charted_at"}),
        merged("labs", merged_labs, {*KEY, "charted_at"}),
        raw_tables(spark, folder),
    )


def _evaluable(rule: Rule, tables: Tables) -> bool:
    if rule.kind == "exists":
        return True
    for t in tables_needed(rule):
        if tables.get(t) is None:
            return False
    for t, cols in columns_needed(rule).items():
        have = set(tables.get(t).columns)
        if any(c not in have for c in cols):
            return False
    return True


def missing_columns(df: DataFrame, required: tuple[str, ...]) -> list[str]:
    """Required names absent from ``df``, sorted; names compare case-sensitively."""
    return sorted(set(required) - set(df.columns))


def _as_counts(df: DataFrame, rule_id: str, column: str = "n_violations") -> DataFrame:
    return df.select(F.lit(rule_id).alias("rule_id"), F.col(column).cast("long").alias("n_violations"))


# Which column of the series facts each key rule reads. Coverage has two.
_SERIES_RULES = {
    "R46": ["unaligned"],
    **{
        rule: [f"{series}_{fact}" for fact in facts]
        for series, rules in (("vitals", "R21 R22 R47 R49 R51 R52"), ("labs", "R37 R38 R48 R50 R53 R54"))
        for rule, facts in zip(
            rules.split(),
            (["surplus"], ["series_only"], ["series_only", "patients_only"], ["length"], ["first_hour"], ["last_hour"]),
        )
    },
}


def rule_counts(tables: Tables, rule_ids: list[str] | None = None) -> DataFrame:
    """(rule_id, n_violations) for every evaluable rule, as one lazy plan.

    Row rules: one aggregate per table. Key rules: one count of both series by patient
    and hour, one summary of the patients, and one fact row; each table is scanned at
    most twice.
    """
    wanted = {r.rule_id for r in RULES if (rule_ids is None or r.rule_id in rule_ids) and _evaluable(r, tables)}
    parts: list[DataFrame] = []
    for table in ("patients", "vitals", "labs"):
        rules = [r for r in row_rules(table) if r.rule_id in wanted]
        if rules:
            parts.append(checks.row_rule_counts(tables.get(table), rules))
    if "R05" in wanted:
        parts.append(_as_counts(checks.surplus_from_counts(checks.patient_summary(tables.patients)), "R05"))
    ids = [i for i in _SERIES_RULES if i in wanted]
    if ids:
        needed = {t for i in ids for t in tables_needed(RULES_BY_ID[i])}
        counts = checks.hour_counts(*(tables.get(t) if t in needed else None for t in ("vitals", "labs")), tables.series_rows())
        facts = checks.series_facts(counts, checks.patient_summary(tables.patients) if "patients" in needed else None)
        row = facts.select(*[reduce(Column.__add__, map(F.col, _SERIES_RULES[i])).alias(i) for i in ids])
        parts.append(row.unpivot([], ids, "rule_id", "n_violations"))
    if not parts:
        spark = next(t for t in (tables.patients, tables.vitals, tables.labs) if t is not None).sparkSession
        return spark.createDataFrame([], _COUNT_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def _rule_catalog(spark: SparkSession, tables: Tables, strict: bool) -> DataFrame:
    rows = []
    for r in RULES:
        severity = "error" if strict else r.severity
        known = None
        if r.kind == "exists":
            known = 0 if tables.get(r.table) is not None else 1
        elif r.kind == "columns" and tables.get(r.table) is not None:
            known = len(missing_columns(tables.get(r.table), r.needs))
        rows.append((r.rule_id, r.table, severity, known, _evaluable(r, tables)))
    return spark.createDataFrame(
        rows, "rule_id string, table_name string, severity string, known bigint, evaluable boolean"
    )


def validation_report(spark: SparkSession, tables: Tables, strict: bool = False) -> DataFrame:
    """One row per rule R01-R54: table, severity, violation count and status."""
    catalog = _rule_catalog(spark, tables, strict)
    counts = rule_counts(tables)
    joined = catalog.join(counts, "rule_id", "left")
    n = F.when(F.col("evaluable"), F.coalesce(F.col("known"), F.col("n_violations")))
    status = (
        F.when(~F.col("evaluable"), F.lit("skipped"))
        .when(n == 0, F.lit("pass"))
        .when(F.col("severity") == "warning", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return joined.select(
        "rule_id", "table_name", "severity", n.cast("long").alias("n_violations"), status.alias("status")
    ).orderBy("rule_id")


def verdict(report: DataFrame, strict: bool) -> DataFrame:
    """One row: passed, lowest failing rule, failure and warning counts, exit code."""
    return verdicts(report.withColumn("strict", F.lit(strict)))


def verdicts(reports: DataFrame) -> DataFrame:
    """The verdict of each mode (``strict``) that ``reports`` has the rules of."""
    failed = F.col("status") == "fail"
    agg = reports.groupBy("strict").agg(
        F.count_if(failed).cast("int").alias("n_failed"),
        F.count_if(F.col("status") == "warn").cast("int").alias("n_warned"),
        F.min(F.when(failed, F.col("rule_id"))).alias("first_failed_rule"),
    )
    passed = F.col("n_failed") == 0
    return agg.select(
        "strict",
        passed.alias("passed"),
        "first_failed_rule",
        "n_failed",
        "n_warned",
        F.when(passed, F.lit(0)).otherwise(F.lit(1)).alias("exit_code"),
    )


def print_verdict(report: DataFrame) -> int:
    """Print the first failing error rule (or success) and return the exit code."""
    rows = report.where(F.col("status").isin("fail", "warn")).orderBy("rule_id").collect()
    for r in rows:
        if r["status"] == "warn":
            print(f"warning {r['rule_id']} {r['table_name']}: {r['n_violations']} rows")
    failures = [r for r in rows if r["status"] == "fail"]
    if failures:
        first = failures[0]
        print(f"failed {first['rule_id']} {first['table_name']}: {first['n_violations']} violations")
        return 1
    print("all dataset rules passed")
    return 0


def _run(spark: SparkSession, tables: Tables, strict: bool) -> DataFrame:
    return validation_report(spark, tables, strict)


REPORT_SCHEMA = "rule_id string, table_name string, severity string, n_violations bigint, status string"


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """All 54 rules on the raw tables; prints the verdict (first failing rule).

    The report has one row per rule, so it is collected once, printed, and
    returned without evaluating the rules a second time.
    """
    rows = _run(spark, raw_tables(spark, folder), False).collect()
    print_verdict(spark.createDataFrame(rows, REPORT_SCHEMA))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def validate_dataset_strict(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, raw_tables(spark, folder), True)


def validate_curated_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, curated_tables(spark, folder), False)


def validation_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """The verdicts of both modes from one run of the rules: strict mode only turns warnings into failures."""
    report = validation_report(spark, raw_tables(spark, folder), False)
    strictly = F.when(F.col("status") == "warn", F.lit("fail")).otherwise(F.col("status"))
    modes = F.array(*(F.struct(F.lit(m).alias("strict"), s.alias("status")) for m, s in ((False, F.col("status")), (True, strictly))))
    return verdicts(report.select("rule_id", F.inline(modes)))


def _subset(spark: SparkSession, folder: str, ids: list[str], with_severity: bool = False) -> DataFrame:
    tables = raw_tables(spark, folder)
    counts = rule_counts(tables, ids)
    cat = spark.createDataFrame(
        [(i, RULES_BY_ID[i].table, RULES_BY_ID[i].severity) for i in ids],
        "rule_id string, table_name string, severity string",
    )
    out = cat.join(counts, "rule_id", "left")
    cols = ["rule_id", "table_name", "n_violations"] + (["severity"] if with_severity else [])
    return out.select(*cols)


def check_patient_values(spark: SparkSession, folder: str) -> DataFrame:
    return _subset(spark, folder, ["R06", "R07", "R08", "R09", "R10", "R11", "R12", "R13"])


def check_outcome_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return _subset(spark, folder, ["R14", "R15", "R16", "R17", "R18", "R19"])


def check_vitals_values(spark: SparkSession, folder: str) -> DataFrame:
    return _subset(
        spark, folder, ["R23", "R24", "R25", "R26", "R27", "R28", "R29", "R30", "R34", "R35"]
    )


def check_oxygen_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _subset(spark, folder, ["R31", "R32", "R33"], with_severity=True)


def check_labs_values(spark: SparkSession, folder: str) -> DataFrame:
    return _subset(spark, folder, ["R39", "R40", "R41", "R42", "R43", "R44", "R45"])


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _subset(spark, folder, ["R05", "R21", "R37"])


def check_series_length(spark: SparkSession, folder: str) -> DataFrame:
    return _subset(spark, folder, ["R49", "R50"])


def check_series_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return _subset(spark, folder, ["R51", "R52", "R53", "R54"])


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    tables = raw_tables(spark, folder)
    rows = []
    for rid in ("R04", "R20", "R36"):
        r = RULES_BY_ID[rid]
        df = tables.get(r.table)
        missing = missing_columns(df, r.needs) if df is not None else sorted(r.needs)
        rows.append((rid, r.table, missing, len(missing)))
    return spark.createDataFrame(
        rows, "rule_id string, table_name string, missing_columns array<string>, n_violations bigint"
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    tables = raw_tables(spark, folder)
    parents = checks.patient_ids(tables.patients)
    parts = []
    for rid, name in (("R22", "vitals"), ("R38", "labs")):
        ids = tables.get(name).select(ENTITY).where(F.col(ENTITY).isNotNull()).distinct()
        summary = checks.foreign_key_summary(ids, parents)
        parts.append(summary.select(F.lit(rid).alias("rule_id"), F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def check_key_alignment(spark: SparkSession, folder: str) -> DataFrame:
    tables = raw_tables(spark, folder)
    aligned = checks.key_alignment(checks.hour_counts(tables.vitals, tables.labs, tables.series_rows()))
    return aligned.select(
        F.lit("R46").alias("rule_id"),
        F.lit("vitals,labs").alias("table_name"),
        "n_violations",
        "vitals_only",
        "labs_only",
    )


def check_entity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    tables = raw_tables(spark, folder)
    parents = checks.patient_ids(tables.patients)
    parts = []
    for rid, name in (("R47", "vitals"), ("R48", "labs")):
        ids = tables.get(name).select(ENTITY).where(F.col(ENTITY).isNotNull()).distinct()
        cov = checks.entity_coverage(ids, parents)
        parts.append(
            cov.select(
                F.lit(rid).alias("rule_id"),
                F.lit(name).alias("table_name"),
                "n_violations",
                "series_only",
                "patients_only",
            )
        )
    return parts[0].unionByName(parts[1])


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and patient: rows, first and last non-null hour."""
    parts = []
    for name in ("vitals", "labs"):
        prof = checks.series_profile(read_table(spark, folder, name))
        parts.append(prof.select(F.lit(name).alias("table_name"), ENTITY, "n_rows", "first_hour", "last_hour"))
    return parts[0].unionByName(parts[1])


SAMPLE_RULES = [
    *[f"R{i:02d}" for i in range(6, 20)],
    *[f"R{i:02d}" for i in range(23, 36)],
    *[f"R{i:02d}" for i in range(39, 46)],
]


def violation_samples(spark: SparkSession, folder: str, per_rule: int = 10) -> DataFrame:
    """Up to ``per_rule`` violating records per failed row rule, in key order.

    Violations of all rules come from one scan per table (an exploded list of the
    rules each row breaks). The per-rule top-k filter on ``row_number`` lets Spark
    keep only the first k rows per rule in each task before the shuffle, so a rule
    violated by most of the table still moves only k rows per task.
    """
    tables = raw_tables(spark, folder)
    parts = []
    for table in ("patients", "vitals", "labs"):
        df = tables.get(table)
        rules = [r for r in row_rules(table) if r.rule_id in SAMPLE_RULES and _evaluable(r, tables)]
        if not rules:
            continue
        hour = F.col(HOUR) if table != "patients" else F.lit(None).cast("int")
        needed = sorted({c for r in rules for c in r.needs} | {ENTITY})
        tagged = checks.violated_rules(df.select(*needed, hour.alias("_hour")), rules)
        parts.append(
            tagged.select(
                F.explode("reasons").alias("rule_id"), ENTITY, F.col("_hour").alias(HOUR)
            )
        )
    parents = checks.patient_ids(tables.patients)
    for rid, name in (("R22", "vitals"), ("R38", "labs")):
        ids = tables.get(name).select(ENTITY).where(F.col(ENTITY).isNotNull()).distinct()
        missing = checks.missing_parents(ids, parents)
        parts.append(missing.select(F.lit(rid).alias("rule_id"), ENTITY, F.lit(None).cast("int").alias(HOUR)))
    allv = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("rule_id").orderBy(F.asc_nulls_last(ENTITY), F.asc_nulls_last(HOUR))
    ranked = allv.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= per_rule).select("rule_id", "rank", ENTITY, HOUR)


QUARANTINE_RULES = [f"R{i:02d}" for i in range(23, 36)]


def tag_vitals(vitals: DataFrame, patients: DataFrame) -> DataFrame:
    """Each vitals row with the ascending ids of the rules it breaks (R22-R35)."""
    rules = [RULES_BY_ID[i] for i in QUARANTINE_RULES]
    known = checks.patient_ids(patients).withColumn("_known", F.lit(True))
    flagged = skew_safe_left_join(vitals, known, ENTITY)
    tagged = checks.violated_rules(flagged, rules)
    fk = F.when(F.col("_known").isNull(), F.array(F.lit("R22"))).otherwise(F.array().cast("array<string>"))
    return tagged.select(*vitals.columns, F.concat(fk, F.col("reasons")).alias("reasons"))


def quarantine_invalid_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Split vitals into a clean table and a quarantine table with reasons.

    One job tags every row and writes the tagged rows partitioned by outcome
    (``outcome=accepted`` / ``outcome=quarantined``, the latter with its reasons);
    the clean vitals table is then copied from the accepted partition alone
    (partition pruning), with exactly the vitals columns. Returns every row with
    its reasons.
    """
    vitals = read_table(spark, folder, "vitals")
    patients = read_table(spark, folder, "patients")
    columns = [*VITALS_COLUMNS, "charted_at"]
    tagged = tag_vitals(vitals.select(*columns), patients)
    outcome = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    base = job_dir(spark, "quarantine_invalid_vitals", folder)
    out = f"{base}/vitals_checked"
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    checked = spark.read.parquet(out)
    checked.where(F.col("outcome") == "accepted").select(*columns).write.mode("overwrite").parquet(
        f"{base}/vitals_clean"
    )
    return checked.drop("outcome")


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of each stay that vitals, labs or both fail to cover."""
    los = checks.stay_lengths(read_table(spark, folder, "patients"))
    stays = los.where(F.col("los_hours").isNotNull() & (F.col("los_hours") > 0))
    grid = stays.select(ENTITY, F.explode(F.sequence(F.lit(0), F.col("los_hours") - 1)).alias(HOUR))

    def covered(name: str, flag: str) -> DataFrame:
        s = read_table(spark, folder, name).select(ENTITY, HOUR).where(F.col(HOUR).isNotNull())
        return s.distinct().withColumn(flag, F.lit(True))

    g = grid.join(covered("vitals", "_v"), [ENTITY, HOUR], "left").join(
        covered("labs", "_l"), [ENTITY, HOUR], "left"
    )
    missing = (
        F.when(F.col("_v").isNull() & F.col("_l").isNull(), F.lit("both"))
        .when(F.col("_v").isNull(), F.lit("vitals"))
        .when(F.col("_l").isNull(), F.lit("labs"))
    )
    return g.select(ENTITY, HOUR, missing.alias("missing_in")).where(F.col("missing_in").isNotNull())


def stays_open_by_hour(stays: DataFrame) -> DataFrame:
    """(hour, n_stays): how many stays (los_hours) cover each hour, up to the end of the longest.

    Stays are counted by length first. Every hour between two lengths that occur is covered
    by the stays of the longer one and of all beyond it, so only lengths are ever summed up
    (one row each, whatever the number of stays) and no stay is spread out into its hours.
    """
    lengths = stays.groupBy("los_hours").agg(F.count("*").alias("n"))
    longer = Window.orderBy(F.desc("los_hours"))
    shorter = Window.orderBy("los_hours")
    steps = lengths.select(
        F.lag("los_hours", 1, 0).over(shorter).alias("since"), "los_hours", F.sum("n").over(longer).alias("n_stays")
    )
    return steps.select(F.explode(F.sequence("since", F.col("los_hours") - 1)).alias(HOUR), "n_stays")


def stay_completeness_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour since admission: the stays that reach it, and those with vitals, labs and both at that hour."""
    stays = checks.stay_lengths(read_table(spark, folder, "patients")).where("los_hours > 0")
    series = [
        read_table(spark, folder, name).select(*KEY, F.lit(name == "vitals").alias("v"), F.lit(name == "labs").alias("b"))
        for name in ("vitals", "labs")
    ]
    covered = series[0].unionByName(series[1]).groupBy(*KEY).agg(F.bool_or("v").alias("v"), F.bool_or("b").alias("b"))
    inside = covered.join(stays, ENTITY).where((F.col(HOUR) >= 0) & (F.col(HOUR) < F.col("los_hours")))
    found = inside.groupBy(HOUR).agg(
        F.count_if("v").alias("n_vitals"), F.count_if("b").alias("n_labs"), F.count_if(F.col("v") & F.col("b")).alias("n_both")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_vitals", "n_labs", "n_both")]
    return (
        stays_open_by_hour(stays)
        .join(found, HOUR, "left")
        .select(HOUR, "n_stays", *counts)
        .withColumn("share_covered", F.col("n_both") / F.col("n_stays"))
    )


# Reference statements (DuckDB) of what these jobs return, composed from the
# per-rule counts in ``plans/sql/rule_counts.sql``.
RULE_COUNTS_SQL = reference_sql("rule_counts")


def _catalog_values(strict: bool) -> str:
    return ", ".join(
        f"('{r.rule_id}', '{r.table}', '{'error' if strict else r.severity}')" for r in RULES
    )


def report_sql(strict: bool) -> str:
    """The validation report over tables that all exist."""
    return f"""WITH c AS (
{RULE_COUNTS_SQL}
), cat(rule_id, table_name, severity) AS (VALUES {_catalog_values(strict)}),
n AS (
  SELECT cat.*, CASE WHEN cat.rule_id IN ('R01', 'R02', 'R03') THEN 0 ELSE c.n_violations END AS n
  FROM cat LEFT JOIN c USING (rule_id)
)
SELECT rule_id, table_name, severity, CAST(n AS BIGINT) AS n_violations,
       CASE WHEN n = 0 THEN 'pass' WHEN severity = 'warning' THEN 'warn' ELSE 'fail' END AS status
FROM n"""


def verdict_sql() -> str:
    parts = []
    for strict in (False, True):
        parts.append(f"""SELECT {str(strict).upper()} AS strict, count(*) FILTER (WHERE status = 'fail') = 0 AS passed,
       min(rule_id) FILTER (WHERE status = 'fail') AS first_failed_rule,
       CAST(count(*) FILTER (WHERE status = 'fail') AS INTEGER) AS n_failed,
       CAST(count(*) FILTER (WHERE status = 'warn') AS INTEGER) AS n_warned,
       CASE WHEN count(*) FILTER (WHERE status = 'fail') = 0 THEN 0 ELSE 1 END AS exit_code
FROM ({report_sql(strict)}) r""")
    return "\nUNION ALL\n".join(parts)


def subset_sql(ids: list[str], with_severity: bool = False) -> str:
    values = ", ".join(f"('{i}', '{RULES_BY_ID[i].table}', '{RULES_BY_ID[i].severity}')" for i in ids)
    cols = "c.rule_id, cat.table_name, c.n_violations" + (", cat.severity" if with_severity else "")
    return f"""WITH c AS (
{RULE_COUNTS_SQL}
), cat(rule_id, table_name, severity) AS (VALUES {values})
SELECT {cols} FROM c JOIN cat USING (rule_id)"""


VALIDATE_DATASET_SQL = report_sql(False)
VALIDATE_DATASET_STRICT_SQL = report_sql(True)
VALIDATION_VERDICT_SQL = verdict_sql()
PATIENT_VALUES_SQL = subset_sql(["R06", "R07", "R08", "R09", "R10", "R11", "R12", "R13"])
OUTCOME_CONSISTENCY_SQL = subset_sql(["R14", "R15", "R16", "R17", "R18", "R19"])
VITALS_VALUES_SQL = subset_sql(["R23", "R24", "R25", "R26", "R27", "R28", "R29", "R30", "R34", "R35"])
OXYGEN_RULES_SQL = subset_sql(["R31", "R32", "R33"], with_severity=True)
LABS_VALUES_SQL = subset_sql(["R39", "R40", "R41", "R42", "R43", "R44", "R45"])
UNIQUE_KEYS_SQL = subset_sql(["R05", "R21", "R37"])
SERIES_LENGTH_SQL = subset_sql(["R49", "R50"])
SERIES_BOUNDS_SQL = subset_sql(["R51", "R52", "R53", "R54"])
FOREIGN_KEYS_SQL = reference_sql("foreign_key_samples")
KEY_ALIGNMENT_SQL = reference_sql("key_alignment")
ENTITY_COVERAGE_SQL = reference_sql("entity_coverage")
SERIES_PROFILE_SQL = reference_sql("series_profiles")
SERIES_GAPS_SQL = reference_sql("stay_gaps")
STAY_COMPLETENESS_SQL = reference_sql("stay_completeness")
VIOLATION_SAMPLES_SQL = reference_sql("rule_samples")
VITALS_REASONS_SQL = reference_sql("vitals_reasons")
