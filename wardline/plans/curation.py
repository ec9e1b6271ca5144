"""Curation: resolve the raw feeds into keyed tables.

The admission feed re-sends records (provisional versions, exact repeats) and the
charting systems re-chart rows (corrections with a later ``charted_at``). Each
merge keeps the latest row per key and upserts it into a keyed table, so merging
again, or merging the feed in batches, converges to the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.checks import side_by_side
from wardline.operators.versions import latest_by
from wardline.plans import reference_sql
from wardline.schema import ENTITY, HOUR, KEY
from wardline.session import job_dir
from wardline.sources.keyed import KeyedTable
from wardline.sources.tables import read_table


def upsert_latest(
    table: KeyedTable, rows: DataFrame, order: list[str]
) -> DataFrame:
    """Upsert rows into a keyed table, keeping the greatest ``order`` per key."""
    table.upsert(rows, lambda df: latest_by(df, table.key, order))
    return table.read()


def merge_patient_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the admission change feed into the current patients table."""
    table = KeyedTable(spark, f"{job_dir(spark, 'merge_patient_versions', folder)}/patients", [ENTITY])
    return upsert_latest(table, read_table(spark, folder, "patients"), ["updated_at"])


def merge_vitals_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert charted vitals, keeping the most recently charted row per patient-hour."""
    table = KeyedTable(spark, f"{job_dir(spark, 'merge_vitals_corrections', folder)}/vitals", KEY)
    rows = read_table(spark, folder, "vitals").where(F.col(HOUR).isNotNull())
    return upsert_latest(table, rows, ["charted_at"])


def merge_labs_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert charted labs, keeping the most recently charted row per patient-hour."""
    table = KeyedTable(spark, f"{job_dir(spark, 'merge_labs_corrections', folder)}/labs", KEY)
    return upsert_latest(table, read_table(spark, folder, "labs"), ["charted_at"])


REPEATABLE_TABLES = ("patients", "vitals", "labs", "cohort_members")


def drop_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write each raw table without exact repeats and report how many went.

    Repeats are whole-row duplicates (null equals null, NaN equals NaN); the
    distinct count is read back from the written table, so the report and the
    written tables cannot disagree.
    """
    out = job_dir(spark, "drop_repeated_rows", folder)
    parts = []
    for name in REPEATABLE_TABLES:
        raw = read_table(spark, folder, name)
        path = f"{out}/{name}"
        raw.dropDuplicates().write.mode("overwrite").parquet(path)
        n_rows = raw.agg(F.count(F.lit(1)).alias("n_rows"))
        n_distinct = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_distinct"))
        parts.append(side_by_side(n_rows, n_distinct).select(F.lit(name).alias("table_name"), "*"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("n_repeats", F.col("n_rows") - F.col("n_distinct"))


# Reference statements (DuckDB) of what these jobs return; see ``plans/sql``.
LATEST_PATIENTS_SQL = reference_sql("latest_patients")
MERGED_VITALS_SQL = reference_sql("merged_vitals")
MERGED_LABS_SQL = reference_sql("merged_labs")
REPEATED_ROWS_SQL = reference_sql("repeated_rows")
