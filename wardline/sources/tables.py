"""Reading the raw tables of a dataset folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan, so a job
that needs two columns of vitals reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.sources import fs

RAW_TABLES = ("patients", "vitals", "labs", "cohort_members", "dataset_files")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one table of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return fs.exists(spark, table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table, or None when the folder has no such table."""
    if not table_exists(spark, folder, name):
        return None
    return read_table(spark, folder, name)
