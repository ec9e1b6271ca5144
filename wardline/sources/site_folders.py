"""CSV folders that hospital sites deliver, read for all sites at once.

The files of all folders are rows of one table. Every parsed line carries its site, so
jobs group by it instead of going from folder to folder, and a site whose files are
unusable has no influence on the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.schema import struct_of
from wardline.sources.csv_text import CSV_FILES, parse_exports, with_headers

SITE = "site"


@dataclass
class SiteFolders:
    """One delivery of all sites.

    ``files`` has a row for each site and table: site, table_name, missing (the columns
    that the file lacks) and reason (why it can't be used, else null). ``lines`` has, for
    each table, the lines of usable files: site, line_no, bad_line (the text of a line that
    doesn't parse) and the table's columns.
    """

    files: DataFrame
    lines: dict[str, DataFrame]

    def rows(self, table: str) -> DataFrame:
        """The lines of a table that parse: site and the table's columns."""
        return self.lines[table].where("bad_line is null").drop("line_no", "bad_line")

    def bad_lines(self) -> DataFrame:
        """The lines that don't parse: site, table_name, line_no, line."""
        parts = [
            df.where("bad_line is not null").select(SITE, F.lit(t).alias("table_name"), "line_no", F.col("bad_line").alias("line"))
            for t, df in self.lines.items()
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def delivered_files(site_files: DataFrame, snapshot: str) -> DataFrame:
    """The files of a snapshot; of those with the same site and path the one with the greatest id."""
    files = site_files.where(F.col("snapshot") == snapshot)
    newest = files.groupBy(SITE, "path").agg(F.max("file_id").alias("file_id"))
    return files.join(newest.select("file_id"), "file_id", "left_semi").select(SITE, "path", "content")


def read_site_folders(spark: SparkSession, site_files: DataFrame, snapshot: str, out: str) -> SiteFolders:
    """Parse a snapshot's folders (site, path, content) once, and keep the lines below ``out``.

    Files bind columns by header name, as single exports do; quoted fields may hold line breaks.
    """
    delivered = delivered_files(site_files, snapshot)
    sites = site_files.where(F.col("snapshot") == snapshot).select(SITE).distinct()
    states, lines = [], {}
    for table, (name, columns) in CSV_FILES.items():
        files = delivered.where(F.col("path") == name).select(F.col(SITE).alias("path"), "content")
        parsed = parse_exports(files, struct_of(columns), multiline=True)
        path = f"{out}/{snapshot}_{table}"
        parsed.lines.withColumnRenamed("path", SITE).write.mode("overwrite").parquet(path)
        lines[table] = spark.read.parquet(path)
        info = with_headers(files, columns, multiline=True).select(F.col("path").alias(SITE), "_missing", F.coalesce("_reason", F.lit("")).alias("_reason"))
        every = F.array(*[F.lit(c) for c in columns])
        states.append(
            sites.join(info, SITE, "left").select(
                SITE,
                F.lit(table).alias("table_name"),
                F.coalesce("_missing", every).alias("missing"),
                F.nullif(F.coalesce("_reason", F.lit("no file")), F.lit("")).alias("reason"),
            )
        )
    path = f"{out}/{snapshot}_files"
    states[0].unionByName(states[1]).unionByName(states[2]).write.mode("overwrite").parquet(path)
    return SiteFolders(spark.read.parquet(path), lines)
