"""wardline: hourly entity panels on Spark.

Assemble aligned hourly series with static attributes, add look-ahead event
labels, project training tables, validate tables against declarative rules, and
build and verify SHA-256 manifests of a dataset's files, all as DataFrame jobs.
"""

__version__ = "0.1.0"
