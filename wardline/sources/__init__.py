"""Sources and sinks: Parquet tables, keyed upsert tables, CSV exports, file sets."""
