"""Data sinks: Parquet tables, CSV exports, the Spark catalog and relational databases."""
