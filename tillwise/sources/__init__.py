"""Readers and writers: Parquet tables, CSV exports, SQL databases and model stores."""
