"""Readers and writers: Parquet tables, text, CSV, JSON, JDBC and catalog tables."""
