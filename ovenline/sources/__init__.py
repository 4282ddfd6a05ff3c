"""Readers and writers: raw Parquet tables, CSV text, JDBC databases and catalog tables."""
