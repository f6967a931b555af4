"""Readers and writers: Parquet tables, message streams, relational databases and job outputs."""
