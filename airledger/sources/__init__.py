"""Readers and writers: archives, delimited lines, Parquet tables and JSON exports."""
