"""Readers and writers: CSV exports, zipped CSV archives, Parquet tables."""
