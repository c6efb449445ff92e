"""Readers and writers: Parquet tables, CSV folders and delivered ZIP archives."""
