"""Readers and parsers for Parquet tables, text files, ZIP archives, JSON and databases."""
