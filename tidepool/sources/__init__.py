"""Readers: Parquet tables, text files (nested and compressed), CSV and broker messages."""
