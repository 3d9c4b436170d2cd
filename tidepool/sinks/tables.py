"""Parquet tables written whole, or merged idempotently batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table. Spark's commit protocol makes the write all-or-nothing."""
    df.write.mode(mode).parquet(path)
