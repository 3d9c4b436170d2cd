"""Reading corpora stored as text files in nested folders, plain or compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.text import read_compressed_tree, read_tree


def scan_text_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the text files under ``root`` and all nested folders: ``file_path, line``."""
    return read_tree(spark, root)


def scan_compressed_text(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the gzip, bzip2, deflate and xz files under ``root``: ``file_path, line``."""
    return read_compressed_tree(spark, root)
