"""Parquet tables with one folder for each value of a column, and sorted files in the folders.

Folder names keep the text exactly: spaces, case and leading zeros are part of it, and empty text
isn't null. Filters on the folder column skip all other folders. A value with many rows gets several
files, so that no task writes it alone; rows are in order within each file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_folders(df: DataFrame, path: str, folder: str, order: Sequence[str | Column]) -> None:
    """Write ``df`` below ``path``, one folder for each value of ``folder``, which is text and never null."""
    # Rebalancing splits values with many rows. A column that can't be null is written as it is, in this order.
    rows = df.withColumn(folder, F.coalesce(folder, F.lit(""))).hint("rebalance", folder)
    rows.sortWithinPartitions(folder, *order).write.partitionBy(folder).parquet(path)


def read_folders(spark: SparkSession, path: str, schema: T.StructType, folder: str) -> DataFrame:
    """The table's rows with ``file``, the file that holds each, below ``path``, and ``row_no``, its place there from 1."""
    rows = spark.read.schema(schema).parquet(path)
    # The metadata column is a percent-encoded URI, in which a plus sign stands for itself.
    file = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    placed = rows.select("*", F.substring_index(file, path.rstrip("/") + "/", -1).alias("file"), (F.col("_metadata.row_index") + 1).alias("row_no"))
    return placed.withColumn(folder, F.coalesce(folder, F.lit("")))
