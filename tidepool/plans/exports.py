"""Imports of CSV exports that have separators of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.csv import read_export

EVENT_EXPORT = "id bigint, name string, info string, count int"
RECORD_SEPARATOR = "\x1e"


def import_event_notes(spark: SparkSession, path: str) -> DataFrame:
    """``(event_id, note, amount)`` from event exports, whose records end in U+001E and fields in ``|``."""
    rows = read_export(spark, path, EVENT_EXPORT, ["id", "info", "count"], RECORD_SEPARATOR, "|")
    return rows.select(F.col("id").alias("event_id"), F.col("info").alias("note"), F.col("count").alias("amount"))
