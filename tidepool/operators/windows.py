"""Time windows for batch and streaming DataFrames alike.

Windows are half-open ``[start, start + size)`` intervals whose starts are whole multiples of the
slide, counted from the Unix epoch. Results always carry ``window_start`` and ``window_end``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import interval


def with_tumbling(df: DataFrame, ts: str, size_ms: int) -> DataFrame:
    """Add ``window_start``/``window_end`` of the tumbling window of timestamp column ``ts``."""
    w = F.window(F.col(ts), interval(size_ms))
    return df.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def with_sliding(df: DataFrame, ts: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One output row per (input row, sliding window holding ``ts``).

    With size 4 s and slide 1 s each row appears in exactly four windows; Spark expands the
    rows inside the scan stage, with no shuffle.
    """
    w = F.window(F.col(ts), interval(size_ms), interval(slide_ms))
    return df.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def process_window_values(df: DataFrame, keys: Sequence[str], value: str, fn, alias: str = "result") -> DataFrame:
    """Apply ``fn`` (a function from an array column to a column) to all values of each key and window.

    This is the whole-window function: the window's values are collected into one array, so use
    it where a window's rows are bounded (short windows); prefer built-in aggregates, which
    combine partially, whenever the function is a plain sum, count, min or max.
    """
    grouped = df.groupBy(*keys, "window_start", "window_end").agg(F.collect_list(value).alias("_values"))
    return grouped.select(*keys, "window_start", "window_end", fn(F.col("_values")).alias(alias))
