"""Per-line event-time watermarks and late-line classification.

A line's watermark is the largest valid event time among the lines that arrived before it (by
arrival sequence), minus a delay. A line is late when its window has already closed against that
watermark, i.e. ``window_end + allowed_lateness <= watermark``.

The running maximum is a distributed prefix scan. Lines are cut into ranges of RANGE_WIDTH arrival
numbers, and ranges into groups of RANGE_WIDTH. Maxima of ranges and of groups are taken in
parallel; only the groups, one for a million numbers, are put in order as a whole. Each range then
finishes its own running maximum, so no task orders more than a range at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 1000


def running_max_before(df: DataFrame, order: str, value: Column, out: str, seed: int | None = None,
                       width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows with a smaller ``order`` (null if none).

    ``order`` must be a unique, non-null integer column (an arrival sequence). Null values of
    ``value`` are skipped. ``seed`` is a maximum already seen before the first row (for example
    by earlier micro-batches of a stream).
    """
    def max_before(column: str, window: Window) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    rows = df.withColumn("_v", value).withColumn("_range", F.floor(F.col(order) / F.lit(width)).cast("bigint"))
    ranges = rows.groupBy("_range").agg(F.max("_v").alias("_v")).withColumn("_group", F.floor(F.col("_range") / F.lit(width)))
    groups = ranges.groupBy("_group").agg(F.max("_v").alias("_v"))
    groups = groups.select("_group", max_before("_v", Window.orderBy("_group")).alias("_groups_before"))
    ranges = ranges.withColumn("_ranges_before", max_before("_v", Window.partitionBy("_group").orderBy("_range")))
    before = ranges.join(groups, "_group").select("_range", F.greatest("_groups_before", "_ranges_before").alias("_before"))

    rows = rows.withColumn("_local", max_before("_v", Window.partitionBy("_range").orderBy(order))).join(before, "_range")
    found = F.greatest("_before", "_local", F.lit(seed).cast("bigint"))
    return rows.withColumn(out, found).drop("_v", "_range", "_before", "_local")


def valid_event_time(valid: str, ts_ms: str) -> Column:
    """The event time of valid lines (null for the others): what the watermark is made of."""
    return F.when(F.col(valid), F.col(ts_ms))


def classify_late(df: DataFrame, seq: str, ts_ms: str, valid: str, size_ms: int, delay_ms: int,
                  allowed_lateness_ms: int = 0, seen_max: int | None = None) -> DataFrame:
    """Add window bounds, ``watermark_ms`` and ``late`` / ``kept`` flags to parsed lines.

    ``watermark_ms`` is the largest valid event time before the line minus ``delay_ms``. A valid
    line is late when ``window_end_ms + allowed_lateness_ms <= watermark_ms``; ``revision`` marks
    kept lines whose window had already closed (they revise an emitted result). ``seen_max`` is
    the largest valid event time of lines that arrived before ``df`` (earlier micro-batches).
    """
    x = running_max_before(df, seq, valid_event_time(valid, ts_ms), "_max_before", seed=seen_max)
    x = x.withColumns({
        "watermark_ms": F.col("_max_before") - F.lit(delay_ms),
        "window_start_ms": F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms)),
    }).withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    closed = F.coalesce(F.col("window_end_ms") <= F.col("watermark_ms"), F.lit(False))
    late = F.col(valid) & F.coalesce(
        F.col("window_end_ms") + F.lit(allowed_lateness_ms) <= F.col("watermark_ms"), F.lit(False))
    return x.withColumns({
        "late": late,
        "kept": F.col(valid) & ~late,
        "revision": F.col(valid) & ~late & closed,
        "window_start": F.timestamp_millis("window_start_ms"),
        "window_end": F.timestamp_millis("window_end_ms"),
    }).drop("_max_before")
