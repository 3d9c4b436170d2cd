"""Counting what is open at each moment, from intervals [start, end).

Changes are first added up per key and moment, then per key and range of time. Only the sums of
ranges are put in order as a whole; within a range each moment starts from the sum of the ranges
before. So the rows that one task sorts are bounded by the moments of a range, however busy a key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_MS = 600_000


def running_total(changes: DataFrame, keys: Sequence[str], at: str = "at", change: str = "change", width: int = RANGE_MS) -> DataFrame:
    """(``keys``, ``at``, ``change``, ``total``): the sum of all changes of a key up to and including each moment."""
    moments = changes.groupBy(*keys, F.floor(F.col(at) / F.lit(width)).alias("_range"), at).agg(F.sum(change).alias(change))
    ranges = moments.groupBy(*keys, "_range").agg(F.sum(change).alias("_sum"))
    by_range, within = Window.partitionBy(*keys).orderBy("_range"), Window.partitionBy(*keys, "_range").orderBy(at)
    before = F.coalesce(F.sum("_sum").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_of"), before.alias("_before"))
    same = F.col("_range") == F.col("_of")
    for key in keys:
        same = same & (F.col(key) == F.col(f"_{key}"))
    total = F.col("_before") + F.sum(change).over(within.rowsBetween(Window.unboundedPreceding, 0))
    return moments.join(ranges, same).select(*keys, at, change, total.alias("total"))


def open_intervals(intervals: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Changes (``keys``, ``at``, ``change``) of the number of intervals that are open: 1 at a start, -1 at an end."""
    changes = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    return intervals.select(*keys, F.inline(changes))


def united(intervals: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The same changes where overlapping intervals of equal ``keys`` count as one."""
    open_now = running_total(open_intervals(intervals, keys, start, end), keys)
    before = F.col("total") - F.col("change")
    turn = F.when((before == 0) & (F.col("total") > 0), 1).when((before > 0) & (F.col("total") == 0), -1)
    return open_now.select(*keys, "at", turn.alias("change")).where("change IS NOT NULL")


def peak(changes: DataFrame, key: str) -> DataFrame:
    """(``key``, ``most``, ``at``): the largest number open at one moment, and the first such moment."""
    best = F.min(F.struct((-F.col("total")).alias("total"), "at")).alias("_best")
    return running_total(changes, [key]).groupBy(key).agg(best).select(key, (-F.col("_best.total")).alias("most"), "_best.at")
