"""Runs of rising values per key, merged from summaries of neighbouring stretches of time.

Each stretch finds its own rises. Only the rises at its two ends can go on in a neighbour, so these
alone are put in order per key and joined; no task ever sorts or holds all rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_MS = 10_000


def longest_rise(rows: DataFrame, key: str, ts_ms: str, seq: str, value: str, stretch_ms: int = STRETCH_MS) -> DataFrame:
    """(``key``, ``n``, ``first``, ``last``): each key's longest series of neighbouring rows with ever higher values.

    Rows are in order of ``ts_ms``, then ``seq``, which is unique; of equally long rises the first counts.
    ``first`` and ``last`` are the (``ts_ms``, ``seq``, ``value``) of the rise's ends.
    """
    row = F.struct(F.col(ts_ms).alias("ts_ms"), F.col(seq).alias("seq"), F.col(value).alias("value"))
    rows = rows.select(key, F.floor(F.col(ts_ms) / F.lit(stretch_ms)).alias("stretch"), row.alias("row"))
    within = Window.partitionBy(key, "stretch").orderBy("row")
    before = F.lag("row.value").over(within)
    rows = rows.withColumn("begins", F.when(F.col("row.value") <= before, 1).otherwise(0))
    rows = rows.withColumn("rise", F.sum("begins").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    rises = rows.groupBy(key, "stretch", "rise").agg(F.count("*").alias("n"), F.min("row").alias("first"), F.max("row").alias("last"))
    rises = rises.withColumn("at_end", F.col("rise") == F.max("rise").over(Window.partitionBy(key, "stretch")))
    inner = rises.where("rise > 0 AND NOT at_end").select(key, "n", "first", "last")

    in_order = Window.partitionBy(key).orderBy("first")
    ends = rises.where("rise = 0 OR at_end")
    goes_on = F.coalesce((F.col("rise") == 0) & (F.col("first.value") > F.lag("last.value").over(in_order)), F.lit(False))
    ends = ends.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    ends = ends.withColumn("chain", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = ends.groupBy(key, "chain").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")).drop("chain")
    best = F.min(F.struct((-F.col("n")).alias("n"), "first", "last")).alias("best")
    return joined.unionByName(inner).groupBy(key).agg(best).select(key, (-F.col("best.n")).alias("n"), "best.first", "best.last")
