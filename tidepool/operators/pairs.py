"""Counting which items occur together, with very large groups split over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ITEMS = 500


def count_together(rows: DataFrame, group: str, item: str, part_items: int = PART_ITEMS) -> DataFrame:
    """(``item``, ``other``, ``groups``): in how many groups two different items both occur, both ways round.

    Repeated rows count once. A group's items are dealt into parts of about ``part_items``, and each
    two parts are paired by themselves, so no task pairs a large group alone. Counts are added up
    before they are shuffled.
    """
    once = rows.select(F.col(group).alias("g"), F.col(item).alias("i")).where("g IS NOT NULL AND i IS NOT NULL").distinct()
    sizes = once.groupBy(F.col("g").alias("of")).agg(F.ceil(F.count("*") / F.lit(part_items)).cast("int").alias("parts")).where("parts > 1")
    dealt = once.join(sizes, F.col("g") == F.col("of"), "left").select("g", "i", F.coalesce("parts", F.lit(1)).alias("parts"))
    dealt = dealt.withColumn("part", F.pmod(F.hash("i"), F.col("parts")))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    one = dealt.select("g", F.col("i").alias("a"), F.col("part").alias("p"), others.alias("q"))
    two = dealt.select("g", F.col("i").alias("b"), others.alias("p"), F.col("part").alias("q"))
    counts = one.join(two, ["g", "p", "q"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("groups"))
    ways = F.array(F.struct(F.col("a").alias(item), F.col("b").alias("other")), F.struct(F.col("b").alias(item), F.col("a").alias("other")))
    return counts.select(F.inline(ways), "groups")


def top_partners(counts: DataFrame, item: str, k: int) -> DataFrame:
    """The ``k`` others that each item shares most groups with, ranked; ties by the other's text."""
    order = Window.partitionBy(item).orderBy(F.desc("groups"), "other")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
