"""Each row's neighbours and place among the rows of its key, without putting a whole key in order.

Rows are put in order only within a key's chunks, such as minutes. One row per key and chunk then
links the chunks, so a key with most of the rows is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, value: Column) -> DataFrame:
    """``df`` with ``before`` and ``after``, the ``value`` of the key's previous and next row, and ``place``, from 1.

    ``chunk`` must rise with ``order``, which no two rows of a key share. Keys and values must not be
    null; only the first row of a key has no ``before``, and only the last no ``after``.
    """
    rows = df.withColumn("_chunk", chunk).withColumn("_value", value)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    place = F.struct(*order)
    ends = rows.groupBy(*keys, "_chunk").agg(
        F.min_by("_value", place).alias("_first"), F.max_by("_value", place).alias("_last"), F.count(F.lit(1)).alias("_n"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    links = ends.select(*keys, "_chunk", F.lag("_last").over(by_chunk).alias("_before"), F.lead("_first").over(by_chunk).alias("_after"), earlier.alias("_earlier"))
    return rows.join(links, [*keys, "_chunk"]).select(
        *df.columns, F.coalesce(F.lag("_value").over(inside), "_before").alias("before"),
        F.coalesce(F.lead("_value").over(inside), "_after").alias("after"), (F.row_number().over(inside) + F.col("_earlier")).alias("place"))
