"""Global top-k with dense 1..k ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` over the whole input, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition keeps its own
    best k and only those reach the final merge, so the input is never fully sorted. The
    numbering runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
