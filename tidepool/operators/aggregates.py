"""Aggregates: arg-max rows, grouped reductions, distinct counts and ordered group folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def best_row(df: DataFrame, keys: str | Sequence[str], columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key holding ``columns`` of the row that is greatest by ``order``.

    ``order`` is a list of column expressions compared left to right; negate a column to prefer
    its smallest value. ``max_by`` over a struct is a partial aggregate, so a key that holds a
    third of the rows is still reduced on every partition before the shuffle.
    """
    keys = _names(keys)
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    packed = F.max_by(F.struct(*[F.col(c) for c in columns]), rank).alias("_best")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def count_and_distinct(df: DataFrame, keys: str | Sequence[str], distinct_col: str,
                       count_alias: str = "n", distinct_alias: str = "n_distinct") -> DataFrame:
    """Rows per key and distinct non-null values of ``distinct_col`` per key (exact)."""
    return df.groupBy(*_names(keys)).agg(
        F.count(F.lit(1)).alias(count_alias),
        F.count_distinct(distinct_col).alias(distinct_alias),
    )


def ordered_values(value: str, order: Sequence[str]) -> Column:
    """Aggregate expression: the group's ``value`` list sorted by ``order`` columns.

    The list is built from structs whose leading fields are the order columns and then sorted,
    so the result does not depend on how rows reached the group.
    """
    packed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    return F.transform(F.array_sort(F.collect_list(packed)), lambda x: x["_v"])


def fold(values: Column, start: Column, step) -> Column:
    """Left fold of an array column from ``start`` with ``step(acc, x)``, in array order."""
    return F.aggregate(values, start, step)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None, count_alias: str | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns when omitted), optionally with their copy count."""
    cols = list(cols) if cols else df.columns
    if count_alias:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_alias))
    return df.select(*cols).distinct()


def ordered_list_by_chunks(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], chunk: Column,
                           alias: str, chunk_aggs: Sequence[Column] = (), key_aggs: Sequence[Column] = ()) -> DataFrame:
    """Per key, ``value`` listed in ``order``, with the sorting spread over time chunks.

    ``chunk`` must never decrease along ``order`` (for example the first order column divided
    by a fixed width). Each (key, chunk) group sorts its own values in parallel; the final step
    per key only orders its chunks and concatenates them, so a key holding a large share of the
    rows is never sorted in one task. ``chunk_aggs`` are computed per (key, chunk) and
    ``key_aggs`` then combine them per key, in the same two aggregations.
    """
    keys = list(keys)
    parts = df.withColumn("_chunk", chunk).groupBy(*keys, "_chunk").agg(
        ordered_values(value, order).alias("_part"), *chunk_aggs)
    joined = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_part"))), lambda x: x["_part"]))
    return parts.groupBy(*keys).agg(joined.alias(alias), *key_aggs)
