"""Joins: plain equi-joins, a broadcast join behind a size check, and last-match lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its column values, that a join copies to every worker.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Size of ``df``'s values: string bytes plus eight bytes per other value, plus row overhead.

    The sum runs as one distributed aggregate; only the number reaches the driver.
    """
    parts = []
    for f in df.schema.fields:
        name = f.dataType.typeName()
        if name in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    row = F.lit(16)
    for part in parts:
        row = row + part
    total = df.agg(F.sum(row.cast("bigint")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when its measured size is within ``limit_bytes``, else ``df`` unchanged.

    The size is measured, not guessed, so the broadcast side has a proven bound; a larger side
    falls back to Spark's shuffle join (and adaptive execution may still pick a broadcast).
    """
    if estimated_bytes(df) <= limit_bytes:
        return F.broadcast(df)
    return df


def join_broadcast(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner",
                   limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join keeping every match, copying ``right`` to every worker when its size allows.

    The large side is then never shuffled for the join.
    """
    return left.join(broadcast_if_small(right, limit_bytes), on=on, how=how)


def last_per_key(df: DataFrame, keys: str | Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: ``columns`` of the row with the greatest ``order`` value.

    This reduces the lookup side before a join; ``max_by`` aggregates partially on each
    partition, so a hot key never gathers its rows in one place.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    packed = F.max_by(F.struct(*[F.col(c) for c in [order, *columns]]), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in [order, *columns]])


def range_lookup(df: DataFrame, value: str, table: DataFrame, low: str, column: str) -> DataFrame:
    """Add ``column`` of the row in ``table`` whose range holds ``value``: that with the greatest ``low`` not above it.

    A null ``low`` has no lower bound. The small table reaches the rows as one array, worked out once,
    so nothing is joined or shuffled. Values below every range, and nulls, get null.
    """
    ranges = table.agg(F.collect_list(F.struct(F.col(low).alias("low"), F.col(column).alias("found")))).scalar()
    holds = F.filter("_ranges", lambda r: F.col(value).isNotNull() & (r["low"].isNull() | (r["low"] <= F.col(value))))
    return df.withColumn("_ranges", ranges).withColumn(column, F.array_max(holds)["found"]).drop("_ranges")
