"""Idempotent merges into a versioned Parquet table, without a transactional table format.

A table folder holds versions ``v=<number>``; each merge reads the newest committed version,
combines it with the updates by key and writes a new version with a larger number. A version counts
once its write has finished and left a ``_SUCCESS`` file, so readers never see a half-written merge. New version numbers are at least the current time
in milliseconds, so a retry after a failed write never lands on the folder the failed attempt
left behind. Merging the same input twice yields the same content.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_current(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    """The newest finished version of ``table`` and its number, or ``(None, 0)`` if there is none yet."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/v=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    newest = max((int(f.getPath().getParent().getName().removeprefix("v=")) for f in found), default=0)
    return (spark.read.parquet(f"{table}/v={newest}"), newest) if newest else (None, 0)


def _next_version(version: int) -> int:
    return max(version + 1, int(time.time() * 1000))


def write_next(spark: SparkSession, rows: DataFrame, table: str) -> str:
    """Write ``rows`` as the new version of ``table``, which they may read from; returns its path."""
    path = f"{table}/v={_next_version(read_current(spark, table)[1])}"
    rows.write.mode("errorifexists").parquet(path)
    return path


def merge_keyed(spark: SparkSession, updates: DataFrame, table: str, keys: Sequence[str],
                combine: Mapping[str, str] | None = None) -> str:
    """Merge ``updates`` into ``table`` by ``keys``; returns the path of the new version.

    For each non-key column ``combine`` names how an existing and an incoming value meet:
    ``"min"``, ``"max"``, ``"sum"`` or ``"replace"`` (the default: the incoming value wins).
    Rows whose keys are new are inserted.
    """
    combine = dict(combine or {})
    current, version = read_current(spark, table)
    if current is None:
        merged = updates
    else:
        joined = current.alias("c").join(updates.alias("u"), on=list(keys), how="full_outer")
        values = []
        for name in updates.columns:
            if name in keys:
                continue
            new, old = F.col(f"u.{name}"), F.col(f"c.{name}")
            how = combine.get(name, "replace")
            if how == "min":
                e = F.least(new, old)
            elif how == "max":
                e = F.greatest(new, old)
            elif how == "sum":
                e = F.coalesce(new, F.lit(0)) + F.coalesce(old, F.lit(0))
            else:
                e = F.coalesce(new, old)
            values.append(e.alias(name))
        merged = joined.select(*keys, *values).select(*updates.columns)
    path = f"{table}/v={_next_version(version)}"
    merged.write.mode("errorifexists").parquet(path)
    return path


def upsert_latest(spark: SparkSession, updates: DataFrame, table: str, key: str, order: Sequence[str],
                  totals: Sequence[str] = (), marks: Sequence[str] = ()) -> str:
    """Upsert by ``key``: an incoming row replaces the stored one only if it is newer by ``order``.

    Returns the path of the new version. On equal ``order`` the stored row stays. ``totals`` are
    added up over both rows whichever stays, and of ``marks`` the largest is kept.
    """
    current, version = read_current(spark, table)
    if current is None:
        merged = updates
    else:
        both = current.withColumn("_stored", F.lit(1)).unionByName(updates.withColumn("_stored", F.lit(0)))
        cols = [c for c in updates.columns if c not in (key, *totals, *marks)]
        newest = F.max_by(F.struct(*cols), F.struct(*order, "_stored")).alias("_row")
        merged = both.groupBy(key).agg(newest, *[F.sum(c).alias(c) for c in totals], *[F.max(c).alias(c) for c in marks])
        merged = merged.select(key, "_row.*", *totals, *marks).select(*updates.columns)
    path = f"{table}/v={_next_version(version)}"
    merged.write.mode("errorifexists").parquet(path)
    return path
