"""Text output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_single_text(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as a single text file, failing if ``path`` exists.

    ``repartition(1)`` (not ``coalesce``) keeps everything before the write parallel; only the
    final write is one task.
    """
    lines.repartition(1).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text files, one per partition."""
    lines.write.mode(mode).option("lineSep", "\n").text(path)
