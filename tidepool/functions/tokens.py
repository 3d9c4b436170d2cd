"""Word tokens of a text line.

A line is split at every single space. Trailing empty tokens are dropped, so an empty line gives
one empty token, an all-space line gives none, and leading or doubled spaces give empty tokens
that count as words. Case, punctuation, tabs and Unicode are kept exactly. A null line gives an
empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.parse import col


def tokens(line: str | Column) -> Column:
    """Array of tokens of ``line`` (see module docstring)."""
    c = col(line)
    stripped = F.rtrim(c)
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def token_count(line: str | Column) -> Column:
    """Number of tokens of ``line`` without materialising one row per token."""
    return F.size(tokens(line))
