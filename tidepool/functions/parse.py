"""Delimited-line parsing as column expressions.

Lines are split at every comma; empty fields are kept (``"a,,b"`` has three fields) and a missing
field reads as null, so no expression raises on short lines. Numbers are recognised by pattern
first and converted with ``try_cast``, so a value outside the target type becomes null instead of
failing the job; callers turn null into "invalid".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, then digits.
DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Timestamps count microseconds in 64 bits; later times in milliseconds, or times in nanoseconds, don't fit.
LAST_MILLIS = 9_000_000_000_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: str | Column, sep: str = ",") -> Column:
    """All fields of a line, empty ones kept."""
    return F.split(col(line), sep, -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (zero-based) of a split line, or null when the line is shorter."""
    return F.get(parts, i)


def n_fields(parts: Column) -> Column:
    return F.size(parts)


def as_long(text: Column) -> Column:
    """Text as a 64-bit integer when it is a decimal integer in range, else null."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def as_millis(text: Column) -> Column:
    """Text as epoch milliseconds when it is a decimal integer that a timestamp can hold, else null."""
    ms = as_long(text)
    return F.when(ms.between(-LAST_MILLIS, LAST_MILLIS), ms)


def as_int(text: Column) -> Column:
    """Text as a 32-bit integer when it is a decimal integer in range, else null."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("int"))


def as_double(text: Column) -> Column:
    """Text as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def trimmed(c: Column) -> Column:
    """Trim spaces (U+0020) only; tabs and other blanks stay."""
    return F.trim(c)


def json_field(text: str | Column, key: str) -> Column:
    """Top-level field ``key`` of a JSON object as text (null when absent or not JSON)."""
    return F.get_json_object(col(text), f"$.{key}")


def format_pair(left: str | Column, right: str | Column, sep: str = " ----- ") -> Column:
    """``left<sep>right`` as text, e.g. ``word ----- 4``."""
    return F.concat(col(left).cast("string"), F.lit(sep), col(right).cast("string"))
