"""Time helpers: epoch milliseconds and fixed-size windows aligned to the epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.parse import col


def from_millis(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp (UTC instant)."""
    return F.timestamp_millis(col(ms))


def interval(ms: int) -> str:
    """Milliseconds as an interval string for ``F.window`` and ``withWatermark``."""
    if ms % 1000 == 0:
        return f"{ms // 1000} seconds"
    return f"{ms} milliseconds"


def stamp_arrival(df, name: str = "arrival_ts"):
    """Add the processing time as ``name``, for windows over arrival rather than event time.

    ``current_timestamp()`` is fixed per micro-batch, so a batch falls into one window; replayed
    or backfilled data should carry its own arrival column instead.
    """
    return df.withColumn(name, F.current_timestamp())
