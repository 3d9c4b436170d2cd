"""Event records in 4-second windows sliding every second, over arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import interval
from tidepool.operators.windows import with_sliding
from tidepool.session import run_folder, streaming_session
from tidepool.sources.tables import load, load_stream

SIZE_MS = 4000
SLIDE_MS = 1000


def replay(rows: DataFrame, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Each event once per sliding window holding its arrival time."""
    return with_sliding(rows, "arrival_ts", size_ms, slide_ms).select(
        "id", "name", "info", "count", "window_start", "window_end")


def stats(rows: DataFrame, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Events, 64-bit sum of counts and distinct ids per sliding window.

    Events are added up per id and slide first, so only these sums are copied to every window.
    """
    per_slide = rows.groupBy(F.window("arrival_ts", interval(slide_ms))["start"].alias("arrival_ts"), "id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("count").cast("bigint")).alias("_sum"))
    return with_sliding(per_slide, "arrival_ts", size_ms, slide_ms).groupBy("window_start", "window_end").agg(
        F.sum("_n").alias("events"), F.coalesce(F.sum("_sum"), F.lit(0)).alias("count_sum"), F.count_distinct("id").alias("distinct_ids"))


def sliding_event_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every event re-emitted once for each 4-second window, sliding every second, that holds it.

    Runs the checkpointed streaming job over the whole table until all input is processed,
    then returns what it wrote; a rerun on the same checkpoint would add nothing.
    """
    from tidepool.streaming.jobs import sliding_event_replay_stream
    from tidepool.streaming.runner import drain

    out = out or run_folder(spark, "sliding_event_replay")
    stream = load_stream(streaming_session(spark), root, "event_records")
    schema = replay(stream).schema
    drain(sliding_event_replay_stream(stream, f"{out}/windows", f"{out}/checkpoint", available_now=True))
    return spark.read.schema(schema).parquet(f"{out}/windows")


def sliding_event_stats(spark: SparkSession, root: str) -> DataFrame:
    """Event count, sum of counts and distinct ids per 4-second window sliding every second."""
    return stats(load(spark, root, "event_records"))


# Reference SQL (DuckDB) over ``event_records``: the four 1-second-aligned windows holding each row.
_EVENT_WINDOWS = """
SELECT e.*, s AS ws
FROM (SELECT *, epoch_us(arrival_ts) // 1000 AS ms FROM event_records) e,
     LATERAL (SELECT unnest(range(ms // 1000 * 1000 - 3000, ms // 1000 * 1000 + 1, 1000)) AS s)
"""
EVENT_REPLAY_SQL = f"""
SELECT id, name, info, count, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end
FROM ({_EVENT_WINDOWS})
"""
SLIDING_WINDOW_STATS_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end,
       count(*)::BIGINT AS events, coalesce(sum(count), 0)::BIGINT AS count_sum, count(DISTINCT id)::BIGINT AS distinct_ids
FROM ({_EVENT_WINDOWS}) GROUP BY ws
"""
