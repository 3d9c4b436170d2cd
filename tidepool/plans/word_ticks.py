"""Timestamped words (``word,event_ms`` lines): event-time counts, late lines and bursts.

Event-time counting uses 5-second windows and a watermark 2 seconds behind the largest event time
seen before each line; windows still open at the end of the input are closed and reported. The
live form of the count is :func:`tidepool.streaming.jobs.event_time_word_count_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.records import parse_word_ticks
from tidepool.operators.lateness import classify_late
from tidepool.operators.sessions import gap_sessions
from tidepool.session import run_folder, streaming_session
from tidepool.sources.tables import load, load_stream
from tidepool.streaming.event_time import close_at_end, event_time_window_stream, read_windows
from tidepool.streaming.runner import drain

WINDOW_MS = 5000
DELAY_MS = 2000
BURST_GAP_MS = 10_000


def classified_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every line with validity, its window, the per-line watermark and late/kept flags."""
    parsed = parse_word_ticks(load(spark, root, "word_ticks"))
    return classify_late(parsed, "seq", "ts_ms", "valid", WINDOW_MS, DELAY_MS)


def tick_partial(kept: DataFrame) -> DataFrame:
    return kept.groupBy("word", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("n"))


def tick_merge(parts: DataFrame) -> DataFrame:
    merged = parts.groupBy("word", "window_start_ms", "window_end_ms").agg(F.sum("n").alias("n"))
    return merged.select("word", F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"), "n", "window_end_ms")


COUNT_SCHEMA = "word string, window_start timestamp, window_end timestamp, n bigint"


def event_time_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Kept lines per word and 5-second event-time window, run as a checkpointed stream.

    Lines stream in arrival order; each closed window is appended once to ``{out}/windows``, the
    windows still open when the input ends are closed into ``{out}/closed_at_end``, and a restart
    from ``{out}/checkpoint`` neither loses nor repeats output rows.
    """
    out = out or run_folder(spark, "event_time_word_count")
    stream = load_stream(streaming_session(spark), root, "word_ticks")
    drain(event_time_window_stream(stream, out, f"{out}/checkpoint", parse_word_ticks, tick_partial, tick_merge,
                                   ["seq", "word", "ts_ms", "watermark_ms"], WINDOW_MS, DELAY_MS,
                                   available_now=True))
    close_at_end(spark, out, tick_merge, DELAY_MS)
    return read_windows(spark, out, COUNT_SCHEMA)


def late_word_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Per word with at least one late line: late and kept line counts."""
    c = classified_ticks(spark, root).where("valid")
    per_word = c.groupBy("word").agg(F.count_if(F.col("late")).alias("late"), F.count_if(F.col("kept")).alias("kept"))
    return per_word.where(F.col("late") > 0)


def word_tick_sessions(spark: SparkSession, root: str, gap_ms: int = BURST_GAP_MS) -> DataFrame:
    """Activity bursts per word in event time, split where the gap exceeds 10 seconds."""
    valid = parse_word_ticks(load(spark, root, "word_ticks")).where("valid")
    return gap_sessions(valid, ["word"], "ts_ms", gap_ms, "n")


# Reference SQL (DuckDB) over ``word_ticks``: every line classified against the per-line watermark.
CLASSIFIED_TICKS_SQL = """
WITH p AS (SELECT seq, line, string_split(line, ',') AS f FROM word_ticks),
v AS (
  SELECT seq, trim(f[1], ' ') AS word, TRY_CAST(trim(f[2], ' ') AS BIGINT) AS ts_ms,
         coalesce(line IS NOT NULL AND line <> '' AND len(f) >= 2
                  AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
                  AND TRY_CAST(trim(f[2], ' ') AS BIGINT) IS NOT NULL, false) AS valid
  FROM p
), m AS (
  SELECT *, max(CASE WHEN valid THEN ts_ms END)
              OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms,
         ts_ms - (ts_ms % 5000 + 5000) % 5000 AS ws
  FROM v
)
SELECT *, valid AND coalesce(ws + 5000 <= watermark_ms, false) AS late,
       valid AND NOT coalesce(ws + 5000 <= watermark_ms, false) AS kept
FROM m
"""
WORD_COUNTS_PER_EVENT_WINDOW_SQL = f"""
SELECT word, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*)::BIGINT AS n
FROM ({CLASSIFIED_TICKS_SQL}) WHERE kept GROUP BY word, ws
"""
LATE_TICKS_PER_WORD_SQL = f"""
SELECT word, count(*) FILTER (WHERE late)::BIGINT AS late, count(*) FILTER (WHERE kept)::BIGINT AS kept
FROM ({CLASSIFIED_TICKS_SQL}) WHERE valid GROUP BY word HAVING count(*) FILTER (WHERE late) > 0
"""
WORD_BURSTS_SQL = f"""
WITH v AS (SELECT word, ts_ms FROM ({CLASSIFIED_TICKS_SQL}) WHERE valid),
t AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY word ORDER BY ts_ms) > 10000 THEN 1 ELSE 0 END AS brk FROM v),
s AS (SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT word, make_timestamp(min(ts_ms) * 1000) AS session_start, make_timestamp(max(ts_ms) * 1000) AS session_end,
       count(*)::BIGINT AS n
FROM s GROUP BY word, sid
"""
