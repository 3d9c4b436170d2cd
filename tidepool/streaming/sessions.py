"""Event-time sessions on a stream: open sessions are carried from batch to batch and merged.

A line is judged against the watermark made of all lines before it, as in
:mod:`tidepool.streaming.event_time`, and dropped if even a session that ended at it would be closed.
Kept lines become partial sessions, which merge with the sessions left open by the batch before; a
line between two open sessions makes them one. A session is closed once no line that would still be
kept can join it. So every session is appended once, and it doesn't matter where batches begin.

Each micro-batch writes folders of its own, which a replayed batch writes again:

- ``{out}/sessions``: the sessions that closed;
- ``{out}/open``: the sessions still open, all that the next batch needs besides
- ``{out}/marks``: the largest event time and arrival number so far.

Lines are never held in memory as a whole: only one row per key and stretch of time is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.lateness import running_max_before, valid_event_time
from tidepool.operators.sessions import merge_sessions
from tidepool.session import one_row, read_parquet_or_empty
from tidepool.streaming.runner import batch_path, start


def session_stream(lines: DataFrame, out: str, checkpoint: str, parse: Callable[[DataFrame], DataFrame], key: str, value: str,
                   gap_ms: int, delay_ms: int, available_now: bool = False) -> StreamingQuery:
    """Sessions of ``key`` with the number of their lines and the largest ``value``, a double.

    ``parse`` adds ``valid``, ``ts_ms``, ``key`` and ``value`` to the lines, which carry their arrival
    number in ``seq`` and reach the stream in its order; the order within a batch is free.
    """
    schema = f"{key} string, first_ms bigint, last_ms bigint, n bigint, top double"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = spark.read.parquet(batch_path(f"{out}/marks", batch_id - 1)).first() if batch_id else None
        seen, last_seq = (mark["seen"], mark["last_seq"]) if mark else (None, None)
        judged = running_max_before(parse(batch).select("seq", "valid", "ts_ms", key, value), "seq", valid_event_time("valid", "ts_ms"), "seen", seed=seen)
        late = F.coalesce(F.col("ts_ms") + gap_ms <= F.col("seen") - delay_ms, F.lit(False))
        # Lines of one stretch of a gap's length are never more than a gap apart.
        parts = judged.groupBy(key, F.floor(F.col("ts_ms") / F.lit(gap_ms)).alias("stretch"), (F.col("valid") & ~late).alias("kept")).agg(
            F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.count("*").alias("n"), F.max(value).alias("top"),
            F.max(valid_event_time("valid", "ts_ms")).alias("latest"), F.min("seq").alias("from_seq"), F.max("seq").alias("to_seq")).persist()
        try:
            found = parts.agg(F.max("latest").alias("latest"), F.min("from_seq").alias("from_seq"), F.max("to_seq").alias("to_seq")).first()
            if last_seq is not None and found["from_seq"] is not None and found["from_seq"] < last_seq:
                raise ValueError(f"lines must come in order of seq: {found['from_seq']} came after {last_seq}")
            seen = max((x for x in (seen, found["latest"]) if x is not None), default=None)
            last_seq = found["to_seq"] if found["to_seq"] is not None else last_seq
            left_open = read_parquet_or_empty(spark, batch_path(f"{out}/open", batch_id - 1), schema)
            merged = merge_sessions(parts.where("kept").select(key, "first_ms", "last_ms", "n", "top").unionByName(left_open), [key], gap_ms,
                                    F.sum("n").alias("n"), F.max("top").alias("top")).persist()
            closed = F.coalesce(F.col("last_ms") + 2 * gap_ms <= F.lit(seen).cast("bigint") - delay_ms, F.lit(False))
            merged.where(closed).write.mode("overwrite").parquet(batch_path(f"{out}/sessions", batch_id))
            merged.where(~closed).write.mode("overwrite").parquet(batch_path(f"{out}/open", batch_id))
            merged.unpersist()
            one_row(spark, seen=F.lit(seen).cast("bigint"), last_seq=F.lit(last_seq).cast("bigint")).write.mode("overwrite").parquet(
                batch_path(f"{out}/marks", batch_id))
        finally:
            parts.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def read_sessions(spark: SparkSession, out: str, key: str, ended: bool = False) -> DataFrame:
    """``(key, first_ms, last_ms, n, top)`` of all closed sessions; once the input has ``ended``, of the open ones too."""
    schema = f"{key} string, first_ms bigint, last_ms bigint, n bigint, top double, batch bigint"
    sessions = read_parquet_or_empty(spark, f"{out}/sessions", schema)
    if ended:
        left_open = read_parquet_or_empty(spark, f"{out}/open", schema)
        last = read_parquet_or_empty(spark, f"{out}/marks", "batch bigint").agg(F.max("batch")).first()[0]
        sessions = sessions.unionByName(left_open.where(F.col("batch") == F.lit(last).cast("bigint")))
    return sessions.drop("batch")
