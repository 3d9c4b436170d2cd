"""Event-time windows on a stream with a per-line watermark and exactly-once window output.

Each line is judged against the largest valid event time of every line that arrived before it:
the high-water mark of earlier micro-batches (kept per batch id under ``{out}/marks``) combined
with a prefix scan over the earlier lines of its own batch
(:func:`tidepool.operators.lateness.classify_late`). Per micro-batch the job writes, each into
its own batch folder so that a replayed batch overwrites rather than repeats:

- ``{out}/late``: the late lines (the side output);
- ``{out}/partials``: partial aggregates of the kept lines per key and window;
- ``{out}/windows``: the windows that closed during the batch, merged from all partials;
- ``{out}/marks``: the high-water mark after the batch.

A window closes when the watermark reaches its end; no kept line can reach it afterwards, so each
window is appended exactly once. :func:`close_at_end` closes the remaining windows once the input
has ended. Batches must arrive in arrival (seq) order, as file and Kafka sources deliver them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.lateness import classify_late, valid_event_time
from tidepool.session import empty_frame, is_missing, one_row
from tidepool.streaming.runner import batch_path, start


def _mark_before(spark: SparkSession, out: str, batch_id: int) -> tuple[int | None, int | None]:
    """The largest event time and arrival number of all micro-batches before this one."""
    if batch_id <= 0:
        return None, None
    mark = spark.read.parquet(batch_path(f"{out}/marks", batch_id - 1)).first()
    return mark["max_ts"], mark["max_seq"]


def _last_mark(spark: SparkSession, out: str) -> tuple[int | None, int | None]:
    """The newest high-water mark and the batch that wrote it."""
    try:
        marks = spark.read.parquet(f"{out}/marks")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None, None
    row = marks.agg(F.max_by("max_ts", "batch").alias("top"), F.max("batch").alias("last")).first()
    return row["top"], row["last"]


def _partials(spark: SparkSession, out: str, upto_batch: int | None = None) -> DataFrame | None:
    try:
        parts = spark.read.parquet(f"{out}/partials")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    if upto_batch is not None:
        parts = parts.where(F.col("batch") <= upto_batch)
    return parts.drop("batch")


def event_time_window_stream(lines: DataFrame, out: str, checkpoint: str, parse: Callable[[DataFrame], DataFrame],
                             partial: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                             late_columns: Sequence[str], size_ms: int, delay_ms: int, seq: str = "seq",
                             ts_ms: str = "ts_ms", allowed_lateness_ms: int = 0, upsert_keys: Sequence[str] | None = None,
                             available_now: bool = False) -> StreamingQuery:
    """Run windowed aggregation over ``lines`` with the per-line watermark rule.

    ``parse`` adds ``valid`` and ``ts_ms``; ``partial`` aggregates kept lines per key and window
    (keeping ``window_start_ms`` and ``window_end_ms``); ``merge`` combines partial rows of the
    same key and window into the final row (keeping ``window_end_ms``).

    With ``allowed_lateness_ms`` a line is dropped only once its window end plus the lateness has
    passed the watermark; kept lines for a closed window are revisions. With ``upsert_keys`` (the
    key columns besides the window) ``{out}/windows`` becomes an upsert log: each batch writes the
    new version of every window it closed or revised, and :func:`read_upserted` returns the
    newest version of each window.

    Lines must reach the stream in order of ``seq``, since each is judged by those before it; the
    order within a micro-batch is free. A batch that starts below an earlier one ends the stream
    with an error instead of losing lines as late.
    """
    window_keys = [*upsert_keys, "window_start_ms"] if upsert_keys is not None else None

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, last_seq = _mark_before(spark, out, batch_id)
        # Plans built on a persisted micro-batch run as ordinary batch plans, with adaptive
        # execution sizing their shuffles; the raw micro-batch would run without it.
        parsed = parse(batch).drop(*({"line", "arrival_ts"} - set(late_columns))).persist()
        stats = parsed.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"), F.max(valid_event_time("valid", ts_ms)).alias("top")).first()
        if last_seq is not None and stats["lo"] is not None and stats["lo"] < last_seq:
            raise ValueError(f"lines must come in order of {seq}: {stats['lo']} came after {last_seq}")
        c = classify_late(parsed, seq, ts_ms, "valid", size_ms, delay_ms, allowed_lateness_ms, seen_max=before).persist()
        try:
            c.where("late").select(*late_columns).write.mode("overwrite").parquet(
                batch_path(f"{out}/late", batch_id))
            partial(c.where("kept")).write.mode("overwrite").parquet(batch_path(f"{out}/partials", batch_id))
            top = max([v for v in (before, stats["top"]) if v is not None], default=None)
            one_row(spark, max_ts=F.lit(top).cast("long"), max_seq=F.lit(stats["hi"] if stats["hi"] is not None else last_seq).cast("long")).write.mode("overwrite").parquet(
                batch_path(f"{out}/marks", batch_id))
            if top is not None:
                # Only partials of windows that close in this batch are read: the range filter on
                # window_end_ms reaches the Parquet scan, before the merge.
                everything = _partials(spark, out, batch_id)
                parts = everything.where(F.col("window_end_ms") <= top - delay_ms)
                if before is not None:
                    parts = parts.where(F.col("window_end_ms") > before - delay_ms)
                if window_keys is not None:
                    # Windows closing now and windows revised by this batch, each merged once.
                    changed = parts.select(*window_keys).unionByName(
                        c.where("revision").select(*window_keys)).distinct()
                    parts = everything.join(changed, on=window_keys, how="left_semi")
                merge(parts).write.mode("overwrite").parquet(batch_path(f"{out}/windows", batch_id))
        finally:
            c.unpersist()
            parsed.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def close_at_end(spark: SparkSession, out: str, merge: Callable[[DataFrame], DataFrame], delay_ms: int) -> None:
    """The input has ended: write every window not yet closed to ``{out}/closed_at_end``.

    The rows record the last batch they cover; if the stream later resumes with more input,
    readers ignore them in favour of the windows the resumed stream closes.
    """
    parts = _partials(spark, out)
    if parts is None:
        return
    top, last = _last_mark(spark, out)
    if top is not None:
        parts = parts.where(F.col("window_end_ms") > top - delay_ms)
    rest = merge(parts).withColumn("_last_batch", F.lit(last).cast("long"))
    rest.write.mode("overwrite").parquet(f"{out}/closed_at_end")


def _fresh_closed_at_end(spark: SparkSession, out: str, schema) -> DataFrame | None:
    """End-of-input rows, unless batches newer than the ones they cover have run since."""
    try:
        at_end = spark.read.parquet(f"{out}/closed_at_end")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    covered = at_end.agg(F.max("_last_batch")).first()[0]
    _, last_batch = _last_mark(spark, out)
    if covered is not None and last_batch is not None and last_batch > covered:
        return None
    return spark.read.schema(schema).parquet(f"{out}/closed_at_end")


def read_windows(spark: SparkSession, out: str, schema) -> DataFrame:
    """All window results of the job: those closed by the watermark and those closed at the end."""
    result = empty_frame(spark, schema)
    try:
        result = result.unionByName(spark.read.schema(schema).parquet(f"{out}/windows/batch=*"))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        pass
    at_end = _fresh_closed_at_end(spark, out, schema)
    return result if at_end is None else result.unionByName(at_end)


def read_upserted(spark: SparkSession, out: str, schema, keys: Sequence[str]) -> DataFrame:
    """The newest version of each window in an upsert log written with ``upsert_keys``."""
    with_batch = f"{schema}, batch long" if isinstance(schema, str) else schema.add("batch", "long")
    versions = empty_frame(spark, with_batch)
    try:
        versions = versions.unionByName(spark.read.schema(with_batch).parquet(f"{out}/windows"))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        pass
    at_end = _fresh_closed_at_end(spark, out, schema)
    if at_end is not None:
        versions = versions.unionByName(at_end.withColumn("batch", F.lit(1 << 62)))
    cols = [c for c in versions.columns if c not in (*keys, "batch")]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])
