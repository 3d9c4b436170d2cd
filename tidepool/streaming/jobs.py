"""Streaming jobs.

- :func:`event_time_word_count_stream`: word counts per 5-second event-time window with a
  2-second watermark, appended when a window closes; restarts from its checkpoint.
- :func:`ingest_click_stream`: JSON click messages to a twelve-column table plus quarantine.
- :func:`pairs_sql_csv_stream`: key/value lines through SQL, appended to CSV as ``(id, age)``.
- :func:`pairs_table_csv_stream`: key/value lines renamed ``(name, age)``, one CSV file per
  batch, earlier output replaced on a fresh start.
- :func:`sliding_event_replay_stream`: each event once per 4-second window sliding every second.
- :func:`request_rate_stream`: requests per 3-second window as text message values (update
  mode, newest record per window wins), plus a copy of the decoded input as a second output.
- :func:`word_burst_stream`: activity bursts per word as event-time session windows.
- :func:`bid_max_with_lateness_stream`: per-bidder window maxima revisable within an allowed
  lateness, written as an upsert log.
- :func:`partial_results_stream`: aggregates per key and arrival window, written per micro-batch
  and merged on reading.

The ``read_*`` functions turn an upsert log back into one row per window (the newest).

Spark advances a stream's watermark between micro-batches, so a line is judged against the
watermark of the batches before its own. Jobs that must judge each line against every line before
it use :mod:`tidepool.streaming.event_time` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepool.functions.records import CLICK_FIELDS, parse_bids, parse_clicks, parse_pairs, parse_requests
from tidepool.functions.records import parse_word_ticks, valid_only
from tidepool.functions.time import from_millis, interval
from tidepool.plans.events import replay
from tidepool.plans.pairs import pairs_as_id_age, pairs_as_name_age
from tidepool.session import read_parquet_or_empty
from tidepool.sinks.csv import FILLED_CSV_OPTIONS
from tidepool.streaming.runner import batch_path, start


def event_time_word_count_stream(ticks: DataFrame, out: str, checkpoint: str, window_ms: int = 5000,
                                 delay_ms: int = 2000, available_now: bool = False) -> StreamingQuery:
    """Append ``(word, window_start, window_end, n)`` for each closed event-time window."""
    rows = valid_only(parse_word_ticks(ticks)).withColumn("ts", from_millis("ts_ms"))
    counts = (rows.withWatermark("ts", interval(delay_ms))
              .groupBy("word", F.window("ts", interval(window_ms)).alias("w"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out)
    return start(writer, checkpoint, available_now)


def ingest_click_stream(messages: DataFrame, out: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Parse click messages; valid rows go to ``{out}/clicks``, others to ``{out}/quarantine``.

    Each micro-batch writes its own folder under both outputs, overwriting it if the batch is
    replayed, so a restart neither loses nor repeats records.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # Persisted, so the plans below run as batch plans with adaptive execution.
        parsed = parse_clicks(batch).persist()
        try:
            parsed.where("valid").select("offset", *CLICK_FIELDS).write.mode("overwrite").parquet(
                batch_path(f"{out}/clicks", batch_id))
            parsed.where(~F.col("valid")).select("offset", "json", "reason").write.mode("overwrite").parquet(
                batch_path(f"{out}/quarantine", batch_id))
        finally:
            parsed.unpersist()

    return start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


def pairs_sql_csv_stream(pairs: DataFrame, out: str, checkpoint: str, view: str = "pair_stream",
                         available_now: bool = False) -> StreamingQuery:
    """Register valid pairs as a streaming view, select ``(id, age)`` by SQL, append to CSV."""
    rows = pairs_as_id_age(valid_only(parse_pairs(pairs)).select("key", "value"), view)
    writer = (rows.writeStream.outputMode("append").format("csv").option("sep", ",")
              .options(**FILLED_CSV_OPTIONS).option("path", out))
    return start(writer, checkpoint, available_now)


def pairs_table_csv_stream(pairs: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write valid pairs as ``(name, age)`` CSV to ``out``, one file per micro-batch.

    The first batch of a fresh start (a new checkpoint) replaces whatever ``out`` held. Later
    batches, also after a restart, add their own folder, and a replayed batch replaces only that.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = pairs_as_name_age(valid_only(parse_pairs(batch))).withColumn("batch", F.lit(batch_id)).repartition(1)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if batch_id else "static")
         .partitionBy("batch").options(**FILLED_CSV_OPTIONS).csv(out))

    return start(pairs.writeStream.foreachBatch(write), checkpoint, available_now)


def sliding_event_replay_stream(events: DataFrame, out: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Re-emit each event once per 4-second window sliding every second; checkpointed each second."""
    writer = replay(events).writeStream.outputMode("append").format("parquet").option("path", out)
    return start(writer, checkpoint, available_now, interval="1 second")


def request_rate_stream(messages: DataFrame, out: str, copy_out: str, checkpoint: str,
                        window_ms: int = 3000, available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Requests per window as output messages, plus a copy of the decoded input as a second output.

    Every valid delivery counts and no message is late, so the count runs in update mode: each
    micro-batch writes the windows whose count changed, as records shaped for a Kafka sink
    (``key`` = window start, ``value`` = the count as text), into ``{out}/batch=<id>``. A window
    written by several batches is read as its newest record (:func:`read_request_rates`). With
    the Kafka connector on the classpath, send the same records with
    :func:`tidepool.sinks.kafka.to_topic`.
    """
    parsed = parse_requests(messages)
    counts = (parsed.where("valid")
              .groupBy(F.window("timestamp", interval(window_ms)).alias("w"))
              .agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                               F.col("w.start").cast("string").alias("key"), F.col("n").cast("string").alias("value"))
        records.write.mode("overwrite").parquet(batch_path(out, batch_id))

    rate = start(counts.writeStream.outputMode("update").foreachBatch(write), f"{checkpoint}/rate", available_now)
    copy = start(parsed.select("topic", "partition", "offset", "timestamp", "value", "region", "method", "valid")
                 .writeStream.format("parquet").option("path", copy_out), f"{checkpoint}/copy", available_now)
    return rate, copy


def read_request_rates(spark, out: str) -> DataFrame:
    """The newest count record of each window written by :func:`request_rate_stream`."""
    schema = "window_start timestamp, window_end timestamp, key string, value string, batch long"
    records = read_parquet_or_empty(spark, out, schema)
    newest = records.groupBy("window_start", "window_end").agg(
        F.max_by("value", "batch").alias("value"))
    return newest


def word_burst_stream(ticks: DataFrame, out: str, checkpoint: str, gap_ms: int = 10_000, delay_ms: int = 2000,
                      available_now: bool = False) -> StreamingQuery:
    """Activity bursts per word as event-time session windows, appended once a session closes."""
    rows = valid_only(parse_word_ticks(ticks)).withColumn("ts", from_millis("ts_ms"))
    sessions = (rows.withWatermark("ts", interval(delay_ms))
                .groupBy("word", F.session_window("ts", interval(gap_ms)).alias("s"))
                .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                     F.count(F.lit(1)).alias("n"))
                .select("word", "session_start", "session_end", "n"))
    writer = sessions.writeStream.outputMode("append").format("parquet").option("path", out)
    return start(writer, checkpoint, available_now)


def bid_max_with_lateness_stream(bids: DataFrame, out: str, checkpoint: str, window_ms: int = 3000,
                                 delay_ms: int = 2000, allowed_lateness_ms: int = 5000,
                                 available_now: bool = False) -> StreamingQuery:
    """Per-bidder window maxima that late lines may revise, written as an upsert log.

    The watermark lags by the delay plus the allowed lateness, so a window keeps its state that
    much longer; update mode hands each batch the windows whose maximum changed, and the batch
    writes them to ``{out}/batch=<id>``. :func:`read_newest_maxima` returns the newest row per
    window, so no batch ever rewrites earlier results.
    """
    rows = valid_only(parse_bids(bids)).withColumn("ts", from_millis("ts_ms"))
    maxima = (rows.withWatermark("ts", interval(delay_ms + allowed_lateness_ms))
              .groupBy("bidder", F.window("ts", interval(window_ms)).alias("w"))
              .agg(F.max("price").alias("price"))
              .select("bidder", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "price"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out, batch_id))

    return start(maxima.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_newest_maxima(spark, out: str) -> DataFrame:
    """Newest maximum per (bidder, window) from the log of :func:`bid_max_with_lateness_stream`."""
    log = read_parquet_or_empty(
        spark, out, "bidder string, window_start timestamp, window_end timestamp, price double, batch long")
    newest = log.groupBy("bidder", "window_start", "window_end").agg(F.max_by("price", "batch").alias("price"))
    return newest


MERGES = {"sum": F.sum, "min": F.min, "max": F.max, "sketch": F.hll_union_agg}


def partial_results_stream(rows: DataFrame, partial: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Write ``partial`` of every micro-batch, aggregates that can be merged, to a folder of its own.

    There is no watermark and no state, so no row is ever late, in whatever order files arrive, and
    a window can be read at any time. A replayed batch writes its folder again.
    :func:`read_merged_results` adds the batches up.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(batch_path(out, batch_id))

    return start(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def read_merged_results(spark: SparkSession, out: str, keys: list[str], values: dict[str, str],
                        schema: str | StructType) -> DataFrame:
    """One row per ``keys`` from :func:`partial_results_stream`; ``values`` says how each is merged."""
    parts = read_parquet_or_empty(spark, out, schema)
    return parts.groupBy(*keys).agg(*[MERGES[how](name).alias(name) for name, how in values.items()])
