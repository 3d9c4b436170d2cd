"""Key/value line streams: windowed aggregates in arrival time, SQL pass-through and changelogs.

Lines are ``key,value`` with an integer value; time is the arrival timestamp, so no line is late.
The same transforms run on a static table or on ``readStream`` input (see
:mod:`tidepool.streaming.jobs`).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.records import parse_pairs, valid_only
from tidepool.operators.windows import process_window_values, with_tumbling
from tidepool.session import empty_frame, is_missing, read_parquet_or_empty, run_folder, streaming_session
from tidepool.sinks.csv import FILLED_CSV_OPTIONS
from tidepool.sources.tables import load, load_stream
from tidepool.streaming.runner import drain

WINDOW_MS = 5000
WINDOW_KEYS = ["key", "window_start", "window_end"]


def valid_pairs(pairs: DataFrame) -> DataFrame:
    """Valid ``key, value`` lines (value a 32-bit integer), other columns kept."""
    return valid_only(parse_pairs(pairs))


def pairs_table(spark: SparkSession, root: str) -> DataFrame:
    return valid_pairs(load(spark, root, "pair_lines"))


def windowed(rows: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    return with_tumbling(rows, "arrival_ts", size_ms)


# Aggregates per key and window: how each is merged over micro-batches, its type and its SQL.
PAIR_STATS = {
    "total": ("sum", "bigint", "sum(cast(value AS bigint))"),
    "n": ("sum", "bigint", "count(*)"),
    "min_value": ("min", "int", "min(value)"),
    "max_value": ("max", "int", "max(value)"),
}


def windowed_pair_stats(spark: SparkSession, root: str, names: list[str], out: str | None = None) -> DataFrame:
    """Chosen :data:`PAIR_STATS` of the values per key and 5-second arrival window, read as a stream.

    Runs the checkpointed stream until all input is processed, then merges its partial results.
    """
    from tidepool.streaming.jobs import partial_results_stream, read_merged_results

    out = out or run_folder(spark, "windowed_pair_stats")

    def partial(batch: DataFrame) -> DataFrame:
        return windowed(valid_pairs(batch)).groupBy(*WINDOW_KEYS).agg(*[F.expr(PAIR_STATS[n][2]).alias(n) for n in names])

    rows = load_stream(streaming_session(spark), root, "pair_lines")
    drain(partial_results_stream(rows, partial, f"{out}/windows", f"{out}/checkpoint", available_now=True))
    schema = ", ".join(["key string, window_start timestamp, window_end timestamp", *[f"{n} {PAIR_STATS[n][1]}" for n in names]])
    return read_merged_results(spark, f"{out}/windows", WINDOW_KEYS, {n: PAIR_STATS[n][0] for n in names}, schema)


def windowed_average(spark: SparkSession, root: str) -> DataFrame:
    """Integer average per key in 5-second arrival windows: the 64-bit sum over the count, truncated
    toward zero (``-7 div 2 = -3``)."""
    return windowed_pair_stats(spark, root, ["total", "n"]).select(*WINDOW_KEYS, F.expr("total div n").alias("average"))


def windowed_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per key in 5-second arrival windows."""
    return windowed_pair_stats(spark, root, ["n"])


def windowed_key_sum(spark: SparkSession, root: str) -> DataFrame:
    """64-bit sum of values per key in 5-second arrival windows."""
    return windowed_pair_stats(spark, root, ["total"])


def windowed_key_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest value per key in 5-second arrival windows."""
    return windowed_pair_stats(spark, root, ["min_value", "max_value"])


# The pass-through query run over the registered stream of pairs.
PAIRS_AS_ID_AGE_SQL = "SELECT key AS id, value AS age FROM {view}"


def pairs_as_id_age(rows: DataFrame, view: str | None = None) -> DataFrame:
    """Register valid pairs as a view and pass them through SQL as ``(id, age)``."""
    view = view or f"pairs_{uuid.uuid4().hex[:8]}"
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.sql(PAIRS_AS_ID_AGE_SQL.format(view=view))


def pairs_as_name_age(rows: DataFrame) -> DataFrame:
    """Rename, not recompute, the pair columns to ``(name, age)``."""
    return rows.select(F.col("key").alias("name"), F.col("value").alias("age"))


def stream_sql_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the pair lines through SQL as ``(id, age)`` and append them to a CSV folder.

    Runs the checkpointed streaming job over the whole table until all input is processed and
    returns the CSV rows it wrote.
    """
    from tidepool.streaming.jobs import pairs_sql_csv_stream
    from tidepool.streaming.runner import drain

    out = out or run_folder(spark, "stream_sql_etl")
    stream = load_stream(streaming_session(spark), root, "pair_lines")
    drain(pairs_sql_csv_stream(stream, f"{out}/csv", f"{out}/checkpoint", available_now=True))
    return read_csv_exact(spark, f"{out}/csv", "id string, age int")


def stream_table_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the pair lines as a table renamed ``(name, age)`` to CSV, one file per batch.

    A fresh start replaces the rows of an earlier run.
    """
    from tidepool.streaming.jobs import pairs_table_csv_stream
    from tidepool.streaming.runner import drain

    out = out or run_folder(spark, "stream_table_etl")
    stream = load_stream(streaming_session(spark), root, "pair_lines")
    drain(pairs_table_csv_stream(stream, f"{out}/csv", f"{out}/checkpoint", available_now=True))
    try:
        return read_csv_exact(spark, f"{out}/csv/batch=*", "name string, age int")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return empty_frame(spark, "name string, age int")


def read_csv_exact(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by these jobs: spaces and line ends inside values kept; no value is null."""
    return spark.read.schema(schema).options(**FILLED_CSV_OPTIONS).csv(path)


def count_changelog(rows: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Running count per key as an add/retract changelog, one update per key and arrival window.

    Each window in which a key receives lines updates that key's running count: the previous
    count (if any) is retracted and the new count added. Counts are pre-aggregated per
    (key, window) first, so the running sum scans one row per window a key was active in, not
    one row per line.
    """
    per_window = windowed(rows, size_ms).groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("_delta"))
    w = Window.partitionBy("key").orderBy("window_start")
    running = per_window.withColumn("_count", F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("_previous", F.col("_count") - F.col("_delta"))
    changes = F.array(
        F.struct(F.lit(False).alias("add"), F.col("_previous").alias("n")),
        F.struct(F.lit(True).alias("add"), F.col("_count").alias("n")))
    out = running.select("key", "window_start", F.explode(changes).alias("_c"))
    out = out.where(~(~F.col("_c.add") & (F.col("_c.n") == 0)))
    return out.select("window_start", F.col("_c.add").alias("add"), "key", F.col("_c.n").cast("bigint").alias("n"))


def pair_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Running count per key as ``(window_start, add, key, n)`` changelog rows."""
    return count_changelog(pairs_table(spark, root))


# Reference SQL (DuckDB) over ``pair_lines``: valid pairs in 5-second arrival windows.
WINDOWED_PAIRS_SQL = """
SELECT f[1] AS key, TRY_CAST(trim(f[2], ' ') AS INTEGER) AS value,
       (epoch_us(arrival_ts) // 1000) // 5000 * 5000 AS ws
FROM (SELECT arrival_ts, string_split(line, ',') AS f FROM pair_lines WHERE line IS NOT NULL)
WHERE len(f) >= 2 AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(f[2], ' ') AS INTEGER) IS NOT NULL
"""
_PER_KEY_WINDOW = (
    "SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, {aggs} "
    f"FROM ({WINDOWED_PAIRS_SQL}) GROUP BY key, ws"
)
TRUNCATED_AVERAGE_SQL = _PER_KEY_WINDOW.format(
    aggs="(CASE WHEN sum(value) < 0 THEN -((-sum(value)) // count(*)) ELSE sum(value) // count(*) END)::BIGINT AS average")
LINES_PER_KEY_WINDOW_SQL = _PER_KEY_WINDOW.format(aggs="count(*)::BIGINT AS n")
SUM_PER_KEY_WINDOW_SQL = _PER_KEY_WINDOW.format(aggs="sum(value)::BIGINT AS total")
MIN_MAX_PER_KEY_WINDOW_SQL = _PER_KEY_WINDOW.format(aggs="min(value) AS min_value, max(value) AS max_value")
PAIRS_AS_ID_AGE_REFERENCE_SQL = f"SELECT key AS id, value AS age FROM ({WINDOWED_PAIRS_SQL})"
PAIRS_AS_NAME_AGE_REFERENCE_SQL = f"SELECT key AS name, value AS age FROM ({WINDOWED_PAIRS_SQL})"
RUNNING_COUNT_CHANGELOG_SQL = f"""
WITH w AS (SELECT key, ws, count(*) AS d FROM ({WINDOWED_PAIRS_SQL}) GROUP BY key, ws),
r AS (SELECT key, ws, d, sum(d) OVER (PARTITION BY key ORDER BY ws ROWS UNBOUNDED PRECEDING) AS c FROM w)
SELECT make_timestamp(ws * 1000) AS window_start, false AS add, key, (c - d)::BIGINT AS n FROM r WHERE c - d > 0
UNION ALL
SELECT make_timestamp(ws * 1000) AS window_start, true AS add, key, c::BIGINT AS n FROM r
"""


def stream_window_process(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All values of a key and 5-second arrival window, in order of ``seq``, handed to one function that counts them.

    Read as a stream: every micro-batch writes the values it has, and the function sees a window's
    values from all batches together.
    """
    from tidepool.streaming.jobs import partial_results_stream

    out = out or run_folder(spark, "stream_window_process")
    rows = load_stream(streaming_session(spark), root, "pair_lines")
    partial = lambda batch: windowed(valid_pairs(batch)).select(*WINDOW_KEYS, F.struct("seq", "value").alias("entry"))
    drain(partial_results_stream(rows, partial, f"{out}/values", f"{out}/checkpoint", available_now=True))
    entries = read_parquet_or_empty(
        spark, f"{out}/values", "key string, window_start timestamp, window_end timestamp, entry struct<seq bigint, value int>")
    in_order = lambda found: F.transform(F.array_sort(found), lambda e: e["value"])
    windows = process_window_values(entries, ["key"], "entry", in_order, "values")
    return windows.withColumn("n", F.size("values").cast("bigint"))


WINDOW_VALUES_SQL = _PER_KEY_WINDOW.format(aggs="list(value ORDER BY seq) AS values, count(*)::BIGINT AS n").replace(
    "SELECT f[1] AS key", "SELECT seq, f[1] AS key").replace("SELECT arrival_ts,", "SELECT seq, arrival_ts,")


def streamed_count_changelog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The changelog of :func:`pair_count_changelog` from a stream that keeps each key's running count in its state."""
    from tidepool.streaming.changelog import count_changelog_stream

    out = out or run_folder(spark, "streamed_count_changelog")
    stream = load_stream(streaming_session(spark), root, "pair_lines")
    drain(count_changelog_stream(stream, f"{out}/changes", f"{out}/checkpoint", available_now=True, window_ms=WINDOW_MS))
    changes = read_parquet_or_empty(spark, f"{out}/changes", "window_start timestamp, key string, add boolean, n bigint")
    return changes.select("window_start", "add", "key", "n")
