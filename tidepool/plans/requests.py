"""Broker request messages: decode, count per window, and distinct requests per region.

Messages carry Kafka's columns (``key, value, topic, partition, offset, timestamp, ...``). A
message is named by (topic, partition, offset); a redelivery repeats the whole message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.records import parse_requests
from tidepool.operators.windows import with_tumbling
from tidepool.session import run_folder, streaming_session
from tidepool.sinks.tables import write_table
from tidepool.sources.tables import load, load_stream
from tidepool.streaming.runner import drain

WINDOW_MS = 3000
MESSAGE_ID = ["topic", "partition", "offset"]


def messages(spark: SparkSession, root: str) -> DataFrame:
    return parse_requests(load(spark, root, "request_messages"))


def count_per_window(parsed: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Valid deliveries per window of the message timestamp, the count as decimal text."""
    rows = with_tumbling(parsed.where("valid"), "timestamp", size_ms)
    return rows.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).cast("string").alias("value"))


def request_rate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Requests per 3-second window as text counts, run as a stream over the whole table.

    The stream decodes each message value as UTF-8 and writes one output message per window
    (``{out}/rates``), beside a copy of the decoded input (``{out}/copy``); returns each window's
    newest count. :func:`count_per_window` is the same count over a static table.
    """
    from tidepool.streaming.jobs import read_request_rates, request_rate_stream

    out = out or run_folder(spark, "request_rate")
    stream = load_stream(streaming_session(spark), root, "request_messages")
    for query in request_rate_stream(stream, f"{out}/rates", f"{out}/copy", f"{out}/checkpoint", WINDOW_MS,
                                     available_now=True):
        drain(query)
    return read_request_rates(spark, f"{out}/rates")


def request_rate_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages per region and 3-second window; redeliveries count once."""
    rows = with_tumbling(messages(spark, root).where("valid"), "timestamp", WINDOW_MS)
    return rows.groupBy("region", "window_start", "window_end").agg(
        F.count_distinct(*MESSAGE_ID).alias("requests"))


def decode(parsed: DataFrame) -> DataFrame:
    """One row per distinct valid message: id, region, method and message time."""
    return parsed.where("valid").dropDuplicates(MESSAGE_ID).select(
        *MESSAGE_ID, "region", "method", F.col("timestamp").alias("ts"))


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select(*MESSAGE_ID, "reason").dropDuplicates(MESSAGE_ID)


def request_decode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode messages once each, writing ``{out}/requests`` and ``{out}/quarantine``."""
    out = out or run_folder(spark, "request_decode")
    parsed = messages(spark, root).persist()
    try:
        write_table(quarantine(parsed), f"{out}/quarantine")
        write_table(decode(parsed), f"{out}/requests")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/requests")


# Reference SQL (DuckDB) over ``request_messages``: valid deliveries with region, method and window.
VALID_REQUESTS_SQL = """
SELECT topic, "partition", "offset", "timestamp", trim(f[1], ' ') AS region, trim(f[2], ' ') AS method,
       (epoch_us("timestamp") // 1000) // 3000 * 3000 AS ws
FROM (SELECT *, string_split(try(decode(value)), ',') AS f FROM request_messages)
WHERE f IS NOT NULL AND len(f) >= 2
"""
REQUESTS_PER_WINDOW_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*)::VARCHAR AS value
FROM ({VALID_REQUESTS_SQL}) GROUP BY ws
"""
DISTINCT_REQUESTS_PER_REGION_SQL = f"""
SELECT region, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(DISTINCT (topic, "partition", "offset"))::BIGINT AS requests
FROM ({VALID_REQUESTS_SQL}) GROUP BY region, ws
"""
DECODED_REQUESTS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", region, method, "timestamp"::TIMESTAMP AS ts FROM ({VALID_REQUESTS_SQL})
"""


def request_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per HTTP method (upper-cased) and 3-second window; redeliveries once."""
    rows = with_tumbling(messages(spark, root).where("valid"), "timestamp", WINDOW_MS)
    return rows.groupBy(F.upper("method").alias("method"), "window_start", "window_end").agg(
        F.count_distinct(*MESSAGE_ID).alias("requests"))


METHOD_MIX_SQL = f"""
SELECT upper(method) AS method, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(DISTINCT (topic, "partition", "offset"))::BIGINT AS requests
FROM ({VALID_REQUESTS_SQL}) GROUP BY 1, ws
"""


def missing_offsets(messages: DataFrame, range_width: int = 100_000) -> DataFrame:
    """Each stretch of offsets that a topic's partition lacks, with the times of the messages around it.

    The next message is looked for within a range of offsets, and only the first of each range is put in
    order for a whole partition, so no task sorts all messages of one.
    """
    keys, message = ["topic", "partition"], F.struct("offset", "timestamp")
    once = messages.groupBy(*keys, "offset").agg(F.min("timestamp").alias("timestamp"))
    once = once.withColumn("range", F.floor(F.col("offset") / F.lit(range_width)))
    firsts = once.groupBy(*keys, "range").agg(F.min(message).alias("first"))
    firsts = firsts.select(*keys, "range", F.lead("first").over(Window.partitionBy(*keys).orderBy("range")).alias("next_range"))
    here = F.lead(message).over(Window.partitionBy(*keys, "range").orderBy("offset"))
    found = once.withColumn("here", here).join(firsts, [*keys, "range"]).withColumn("next", F.coalesce("here", "next_range"))
    return found.where(F.col("next.offset") > F.col("offset") + 1).select(
        *keys, (F.col("offset") + 1).alias("first_offset"), (F.col("next.offset") - 1).alias("last_offset"),
        (F.col("next.offset") - F.col("offset") - 1).alias("missing"), F.col("timestamp").alias("before_ts"), F.col("next.timestamp").alias("after_ts"))


def request_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Messages lost from the request topic: each stretch of missing offsets and when it was lost."""
    return missing_offsets(load(spark, root, "request_messages"))


REQUEST_GAPS_SQL = """
WITH m AS (SELECT topic, partition, "offset" AS o, min("timestamp") AS t FROM request_messages GROUP BY ALL),
n AS (SELECT *, lead(o) OVER w AS p, lead(t) OVER w AS u FROM m WINDOW w AS (PARTITION BY topic, partition ORDER BY o))
SELECT topic, partition, o + 1 AS first_offset, p - 1 AS last_offset, p - o - 1 AS missing, t AS before_ts, u AS after_ts FROM n WHERE p > o + 1
"""
