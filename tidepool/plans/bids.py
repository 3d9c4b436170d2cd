"""Auction bids: windowed maxima in event and arrival time, late-line handling and rankings.

Lines are ``ts_ms,bidder,item,price`` in arrival order ``seq``. Event-time jobs use 3-second
windows and a watermark 2 seconds behind the largest event time seen so far; a line whose window
has closed against that watermark is late (:mod:`tidepool.operators.lateness`). Every window
that holds a kept line is reported, including those still open when the input ends.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.records import parse_bids
from tidepool.operators.aggregates import fold, ordered_values
from tidepool.operators.custom import combinable_group_reduce
from tidepool.operators.joins import range_lookup
from tidepool.operators.lateness import classify_late
from tidepool.operators.runs import longest_rise
from tidepool.operators.sketches import approx_quantiles
from tidepool.operators.topk import top_k
from tidepool.operators.windows import with_tumbling
from tidepool.session import empty_frame, is_missing, run_folder, streaming_session
from tidepool.sources.tables import load, load_stream
from tidepool.streaming.event_time import close_at_end, event_time_window_stream, read_upserted, read_windows
from tidepool.streaming.runner import drain
from tidepool.streaming.sessions import read_sessions, session_stream

WINDOW_MS = 3000
DELAY_MS = 2000
ALLOWED_LATENESS_MS = 5000
SESSION_GAP_MS = 10_000


def parsed_bids(spark: SparkSession, root: str) -> DataFrame:
    return parse_bids(load(spark, root, "bid_lines"))


def valid_bids(spark: SparkSession, root: str) -> DataFrame:
    return parsed_bids(spark, root).where("valid")


def classified_bids(spark: SparkSession, root: str, allowed_lateness_ms: int = 0) -> DataFrame:
    """All bid lines with validity, window bounds, per-line watermark and late/kept flags."""
    return classify_late(parsed_bids(spark, root), "seq", "ts_ms", "valid", WINDOW_MS, DELAY_MS,
                         allowed_lateness_ms)


def max_per_window(kept: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """Per (key, window): the maximum price, and ``carry`` columns of the group's first line by seq."""
    first = F.min_by(F.struct(*[F.col(c) for c in carry]), F.col("seq")).alias("_first")
    grouped = kept.groupBy(key, "window_start", "window_end").agg(F.max("price").alias("price"), first)
    return grouped.select(key, "window_start", "window_end", *[F.col(f"_first.{c}").alias(c) for c in carry], "price")


def bid_partial(kept: DataFrame) -> DataFrame:
    """Partial window maxima of kept lines: max price and the group's first line by seq."""
    return kept.groupBy("bidder", "window_start_ms", "window_end_ms").agg(
        F.max("price").alias("price"), F.min_by(F.struct("seq", "ts_ms", "item"), "seq").alias("first"))


def bid_merge(parts: DataFrame) -> DataFrame:
    """Final per-bidder window rows from partial rows of any number of micro-batches."""
    merged = parts.groupBy("bidder", "window_start_ms", "window_end_ms").agg(
        F.max("price").alias("price"), F.min_by("first", "first.seq").alias("first"))
    return merged.select("bidder", F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"), F.col("first.ts_ms").alias("ts_ms"),
                         F.col("first.item").alias("item"), "price", "window_end_ms")


WINDOW_SCHEMA = "bidder string, window_start timestamp, window_end timestamp, ts_ms bigint, item string, price double"
LATE_COLUMNS = ["seq", "ts_ms", "bidder", "item", "price", "window_start", "watermark_ms"]
LATE_SCHEMA = ("seq bigint, ts_ms bigint, bidder string, item string, price double, window_start timestamp, "
               "watermark_ms bigint")


def run_bidder_windows(spark: SparkSession, root: str, out: str) -> None:
    """Stream the bid lines in arrival order through per-bidder 3-second event-time windows.

    Windows are appended to ``{out}/windows`` as the watermark closes them, late lines go to the
    side output ``{out}/late``, and the windows still open when the input ends are closed into
    ``{out}/closed_at_end``. The stream is checkpointed under ``{out}/checkpoint``.
    """
    stream = load_stream(streaming_session(spark), root, "bid_lines")
    drain(event_time_window_stream(stream, out, f"{out}/checkpoint", parse_bids, bid_partial, bid_merge,
                                   LATE_COLUMNS, WINDOW_MS, DELAY_MS, available_now=True))
    close_at_end(spark, out, bid_merge, DELAY_MS)


def auction_max_by_bidder(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Highest price per bidder and 3-second event-time window; late lines are dropped.

    Runs the event-time stream (:func:`run_bidder_windows`) over the whole table and returns the
    windows it emitted.
    """
    out = out or run_folder(spark, "auction_max_by_bidder")
    run_bidder_windows(spark, root, out)
    return read_windows(spark, out, WINDOW_SCHEMA)


def auction_max_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Highest price per item and 3-second arrival-time window; no line is late."""
    rows = with_tumbling(valid_bids(spark, root), "arrival_ts", WINDOW_MS)
    return max_per_window(rows, "item", ["ts_ms", "bidder"])


def auction_winning_bid(spark: SparkSession, root: str) -> DataFrame:
    """The whole winning line per item and event-time window (ties: smallest ts_ms, then seq)."""
    kept = classified_bids(spark, root).where("kept")
    win = F.max_by(F.struct("seq", "ts_ms", "bidder", "price"),
                   F.struct(F.col("price"), -F.col("ts_ms"), -F.col("seq"))).alias("_win")
    grouped = kept.groupBy("item", "window_start", "window_end").agg(win, F.count(F.lit(1)).alias("bids"))
    return grouped.select("item", "window_start", "window_end", "_win.seq", "_win.ts_ms", "_win.bidder",
                          "_win.price", "bids")


def auction_final_price_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Final highest price per item over the whole log, its bidder and time, and bid counts."""
    rows = valid_bids(spark, root)
    top = F.max_by(F.struct("bidder", "ts_ms"), F.struct(F.col("price"), -F.col("ts_ms"), -F.col("seq")))
    return rows.groupBy("item").agg(
        F.max("price").alias("price"), top.alias("_top"), F.count(F.lit(1)).alias("bids"),
        F.count_distinct("bidder").alias("bidders"),
    ).select("item", "price", F.col("_top.bidder").alias("bidder"), F.col("_top.ts_ms").alias("ts_ms"),
             "bids", "bidders")


def bid_late_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Side output of the lines dropped as late, with the watermark each was judged against.

    Runs the same stream as :func:`auction_max_by_bidder`; the late lines are written beside the
    window results and returned.
    """
    out = out or run_folder(spark, "bid_late_rows")
    run_bidder_windows(spark, root, out)
    try:
        return spark.read.schema(LATE_SCHEMA).parquet(f"{out}/late/batch=*")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return empty_frame(spark, LATE_SCHEMA)


def lateness_partial(kept: DataFrame) -> DataFrame:
    """Partial rows: max price and the number of revising lines per bidder and window."""
    return kept.groupBy("bidder", "window_start_ms", "window_end_ms").agg(
        F.max("price").alias("price"), F.count_if(F.col("revision")).alias("revisions"))


def lateness_merge(parts: DataFrame) -> DataFrame:
    merged = parts.groupBy("bidder", "window_start_ms", "window_end_ms").agg(
        F.max("price").alias("price"), F.sum("revisions").alias("revisions"))
    return merged.select("bidder", F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"), "price",
                         F.col("revisions").cast("bigint").alias("revisions"), "window_end_ms", "window_start_ms")


LATENESS_SCHEMA = ("bidder string, window_start timestamp, window_end timestamp, price double, revisions bigint, "
                   "window_start_ms bigint")


def bid_max_with_lateness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-bidder window maxima that late lines may revise within 5 s of allowed lateness.

    Runs the event-time stream with allowed lateness in upsert mode: a window's result is written
    when the watermark closes it and written again by every batch whose lines revise it;
    ``revisions`` counts the kept lines that arrived after their window had closed. Returns the
    newest version of each window.
    """
    out = out or run_folder(spark, "bid_max_with_lateness")
    stream = load_stream(streaming_session(spark), root, "bid_lines")
    drain(event_time_window_stream(stream, out, f"{out}/checkpoint", parse_bids, lateness_partial, lateness_merge,
                                   LATE_COLUMNS, WINDOW_MS, DELAY_MS, allowed_lateness_ms=ALLOWED_LATENESS_MS,
                                   upsert_keys=["bidder"], available_now=True))
    close_at_end(spark, out, lateness_merge, DELAY_MS)
    newest = read_upserted(spark, out, LATENESS_SCHEMA, ["bidder", "window_start_ms"])
    return newest.select("bidder", "window_start", "window_end", "price", "revisions")


def bid_dropped_count(spark: SparkSession, root: str) -> DataFrame:
    """How many lines were invalid, late or kept; they add up to all lines."""
    c = classified_bids(spark, root)
    return c.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("late")).alias("late"), F.count_if(F.col("kept")).alias("kept"))


def bid_window_fold(spark: SparkSession, root: str) -> DataFrame:
    """Each bidder's prices per event-time window in event order, folded into a total from 0.0."""
    kept = classified_bids(spark, root).where("kept")
    grouped = kept.groupBy("bidder", "window_start", "window_end").agg(
        ordered_values("price", ["ts_ms", "seq"]).alias("prices"))
    return grouped.withColumn("total", fold(F.col("prices"), F.lit(0.0), lambda acc, x: acc + x))


def approx_bid_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per item, with the exact bid count."""
    q = approx_quantiles("price", [0.5, 0.9, 0.99])
    return valid_bids(spark, root).groupBy("item").agg(F.count(F.lit(1)).alias("bids"), q.alias("_q")).select(
        "item", "bids", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def top_bidders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` bidders with the most valid lines (ties by bidder), with their highest price."""
    per_bidder = valid_bids(spark, root).groupBy("bidder").agg(
        F.count(F.lit(1)).alias("bids"), F.max("price").alias("max_price"))
    return top_k(per_bidder, k, [F.desc("bids"), F.asc("bidder")]).select("rank", "bidder", "bids", "max_price")


# Reference SQL (DuckDB) over ``bid_lines``: every line classified against the per-line watermark.
CLASSIFIED_BIDS_SQL = r"""
WITH p AS (
  SELECT seq, arrival_ts, string_split(line, ',') AS f FROM bid_lines
), v AS (
  SELECT seq, arrival_ts,
         line_ok AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL
           AND regexp_full_match(trim(f[4], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS valid,
         TRY_CAST(trim(f[1], ' ') AS BIGINT) AS ts_ms, trim(f[2], ' ') AS bidder, trim(f[3], ' ') AS item,
         TRY_CAST(trim(f[4], ' ') AS DOUBLE) AS price
  FROM (SELECT *, f IS NOT NULL AND len(f) >= 4 AS line_ok FROM p)
), m AS (
  SELECT *, coalesce(valid, false) AS ok,
         max(CASE WHEN valid THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
           AS watermark_ms,
         ts_ms - (ts_ms % 3000 + 3000) % 3000 AS ws
  FROM v
)
SELECT seq, arrival_ts, ok AS valid, ts_ms, bidder, item, price, watermark_ms, ws,
       ok AND coalesce(ws + 3000 <= watermark_ms, false) AS late,
       ok AND NOT coalesce(ws + 3000 <= watermark_ms, false) AS kept,
       ok AND NOT coalesce(ws + 3000 + 5000 <= watermark_ms, false) AS kept_with_lateness,
       coalesce(ws + 3000 <= watermark_ms, false) AS closed
FROM m
"""
MAX_PER_BIDDER_WINDOW_SQL = f"""
SELECT bidder, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       arg_min(ts_ms, seq) AS ts_ms, arg_min(item, seq) AS item, max(price) AS price
FROM ({CLASSIFIED_BIDS_SQL}) WHERE kept GROUP BY bidder, ws
"""
MAX_PER_ITEM_ARRIVAL_WINDOW_SQL = f"""
WITH b AS (SELECT *, (epoch_us(arrival_ts) // 1000) // 3000 * 3000 AS aw FROM ({CLASSIFIED_BIDS_SQL}) WHERE valid)
SELECT item, make_timestamp(aw * 1000) AS window_start, make_timestamp((aw + 3000) * 1000) AS window_end,
       arg_min(ts_ms, seq) AS ts_ms, arg_min(bidder, seq) AS bidder, max(price) AS price
FROM b GROUP BY item, aw
"""
WINNING_BID_SQL = f"""
SELECT item, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       seq, ts_ms, bidder, price, (count(*) OVER (PARTITION BY item, ws))::BIGINT AS bids
FROM ({CLASSIFIED_BIDS_SQL}) WHERE kept
QUALIFY row_number() OVER (PARTITION BY item, ws ORDER BY price DESC, ts_ms, seq) = 1
"""
FINAL_PRICE_PER_ITEM_SQL = f"""
WITH v AS (SELECT * FROM ({CLASSIFIED_BIDS_SQL}) WHERE valid),
top AS (SELECT item, price, bidder, ts_ms FROM v
        QUALIFY row_number() OVER (PARTITION BY item ORDER BY price DESC, ts_ms, seq) = 1),
cnt AS (SELECT item, count(*)::BIGINT AS bids, count(DISTINCT bidder)::BIGINT AS bidders FROM v GROUP BY item)
SELECT top.item, price, bidder, ts_ms, bids, bidders FROM top JOIN cnt USING (item)
"""
LATE_BIDS_SQL = f"""
SELECT seq, ts_ms, bidder, item, price, make_timestamp(ws * 1000) AS window_start, watermark_ms
FROM ({CLASSIFIED_BIDS_SQL}) WHERE late
"""
BID_LINE_OUTCOMES_SQL = f"""
SELECT count(*)::BIGINT AS lines, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid,
       count(*) FILTER (WHERE late)::BIGINT AS late, count(*) FILTER (WHERE kept)::BIGINT AS kept
FROM ({CLASSIFIED_BIDS_SQL})
"""
MAX_WITH_LATENESS_SQL = f"""
SELECT bidder, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       max(price) AS price, count(*) FILTER (WHERE closed)::BIGINT AS revisions
FROM ({CLASSIFIED_BIDS_SQL}) WHERE kept_with_lateness GROUP BY bidder, ws
"""
PRICE_FOLD_SQL = f"""
SELECT bidder, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       list(price ORDER BY ts_ms, seq) AS prices,
       list_reduce(list_prepend(0.0::DOUBLE, list(price ORDER BY ts_ms, seq)), lambda a, x: a + x) AS total
FROM ({CLASSIFIED_BIDS_SQL}) WHERE kept GROUP BY bidder, ws
"""
TOP_TEN_BIDDERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, bidder))::INTEGER AS rank, bidder, count(*)::BIGINT AS bids,
       max(price) AS max_price
FROM ({CLASSIFIED_BIDS_SQL}) WHERE valid GROUP BY bidder ORDER BY bids DESC, bidder LIMIT 10
"""


def auction_price_steps(spark: SparkSession, root: str, chunk_ms: int = 60_000) -> DataFrame:
    """Every bid that set a new highest price for its item, and how long it led.

    An item's bids are taken in time order, then by ``seq``. The highest price of every minute
    comes first, so only bids above all earlier minutes are put in order, also for a hot item.
    """
    rows = valid_bids(spark, root).select("seq", "item", "ts_ms", "bidder", "price")
    rows = rows.withColumn("chunk", F.floor(F.col("ts_ms") / chunk_ms))
    by_chunk = Window.partitionBy("item").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy("item", "chunk").agg(F.max("price").alias("top")).withColumn("before", F.max("top").over(by_chunk))
    hopeful = rows.join(tops.drop("top"), ["item", "chunk"]).where("before IS NULL OR price > before")
    in_chunk = Window.partitionBy("item", "chunk").orderBy("ts_ms", "seq").rowsBetween(Window.unboundedPreceding, -1)
    steps = hopeful.withColumn("best", F.max("price").over(in_chunk)).where("best IS NULL OR price > best")
    held = F.lead("ts_ms").over(Window.partitionBy("item").orderBy("ts_ms", "seq")) - F.col("ts_ms")
    return steps.select("seq", "item", "ts_ms", "bidder", "price", held.alias("held_ms"))


PRICE_STEPS_SQL = f"""
WITH v AS (SELECT *, max(price) OVER (PARTITION BY item ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
           FROM ({CLASSIFIED_BIDS_SQL}) WHERE valid)
SELECT seq, item, ts_ms, bidder, price, lead(ts_ms) OVER (PARTITION BY item ORDER BY ts_ms, seq) - ts_ms AS held_ms
FROM v WHERE best IS NULL OR price > best
"""


def merge_moments(rows: pd.DataFrame) -> pd.DataFrame:
    """Count, mean, sum of squared deviations, lowest and highest price per item from those of its parts."""
    rows = rows.assign(total=rows["n"] * rows["mean"])
    sums = rows.groupby("item", as_index=False).agg(n=("n", "sum"), total=("total", "sum"), low=("low", "min"), high=("high", "max"))
    sums["mean"] = sums["total"] / sums["n"]
    both = rows.merge(sums[["item", "mean"]], on="item", suffixes=("", "_all"))
    both["squares"] += both["n"] * (both["mean"] - both["mean_all"]) ** 2
    squares = both.groupby("item", as_index=False)["squares"].sum()
    return sums.merge(squares, on="item")[["item", "n", "mean", "squares", "low", "high"]]


def bid_price_outliers(spark: SparkSession, root: str, deviations: float = 3.0) -> DataFrame:
    """Bids priced more than three standard deviations from their item's mean price.

    The statistics come from a group function that merges partial results, so a hot item reaches
    its last step as one row per partition.
    """
    rows = valid_bids(spark, root)
    single = rows.select("item", F.lit(1).cast("bigint").alias("n"), F.col("price").alias("mean"), F.lit(0.0).alias("squares"),
                         F.col("price").alias("low"), F.col("price").alias("high"))
    schema = "item string, n bigint, mean double, squares double, low double, high double"
    moments = combinable_group_reduce(single, ["item"], merge_moments, merge_moments, schema, schema)
    # Rounding can leave a deviation where all prices are equal, so equal prices are told by their range.
    spread = moments.where("low < high").select("item", F.col("mean").alias("mean_price"), F.sqrt(F.col("squares") / F.col("n")).alias("stddev_price"))
    far = F.abs(F.col("price") - F.col("mean_price")) > deviations * F.col("stddev_price")
    return rows.join(spread, "item").where(far).select("seq", "item", "bidder", "price", "mean_price", "stddev_price")


PRICE_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM ({CLASSIFIED_BIDS_SQL}) WHERE valid),
s AS (SELECT item, avg(price) AS mean_price, stddev_pop(price) AS stddev_price FROM v GROUP BY item HAVING min(price) < max(price))
SELECT seq, item, bidder, price, mean_price, stddev_price FROM v JOIN s USING (item)
WHERE abs(price - mean_price) > 3 * stddev_price
"""


def bid_window_session(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each bidder's bidding sessions in event time, split by gaps over 10 seconds, with their bids and highest price.

    Runs as a stream in order of ``seq`` with a watermark 2 seconds behind. Every session is appended
    once, when it closes; those still open when the input ends are closed then.
    """
    out = out or run_folder(spark, "bid_window_session")
    lines = load_stream(streaming_session(spark), root, "bid_lines", files_per_batch)
    drain(session_stream(lines, out, f"{out}/checkpoint", parse_bids, "bidder", "price", SESSION_GAP_MS, DELAY_MS, available_now=True))
    return read_sessions(spark, out, "bidder", ended=True).select(
        "bidder", F.timestamp_millis("first_ms").alias("session_start"), F.timestamp_millis("last_ms").alias("session_end"),
        F.col("n").alias("bids"), F.col("top").alias("max_price"))


BID_SESSIONS_SQL = """
WITH f AS (SELECT seq, string_split(line, ',') AS f FROM bid_lines),
p AS (SELECT seq, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS ms, trim(f[2], ' ') AS bidder, TRY_CAST(trim(f[4], ' ') AS DOUBLE) AS price FROM f
      WHERE len(f) >= 4 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
        AND regexp_full_match(trim(f[4], ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
w AS (SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM p WHERE ms BETWEEN -9000000000000000 AND 9000000000000000),
k AS (SELECT *, lag(ms) OVER (PARTITION BY bidder ORDER BY ms) AS before FROM w WHERE m IS NULL OR ms + 10000 > m - 2000),
s AS (SELECT *, sum(CASE WHEN ms - before <= 10000 THEN 0 ELSE 1 END) OVER (PARTITION BY bidder ORDER BY ms ROWS UNBOUNDED PRECEDING) AS s FROM k)
SELECT bidder, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       count(*)::BIGINT AS bids, max(price) AS max_price
FROM s GROUP BY bidder, s
"""


def longest_price_rise(spark: SparkSession, root: str) -> DataFrame:
    """For each item, the longest series of bids in which every bid topped the one before; redelivered lines count once."""
    once = valid_bids(spark, root).groupBy("ts_ms", "bidder", "item", "price").agg(F.min("seq").alias("seq"))
    return longest_rise(once, "item", "ts_ms", "seq", "price").select(
        "item", F.col("n").alias("bids"), F.col("first.seq").alias("first_seq"), F.col("first.ts_ms").alias("start_ms"),
        F.col("last.ts_ms").alias("end_ms"), F.col("first.value").alias("first_price"), F.col("last.value").alias("last_price"))


LONGEST_RISE_SQL = f"""
WITH b AS (SELECT item, ts_ms, price, min(seq) AS seq FROM ({CLASSIFIED_BIDS_SQL}) WHERE valid GROUP BY ts_ms, bidder, item, price),
s AS (SELECT *, CASE WHEN price > lag(price) OVER w THEN 0 ELSE 1 END AS begins FROM b WINDOW w AS (PARTITION BY item ORDER BY ts_ms, seq)),
r AS (SELECT *, sum(begins) OVER (PARTITION BY item ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS rise FROM s),
l AS (SELECT item, count(*)::BIGINT AS bids, arg_min(seq, (ts_ms, seq)) AS first_seq, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
             min(price) AS first_price, max(price) AS last_price FROM r GROUP BY item, rise)
SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY item ORDER BY bids DESC, start_ms, first_seq) = 1
"""

# Prices at which one band ends and the next begins, inclusive.
BAND_BOUNDS = [20.0, 50.0, 100.0, 200.0, 500.0, 1000.0]


def price_bands(spark: SparkSession) -> DataFrame:
    """(band, low, high): the lookup table of price bands; the first has no lower bound and the last no upper one."""
    bounds = [None, *BAND_BOUNDS, None]
    rows = [(i + 1, low, high) for i, (low, high) in enumerate(zip(bounds, bounds[1:]))]
    return spark.createDataFrame(rows, "band int, low double, high double")


def bids_by_price_band(spark: SparkSession, root: str) -> DataFrame:
    """Bids, bidders and items sold in each price band; a price on a bound is in the band above it."""
    bands, rows = price_bands(spark), valid_bids(spark, root)
    bids = range_lookup(rows, "price", bands, "low", "band").groupBy("band").agg(F.count("*").alias("bids"), F.count_distinct("bidder").alias("bidders"))
    final = rows.groupBy("item").agg(F.max("price").alias("price"))
    sold = range_lookup(final, "price", bands, "low", "band").groupBy("band").agg(F.count("*").alias("items_sold"))
    return bands.join(bids, "band", "left").join(sold, "band", "left").fillna(0, ["bids", "bidders", "items_sold"])


BIDS_BY_PRICE_BAND_SQL = f"""
WITH n AS (SELECT unnest([NULL, 20, 50, 100, 200, 500, 1000])::DOUBLE AS low, unnest([20, 50, 100, 200, 500, 1000, NULL])::DOUBLE AS high, unnest(range(1, 8)) AS band),
b AS (SELECT * FROM ({CLASSIFIED_BIDS_SQL}) WHERE valid),
f AS (SELECT item, max(price) AS price FROM b GROUP BY item)
SELECT band::INTEGER AS band, low, high,
       (SELECT count(*) FROM b WHERE price >= coalesce(low, '-inf') AND price < coalesce(high, 'inf'))::BIGINT AS bids,
       (SELECT count(DISTINCT bidder) FROM b WHERE price >= coalesce(low, '-inf') AND price < coalesce(high, 'inf'))::BIGINT AS bidders,
       (SELECT count(*) FROM f WHERE price >= coalesce(low, '-inf') AND price < coalesce(high, 'inf'))::BIGINT AS items_sold
FROM n
"""


def auction_settlement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each bidder bid on, led, won and owes; every item goes to the bidder who raised its price last.

    Also writes an invoice line (item, bidder, price) per item to ``{out}/invoices``.
    """
    out = out or run_folder(spark, "auction_settlement")
    steps = auction_price_steps(spark, root)
    steps.groupBy("item", "bidder").agg(F.max("price").alias("price")).write.parquet(f"{out}/leaders")
    leaders = spark.read.parquet(f"{out}/leaders")
    # Prices only rise from step to step, so the highest is the last.
    sold = leaders.groupBy("item").agg(F.max_by(F.struct("bidder", "price"), "price").alias("sale"))
    sold.select("item", "sale.bidder", "sale.price").write.parquet(f"{out}/invoices")
    counted = {
        "items_bid": valid_bids(spark, root).select("bidder", "item").distinct(),
        "items_led": leaders,
        "items_won": spark.read.parquet(f"{out}/invoices"),
    }
    parts = [rows.groupBy("bidder").agg(F.count(F.lit(1)).alias(name), *([F.sum("price").alias("amount_due")] if name == "items_won" else []))
             for name, rows in counted.items()]
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return together.groupBy("bidder").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*counted, "amount_due")])


AUCTION_SETTLEMENT_SQL = f"""
WITH b AS (SELECT bidder, count(DISTINCT item) AS items_bid FROM ({CLASSIFIED_BIDS_SQL}) WHERE valid GROUP BY 1),
l AS (SELECT bidder, count(DISTINCT item) AS items_led FROM ({PRICE_STEPS_SQL}) GROUP BY 1),
w AS (SELECT bidder, count(*) AS items_won, sum(price) AS amount_due FROM ({FINAL_PRICE_PER_ITEM_SQL}) GROUP BY 1)
SELECT bidder, items_bid, coalesce(items_led, 0) AS items_led, coalesce(items_won, 0) AS items_won, coalesce(amount_due, 0) AS amount_due
FROM b LEFT JOIN l USING (bidder) LEFT JOIN w USING (bidder)
"""
