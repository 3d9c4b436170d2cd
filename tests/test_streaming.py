"""Streaming jobs driven by files written here, one file per micro-batch, with restarts."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tidepool.plans import bids as bid_jobs
from tidepool.plans.pairs import read_csv_exact
from tidepool.streaming.changelog import count_changelog_stream
from tidepool.streaming.jobs import (
    event_time_word_count_stream,
    ingest_click_stream,
    pairs_sql_csv_stream,
    pairs_table_csv_stream,
    partial_results_stream,
    read_merged_results,
    request_rate_stream,
    sliding_event_replay_stream,
)
from tidepool.streaming.runner import drain, read_files

LINE_SCHEMA = "seq long, arrival_ts timestamp, line string"


class Feed:
    """Writes each batch as its own Parquet file with a rising modification time."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema, self.n = spark, folder, schema, 0
        os.makedirs(folder, exist_ok=True)

    def add(self, rows):
        tmp = os.path.join(self.folder + "-staging", f"b{self.n}")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(self.folder, f"batch-{self.n:04d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        stamp = time.time() - 1000 + self.n
        os.utime(target, (stamp, stamp))
        self.n += 1

    def stream(self):
        return read_files(self.spark, self.folder, self.schema, max_files_per_trigger=1)


def tick_rows(start_seq, times, word="a"):
    return [(start_seq + i, None, f"{word},{t}") for i, t in enumerate(times)]


def counts_of(spark, out):
    df = spark.read.parquet(out)
    return sorted((int(r.window_start.timestamp() * 1000) if r.window_start.tzinfo else
                   int((r.window_start - r.window_start.__class__(1970, 1, 1)).total_seconds() * 1000), r.n)
                  for r in df.collect())


@pytest.mark.parametrize("batches,expected", [
    ([[11000], [17000], [12000], [13000], [30000]], [(10000, 2), (15000, 1)]),
    ([[19000], [19500], [15500], [30000]], [(15000, 3)]),
    ([[11000], [16999]], []),
    ([[11000], [17000]], [(10000, 1)]),
])
def test_event_time_word_count_stream_cases(spark, scratch, batches, expected):
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    seq = 1
    for b in batches:
        feed.add(tick_rows(seq, b))
        seq += len(b)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drain(event_time_word_count_stream(feed.stream(), out, ck, available_now=True))
    assert counts_of(spark, out) == expected


def test_event_time_word_count_stream_restarts_without_loss_or_repeat(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    feed.add(tick_rows(1, [11000]))
    drain(event_time_word_count_stream(feed.stream(), out, ck, available_now=True))
    feed.add(tick_rows(2, [12000, 30000]))
    drain(event_time_word_count_stream(feed.stream(), out, ck, available_now=True))
    drain(event_time_word_count_stream(feed.stream(), out, ck, available_now=True))
    assert counts_of(spark, out) == [(10000, 2)]


def test_pairs_through_sql_to_csv_and_restart(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    out, ck = os.path.join(scratch, "csv"), os.path.join(scratch, "ck")
    feed.add([(1, None, "a,1"), (2, None, "bad"), (3, None, " k , 2 ")])
    drain(pairs_sql_csv_stream(feed.stream(), out, ck, available_now=True))
    feed.add([(4, None, "a,1")])
    drain(pairs_sql_csv_stream(feed.stream(), out, ck, available_now=True))
    got = sorted(tuple(r) for r in read_csv_exact(spark, out, "id string, age int").collect())
    assert got == [(" k ", 2), ("a", 1), ("a", 1)]


def test_pairs_table_csv_one_file_per_batch_and_fresh_start(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    feed.add([(1, None, "a,1"), (2, None, "b,2")])
    feed.add([(3, None, "c,3")])
    out, schema = os.path.join(scratch, "csv"), "name string, age int"
    read = lambda: sorted(tuple(r) for r in read_csv_exact(spark, f"{out}/*", schema).collect())
    drain(pairs_table_csv_stream(feed.stream(), out, os.path.join(scratch, "ck1"), available_now=True))
    files = sorted(os.path.relpath(os.path.join(d, f), out) for d, _, names in os.walk(out) for f in names if f.startswith("part-"))
    assert [f.split("/")[0] for f in files] == ["batch=0", "batch=1"]
    assert read() == [("a", 1), ("b", 2), ("c", 3)]
    feed.add([(4, None, "d,4")])
    drain(pairs_table_csv_stream(feed.stream(), out, os.path.join(scratch, "ck1"), available_now=True))
    assert read() == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    other = Feed(spark, os.path.join(scratch, "other"), LINE_SCHEMA)
    other.add([(1, None, "z,9")])
    drain(pairs_table_csv_stream(other.stream(), out, os.path.join(scratch, "ck2"), available_now=True))
    assert read() == [("z", 9)]


def test_csv_streams_keep_awkward_keys(spark, scratch):
    keys = ["", " ", "\\N", "N", "a\rb", '"', '"q"', "\\", "#x", "\t", "é", "null", "a'b"]
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    feed.add([(i, None, f"{k},{i}") for i, k in enumerate(keys)])
    for name, job in (("sql", pairs_sql_csv_stream), ("table", pairs_table_csv_stream)):
        out = os.path.join(scratch, name)
        drain(job(feed.stream(), out, os.path.join(scratch, f"{name}-ck"), available_now=True))
        got = read_csv_exact(spark, out if name == "sql" else f"{out}/*", "key string, value int").collect()
        assert {r.value: r.key for r in got} == dict(enumerate(keys))


def test_sliding_replay_stream_four_windows_each(spark, scratch):
    schema = "id long, name string, info string, count int, arrival_ts timestamp"
    feed = Feed(spark, os.path.join(scratch, "in"), schema)
    feed.add([(1, "ev1", "x", 1, None), (2, "ev2", "y", None, None)])
    events = feed.stream().withColumn("arrival_ts", F.timestamp_millis(F.lit(11000) + F.col("id") * 500))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drain(sliding_event_replay_stream(events, out, ck, available_now=True))
    drain(sliding_event_replay_stream(events, out, ck, available_now=True))
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 8
    starts = sorted(int(r.window_start.timestamp()) for r in rows if r.id == 1)
    assert starts == [8, 9, 10, 11]


def test_count_changelog_stream(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    feed.add([(1, None, "a,1"), (2, None, "a,2"), (3, None, "b,3")])
    feed.add([(4, None, "a,5"), (5, None, "junk")])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drain(count_changelog_stream(feed.stream(), out, ck, available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("a", False, 2), ("a", True, 2), ("a", True, 3), ("b", True, 1)]


def test_event_time_stream_matches_per_line_rule_across_batches(spark, scratch):
    from tidepool.streaming.event_time import close_at_end, event_time_window_stream, read_windows
    from tidepool.functions.records import parse_bids

    lines = ["3000,b1,i1,5.0", "9500,b1,i1,7.0", "3500,b1,i1,9.0", "8000,b2,i2,1.0", "bad", "20000,b1,i1,2.0",
             "9000,b2,i2,4.0", "16000,b2,i2,3.0", "40000,b3,i3,1.0"]
    rows = [(i + 1, None, s) for i, s in enumerate(lines)]
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    feed.add(rows[:3])
    feed.add(rows[3:6])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        drain(event_time_window_stream(feed.stream(), out, ck, parse_bids, bid_jobs.bid_partial, bid_jobs.bid_merge,
                                       bid_jobs.LATE_COLUMNS, 3000, 2000, available_now=True))

    run()
    feed.add(rows[6:8])
    run()
    run()
    feed.add(rows[8:])
    run()
    close_at_end(spark, out, bid_jobs.bid_merge, 2000)
    got = [tuple(r) for r in read_windows(spark, out, bid_jobs.WINDOW_SCHEMA).collect()]
    assert len(got) == len({(r[0], r[1]) for r in got})

    tables = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(os.path.join(tables, "bid_lines.parquet"))
    classified = bid_jobs.classified_bids(spark, tables)
    expected = bid_jobs.max_per_window(classified.where("kept"), "bidder", ["ts_ms", "item"]).collect()
    assert sorted(got) == sorted(tuple(r) for r in expected)
    late = sorted(r.seq for r in spark.read.parquet(f"{out}/late").collect())
    assert late == sorted(r.seq for r in classified.where("late").collect()) == [3, 7, 8]
    assert sorted(r.seq for r in bid_jobs.bid_late_rows(spark, tables).collect()) == [3, 7, 8]


def test_ingest_click_stream_restart_and_quarantine(spark, scratch):
    # Made-up click messages.
    good = '{"browserType":"b","categoryID":1,"channelID":2,"city":"c","country":"x","entryTime":1,' \
           '"leaveTime":2,"network":"n","produceID":3,"province":"p","source":"s","userID":%d}'
    schema = "offset long, received_ts timestamp, json string"
    feed = Feed(spark, os.path.join(scratch, "in"), schema)
    feed.add([(1, None, good % 1), (2, None, None), (3, None, "{broken")])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drain(ingest_click_stream(feed.stream(), out, ck, available_now=True))
    feed.add([(4, None, good % 4)])
    drain(ingest_click_stream(feed.stream(), out, ck, available_now=True))
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/clicks").collect()) == [1, 4]
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/quarantine").collect()) == [2, 3]


def test_request_rate_stream_counts_as_text(spark, scratch):
    from tidepool.streaming.jobs import read_request_rates

    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    feed = Feed(spark, os.path.join(scratch, "in"), schema)
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    feed.add([(None, b"north,GET", "requests", 0, 0, t0, 0), (None, b"south,POST", "requests", 0, 1, t0, 0),
              (None, b"north,GET", "requests", 0, 2, t0 + dt.timedelta(seconds=1), 0)])
    feed.add([(None, b"west,GET", "requests", 0, 3, t0 + dt.timedelta(seconds=10), 0),
              (None, b"\xff", "requests", 0, 4, t0, 0)])
    feed.add([(None, b"late,GET", "requests", 0, 5, t0 + dt.timedelta(seconds=2), 0)])
    out, copy_out, ck = (os.path.join(scratch, n) for n in ("rate", "copy", "ck"))
    for q in request_rate_stream(feed.stream(), out, copy_out, ck, available_now=True):
        drain(q)
    got = sorted((r.window_start.second, r.value) for r in read_request_rates(spark, out).collect())
    assert got == [(0, "4"), (9, "1")]
    assert spark.read.parquet(copy_out).count() == 6


def test_word_burst_stream_sessions(spark, scratch):
    from tidepool.streaming.jobs import word_burst_stream

    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    feed.add(tick_rows(1, [1000, 5000, 15000]))
    feed.add(tick_rows(4, [60000]))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drain(word_burst_stream(feed.stream(), out, ck, available_now=True))
    got = sorted((int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n)
                 for r in spark.read.parquet(out).collect())
    assert got == [(1, 15, 3)]


def test_lateness_stream_upserts_revisions(spark, scratch):
    from tidepool.streaming.jobs import bid_max_with_lateness_stream, read_newest_maxima

    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    feed.add([(1, None, "1000,b,i,5.0")])
    feed.add([(2, None, "6000,b,i,1.0")])
    feed.add([(3, None, "2000,b,i,9.0")])
    out, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    drain(bid_max_with_lateness_stream(feed.stream(), out, ck, available_now=True))
    got = sorted((int(r.window_start.timestamp()), r.price) for r in read_newest_maxima(spark, out).collect())
    assert got == [(0, 9.0), (6, 1.0)]
    assert len(os.listdir(out)) >= 2


def test_lateness_upsert_stream_matches_per_line_rule_across_batches(spark, scratch):
    from pyspark.sql import functions as F

    from tidepool.functions.records import parse_bids
    from tidepool.streaming.event_time import close_at_end, event_time_window_stream, read_upserted

    lines = ["1000,b,i,5.0", "6000,b,i,1.0", "2000,b,i,9.0", "12500,b,i,1.0", "2500,b,i,20.0", "7000,c,i,3.0",
             "30000,c,i,1.0", "13000,b,i,4.0", "3000,b,i,8.0"]
    rows = [(i + 1, None, s) for i, s in enumerate(lines)]
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for part in (rows[:2], rows[2:5], rows[5:8], rows[8:]):
        feed.add(part)
        drain(event_time_window_stream(feed.stream(), out, ck, parse_bids, bid_jobs.lateness_partial,
                                       bid_jobs.lateness_merge, bid_jobs.LATE_COLUMNS, 3000, 2000,
                                       allowed_lateness_ms=5000, upsert_keys=["bidder"], available_now=True))
    close_at_end(spark, out, bid_jobs.lateness_merge, 2000)
    got = read_upserted(spark, out, bid_jobs.LATENESS_SCHEMA, ["bidder", "window_start_ms"]).select(
        "bidder", "window_start", "window_end", "price", "revisions")

    tables = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(os.path.join(tables, "bid_lines.parquet"))
    kept = bid_jobs.classified_bids(spark, tables, allowed_lateness_ms=5000).where("kept")
    expected = kept.groupBy("bidder", "window_start", "window_end").agg(
        F.max("price").alias("price"), F.count_if(F.col("revision")).alias("revisions"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert sum(r.revisions for r in got.collect()) > 0


def test_event_time_stream_resumed_after_end_of_input_ignores_stale_closing(spark, scratch):
    from tidepool.functions.records import parse_word_ticks
    from tidepool.plans import word_ticks as tick_jobs
    from tidepool.streaming.event_time import close_at_end, event_time_window_stream, read_windows

    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        drain(event_time_window_stream(feed.stream(), out, ck, parse_word_ticks, tick_jobs.tick_partial,
                                       tick_jobs.tick_merge, ["seq"], 5000, 2000, available_now=True))

    feed.add(tick_rows(1, [11000, 12000]))
    run()
    close_at_end(spark, out, tick_jobs.tick_merge, 2000)
    assert counts_of_frame(read_windows(spark, out, tick_jobs.COUNT_SCHEMA)) == [(10000, 2)]
    feed.add(tick_rows(3, [13000, 30000]))
    run()
    assert counts_of_frame(read_windows(spark, out, tick_jobs.COUNT_SCHEMA)) == [(10000, 3)]
    close_at_end(spark, out, tick_jobs.tick_merge, 2000)
    assert counts_of_frame(read_windows(spark, out, tick_jobs.COUNT_SCHEMA)) == [(10000, 3), (30000, 1)]


def counts_of_frame(df):
    import calendar

    return sorted((calendar.timegm(r.window_start.timetuple()) * 1000, r.n) for r in df.collect())


def test_arrival_windows_lose_no_row_in_any_file_order(spark, scratch):
    import datetime as dt

    from pyspark.sql.types import StructType

    t0 = dt.datetime(2026, 1, 1)
    arrivals = [0, 11, 3, 100_000, 6]  # the third and the last file hold older rows than those before
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    for i, s in enumerate(arrivals):
        feed.add([(i, t0 + dt.timedelta(seconds=s), f"a,{i}")])
    count = lambda batch: batch.groupBy(F.window("arrival_ts", "5 seconds").alias("w")).agg(F.count("*").alias("n"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for _ in range(2):  # a restart adds nothing
        drain(partial_results_stream(feed.stream(), count, out, ck, available_now=True))
    schema = StructType.fromDDL("w struct<start timestamp, end timestamp>, n bigint")
    got = read_merged_results(spark, out, ["w"], {"n": "sum"}, schema).collect()
    assert sorted(((r.w.start - t0).total_seconds(), r.n) for r in got) == [(0, 2), (5, 1), (10, 1), (100_000, 1)]


def test_line_and_csv_streams_and_arrival_stamps(spark, scratch):
    from tidepool.functions.time import stamp_arrival
    from tidepool.sources.csv import stream_csv
    from tidepool.sources.text import stream_lines
    from tidepool.streaming.runner import start

    text_dir, csv_dir = os.path.join(scratch, "text"), os.path.join(scratch, "csv")
    os.makedirs(text_dir)
    os.makedirs(csv_dir)
    with open(os.path.join(text_dir, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("a b\n\n c\r d\n")
    with open(os.path.join(csv_dir, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('1,"x, y",3\n2,\\N,4\n')
    out1, out2 = os.path.join(scratch, "o1"), os.path.join(scratch, "o2")
    lines = stamp_arrival(stream_lines(spark, text_dir))
    drain(start(lines.writeStream.format("parquet").option("path", out1), os.path.join(scratch, "ck1"), True))
    got = spark.read.parquet(out1).collect()
    assert sorted(r.value for r in got) == ["", " c\r d", "a b"]
    assert all(r.arrival_ts is not None for r in got)
    rows = stream_csv(spark, csv_dir, "id int, name string, age int")
    drain(start(rows.writeStream.format("parquet").option("path", out2), os.path.join(scratch, "ck2"), True))
    assert sorted(map(tuple, spark.read.parquet(out2).collect())) == [(1, "x, y", 3), (2, "\\N", 4)]


def test_auction_windows_closed_by_the_watermark_then_at_end(spark, scratch):
    import calendar

    from tidepool.functions.records import parse_bids
    from tidepool.streaming.event_time import close_at_end, event_time_window_stream, read_windows

    t = 1790000001000  # a multiple of the window size
    lines = [f"{t + 500},ann,lamp,12.5", f"{t + 2100},bo,lamp,40", f"{t + 3200},ann,lamp,75.25", f"{t + 6400},cy,vase,9"]
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    feed.add([(i + 1, None, s) for i, s in enumerate(lines)])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    drain(event_time_window_stream(feed.stream(), out, ck, parse_bids, bid_jobs.bid_partial, bid_jobs.bid_merge,
                                   bid_jobs.LATE_COLUMNS, 3000, 2000, available_now=True))

    def rows():
        return sorted((r.bidder, calendar.timegm(r.window_start.timetuple()) * 1000, r.ts_ms, r.price)
                      for r in read_windows(spark, out, bid_jobs.WINDOW_SCHEMA).collect())

    assert rows() == [("ann", t, t + 500, 12.5), ("bo", t, t + 2100, 40.0)]
    close_at_end(spark, out, bid_jobs.bid_merge, 2000)
    assert rows() == [("ann", t, t + 500, 12.5), ("ann", t + 3000, t + 3200, 75.25), ("bo", t, t + 2100, 40.0), ("cy", t + 6000, t + 6400, 9.0)]


def test_event_time_lines_out_of_order_end_the_stream(spark, scratch):
    from pyspark.errors import StreamingQueryException

    from tidepool.functions.records import parse_bids
    from tidepool.streaming.event_time import event_time_window_stream

    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    feed.add([(2, None, "1790000021000,ann,lamp,2")])
    feed.add([(1, None, "1790000001000,ann,lamp,1")])
    query = event_time_window_stream(feed.stream(), os.path.join(scratch, "out"), os.path.join(scratch, "ck"), parse_bids, bid_jobs.bid_partial,
                                     bid_jobs.bid_merge, bid_jobs.LATE_COLUMNS, 3000, 2000, available_now=True)
    with pytest.raises(StreamingQueryException, match="in order of seq"):
        drain(query)
