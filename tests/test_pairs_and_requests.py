"""Key/value averages and broker-record shaping on rows built here."""

import datetime as dt
import os

from tidepool.plans import pairs, requests
from tidepool.sinks.kafka import as_records
from tidepool.sources.kafka import value_text

T0 = dt.datetime(2026, 11, 2, 8, 0, 1)


def write_pairs(spark, root, lines):
    rows = [(i + 1, T0 + dt.timedelta(milliseconds=10 * i), s) for i, s in enumerate(lines)]
    spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string").write.parquet(
        os.path.join(root, "pair_lines.parquet"))


def test_integer_average_truncates_toward_zero(spark, scratch):
    write_pairs(spark, scratch, ["a,1", "a, 2", "b,-7", "b,0", "b,x", "c,2147483648"])
    got = {r.key: r.average for r in pairs.windowed_average(spark, scratch).collect()}
    assert got == {"a": 1, "b": -3}
    sums = {r.key: r.total for r in pairs.windowed_key_sum(spark, scratch).collect()}
    assert sums == {"a": 3, "b": -7}
    mm = {r.key: (r.min_value, r.max_value) for r in pairs.windowed_key_min_max(spark, scratch).collect()}
    assert mm == {"a": (1, 2), "b": (-7, 0)}


def test_changelog_retracts_previous_counts(spark, scratch):
    write_pairs(spark, scratch, ["a,1", "a,2"])
    got = [(r.add, r.key, r.n) for r in pairs.pair_count_changelog(spark, scratch).collect()]
    assert got == [(True, "a", 2)]


def test_request_window_counts_redeliveries(spark, scratch):
    msgs = [(None, b"north,GET", "requests", 0, 0, T0, 0), (None, b"north,GET", "requests", 0, 0, T0, 0),
            (None, b"south,POST", "requests", 0, 1, T0, 0), (None, b"bad", "requests", 0, 2, T0, 0)]
    spark.createDataFrame(msgs, "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp, timestampType int").write.parquet(
        os.path.join(scratch, "request_messages.parquet"))
    assert [r.value for r in requests.request_rate(spark, scratch).collect()] == ["3"]
    by_region = {r.region: r.requests for r in requests.request_rate_by_region(spark, scratch).collect()}
    assert by_region == {"north": 1, "south": 1}


def test_kafka_record_shape(spark):
    df = spark.createDataFrame([(b"north,GET", 3)], "value binary, n long")
    assert df.select(value_text("value").alias("t")).first().t == "north,GET"
    rec = as_records(df, value="n")
    assert rec.columns == ["value"] and rec.first().value == "3"
