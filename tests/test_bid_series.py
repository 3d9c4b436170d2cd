"""Rising prices, price bands, reach of channels and counts of batches, on made-up rows with results worked out by hand."""

import json
import os
import random
from datetime import datetime

from tests.test_streaming import LINE_SCHEMA, Feed
from tidepool.operators.joins import range_lookup
from tidepool.operators.runs import longest_rise
from tidepool.plans import bids
from tidepool.streaming.changelog import count_batches, count_changelog_stream
from tidepool.streaming.runner import drain


def bid_table(spark, folder, lines):
    spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string").write.parquet(os.path.join(folder, "bid_lines.parquet"))
    return folder


def test_rises_go_on_over_stretches_and_match_brute_force(spark):
    rng = random.Random(6)
    rows = [(rng.choice("abc"), rng.randint(0, 400), seq, float(rng.randint(1, 30))) for seq in range(500)]
    rows += [("up", t * 3, 1000 + t, float(t)) for t in range(60)] + [("down", t, 2000 + t, -float(t)) for t in range(9)]
    expected = {}
    for key in {r[0] for r in rows}:
        best, rise = [], []
        for row in sorted(r[1:] for r in rows if r[0] == key):
            rise = [*rise, row] if rise and row[2] > rise[-1][2] else [row]
            best = rise if len(rise) > len(best) else best
        expected[key] = (len(best), best[0], best[-1])
    for stretch in (1, 7, 10_000):
        got = longest_rise(spark.createDataFrame(rows, "k string, t bigint, s bigint, v double"), "k", "t", "s", "v", stretch)
        assert {r["k"]: (r["n"], tuple(r["first"]), tuple(r["last"])) for r in got.collect()} == expected


def test_redelivered_lines_and_equal_prices_do_not_count_as_rises(spark, scratch):
    lines = ["1000,a,lot,5", "2000,b,lot,6", "2000,b,lot,6.0", "3000,a,lot,7", "4000,a,lot,7", "5000,a,lot,9", "bad", "9,a,still,4", "8,a,still,4"]
    rows = bids.longest_price_rise(spark, bid_table(spark, scratch, lines)).collect()
    assert sorted(map(tuple, rows)) == [("lot", 3, 0, 1000, 3000, 5.0, 7.0), ("still", 1, 8, 8, 8, 4.0, 4.0)]


def test_a_price_on_a_bound_is_in_the_band_above_it(spark, scratch):
    lines = ["1,a,x,20", "2,b,x,19.99", "3,a,y,-5", "4,a,z,1000", "5,a,z,1000", "6,b,z,50", "7,b,z,no"]
    rows = {r["band"]: tuple(r)[1:] for r in bids.bids_by_price_band(spark, bid_table(spark, scratch, lines)).collect()}
    assert rows == {
        1: (None, 20.0, 2, 2, 1), 2: (20.0, 50.0, 1, 1, 1), 3: (50.0, 100.0, 1, 1, 0), 4: (100.0, 200.0, 0, 0, 0),
        5: (200.0, 500.0, 0, 0, 0), 6: (500.0, 1000.0, 0, 0, 0), 7: (1000.0, None, 2, 1, 1)}


def test_range_lookup_takes_no_join_and_leaves_what_is_below_every_range(spark):
    table = spark.createDataFrame([(10.0, "low"), (20.0, "high")], "low double, name string")
    found = range_lookup(spark.createDataFrame([(5.0,), (10.0,), (25.0,), (None,)], "x double"), "x", table, "low", "name")
    assert [tuple(r) for r in found.collect()] == [(5.0, None), (10.0, "low"), (25.0, "high"), (None, None)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_lines_are_counted_before_they_reach_the_state_of_their_key(spark):
    rows = spark.createDataFrame([("hot",)] * 5000 + [("cold",)], "key string").repartition(4)
    counts = count_batches(rows, ["key"]).collect()
    assert len(counts) <= 8 and sum(r["n"] for r in counts) == 5001


def test_a_key_is_updated_once_per_window_and_goes_on_in_the_next_batch(spark, scratch):
    feed, at = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA), datetime
    feed.add([(1, at(2026, 1, 1, 0, 0, 1), "a,1"), (2, at(2026, 1, 1, 0, 0, 7), "a,1"), (3, at(2026, 1, 1, 0, 0, 2), "a,1")])
    feed.add([(4, at(2026, 1, 1, 0, 0, 12), "a,1"), (5, at(2026, 1, 1, 0, 0, 13), "bad")])
    out = os.path.join(scratch, "out")
    drain(count_changelog_stream(feed.stream(), out, os.path.join(scratch, "ck"), available_now=True, window_ms=5000))
    rows = spark.read.parquet(out).selectExpr("second(window_start)", "add", "n").collect()
    assert sorted(map(tuple, rows)) == [(0, True, 2), (5, False, 2), (5, True, 3), (10, False, 3), (10, True, 4)]


def test_outliers_among_large_close_prices_are_found_and_equal_prices_have_none(spark, scratch):
    lines = [f"{i},a,big,{1_000_000_000 + i % 2}" for i in range(100)] + ["100,a,big,1000000011"] + [f"{i},a,same,0.1" for i in range(50)]
    rows = bids.bid_price_outliers(spark, bid_table(spark, scratch, lines)).collect()
    assert [(r["seq"], r["item"], r["price"]) for r in rows] == [(100, "big", 1000000011.0)]
