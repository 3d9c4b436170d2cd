"""Auction jobs on a few made-up bids: maxima keep the first line's other fields."""

import datetime as dt
import os

from tidepool.plans import bids

START = 1790000001000  # a multiple of the window size
LINES = [f"{START + 500},ann,lamp,12.5", f"{START + 2100},bo,lamp,40", f"{START + 3200},ann,lamp,75.25", f"{START + 6400},cy,vase,9"]


def write_bids(spark, root, lines):
    rows = []
    for i, s in enumerate(lines):
        head = s.split(",")[0]
        ms = int(head) if head.isdecimal() else START + 7000
        rows.append((i + 1, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms), s))
    spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string").write.parquet(
        os.path.join(root, "bid_lines.parquet"))


def test_max_by_item_takes_other_fields_from_the_first_arrival(spark, scratch):
    write_bids(spark, scratch, LINES)
    got = sorted((r.item, r.ts_ms, r.bidder, r.price) for r in bids.auction_max_by_item(spark, scratch).collect())
    assert got == [("lamp", START + 500, "ann", 40.0), ("lamp", START + 3200, "ann", 75.25), ("vase", START + 6400, "cy", 9.0)]


def test_winning_bid_final_price_and_top_bidders(spark, scratch):
    write_bids(spark, scratch, LINES + [f"{START + 2500},cy,lamp,40", "bad line"])
    win = {(r.item, r.window_start.second): (r.bidder, r.price, r.bids) for r in bids.auction_winning_bid(spark, scratch).collect()}
    # The fifth bid comes after one at 6400: the watermark 4400 has closed its window, so it is late.
    assert win[("lamp", 21)] == ("bo", 40.0, 2)
    final = {r.item: (r.price, r.bidder, r.bids, r.bidders) for r in bids.auction_final_price_by_item(spark, scratch).collect()}
    assert final["lamp"] == (75.25, "ann", 4, 3)
    top = [(r.rank, r.bidder, r.bids) for r in bids.top_bidders(spark, scratch).collect()]
    assert top == [(1, "ann", 2), (2, "cy", 2), (3, "bo", 1)]
    counts = bids.bid_dropped_count(spark, scratch).first()
    assert (counts.lines, counts.invalid, counts.late, counts.kept) == (6, 1, 1, 4)


def test_times_that_no_timestamp_holds_are_invalid(spark, scratch):
    write_bids(spark, scratch, LINES[:1] + ["-99999999999999999,ann,lamp,1", "12\r,ann,lamp,1"])
    spark.createDataFrame([(9, None, f"{START}000000,ann,lamp,1")], "seq long, arrival_ts timestamp, line string").write.mode("append").parquet(
        os.path.join(scratch, "bid_lines.parquet"))
    counts = bids.bid_dropped_count(spark, scratch).first()
    assert (counts.lines, counts.invalid) == (4, 3)
    assert bids.auction_winning_bid(spark, scratch).count() == 1
