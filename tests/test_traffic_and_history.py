"""Neighbours of rows, and the reports built on them, with results worked out by hand."""

import os
import random

from pyspark.sql import functions as F

from tidepool.operators.neighbours import with_neighbours
from tidepool.plans import bids, employees, scores, visits


def lines(spark, scratch, table, texts, number="seq"):
    """A table of made-up lines, numbered from 1."""
    path = os.path.join(scratch, "tables")
    spark.createDataFrame(list(enumerate(texts, 1)), f"{number} long, line string").write.mode("overwrite").parquet(os.path.join(path, f"{table}.parquet"))
    return path


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(2)
    rows = sorted({(rng.choice("aaab"), rng.randint(-300, 300)) for _ in range(300)})
    df = spark.createDataFrame(rows, "key string, at int").repartition(5)
    got = with_neighbours(df, ["key"], ["at"], F.floor(F.col("at") / 40), F.col("at"))
    expected = []
    for key in "ab":
        times = [t for k, t in rows if k == key]
        expected += [(key, t, b, a, i) for i, (t, b, a) in enumerate(zip(times, [None, *times], [*times[1:], None]), 1)]
    assert got.columns == ["key", "at", "before", "after", "place"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert with_neighbours(df.limit(0), ["key"], ["at"], F.col("at"), F.col("at")).count() == 0


def test_page_traffic(spark, scratch):
    minute = 60_000
    root = lines(spark, scratch, "visit_lines", [
        f"u1,Ann,{0 * minute},/A/?q=1", f"u1,Ann,{0 * minute},/a", f"u1,Ann,{30 * minute},/b", f"u1,Ann,{61 * minute},/a//",
        f"u2,Bo,{5 * minute},/", f"u2,Bo,{5 * minute},?x", "u2,Bo,soon,/a", f"u3,Cy,{-8 * 10**15},/b", f"u3,Cy,{8 * 10**15},/b", None])
    got = {r["page"]: tuple(r)[1:] for r in visits.page_traffic(spark, root).collect()}
    # u1: /a and /b in one session, then /a alone; u2: / alone; u3: /b alone, twice.
    assert got == {"/a": (2, 1, 2, 1, 1, 1800.0), "/b": (3, 2, 2, 3, 2, None), "/": (1, 1, 1, 1, 1, None)}


def test_report_cards_share_places(spark, scratch):
    lines(spark, scratch, "score_lines", ["1,math,90", "1,math,70", "1,art,80", "2,math,85", "3,art,60", "9,art,99", "1,math,90"])
    root = lines(spark, scratch, "class_lines", ["1,B", "1,A", "2,A", "3,A", "4,A", "5,C"])
    got = sorted(tuple(r) for r in scores.report_cards(spark, root).collect())
    assert got == [(1, "A", 2, 85.0, 1, 4), (2, "A", 1, 85.0, 1, 4), (3, "A", 1, 60.0, 3, 4), (4, "A", 0, None, None, 4), (5, "C", 0, None, None, 1)]


def test_auction_settlement(spark, scratch):
    path = os.path.join(scratch, "tables")
    made_up = ["1,ann,x,5", "2,bo,x,7", "3,ann,x,7", "1,ann,y,2.5", "1,ann,y,2.5", "9,cy,x,1", "4,bo,z,1", "n/a,di,z,9"]
    rows = spark.createDataFrame(list(enumerate(made_up, 1)), "seq long, line string").withColumn("arrival_ts", F.timestamp_seconds("seq"))
    rows.write.parquet(os.path.join(path, "bid_lines.parquet"))
    out = os.path.join(scratch, "out")
    got = sorted(tuple(r) for r in bids.auction_settlement(spark, path, out).collect())
    assert got == [("ann", 2, 2, 1, 2.5), ("bo", 2, 2, 2, 8.0), ("cy", 1, 0, 0, 0.0)]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/invoices").collect()) == [("x", "bo", 7.0), ("y", "ann", 2.5), ("z", "bo", 1.0)]


def test_employee_history_is_merged_once(spark, scratch):
    table = os.path.join(scratch, "staff")
    first = ["id,name,age", "1,Ann,30", "2,Bo,40", "1, Ann ,30", "1,Ann,31", "x,Bad,1", "1,Ann,30"]
    versions = lambda df: sorted(tuple(r) for r in df.collect())
    expected = [(1, 1, "Ann", 30, 2, 5), (1, 2, "Ann", 31, 5, 7), (1, 3, "Ann", 30, 7, None), (2, 1, "Bo", 40, 3, None)]
    root = lines(spark, scratch, "employee_lines", first, "line_no")
    for _ in range(2):
        assert versions(employees.employee_history(spark, root, table)) == expected
    root = lines(spark, scratch, "employee_lines", [None] * 7 + ["1,Ann,30", "2,bo,40"], "line_no")
    assert versions(employees.employee_history(spark, root, table)) == [*expected[:3], (2, 1, "Bo", 40, 3, 9), (2, 2, "bo", 40, 9, None)]
