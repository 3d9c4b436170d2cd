"""Custom operators against brute-force versions on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidepool.operators.lateness import classify_late, running_max_before
from tidepool.operators.sketches import approx_distinct, approx_quantiles
from tidepool.operators.topk import top_k


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(7)
    seqs = rnd.sample(range(1, 5000), 700)
    rows = [(s, rnd.choice([None, rnd.randint(-50, 1000)])) for s in seqs]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.m for r in running_max_before(df, "seq", F.col("v"), "m", width=17).collect()}
    best, exp = None, {}
    for s, v in sorted(rows):
        exp[s] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == exp


def test_late_rule_on_sequences(spark):
    # One word, 5 s windows, 2 s delay; each tuple is (seq, event ms).
    rows = [(1, 11000), (2, 17000), (3, 12000), (4, 13000), (5, 30000), (6, 14999), (7, 16999)]
    df = spark.createDataFrame([(s, t, True) for s, t in rows], "seq long, ts long, valid boolean")
    got = {r.seq: (r.late, r.watermark_ms) for r in classify_late(df, "seq", "ts", "valid", 5000, 2000).collect()}
    # After 17000 the watermark is 15000, which closes [10000, 15000): 12000 and 13000 are late.
    assert got[1] == (False, None) and got[2] == (False, 9000)
    assert got[3] == (True, 15000) and got[4] == (True, 15000)
    assert got[6] == (True, 28000) and got[7] == (True, 28000)


def test_allowed_lateness_and_revisions(spark):
    rows = [(1, 11000), (2, 17000), (3, 12000), (4, 24000), (5, 13000)]
    df = spark.createDataFrame([(s, t, True) for s, t in rows], "seq long, ts long, valid boolean")
    got = {r.seq: (r.late, r.revision) for r in classify_late(df, "seq", "ts", "valid", 5000, 2000, 5000).collect()}
    assert got[3] == (False, True)
    assert got[5] == (True, False)


def brute_sessions(rows, gap):
    out = {}
    for key in {k for k, _ in rows}:
        ts = sorted(t for k, t in rows if k == key)
        sessions, start, last, n = [], ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                sessions.append((start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        sessions.append((start, last, n))
        out[key] = sorted(sessions)
    return out


def millis(t):
    return round((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20011).cast("string").alias("w"))
    est = df.agg(approx_distinct("w").alias("n")).first().n
    assert abs(est - 20011) <= 0.05 * 20011


def test_quantiles_rank_condition(spark):
    rnd = random.Random(5)
    values = [round(rnd.uniform(0, 500), 2) for _ in range(3000)] + [7.0] * 200
    df = spark.createDataFrame([("i", v) for v in values], "item string, price double")
    q = df.groupBy("item").agg(approx_quantiles("price", [0.5, 0.9, 0.99]).alias("q")).first().q
    s = sorted(values)
    n = len(s)
    import math
    for qq, got in zip([0.5, 0.9, 0.99], q):
        assert got in values
        ranks = [i + 1 for i, v in enumerate(s) if v == got]
        target = math.ceil(qq * n)
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_k_plans_without_full_sort(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    top = top_k(df, 3, [F.desc("v"), F.asc("k")])
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert [r.rank for r in top.collect()] == [1, 2, 3]


def test_ordered_list_by_chunks_matches_one_sort(spark):
    from tidepool.operators.aggregates import ordered_list_by_chunks

    rnd = random.Random(11)
    rows = [("hot" if i % 3 else f"u{i % 4}", rnd.randint(0, 5000), i, f"p{rnd.randint(0, 30)}") for i in range(900)]
    df = spark.createDataFrame(rows, "u string, ms long, seq long, path string")
    for width in (1, 97, 100000):
        got = ordered_list_by_chunks(df, ["u"], "path", ["ms", "seq"], F.floor(F.col("ms") / width), "paths",
                                     key_aggs=[]).collect()
        exp = {}
        for u, ms, seq, path in sorted(rows, key=lambda r: (r[1], r[2])):
            exp.setdefault(u, []).append(path)
        assert {r.u: r.paths for r in got} == exp, width


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("5",), (None,)], "w string")
    assert round(df.agg(approx_distinct("w").alias("n")).first().n) == 2
