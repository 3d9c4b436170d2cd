"""Queries whose answers are estimates or have no SQL form, checked against exact or brute-force
answers on the sf0.01 and odd tables."""

import csv
import io
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import duck
from tidepool.plans import bids, employees, pairs, sql_functions, words

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_words_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = duck(root).sql(words.DISTINCT_TOKENS_SQL).fetchall()[0][0]
    est = words.approx_distinct_words(spark, root).first().words
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck(root)
    total = con.sql(words.TOTAL_TOKENS_SQL).fetchall()[0][0]
    exact = dict(con.sql(words.WORD_COUNTS_SQL).fetchall())
    got = {r.word: r.n for r in words.heavy_hitter_words(spark, root).collect()}
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
        if n < 0.005 * total:
            assert w not in got
    for w, n in got.items():
        assert exact[w] <= n <= exact[w] + 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_rank_condition(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    prices = {}
    for item, price in duck(root).sql(f"SELECT item, price FROM ({bids.CLASSIFIED_BIDS_SQL}) WHERE valid").fetchall():
        prices.setdefault(item, []).append(price)
    got = {r.item: r for r in bids.approx_bid_price_quantiles(spark, root).collect()}
    assert set(got) == set(prices)
    for item, values in prices.items():
        s = sorted(values)
        n = len(s)
        assert got[item].bids == n
        for q, v in [(0.5, got[item].p50), (0.9, got[item].p90), (0.99, got[item].p99)]:
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks, (item, q, v)
            assert min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def split_outside_quotes(line):
    return next(csv.reader(io.StringIO(line), skipinitialspace=False))


@pytest.mark.parametrize("folder", FOLDERS)
def test_employee_csv_lenient_against_python_csv(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exp = {}
    con = duckdb.connect()
    for line_no, line in con.sql(f"SELECT line_no, line FROM '{root}/employee_lines.parquet'").fetchall():
        if line == "id,name,age" or line.strip() == "" or line.startswith("#"):
            continue
        f = [x.strip() for x in split_outside_quotes(line)]
        f = [x[1:-1] if len(x) >= 2 and x[0] == '"' and x[-1] == '"' else x for x in f]
        if len(f) != 3:
            continue
        try:
            i, a = int(f[0].strip(" ")), int(f[2].strip(" "))
        except ValueError:
            continue
        if -(2**63) <= i < 2**63 and -(2**31) <= a < 2**31:
            exp[line_no] = (i, f[1].strip(" "), a)
    got = {r.line_no: (r.id, r.name, r.age) for r in employees.employee_csv_lenient(spark, root).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_changelog_ends_at_each_key_total(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    log = pairs.pair_count_changelog(spark, root)
    last = log.where("add").groupBy("key").agg(F.max("n").alias("n"))
    totals = pairs.pairs_table(spark, root).groupBy("key").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, totals.collect()))
    adds, retracts = log.where("add").count(), log.where(~F.col("add")).count()
    assert adds - retracts == totals.count()


def test_sql_user_functions_report(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{root}/employee_lines.parquet").collect()
    by_file = {}
    for r in rows:
        parts = r.line.split(",")
        if len(parts) != 3:
            continue
        try:
            i, a = int(parts[0].strip(" ")), int(parts[2].strip(" "))
        except ValueError:
            continue
        by_file.setdefault(r.file_path, []).append((i, parts[1], a))
    got = {r.file_path: r for r in sql_functions.sql_user_functions(spark, root).collect()}
    assert set(got) == set(by_file)
    for path, emps in by_file.items():
        ages = sorted(a for _, _, a in emps)
        assert got[path].employees == len(emps)
        assert got[path].mean_age == pytest.approx(sum(ages) / len(ages))
        mid = len(ages) // 2
        median = ages[mid] if len(ages) % 2 else (ages[mid - 1] + ages[mid]) / 2
        assert got[path].median_age == pytest.approx(median)
        initials = {"".join(w[0] for w in n.split() if w).upper() for _, n, _ in emps}
        assert got[path].initials == len(initials)


def test_sql_user_functions_on_built_rows(spark):
    # Made-up export lines in two files; one file has an even number of employees.
    rows = [("a.csv", "1,Ann Lee,30"), ("a.csv", "2,Bo Chan,40"), ("a.csv", "3,ann lee,50"), ("a.csv", "4,Cy,20"),
            ("a.csv", "id,name,age"), ("b.csv", "5,Di Ko,33"), ("b.csv", "6,Ed,x"), ("b.csv", "7,Fa,35"),
            ("b.csv", "8,Gu,35")]
    lines = spark.createDataFrame(rows, "file_path string, line string")
    got = {r.file_path: r for r in sql_functions.employee_file_report(spark, lines).collect()}
    assert (got["a.csv"].employees, got["a.csv"].initials, got["a.csv"].median_age) == (4, 3, 35.0)
    assert (got["b.csv"].employees, got["b.csv"].initials, got["b.csv"].median_age) == (3, 3, 35.0)
    assert got["a.csv"].mean_age == pytest.approx(35.0)
