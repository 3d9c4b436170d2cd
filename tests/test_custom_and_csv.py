"""User-logic extension points and CSV readers/writers on rows built here."""

import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.parse import format_pair, json_field
from tidepool.operators.custom import combinable_group_reduce, map_batches_with_setup, sort_partitions
from tidepool.sinks.csv import write_csv
from tidepool.sources.csv import parse_csv_lines, read_csv


def test_map_batches_with_setup_uses_side_data(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "id long, k long").repartition(4)
    out = map_batches_with_setup(
        df, setup=lambda side: dict(side), fn=lambda names, b: b.assign(name=b["k"].map(names)),
        schema="id long, k long, name string", side={0: "zero", 1: "one", 2: "two"})
    got = {r.id: r.name for r in out.collect()}
    assert got[3] == "zero" and got[4] == "one" and len(got) == 50


def test_combinable_group_reduce_matches_plain_sum(spark):
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 7}", i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)

    def combine(pdf):
        return pdf.groupby("k", as_index=False)["v"].sum()

    def reduce(pdf):
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "total": [int(pdf["v"].sum())]})

    got = {r.k: r.total for r in combinable_group_reduce(df, ["k"], combine, reduce, "k string, v long",
                                                         "k string, total long").collect()}
    exp = {}
    for k, v in rows:
        exp[k] = exp.get(k, 0) + v
    assert got == exp


def test_sort_partitions_orders_each_partition(spark):
    df = spark.range(0, 200).repartition(3)
    parts = sort_partitions(df, [F.desc("id")]).rdd.glom().collect()
    assert all(p == sorted(p, key=lambda r: -r.id) for p in parts)


def test_json_field_and_format(spark):
    df = spark.createDataFrame([('{"k": 69, "s": "x"}', "a", 4)], "j string, w string, n int")
    r = df.select(json_field("j", "k").alias("k"), json_field("j", "s").alias("s"), format_pair("w", "n").alias("f")).first()
    assert (r.k, r.s, r.f) == ("69", "x", "a ----- 4")


def test_lenient_csv_keeps_validity_independent_of_columns(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.IntegerType())])
    lines = spark.createDataFrame([("1,a,3",), ("2,b,x",), ("3,c,4",)], "line string")
    parsed = parse_csv_lines(lines, "line", schema).where(F.col("_malformed").isNull())
    assert sorted(r.id for r in parsed.select("id").collect()) == [1, 3]


def test_csv_round_trip_strict(spark, scratch):
    path = os.path.join(scratch, "emp")
    df = spark.createDataFrame([(1, "a", 3), (3, "c", 4)], "id int, name string, age int")
    write_csv(df, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    back = read_csv(spark, path, "id int, name string, age int")
    assert sorted(map(tuple, back.collect())) == [(1, "a", 3), (3, "c", 4)]


def test_csv_keeps_empty_apart_from_null(spark, scratch):
    path = os.path.join(scratch, "edge")
    df = spark.createDataFrame([("", 1), (None, 2), (" a ", 3), ('x"y', 4), ("c,d", 5)], "k string, v int")
    write_csv(df, path)
    back = read_csv(spark, path, "k string, v int")
    assert sorted(map(tuple, back.collect()), key=lambda t: t[1]) == [("", 1), (None, 2), (" a ", 3), ('x"y', 4), ("c,d", 5)]


def test_process_window_values_counts_and_folds(spark):
    import datetime as dt

    from tidepool.operators.windows import process_window_values, with_tumbling

    t0 = dt.datetime(2026, 1, 1)
    rows = [("a", t0 + dt.timedelta(seconds=s), v) for s, v in [(0, 1), (1, 2), (4, 5), (6, 7)]]
    df = with_tumbling(spark.createDataFrame(rows, "k string, ts timestamp, v int"), "ts", 5000)
    got = process_window_values(df, ["k"], "v", lambda vals: F.size(vals)).collect()
    assert sorted((r.window_start.second, r.result) for r in got) == [(0, 3), (5, 1)]


def test_side_data_size_is_checked(spark):
    import pytest

    df = spark.range(3)
    with pytest.raises(ValueError):
        map_batches_with_setup(df, setup=lambda s: s, fn=lambda s, b: b, schema="id long", side="x" * 100,
                               max_side_bytes=10)


def test_partial_rows_are_combined_as_they_come(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tidepool.operators import custom

    monkeypatch.setattr(custom, "MAX_PARTIAL_ROWS", 50)
    total = lambda rows: rows.groupby("k", as_index=False)["n"].sum()
    rows = spark.range(60_000).select((F.col("id") % 97).cast("string").alias("k"), F.lit(1).cast("bigint").alias("n"))
    got = custom.combinable_group_reduce(rows, ["k"], total, total, "k string, n bigint", "k string, n bigint").collect()
    assert len(got) == 97 and sum(r["n"] for r in got) == 60_000


def test_jobs_keep_the_text_that_stands_for_null_elsewhere(spark, scratch):
    from tidepool.plans.employees import csv_sql_etl
    from tidepool.plans.pairs import stream_sql_etl, stream_table_etl

    keys = ["\x01N", "", " ", "null", '"']
    spark.createDataFrame([(f"{k},{i}",) for i, k in enumerate(keys)], "line string").selectExpr("line", "timestamp_seconds(0) AS arrival_ts", "0L AS seq").write.parquet(f"{scratch}/pair_lines.parquet")
    spark.createDataFrame([(f"{i},{k},3", i) for i, k in enumerate(keys)], "line string, line_no bigint").write.parquet(f"{scratch}/employee_lines.parquet")
    assert {r["id"] for r in stream_sql_etl(spark, scratch).collect()} == {*keys}
    assert {r["name"] for r in stream_table_etl(spark, scratch).collect()} == {*keys}
    assert {r["name"] for r in csv_sql_etl(spark, scratch).collect()} == {*keys}
