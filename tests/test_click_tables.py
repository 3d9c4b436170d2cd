"""Visitors at peak, products clicked together and the table by province, on made-up clicks."""

import collections
import itertools
import json
import os
import random

from tidepool.functions.records import CLICK_FIELDS
from tidepool.operators.intervals import peak, running_total, united
from tidepool.operators.pairs import count_together, top_partners


def click_table(spark, folder, records):
    """A click log of made-up records; fields not given hold a dash."""
    rows = [(i, json.dumps({name: "-" for name in CLICK_FIELDS} | record)) for i, record in enumerate(records)]
    spark.createDataFrame(rows, "offset bigint, json string").write.parquet(os.path.join(folder, "click_log.parquet"))
    return folder


def test_peaks_match_brute_force_over_many_ranges(spark):
    rng = random.Random(2)
    stays = [(rng.choice("ab"), rng.choice("uvwxyz"), start := rng.randint(-500, 500), start + rng.choice([1, 5, 30, 900])) for _ in range(400)]
    changes = united(spark.createDataFrame(stays, "k string, u string, a bigint, b bigint"), ["k", "u"], "a", "b")
    present = {(k, t): len({u for c, u, a, b in stays if c == k and a <= t < b}) for k in "ab" for t in range(-500, 1500)}
    expected = {k: max((n, -t) for (c, t), n in present.items() if c == k) for k in "ab"}
    assert {r["k"]: (r["most"], -r["at"]) for r in peak(changes, "k").collect()} == expected
    narrow = running_total(changes, ["k"], width=7).collect()  # ranges far shorter than most stays
    assert all(r["total"] == present[r["k"], r["at"]] for r in narrow) and len(narrow) > 50


def test_products_together_match_brute_force_with_a_very_active_user(spark):
    rng = random.Random(3)
    groups = {"all": set(range(60))} | {f"u{i}": set(rng.sample(range(60), rng.randint(1, 8))) for i in range(80)}
    rows = [(g, f"p{i}") for g, items in groups.items() for i in items] * 2 + [("x", None), (None, "p1")]
    counts = collections.Counter(pair for items in groups.values() for pair in itertools.permutations(sorted(f"p{i}" for i in items), 2))
    together = count_together(spark.createDataFrame(rows, "g string, i string"), "g", "i", part_items=7)
    assert {(r["i"], r["other"]): r["groups"] for r in together.collect()} == counts
    best = [(r["rank"], r["other"]) for r in top_partners(together, "i", 5).where("i = 'p7'").orderBy("rank").collect()]
    ranked = sorted((-n, other) for (item, other), n in counts.items() if item == "p7")[:5]
    assert best == [(i + 1, other) for i, (_, other) in enumerate(ranked)]


def test_missing_offsets_are_found_within_and_between_ranges(spark):
    from tidepool.plans.requests import missing_offsets

    offsets = {("t", 0): [3, 4, 4, 7, 19, 20, 45], ("t", 1): [5, 6, 7], ("s", 0): [1]}
    rows = [(t, p, o, o) for (t, p), held in offsets.items() for o in held]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, s bigint").selectExpr("topic", "partition", "offset", "timestamp_seconds(s) AS timestamp")
    found = missing_offsets(messages, range_width=10).selectExpr("topic", "partition", "first_offset", "last_offset", "missing", "unix_seconds(before_ts)", "unix_seconds(after_ts)")
    assert sorted(map(tuple, found.collect())) == [("t", 0, 5, 6, 2, 4, 7), ("t", 0, 8, 18, 11, 7, 19), ("t", 0, 21, 44, 24, 20, 45)]
