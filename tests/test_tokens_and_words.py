"""Tokenizing and word statistics on lines built here, including the awkward ones."""

import os

import pytest
from pyspark.sql import Row

from tidepool.plans import words

LINES = ["a b a a", "b  a ", "", " c", "  ", None, "x\ty X", "naïve 佩 naïve"]


@pytest.fixture()
def corpus(spark, scratch):
    root = os.path.join(scratch, "tables")
    df = spark.createDataFrame(
        [Row(line_id=i, file_path="f.txt", line=s, arrival_ts=None) for i, s in enumerate(LINES)],
        "line_id long, file_path string, line string, arrival_ts timestamp")
    df.write.parquet(os.path.join(root, "text_lines.parquet"))
    return root


def expected_tokens():
    out = []
    for s in LINES:
        if s is None:
            continue
        if s == "":
            out.append("")
            continue
        parts = s.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        out.extend(parts)
    return out


def test_word_counts_match_split_rules(spark, corpus):
    got = {r.word: r.n for r in words.word_count(spark, corpus).collect()}
    exp = {}
    for t in expected_tokens():
        exp[t] = exp.get(t, 0) + 1
    assert got == exp
    assert got["a"] == 4 and got[""] == 3 and got["b"] == 2 and got["c"] == 1
    assert got["x\ty"] == 1 and got["X"] == 1 and got["naïve"] == 2


def test_total_top_and_distinct(spark, corpus):
    assert words.total_words(spark, corpus).first().total == len(expected_tokens())
    top = words.top_word(spark, corpus).collect()
    assert [(r.word, r.n) for r in top] == [("a", 4)]
    assert words.distinct_word_count(spark, corpus).first().words == len(set(expected_tokens()))
    ranks = words.top_k_words(spark, corpus, k=3).collect()
    assert [(r.rank, r.word, r.n) for r in ranks] == [(1, "a", 4), (2, "", 3), (3, "b", 2)]


def test_report_is_one_file_and_refuses_to_overwrite(spark, corpus, scratch):
    out = os.path.join(scratch, "report")
    lines = {r.line for r in words.word_count_report(spark, corpus, out).collect()}
    assert "a ----- 4" in lines and " ----- 3" in lines
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with pytest.raises(Exception):
        words.word_count_report(spark, corpus, out)


def test_heavy_hitters_bounds(spark, corpus):
    got = {r.word: r.n for r in words.heavy_hitter_words(spark, corpus, share=0.2).collect()}
    total = len(expected_tokens())
    counts = {}
    for t in expected_tokens():
        counts[t] = counts.get(t, 0) + 1
    for w, n in counts.items():
        if n >= 0.2 * total:
            assert got[w] == n
        if n < 0.1 * total:
            assert w not in got
