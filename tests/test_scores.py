"""Best-score semantics on the six-score, three-class example, plus an unmatched class."""

import os

import pytest

from tidepool.plans import scores

SCORES = ["1,math,90", "1,art,100", "2,math,100", "2,art,95", "3,math,70", "9,math,99"]
CLASSES = ["1,A", "2,A", "3,B", "4,C"]


@pytest.fixture()
def tables(spark, scratch):
    root = os.path.join(scratch, "tables")
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(SCORES)], "seq long, line string").write.parquet(
        os.path.join(root, "score_lines.parquet"))
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(CLASSES)], "seq long, line string").write.parquet(
        os.path.join(root, "class_lines.parquet"))
    return root


def triples(df):
    return sorted((r["class"], r.course, r.student_id, float(r.score)) for r in df.collect())


def test_all_matches_numeric(spark, tables):
    assert triples(scores.best_score(spark, tables)) == [
        ("A", "art", 1, 100.0), ("A", "math", 2, 100.0), ("B", "math", 3, 70.0)]


def test_last_match_numeric(spark, tables):
    assert triples(scores.best_score_lookup(spark, tables)) == [("A", "art", 1, 100.0), ("B", "math", 3, 70.0)]


def test_last_match_text_order(spark, tables):
    got = sorted((r["class"], r.course, r.student_id, r.score) for r in scores.best_score_lookup_text(spark, tables).collect())
    assert got == [("A", "art", 2, "95"), ("B", "math", 3, "70")]


def test_unmatched_and_broadcast_join(spark, tables):
    assert [r.student_id for r in scores.unmatched_scores(spark, tables).collect()] == [9]
    joined = scores.join_broadcast_scores(spark, tables)
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 5


def test_repeated_class_lines_do_not_change_best(spark, tables, scratch):
    root = os.path.join(scratch, "repeated")
    spark.read.parquet(os.path.join(tables, "score_lines.parquet")).write.parquet(os.path.join(root, "score_lines.parquet"))
    extra = CLASSES + ["1,A", "2,A"]
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(extra)], "seq long, line string").write.parquet(
        os.path.join(root, "class_lines.parquet"))
    assert triples(scores.best_score(spark, root)) == triples(scores.best_score(spark, tables))
    ranges = {(r["class"], r.course): r.n for r in scores.course_score_range(spark, root).collect()}
    assert ranges[("A", "math")] == 4


def test_class_last_match_and_conflicts(spark, scratch):
    root = os.path.join(scratch, "classes")
    lines = ["1,7a", "1,7A", "2,8B", "1,7a", "2, 8B "]
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "seq long, line string").write.parquet(
        os.path.join(root, "class_lines.parquet"))
    last = {r.student_id: (r["class"], r.class_seq) for r in scores.class_last_match(spark, root).collect()}
    assert last == {1: ("7a", 4), 2: ("8B", 5)}
    conflicts = scores.class_roster_conflicts(spark, root).collect()
    assert [(r.student_id, r.n_classes, r.classes) for r in conflicts] == [(1, 2, ["7A", "7a"])]
