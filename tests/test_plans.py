"""Plan shapes and partitioning properties of the jobs over the sf0.01 tables."""

import os

import pytest

from tidepool.plans import bids, pairs, points, scores, words


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_filter_reaches_the_scan(spark, root):
    plan = plan_of(points.filter_points(spark, root))
    assert "PushedFilters: [IsNotNull(x), GreaterThan(x,2.0)]" in plan


def test_only_needed_columns_are_read(spark, root):
    plan = plan_of(words.word_count(spark, root))
    assert "ReadSchema: struct<line:string>" in plan
    plan = plan_of(bids.top_bidders(spark, root))
    assert "ReadSchema: struct<line:string>" in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, root):
    plan = plan_of(words.word_count(spark, root))
    assert "partial_count" in plan


def test_class_side_is_broadcast(spark, root):
    for job in (scores.join_broadcast_scores, scores.best_score, scores.unmatched_scores):
        assert "BroadcastHashJoin" in plan_of(job(spark, root))


def test_top_k_is_not_a_full_sort(spark, root):
    assert "TakeOrderedAndProject" in plan_of(words.top_k_words(spark, root))
