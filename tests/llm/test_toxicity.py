import random

import numpy as np

from tidepool.llm.toxicity import OrdinalModel, fit_labelled, grade

INSULTS = ["grumblefoot", "nitwhistle", "dunderpuff"]  # made up for the test


def texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        level = rng.choice([0, 0, 0, 1, 2])
        words = [f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randint(20, 200))]
        for j in rng.sample(range(len(words)), len(words) // 10 if level else 0):
            words[j] = rng.choice(INSULTS)
        words += ["zzjunk"] * (len(words) // 5 if level == 2 else 0)
        rows.append((i, " ".join(words), level))
    return rows


def test_grades_unseen_texts(spark):
    rows = texts(600, 1)
    docs = spark.createDataFrame(rows, "doc_id int, text string, level int")
    labels = spark.createDataFrame([(i, int(level != 2), int(level > 0)) for i, _, level in rows], "doc_id int, quality int, toxic int")
    model = fit_labelled(docs, labels)
    assert (np.diff(model.thresholds) >= 0).all()
    unseen = spark.createDataFrame(texts(300, 2), "doc_id int, text string, level int")
    got = grade(unseen, model).toPandas()
    assert (got["toxic"] == (got["level"] > 0)).mean() > 0.95
    assert got.groupby("level")["severity"].mean().is_monotonic_increasing


def test_words_with_endings_never_seen_count(spark):
    """Made-up insults: each has an ending of its own, so only their beginning recurs."""
    rng = random.Random(4)
    rows = [(i, " ".join([*(f"w{rng.randint(1, 300)}" for _ in range(60)), *(f"grumble{rng.getrandbits(60):x}" for _ in range(6 * (i % 4 == 0)))])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id int, quality int, toxic int")
    got = grade(docs.where("doc_id >= 400"), fit_labelled(docs, labels)).toPandas()
    assert (got["toxic"] == (got["doc_id"] % 4 == 0)).mean() > 0.95


def test_odd_rows_and_nothing_learned(spark, odd_docs, no_docs):
    model = OrdinalModel(np.ones(1 << 16), np.array([0.0, 1.0]))
    got = grade(odd_docs, model)
    assert got.columns == [*odd_docs.columns, "severity", "grade", "toxic"] and got.count() == odd_docs.count()
    assert {r["severity"] for r in got.collect() if r["doc_id"] in (3, 4, 5)} == {0.0}
    assert grade(no_docs, model).count() == 0
    assert fit_labelled(no_docs, spark.createDataFrame([], "doc_id int, quality int, toxic int")) is None
    assert grade(odd_docs, None).where("toxic").count() == 0
