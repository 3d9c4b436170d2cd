import random

import numpy as np

from tidepool.llm.pseudo_likelihood import learn, score, train_network


def test_network_learns_the_conditional_distribution():
    counts = np.zeros((3, 3, 3))
    counts[0, 1] = [80, 20, 0]
    counts[1, 0] = [0, 10, 90]
    learned = np.exp(train_network(counts, steps=600))
    assert np.allclose(learned.sum(axis=2), 1, atol=1e-4)
    assert np.allclose(learned[0, 1], [0.8, 0.2, 0], atol=0.03) and np.allclose(learned[1, 0], [0, 0.1, 0.9], atol=0.03)


def test_held_out_order_beats_shuffled_order(spark):
    rng = random.Random(4)
    parts = [["the", "a"], ["red", "old", "big"], ["cat", "dog", "tree"], ["sees", "likes"]]
    write = lambda: " ".join(rng.choice(p) for _ in range(12) for p in parts)
    docs = spark.createDataFrame([(i, write()) for i in range(200)], "doc_id int, text string")
    model = learn(docs)
    fresh = [write() for _ in range(30)]
    mixed = [" ".join(rng.sample(t.split(), 48)) for t in fresh]
    got = score(spark.createDataFrame(list(enumerate(fresh + mixed)), "doc_id int, text string"), model).orderBy("doc_id").toPandas()
    assert (got["mean_log_likelihood"][:30].to_numpy() > got["mean_log_likelihood"][30:].to_numpy() + 0.5).all()
    assert np.allclose(got["log_likelihood"], got["mean_log_likelihood"] * got["n_words"])


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    got = score(odd_docs, learn(odd_docs))
    assert got.count() == odd_docs.count()
    for r in got.collect():
        if r["doc_id"] in (3, 4, 5):
            assert (r["n_words"], r["log_likelihood"], r["mean_log_likelihood"]) == (0, 0.0, None)
        elif r["text"]:
            assert np.isfinite(r["log_likelihood"]) and r["log_likelihood"] < 0
    assert score(no_docs, learn(no_docs)).count() == 0
