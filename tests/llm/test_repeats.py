import random

from tests.llm.conftest import words
from tidepool.llm.repeats import WINDOW, remove_repeats


def brute_force(docs):
    """{doc_id: kept words}, looking up every window among those of smaller ids."""
    seen, kept = set(), {}
    for doc_id, text in sorted(docs):
        own = (text or "").split()
        windows = [tuple(own[i : i + WINDOW]) for i in range(len(own) - WINDOW + 1)]
        gone = {j for i, x in enumerate(windows) if x in seen for j in range(i, i + WINDOW)}
        kept[doc_id] = [x for i, x in enumerate(own) if i not in gone]
        seen |= set(windows)
    return kept


def test_matches_brute_force_on_shuffled_passages(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choice("abcd") * rng.randint(1, 2) for _ in range(rng.randint(5, 40))) for _ in range(25)]
    docs = [(i, " ".join(rng.choices(passages, k=rng.randint(1, 5)))) for i in range(120)] + [(200, None), (201, ""), (202, "a " * 500)]
    rng.shuffle(docs)
    got = remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5))
    assert {r["doc_id"]: (r["text"] or "").split() for r in got.collect()} == brute_force(docs)


def test_white_space_of_kept_words_stays(spark):
    docs = [(1, words(20)), (2, "first  line\n" + words(20) + "\nlast\tline")]
    got = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert got[2]["text"] == "first  line\nlast\tline" and (got[2]["n_words"], got[2]["n_removed"]) == (24, 20)
    assert got[1]["text"] == words(20)


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    got = remove_repeats(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_words", "n_removed"]
    rows = {(r["doc_id"], r["n_words"]): r["n_removed"] for r in got.collect()}
    assert got.count() == odd_docs.count()
    assert rows == {(1, 60): 0, (2, 60): 60, (3, 0): 0, (4, 0): 0, (5, 1): 0, (6, 30_000): 0, (7, 1): 0, (7, 40): 0, (None, 60): 0, (None, 0): 0}
    assert remove_repeats(no_docs).count() == 0
    assert remove_repeats(odd_docs.selectExpr("*", "1 AS n_words", "2 AS place", "3 AS anchor")).count() == odd_docs.count()
