import regex

from tests.llm.conftest import words
from tidepool.llm import decontamination as d


def found(docs, bench):
    return {(r["doc_id"], r["n_words"]): (r["n_hit"], r["item_ids"]) for r in d.find_passages(docs, bench).collect()}


def brute_force(text, items):
    """(words hit, items) by comparing every window with every window."""
    split = lambda t: regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    own, hit, ids = split(text), set(), set()
    for item, passage in items:
        theirs = split(passage)
        size = min(10, len(theirs))
        for i in range(len(theirs) - size + 1 if theirs else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == theirs[i : i + size]:
                    hit |= set(range(j, j + size))
                    ids.add(str(item))
    return len(own), len(hit), sorted(ids)


def test_matches_brute_force(spark):
    items = [(1, words(14)), (2, "Short, one"), (3, None), (4, ""), (5, words(14)), (12, words(10, 3))]
    texts = [words(14), "x " + words(12).upper() + " y", words(9), "a SHORT one! short-one", "É " + words(10, 3), "short", None, "", words(11, 3) + " " + words(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    expected = {}
    for i, text in enumerate(texts):
        n, hit, ids = brute_force(text, items)
        expected[i, n] = (hit, ids)
    assert found(docs, bench) == expected


def test_large_benchmarks_are_joined_without_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(1, words(12)), (2, "clean")], "doc_id int, text string")
    bench = spark.createDataFrame([(1, words(12))], "item_id int, text string")
    before = found(docs, bench)
    monkeypatch.setattr(d, "MAX_BROADCAST_WINDOWS", 0)
    assert found(docs, bench) == before == {(1, 12): (12, ["1"]), (2, 1): (0, [])}


def test_items_without_an_id_hit(spark):
    docs = spark.createDataFrame([(1, words(30)), (2, words(30, 2))], "doc_id bigint, text string")
    bench = spark.createDataFrame([(None, words(12))], "item_id bigint, text string")
    assert {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in d.find_passages(docs, bench).collect()} == {1: (12, []), 2: (0, [])}
    assert [r["doc_id"] for r in d.drop_contaminated(docs, bench).collect()] == [2]


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(1, words(60))], "item_id int, text string")
    kept = d.drop_contaminated(odd_docs, bench)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "4", "5", "6", "7", "7", "None"]
    assert d.drop_contaminated(odd_docs, bench.limit(0)).count() == odd_docs.count()
    assert d.find_passages(no_docs, bench).count() == 0
