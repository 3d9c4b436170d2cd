from pyspark.sql import functions as F

from tidepool.llm.fingerprints import descending_neighbours, edited_sections, fingerprint, likeness, root, with_half_of_next

TEXT = "One line here.\nAnother line, with more words in it.\n\nA second section.\n\nThe third section ends it."


def test_roots_tell_equality_and_branches_locate_edits(spark):
    others = [TEXT, TEXT.replace("second", "2nd"), TEXT + " ", TEXT + "\n\nMore.", "", None]
    rows = spark.createDataFrame([(i, TEXT, t) for i, t in enumerate(others)], "i int, a string, b string")
    rows = rows.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = rows.select("i", (root("a") == root("b")).alias("same"), edited_sections(F.col("a"), F.col("b")).alias("at"), likeness(F.col("a"), F.col("b")).alias("near"))
    got = {r["i"]: r for r in got.collect()}
    assert [got[i]["same"] for i in range(6)] == [True, False, False, False, False, False]
    assert [got[i]["at"] for i in range(5)] == [[], [2], [3], [4], [1, 2, 3]]
    assert got[0]["near"] == 1 and 0.5 < got[1]["near"] < 1 and got[4]["near"] == got[5]["near"] == 0


def test_neighbours_over_many_ranges(spark):
    ids = [3, 900, 17, 5, 4000, -2, 88, 89, 90, 17]
    frame = spark.createDataFrame([(i,) for i in [*ids, None]], "doc_id bigint").repartition(4)
    order = sorted(set(ids), reverse=True)
    assert {r[0]: r[1] for r in descending_neighbours(frame).collect()} == dict(zip(order, order[1:] + order[:1]))


def test_edited_texts(spark, odd_docs, no_docs):
    texts = {5: "abcdefg", 9: "é漢xyz", 2: None, 1: "q"}
    got = with_half_of_next(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    assert {r["doc_id"]: r["edited"] for r in got.collect()} == {9: "é漢xab", 5: "abcd", 2: "", 1: "q"}
    assert with_half_of_next(odd_docs).count() == odd_docs.count()
    assert with_half_of_next(no_docs).count() == 0
