"""Every stage on odd rows and on none, then all of them over a small folder of tables."""

import pytest

import corpus_pipeline
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    clean = spark.createDataFrame([(i, words(50, i), "en", "a", 9) for i in range(100, 130)], odd_docs.schema)
    leak = spark.createDataFrame([(200, words(30, 200) + " " + words(12, "b"), "en", "a", 9), (201, words(30, 201) + " " + words(20, 105), "en", "a", 9)], odd_docs.schema)
    odd_docs.unionByName(clean).unionByName(leak).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, words(12, "b"))], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100, 120)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, folder):
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(100, 130)) <= set(got) and 1 in got
    assert not {2, 3, 4, 5, 200} & set(got)
    assert got[201]["text"] == words(30, 201) and got[201]["n_chars"] == len(words(30, 201))


def test_documents_stay_when_no_language_is_known(spark, folder, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang", "source", "n_chars")
    got = corpus_pipeline.identify_language(spark, docs, folder)
    assert sorted(str(r["doc_id"]) for r in got.collect()) == ["1", "2", "2", "6", "7", "7", "None"]


def test_stages_take_empty_tables(spark, folder, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, no_docs, folder)
        assert got.count() == 0 and got.columns[:5] == no_docs.columns, name
