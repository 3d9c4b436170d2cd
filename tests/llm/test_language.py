import random

from tidepool.llm.language import has_letter, identify, learn_profiles

# Made-up languages: each builds words from its own syllables.
SYLLABLES = {"aa": "ka to mi ru sa ne".split(), "bb": "schl ung eit ver ü ch".split(), "cc": "ó ción que los ar ñ".split()}


def sentences(n, seed):
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
    return [(i, " ".join(word(lang).title() for _ in range(rng.randint(4, 60))), lang) for i in range(n) for lang in [rng.choice(list(SYLLABLES))]]


def test_held_out_languages(spark):
    profiles = learn_profiles(spark.createDataFrame(sentences(200, 1), "doc_id int, text string, lang string").repartition(5))
    got = identify(spark.createDataFrame(sentences(200, 2), "doc_id int, text string, lang string"), profiles).toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.98
    assert got["score"].between(0, 1).all()


def test_odd_rows_and_nothing_learned(odd_docs, no_docs):
    got = identify(odd_docs, learn_profiles(odd_docs))
    assert got.columns == [*odd_docs.columns, "lang_pred", "score"] and got.count() == odd_docs.count()
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in got.collect())
    assert learn_profiles(no_docs) == {} and identify(no_docs, {}).count() == 0
    assert {r["lang_pred"] for r in identify(odd_docs, {}).collect()} == {"und"}


def test_number_signs_are_no_letters():
    assert [has_letter(x) for x in (None, "", "12 _", "½ ²", "Ⅷ ①", "½ a", "é", "中", "ª")] == [False] * 5 + [True] * 4
