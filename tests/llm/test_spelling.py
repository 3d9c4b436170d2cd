import random

import numpy as np

from tidepool.llm import spelling


def edits(word, letters):
    """Every text that differs from word by one inserted, deleted or replaced letter."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    gone = {a + b[1:] for a, b in cut if b}
    return (gone | {a + x + b[1:] for a, b in cut if b for x in letters} | {a + x + b for a, b in cut for x in letters}) - {word}


def brute_force(counts):
    letters = set("".join(counts))
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    form = {w: min(xs, key=lambda x: (-counts[x], x), default=None) for w, xs in near.items()}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_matches_brute_force_on_crowded_words(spark):
    # Few letters make repeated bigrams, many ties and long chains of forms.
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(900)}
    counts = {w: 5 ** rng.randint(1, 6) for w in words} | {"a" * 40: 5, "a" * 41: 25, "a" * 42: 125}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(5))
    expected = brute_force(counts)
    assert {tuple(r) for r in got.collect()} == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_chain_of_forms_ends_at_the_most_frequent_word(spark):
    counts = [("colour", 5**7), ("colours", 5**6), ("colourss", 5**5), ("coloursss", 5**4), ("colourssss", 5**3), ("harbour", 7)]
    got = {r["word"]: r for r in spelling.group_variants(spark.createDataFrame(counts, "word string, n bigint")).collect()}
    assert {w: r["root"] for w, r in got.items()} == {w: "colour" if w[0] == "c" else w for w, _ in counts}
    assert (got["harbour"]["form"], got["harbour"]["n_near"], got["harbour"]["form_n"]) == (None, 0, None)


def test_pivots_are_the_cheapest_pair_that_does_not_overlap():
    frequencies = np.ones(spelling.CELLS, np.int64)
    for gram, n in {"ab": 1, "bc": 1, "cd": 9, "de": 5, "ef": 9}.items():
        frequencies[spelling._cell(gram)] = n
    prefix, pivots = spelling.prefix_and_pivots("abcdef", frequencies)
    assert [g for _, g, _ in prefix] == ["ab", "bc", "de"]
    assert {g for _, g, _ in pivots} == {"ab", "de"}


def test_runs_of_letters_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Ünder THE_sea, Éa1b"), (2, None), (3, "")], "doc_id bigint, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "Ünder"), (1, "the"), (1, "sea"), (1, "Éa"), (1, "b")]


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "1 AS word", "2 AS n", "3 AS near").unionByName(
        spark.createDataFrame([(9, "Spelling " * 6 + "spellin " * 5)], "doc_id bigint, text string"), allowMissingColumns=True)
    got = spelling.group_variants(spelling.count_words(spelling.letter_runs(docs)))
    assert sorted(got.collect()) == [("spellin", None, "spellin", 5, 1, None), ("spelling", None, "spelling", 6, 1, None)]
    assert spelling.group_variants(spelling.count_words(spelling.letter_runs(no_docs))).count() == 0
