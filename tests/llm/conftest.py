"""Small document tables that every operator must take: odd rows, and no rows."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(n, seed=0):
    """n different made-up words."""
    return " ".join(f"w{seed}x{i}" for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, ties, repeated rows and an id with two texts."""
    rows = [
        (1, words(60), "en", "a", 1), (2, words(60), "en", "a", 1), (2, words(60), "en", "a", 1),
        (3, None, None, None, None), (4, "", "en", "a", 0), (5, "?!\n \t", "en", "a", 5),
        (6, "é " * 30_000, "fr", None, None), (7, "one", "en", "b", 3), (7, words(40, 7), "en", "b", 3), (None, words(60), "en", "b", 1),
        (None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
