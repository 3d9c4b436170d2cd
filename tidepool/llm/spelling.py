"""Spelling variants: words one edit apart, grouped under the spelling that is far more common.

Two words are near if they differ by exactly one inserted, deleted or replaced code point. A word's
form is its most frequent near word (ties: the first in code-point order), if that is at least
``FACTOR`` times as frequent. A word's root is where following the forms ends, the word itself if it
has none.

Near words are found by pivotal grams. Every word is cut into bigrams, ordered from rare to common.
Its prefix is the rarest three of them; its pivots are the two rarest in the prefix that don't
overlap, chosen by dynamic programming. One edit can touch only one of the two pivots, so the other
one stands in every near word, moved by one place at most, and among the grams of the prefix of
that word or the other way round. Pivots are therefore looked up by gram, place and length among
the prefixes of all words, and each pair found is verified.

Texts and words that are null give no words. Repeated rows count again. An empty table gives an
empty result. Texts of any length are taken whole.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH = 6  # of a word; three bigrams need four code points
LEAST_COUNT = 5
FACTOR = 5
PREFIX = 3  # one edit touches two bigrams at most
CELLS = 1 << 16  # frequencies of bigrams are counted in so many cells; the order they give is all that matters
# (change of place, change of length) of a gram that one edit leaves whole
SHIFTS = [(0, 0), (0, 1), (1, 1), (0, -1), (-1, -1)]


def lower_ascii(word: Column) -> Column:
    """word with A-Z in lower case and all else as it is."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters in every text, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the distinct words that are long and frequent enough."""
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _cell(gram: str) -> int:
    return zlib.crc32(gram.encode()) % CELLS


def _grams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def _gram_frequencies(words: DataFrame) -> np.ndarray:
    """How many bigrams of all words fall into each cell: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CELLS, np.int64)
        for batch in batches:
            cells = [_cell(g) for w in batch.column("word").to_pylist() for g in _grams(w)]
            found += np.bincount(np.array(cells, np.int64), minlength=CELLS)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["cell", "n"])

    frequencies = np.zeros(CELLS, np.int64)
    for cell, n in words.select("word").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        frequencies[cell] = n
    return frequencies


def prefix_and_pivots(word: str, frequencies: np.ndarray) -> tuple[list, tuple]:
    """The rarest grams of word as (frequency, gram, place), and the two that don't overlap with the least sum."""
    grams = sorted((int(frequencies[_cell(g)]), g, i) for i, g in enumerate(_grams(word)))
    last = grams[PREFIX - 1][:2]
    prefix = sorted((g for g in grams if g[:2] <= last), key=lambda g: g[2])
    cheapest, pair = [None], (math.inf, None, None)  # cheapest[i]: of the first i grams by place
    apart = 0
    for gram in prefix:
        while prefix[apart][2] <= gram[2] - 2:
            apart += 1
        if apart:
            pair = min(pair, (cheapest[apart][0] + gram[0], cheapest[apart], gram))
        cheapest.append(gram if cheapest[-1] is None else min(cheapest[-1], gram))
    return prefix, pair[1:]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) of all pairs of near words in words (word, n), in both directions."""
    frequencies = _gram_frequencies(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                prefix, pivots = prefix_and_pivots(word, frequencies)
                rows += [(word, n, g[1], g[2], len(word), g in pivots) for g in prefix]
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n", "gram", "place", "size", "pivot"])

    grams = words.select("word", "n").mapInArrow(index, "word string, n bigint, gram string, place int, size int, pivot boolean").checkpoint()
    shifts = F.explode(F.array(*[F.struct((F.col("place") + a).alias("place"), (F.col("size") + b).alias("size")) for a, b in SHIFTS]))
    pivots = grams.where("pivot").select("word", "n", "gram", shifts.alias("at")).select("word", "n", "gram", "at.*")
    prefixes = grams.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "gram", "place", "size")
    found = pivots.join(prefixes, ["gram", "place", "size"]).where(F.levenshtein("word", "near", 1) == 1)
    one, other = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    pairs = found.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    return both.select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root) of words that have a form. Each step up multiplies n, which bounds the steps by most.

    Every round joins the table with itself and so doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps = int(math.log(max(most, 1), FACTOR)) + 1
    for _ in range(steps.bit_length()):
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root")).checkpoint()
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of words (word, n), whose words are distinct."""
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("has_form", -F.col("best.n") >= FACTOR * F.col("n"))
    forms = known.select(
        "word", F.when(F.col("has_form"), F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(F.col("has_form"), -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    linked = forms.where("form IS NOT NULL")
    most = linked.agg(F.max("form_n")).first()[0] or 0
    rooted = forms.join(_roots(linked, most), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
