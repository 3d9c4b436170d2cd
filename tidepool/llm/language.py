"""Language identification by rank order of n-grams.

Each language is described by its most frequent n-grams, in order of frequency. A text's own
ranking is compared with every language's: the out-of-place distance adds up how far each n-gram
stands from its place there, and an n-gram that the language's ranking lacks counts as far as can
be. The nearest language wins. N-grams are one to three UTF-8 bytes of lower-cased letters, with
one space for whatever lies between words.

Texts that are null or hold no letter get the language ``und`` and score 0. With nothing to learn
from, every text does. Repeated rows each get their own result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.words import LOWER, bytes_of, with_columns
from tidepool.sources.tables import load

UNDETERMINED = "und"
PROFILE_SIZE = 400
MERGE_AT = 2_000_000
LETTER_OR_NUMBER_SIGN = re.compile(r"[^\W\d_]")  # also finds signs such as a half or a square
_IS_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def _grams(data: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of one to three bytes in a text."""
    low = LOWER[data]
    upper = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)  # accented Latin capitals
    low[1:][upper] += 0x20
    letter = _IS_LETTER[data]
    low[~letter] = 0x20
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    one = np.concatenate([[0x20], low[keep], [0x20]]).astype(np.uint32)
    two = one[:-1] << np.uint32(8) | one[1:]
    three = two[:-1] << np.uint32(8) | one[2:]
    return np.concatenate([one[one != 0x20], two, three])


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in LETTER_OR_NUMBER_SIGN.finditer(text or ""))


def _counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    return codes[first], np.diff(np.append(first, len(codes)))


def _ranking(data: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first, ties by code."""
    codes, counts = _counts(_grams(data))
    return codes[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial n-gram counts of each language in this partition."""
    found: dict[str, list] = {}

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return codes, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, data, bounds in bytes_of(batch.column("text")):
            for i in range(len(bounds) - 1):
                parts = found.setdefault(langs[first + i], [])
                parts.append(_counts(_grams(data[bounds[i] : bounds[i + 1]])))
                if len(parts) > 1000 or sum(len(c) for c, _ in parts[1:]) > MERGE_AT:
                    parts[:] = [merged(parts)]
    for lang, parts in found.items():
        codes, counts = merged(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int64()), pa.array(counts)],
            names=["lang", "gram", "n"],
        )


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The size most frequent n-grams of every language in labelled (text, lang), over all its rows.

    Only these rankings reach the driver: at most size numbers a language.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.mapInArrow(_count_by_language, "lang string, gram bigint, n bigint")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    profiles: dict[str, list] = {}
    for lang, gram, _ in sorted(top.where(F.col("rank") <= size).select("lang", "gram", "rank").collect(), key=lambda r: (r[0], r[2])):
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(grams, np.uint32) for lang, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """docs with lang_pred, the nearest language, and score, 1 for an equal ranking and 0 for no n-gram in common."""
    names = list(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.uint32), *profiles.values()]))
    places = np.full((len(names), len(known) + 1), -1, np.int32)  # the last column stands for unknown n-grams
    for k, grams in enumerate(profiles.values()):
        places[k, np.searchsorted(known, grams)] = np.arange(len(grams))

    def nearest(data: np.ndarray) -> tuple[str, float]:
        ranking = _ranking(data, size)
        at = np.minimum(np.searchsorted(known, ranking), len(known) - 1)
        there = places[:, np.where(known[at] == ranking, at, len(known))]
        apart = np.where(there < 0, size, np.minimum(np.abs(there - np.arange(len(ranking))), size))
        distance = apart.mean(axis=1)
        best = int(np.argmin(distance))
        return names[best], 1 - float(distance[best]) / size

    def compute(batch: pa.RecordBatch) -> list:
        texts, out = batch.column("text"), []
        for first, data, bounds in bytes_of(texts):
            for i in range(len(bounds) - 1):
                text = data[bounds[i] : bounds[i + 1]]
                lettered = names and has_letter(texts[first + i].as_py())
                out.append(nearest(text) if lettered else (UNDETERMINED, 0.0))
        return [pa.array([x for x, _ in out], pa.string()), pa.array([x for _, x in out], pa.float64())]

    return with_columns(docs, "lang_pred string, score double", compute)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter, chosen by a checksum of doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = load(spark, sf_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
