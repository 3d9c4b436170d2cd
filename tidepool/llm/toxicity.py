"""Toxicity grades by cumulative-link ordinal regression.

A grade says how bad a text is: 0 for harmless, then one more for each threshold that its score
passes. All thresholds share one weight for every feature, so they stay in order, and the chance of
a grade is the difference of neighbouring cumulative chances. The expected severity is the mean
grade, scaled to 0 to 1.

Features are hashed words and word beginnings, weighted by the square root of their share in the
text. Beginnings find a word again under endings that no labelled text has. The model is
fitted by numpy on a bounded sample of labelled texts and then grades every whole text, batch by
batch. Null texts and texts without words have severity 0. Without any labelled text nothing is toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import Block, blocks, with_columns
from tidepool.sources.tables import load

FEATURES = 1 << 18
BEGINNINGS = (4, 5, 6, 7)  # bytes
SAMPLE_ROWS = 12_000
STEPS = 300
DECAY = 1e-4
LEAST_TEXTS = 5


@dataclass
class OrdinalModel:
    weights: np.ndarray | None  # one for each feature, shared by all thresholds
    thresholds: np.ndarray  # ascending

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Chance of passing each threshold, a row for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))

    def severity(self, scores: np.ndarray) -> np.ndarray:
        return self.chances(scores).mean(axis=1)


def _features(block: Block, size: int = FEATURES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) of the words of every text and their beginnings."""
    lengths = np.diff(block.bounds)
    texts = np.repeat(np.arange(len(lengths)), lengths)
    number = lambda texts, hashes: texts * size + (hashes % np.uint64(size)).astype(np.int64)
    starts = [number(texts[words], hashes + np.uint64(n)) for n in BEGINNINGS for words, hashes in [block.beginnings(n)]]
    keys, counts = np.unique(np.concatenate([number(texts, block.hashes), *starts]), return_counts=True)
    texts = keys // size
    return texts, keys % size, np.sqrt(counts / lengths[texts])


def _descend(parameters: np.ndarray, slope_at, steps: int = STEPS) -> np.ndarray:
    """Minimise by Adam; slope_at gives the gradient."""
    speed, size = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        slope = slope_at(parameters)
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        parameters = parameters - 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-12)
    return parameters


def fit(texts: list[str], grades: np.ndarray) -> OrdinalModel:
    """Fit weights and thresholds to grades 0, 1, 2, ... by cumulative log-likelihood.

    Features of fewer than LEAST_TEXTS texts are left out. The weights are held small, which keeps
    chance words from counting; then their common scale and the thresholds are fitted freely.
    """
    column, held = pa.array(texts, pa.string()), np.zeros(FEATURES, np.int64)
    for block in blocks(column):
        held += np.bincount(_features(block)[1], minlength=FEATURES)
    parts = []  # one for each block, in small types: together they are many times the texts' words
    for block in blocks(column):
        rows, features, values = _features(block)
        often = held[features] >= LEAST_TEXTS
        parts.append((slice(block.first, block.first + len(block.bounds) - 1), rows[often].astype(np.int32), features[often].astype(np.int32), values[often].astype(np.float32)))
    passed = grades[:, None] > np.arange(max(int(grades.max()), 1))
    shares = np.clip(passed.mean(axis=0), 1e-3, 1 - 1e-3)

    def score(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(rows, weights[features] * values, at.stop - at.start) for at, rows, features, values in parts])

    def errors(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return (OrdinalModel(None, thresholds).chances(scores) - passed) / passed.size

    def slope(p: np.ndarray) -> np.ndarray:
        off = errors(score(p[:FEATURES]), p[FEATURES:])
        weights = DECAY * p[:FEATURES]
        for at, rows, features, values in parts:
            weights += np.bincount(features, off[at].sum(axis=1)[rows] * values, FEATURES)
        return np.concatenate([weights, -off.sum(axis=0)])

    start = np.concatenate([np.zeros(FEATURES), np.log((1 - shares) / shares)])
    found = _descend(start, slope)
    scores = score(found[:FEATURES])

    def scale_slope(p: np.ndarray) -> np.ndarray:
        off = errors(p[0] * scores, p[1:])
        return np.concatenate([[(off.sum(axis=1) * scores).sum()], -off.sum(axis=0)])

    scale, *thresholds = _descend(np.concatenate([[1.0], found[FEATURES:]]), scale_slope)
    return OrdinalModel(scale * found[:FEATURES], np.sort(thresholds))


def grade(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """docs with severity (0 to 1), grade, the highest threshold that is passed more likely than not, and toxic (grade 1 or more)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        severity, grades = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int32)
        fitted = shared.value
        for block in blocks(batch.column("text")) if fitted else ():
            texts, features, values = _features(block, len(fitted.weights))
            scores = np.bincount(texts, fitted.weights[features] * values, len(block.bounds) - 1)
            worded = np.flatnonzero(np.diff(block.bounds))
            severity[block.first + worded] = fitted.severity(scores[worded])
            grades[block.first + worded] = (fitted.chances(scores[worded]) > 0.5).sum(axis=1)
        return [pa.array(severity), pa.array(grades), pa.array(grades > 0)]

    return with_columns(docs, "severity double, grade int, toxic boolean", compute)


def fit_labelled(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> OrdinalModel | None:
    """Fit on at most so many labelled documents, those whose ids have the smallest hashes.

    Grade 1 is toxic language in a text of good quality, grade 2 in one that is poor besides.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    known = known.select("doc_id", F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).otherwise(0).alias("level"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "level").limit(rows))
    found = docs.select("doc_id", "text").join(sample, "doc_id").where("text IS NOT NULL").select("text", "level").toPandas()
    return fit(found["text"].tolist(), found["level"].to_numpy()) if found["level"].nunique() > 1 else None


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    return grade(docs, fit_labelled(docs, load(spark, sf_dir, "labels"))).drop("text")
