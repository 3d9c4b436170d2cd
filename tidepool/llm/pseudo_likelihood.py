"""Masked pseudo-likelihood: how well each word of a text follows from the words on both sides.

Every word has a class: frequent words one of their own, the others one by their ending. A small
network (an embedding for each side's class, a hidden layer, a softmax) predicts the class of a
hidden word from its neighbours' classes, and corpus counts give the chance of the word within its
class. A document's score is the sum of these log-probabilities over all its words.

The counts come from all documents: first of words, in hashed cells, then of class triples. The
triples hold all that the network can see of the corpus, so numpy trains it on every document
without sampling, and its answers for all pairs of neighbours fit in one table for scoring.

Null texts and texts without words score 0 over 0 words and have no mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import Block, blocks, mix, with_columns
from tidepool.sources.tables import load

CELLS = 1 << 20
FREQUENT, ENDINGS = 64, 31
CLASSES = FREQUENT + ENDINGS + 1
BORDER = CLASSES - 1  # stands before the first and after the last word
HIDDEN, STEPS = 48, 200


@dataclass
class WordModel:
    own_class: np.ndarray  # of each cell; ENDINGS words have FREQUENT
    log_count: np.ndarray  # of each cell
    log_class: np.ndarray | None = None  # [left class, right class, class], less the log-count of the class

    def classes(self, block: Block) -> np.ndarray:
        """Class of every word."""
        last = block.data[block.ends - 1].astype(np.uint64)
        before = np.where(block.ends - block.starts > 1, block.data[np.maximum(block.ends - 2, 0)], 0).astype(np.uint64)
        ending = (mix(last << np.uint64(8) | before) % np.uint64(ENDINGS)).astype(np.int64)
        own = self.own_class[cells(block)]
        return np.where(own < FREQUENT, own, FREQUENT + ending)


def cells(block: Block) -> np.ndarray:
    return (block.hashes % np.uint64(CELLS)).astype(np.int64)


def _neighbours(block: Block, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes to the left and right of every word, within its text."""
    left, right = np.roll(classes, 1), np.roll(classes, -1)
    worded = np.flatnonzero(np.diff(block.bounds))
    left[block.bounds[worded]] = BORDER
    right[block.bounds[worded + 1] - 1] = BORDER
    return left, right


def _sum_counts(docs: DataFrame, size: int, number: Callable[[Block], np.ndarray]) -> np.ndarray:
    """How often each number below size occurs over all words of docs; tasks add up their own share first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                numbers, counts = np.unique(number(block), return_counts=True)
                total[numbers] += counts
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["number", "n"])

    found = docs.select("text").mapInArrow(count, "number bigint, n bigint").groupBy("number").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[found.column("number").to_numpy()] = found.column("n").to_numpy()
    return total


def train_network(triples: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Log-probabilities [left, right, class] of a network fitted to triple counts of that shape."""
    size = triples.shape[0]
    pairs = triples.reshape(size * size, size).astype(np.float32)
    left, right = np.divmod(np.arange(size * size), size)
    seen = np.flatnonzero(pairs.sum(axis=1))
    goal = pairs[seen] / max(pairs.sum(), 1)
    weight = goal.sum(axis=1, keepdims=True)
    random = np.random.default_rng(1)
    shapes = [(size, HIDDEN), (size, HIDDEN), (HIDDEN, size), (size,)]
    net = [random.normal(0, 0.3, s).astype(np.float32) for s in shapes[:3]] + [np.log(goal.sum(axis=0) + 1e-6).astype(np.float32)]
    speed, power = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]

    def predict(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(net[0][left[rows]] + net[1][right[rows]])
        scores = hidden @ net[2] + net[3]
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    side = [np.zeros((size, len(seen)), np.float32) for _ in range(2)]
    side[0][left[seen], np.arange(len(seen))] = side[1][right[seen], np.arange(len(seen))] = 1
    for step in range(1, steps + 1 if len(seen) else 1):
        hidden, logs = predict(seen)
        off = np.exp(logs) * weight - goal
        back = (off @ net[2].T) * (1 - hidden**2)
        for i, slope in enumerate([side[0] @ back, side[1] @ back, hidden.T @ off, off.sum(axis=0)]):
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            power[i] = 0.99 * power[i] + 0.01 * slope**2
            net[i] -= 0.03 * (speed[i] / (1 - 0.9**step)) / (np.sqrt(power[i] / (1 - 0.99**step)) + 1e-8)
    return predict(np.arange(size * size))[1].reshape(triples.shape)


def learn(docs: DataFrame) -> WordModel:
    """Count words and class triples over all docs and train the network on them."""
    counts = _sum_counts(docs, CELLS, cells)
    own = np.full(CELLS, FREQUENT)
    top = np.argsort(-counts, kind="stable")[:FREQUENT]
    own[top] = np.arange(FREQUENT)
    # An unseen word counts as half a word.
    model = WordModel(own, np.log(np.maximum(counts, 0.5)).astype(np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def triples(block: Block) -> np.ndarray:
        classes = shared.value.classes(block)
        left, right = _neighbours(block, classes)
        return (left * CLASSES + right) * CLASSES + classes

    found = _sum_counts(docs, CLASSES**3, triples).reshape(CLASSES, CLASSES, CLASSES)
    totals = np.log(np.maximum(found.sum(axis=(0, 1)), 1))
    return WordModel(own, model.log_count, (train_network(found) - totals).astype(np.float32))


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """docs with n_words, log_likelihood (the sum over all words) and mean_log_likelihood."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        known, totals, sums = shared.value, np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
        for block in blocks(batch.column("text")):
            classes = known.classes(block)
            logs = known.log_class[(*_neighbours(block, classes), classes)] + known.log_count[cells(block)]
            lengths = np.diff(block.bounds)
            here = slice(block.first, block.first + len(lengths))
            totals[here] = lengths
            sums[here] = np.bincount(np.repeat(np.arange(len(lengths)), lengths), logs, len(lengths))
        return [pa.array(totals), pa.array(sums), pa.array(sums / np.maximum(totals, 1), mask=totals == 0)]

    return with_columns(docs, "n_words bigint, log_likelihood double, mean_log_likelihood double", compute)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of all of them."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    return score(docs, learn(docs)).drop("text")
