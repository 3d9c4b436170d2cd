"""Substring dedup: remove passages that an earlier document already has.

A window is WINDOW consecutive words, parted by white space and compared as they are. Words covered
by a window that also starts in a document with a smaller doc_id are removed.

Seeds are winnowed anchors: of the short word runs inside a window, the one with the smallest hash.
Equal windows choose equal anchors, and neighbouring windows mostly share one, so a text is cut into
stretches of windows with one anchor each, about one for every five words. An anchor that occurs in
one document only rules its windows out. Where all stretches around an anchor are equal, the match
extends over the whole stretch. Only where they differ, at the borders of repeated passages, are
windows looked up one by one. Adjoining windows make up the maximal repeats.

Null texts have no words and stay null. A null doc_id is neither earlier nor later than any other, so
its rows stay whole. Rows of one doc_id don't count as repeats of each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import SPACED, Block, Sequence, blocks, mix, with_columns
from tidepool.session import checkpoint_root
from tidepool.sources.tables import load

WINDOW = 13
ANCHOR_WORDS = 4
COUNT_BITS, START_BITS = 8, 32  # of a packed place; the rest tells texts of one doc_id apart
ANCHOR_BITS, CONTENT_BITS = 48, 40  # short hashes take less room in a shuffle; both must agree
STRETCH = "anchor bigint, content bigint, doc_id bigint, place bigint"
SAMPLE, COMMON, MOST_COMMON = 0.02, 50, 1000  # anchors found COMMON times in the sample, the MOST_COMMON of them, are handled apart
SLICE_ROWS = 100


def _tags(block: Block) -> np.ndarray:
    """The part of a packed place that stands for the text."""
    return Sequence(block.hashes).hashes(block.bounds[:-1], block.bounds[1:]) >> np.uint64(COUNT_BITS + START_BITS) << np.uint64(COUNT_BITS + START_BITS)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, content, doc_id, place): windows that share an anchor, with a hash of all their words."""
    for batch in _slices(batches):
        for block in blocks(batch.column("text"), SPACED):
            starts, texts = block.text_of(WINDOW)
            if not len(starts):
                continue
            words = Sequence(block.hashes)
            runs = np.arange(len(block.hashes) - ANCHOR_WORDS + 1)
            runs = words.hashes(runs, runs + ANCHOR_WORDS) >> np.uint64(64 - ANCHOR_BITS)
            anchors, offsets = runs[starts], np.zeros(len(starts), np.int64)
            for offset in range(1, WINDOW - ANCHOR_WORDS + 1):
                other = runs[starts + offset]
                smaller = other < anchors
                anchors[smaller] = other[smaller]
                offsets[smaller] = offset
            at = starts + offsets
            first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (texts[1:] != texts[:-1])]))
            counts = np.diff(np.append(first, len(starts)))
            begin, text = starts[first], texts[first]
            content = mix(words.hashes(begin, begin + counts + WINDOW - 1) + offsets[first].astype(np.uint64)) >> np.uint64(64 - CONTENT_BITS)
            place = _tags(block)[text] | (begin - block.bounds[text]).astype(np.uint64) << np.uint64(COUNT_BITS) | counts.astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[first].view(np.int64)), pa.array(content.view(np.int64)), batch.column("doc_id").take(pa.array(block.first + text)), pa.array(place.view(np.int64))],
                names=["anchor", "content", "doc_id", "place"],
            )


def _unpacked(batch: pa.RecordBatch, name: str, block: Block, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, count) of the places in a list column that belong to the block's texts."""
    lists = batch.column(name).slice(block.first, len(tags))
    places = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    texts = np.repeat(np.arange(len(tags)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    own = places >> np.uint64(COUNT_BITS + START_BITS) << np.uint64(COUNT_BITS + START_BITS) == tags[texts]
    texts, places = texts[own], places[own]
    starts = (places >> np.uint64(COUNT_BITS) & np.uint64(2**START_BITS - 1)).astype(np.int64)
    return texts, block.bounds[texts] + starts, (places & np.uint64(2**COUNT_BITS - 1)).astype(np.int64)


def _pack(batch: pa.RecordBatch) -> list:
    """Compressed texts, which take half the room in a shuffle."""
    return [pa.array([None if t is None else zlib.compress(t.encode(), 1) for t in batch.column("text").to_pylist()], pa.binary())]


def _unpack(batch: pa.RecordBatch) -> pa.Array:
    return pa.array([None if t is None else zlib.decompress(t) for t in batch.column("text").to_pylist()], pa.binary()).cast(pa.string())


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, doc_id, place) of every window in the stretches listed as unsure."""
    for batch in _slices(batches):
        for block in blocks(_unpack(batch), SPACED):
            tags = _tags(block)
            texts, starts, counts = _unpacked(batch, "_unsure", block, tags)
            texts = np.repeat(texts, counts)
            starts = np.repeat(starts, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            windows = Sequence(block.hashes).hashes(starts, starts + WINDOW)
            place = tags[texts] | (starts - block.bounds[texts]).astype(np.uint64) << np.uint64(COUNT_BITS) | np.uint64(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.view(np.int64)), batch.column("doc_id").take(pa.array(block.first + texts)), pa.array(place.view(np.int64))],
                names=["window", "doc_id", "place"],
            )


def _cut(batch: pa.RecordBatch) -> list:
    """(text, n_words, n_removed): each text without its repeated words; kept words keep the white space after them."""
    texts, totals, removed = [], [], []
    whole = _unpack(batch)
    for block in blocks(whole, SPACED):
        tags = _tags(block)
        border = np.zeros(len(block.hashes) + 1, np.int64)
        for name in ("_repeated", "_repeated_windows"):
            _, starts, counts = _unpacked(batch, name, block, tags)
            np.add.at(border, starts, 1)
            np.add.at(border, starts + counts + WINDOW - 1, -1)
        gone = np.cumsum(border[:-1]) > 0
        for i, (a, b) in enumerate(zip(block.bounds, block.bounds[1:])):
            lost = gone[a:b]
            totals.append(b - a)
            removed.append(int(lost.sum()))
            if not removed[-1]:
                texts.append(whole[block.first + i].as_py())
                continue
            turns = np.flatnonzero(np.diff(np.concatenate([[True], lost, [True]]).astype(np.int8)))
            stops = np.append(block.starts[a:b], block.ends[b - 1])
            texts.append(b"".join(block.data[stops[x] : stops[y]].tobytes() for x, y in zip(turns[::2], turns[1::2])).decode().rstrip(" \t\n\v\f\r"))
    return [pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]


def _common_anchors(texts: DataFrame) -> list[int]:
    """Anchors that are frequent in a sample of the texts. They give the same result, but are not shuffled by anchor."""
    counts = texts.sample(SAMPLE, seed=1).mapInArrow(_stretches, STRETCH).groupBy("anchor").count()
    return [anchor for anchor, _ in counts.where(F.col("count") >= COMMON).orderBy(F.desc("count")).limit(MOST_COMMON).collect()]


def _spread(stretches: DataFrame) -> DataFrame:
    """Which documents have an anchor, and whether the stretches around it are all equal."""
    found = stretches.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("place").alias("any")
    )
    return found.where("first < last AND any IS NOT NULL").select("anchor", "first", "low", (F.col("low") == F.col("high")).alias("alike"))


def _shared(stretches: DataFrame, spread: DataFrame) -> DataFrame:
    """Stretches that an earlier document has, and all those around anchors whose stretches differ."""
    return stretches.join(spread, "anchor").where("(doc_id > first AND content = low) OR NOT alike").select("doc_id", "place", "alike")


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that no more texts are held in several forms at once."""
    for batch in batches:
        for i in range(0, max(batch.num_rows, 1), SLICE_ROWS):
            yield batch.slice(i, SLICE_ROWS)


def _in_slices(compute: Callable[[pa.RecordBatch], list]) -> Callable[[pa.RecordBatch], list]:
    return lambda batch: [pa.concat_arrays(columns) for columns in zip(*map(compute, _slices([batch])))]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs with repeated passages cut out of text, and n_words and n_removed, the words before and the words cut."""
    checkpoint_root(docs.sparkSession)
    known = docs.where("doc_id IS NOT NULL")
    # Both joins below shuffle the compressed texts by doc_id; with equal filters Spark does so once.
    texts, packed = known.select("doc_id", "text"), with_columns(known, "text binary", _in_slices(_pack)).where("doc_id IS NOT NULL")
    stretches, common = texts.mapInArrow(_stretches, STRETCH), _common_anchors(texts)
    # All other anchors are shuffled once: counting them needs the same columns as joining them.
    others = stretches.where(~F.col("anchor").isin(common)).repartition("anchor")
    shared = _shared(others, _spread(others))
    if common:
        few = stretches.where(F.col("anchor").isin(common))
        shared = shared.unionByName(_shared(few, F.broadcast(_spread(few))))
    listed = shared.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("alike"), F.col("place"))).alias("_repeated"), F.collect_list(F.when(~F.col("alike"), F.col("place"))).alias("_unsure")
    )
    listed = listed.checkpoint()
    unsure = packed.join(listed.where("size(_unsure) > 0"), "doc_id").select("doc_id", "text", "_unsure")
    windows = unsure.mapInArrow(_single_windows, "window bigint, doc_id bigint, place bigint")
    spread = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(spread, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("place").alias("_repeated_windows"))
    places = listed.select("doc_id", "_repeated").join(later, "doc_id", "left")
    unknown = with_columns(docs.where("doc_id IS NULL"), "text binary", _in_slices(_pack))
    joined = packed.join(places, "doc_id", "left").unionByName(unknown, allowMissingColumns=True)
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return with_columns(joined, "text string, n_words bigint, n_removed bigint", _in_slices(_cut)).select(*kept, "n_words", "n_removed")


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    left = remove_repeats(load(spark, sf_dir, "documents").select("doc_id", "text"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))
