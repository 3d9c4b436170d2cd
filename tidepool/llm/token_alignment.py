"""Line up the tokens of two tokenizers and count which ids stand for the same bytes.

Texts are encoded by a byte-level tokenizer (A, fed the text after a space) and by a SentencePiece
model (B, which puts that space in front itself). Each token covers a range of the same bytes. All
ranges are sorted by start, and the running maximum of their ends shows where a group of tokens
closes: where the next start has reached it. Within a group, every A and B token that overlap are a
link. The counts of linked ids over the corpus say how ids of one vocabulary translate to the other.

Texts are worked on in blocks. A block keeps its different id pairs once, in how many of its
documents each occurs, and for each document only places in that list. So the corpus-wide counts
and their way back to the documents shuffle one row for each pair and block, however common a pair is.

Texts that are null, empty or changed by one of the tokenizers (a U+2581 in them becomes a space)
have no tokens. Repeated rows count as documents of their own. Texts of any length are taken whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.pieces import PIECE_MODEL, joined, piece_model
from tidepool.llm.words import bytes_of
from tidepool.session import run_folder
from tidepool.sources.tables import load

BYTE_MODEL = "byte_bpe_50k.json"
# How byte-level tokenizers part a text before they merge bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_LINKS = 3_000_000
DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs"]
SCORED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
_ROW = pa.struct([(name, pa.string() if name == "groups_sha256" else pa.int64()) for name in DOCUMENT])
BLOCK = {"block": pa.int64(), "pairs": pa.list_(pa.int64()), "docs": pa.list_(pa.int64()), "documents": pa.list_(_ROW), "links": pa.binary()}


class ByteModel:
    """A byte-level tokenizer, read from its JSON file."""

    def __init__(self, serialized: bytes):
        model = json.loads(serialized)
        if model["model"]["type"] != "BPE" or model["pre_tokenizer"]["type"] != "ByteLevel" or model["normalizer"]:
            raise ValueError("the model must be of byte pairs on the byte level, without a normaliser")
        plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        vocabulary = {bytes(map(letters.get, token)): i for token, i in model["model"]["vocab"].items()}
        merged = [vocabulary[bytes(map(letters.get, "".join(pair)))] for pair in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids must rise in the order of the merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=vocabulary, special_tokens={})
        texts = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            texts[i] = token
        self.texts = pa.array(texts, pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where those of each text begin."""
        ids = [np.array(self.encoding.encode_ordinary(t), np.int64) for t in texts]
        return np.concatenate([np.zeros(0, np.int64), *ids]), np.cumsum([0, *map(len, ids)])


@lru_cache(maxsize=2)
def byte_model(serialized: bytes) -> ByteModel:
    """The tokenizer, read once in every worker."""
    return ByteModel(serialized)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the group that each range belongs to; ranges of different groups don't overlap."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(starts), np.int64)
    groups[order[1:]] = np.cumsum(starts[order][1:] >= reached[:-1])
    return groups


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ranges (starts, ends) of a and b that overlap; the ranges of each side follow one another."""
    first = np.searchsorted(b[1], a[0], "right")
    counts = np.searchsorted(b[0], a[1], "left") - first
    one = np.repeat(np.arange(len(first)), counts)
    return one, np.arange(len(one)) - np.repeat(np.cumsum(counts) - counts - first, counts)


class Aligner:
    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.a, self.b = byte_model(byte_file), piece_model(piece_file)
        ids = [f"{i}{end}".encode() for size, ends in ((len(self.a.texts), ",|"), (len(self.b.texts), ",;")) for end in ends for i in range(size)]
        self.written = pa.array(ids, pa.large_binary())

    def _kept(self, texts: pa.Array, ids: np.ndarray, first: np.ndarray, data: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text make up its bytes."""
        out, where = joined(texts, ids)
        return np.array([out[where[a] : where[b]].tobytes() == t for a, b, t in zip(first, first[1:], data)], bool)

    def align(self, texts: list[bytes]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """(n_a, n_b, n_groups, n_links of each text; digests of the groups; text and id pair of each link)."""
        spaced = [b" " + t if t else b"" for t in texts]
        ids_a, first_a = self.a.encode([t.decode() for t in spaced])
        normal = [self.b.normalise(t)[0] for t in texts]
        ids_b, first_b = self.b.encode_normalised(b"".join(normal), np.cumsum([0, *map(len, normal)]))
        whole = self._kept(self.a.texts, ids_a, first_a, spaced) & self._kept(self.b.texts, ids_b, first_b, spaced)
        sides, starts, ends = [], [], []
        for texts_, ids, first in ((self.a.texts, ids_a, first_a), (self.b.texts, ids_b, first_b)):
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            ids, text = ids[whole[text]], text[whole[text]]
            sides.append((ids.astype(np.int64), text))
            sizes = np.diff(joined(texts_, ids)[1])  # both sides have the same bytes in all, so the same places
            ends.append(np.cumsum(sizes))
            starts.append(ends[-1] - sizes)
        (ids_a, text_a), (ids_b, text_b) = sides
        groups = coalesce(np.concatenate(starts), np.concatenate(ends))
        one, other = overlaps((starts[0], ends[0]), (starts[1], ends[1]))
        n_a, n_b, n_links = (np.bincount(t, minlength=len(texts)) for t in (text_a, text_b, text_a[one]))
        last = np.flatnonzero(np.diff(groups[: len(ids_a)], append=-1))  # of the A tokens of each group
        n_groups = np.bincount(text_a[last], minlength=len(texts))
        return np.stack([n_a, n_b, n_groups, n_links]), self._digests(ids_a, ids_b, groups, n_a + n_b), text_a[one], ids_a[one] << 32 | ids_b[other]

    def _digests(self, ids_a: np.ndarray, ids_b: np.ndarray, groups: np.ndarray, counts: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as A ids|B ids;A ids|B ids."""
        size_a, size_b = len(self.a.texts), len(self.b.texts)
        in_a, in_b = groups[: len(ids_a)], groups[len(ids_a) :]
        row_a = ids_a + size_a * (np.diff(in_a, append=-1) != 0)
        row_b = 2 * size_a + ids_b + size_b * (np.diff(in_b, append=-1) != 0)
        rows = np.zeros(len(groups), np.int64)
        rows[np.arange(len(ids_a)) + np.searchsorted(in_b, in_a, "left")] = row_a
        rows[np.arange(len(ids_b)) + np.searchsorted(in_a, in_b, "right")] = row_b
        data, where = joined(self.written, rows)
        bounds = where[np.cumsum([0, *counts])]
        return [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(bounds, bounds[1:])]


class _Block:
    """Documents that share one list of id pairs."""

    def __init__(self, number: int):
        self.number, self.rows, self.pairs, self.times, self.links = number, [], [], [], 0

    def add(self, doc_ids: list, numbers: np.ndarray, digests: list[str], texts: np.ndarray, pairs: np.ndarray) -> None:
        """Take in texts with their links; equal links of a text are counted together."""
        order = np.lexsort((pairs, texts))
        texts, pairs = texts[order], pairs[order]
        new = np.flatnonzero((np.diff(texts, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
        self.pairs.append(pairs[new])
        self.times.append(np.diff(np.append(new, len(pairs))))
        different = np.bincount(texts[new], minlength=len(digests))
        self.rows += zip(doc_ids, *numbers.tolist(), digests, different.tolist())
        self.links += len(new)

    def batch(self) -> pa.RecordBatch:
        pairs, places = np.unique(np.concatenate(self.pairs), return_inverse=True)
        docs = np.bincount(places, minlength=len(pairs)).astype(np.int64)
        links = np.concatenate([np.diff(places, prepend=0), *self.times]).astype(np.int32)  # small numbers, which compress well
        rows = [dict(zip(DOCUMENT, row)) for row in self.rows]
        columns = [self.number, pairs, docs, rows, zlib.compress(links.tobytes(), 1)]
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, BLOCK.values())], names=list(BLOCK))


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Blocks of aligned documents, written once: each with its id pairs, documents and links."""
    files = Path(byte_file).read_bytes(), Path(piece_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(*files), TaskContext.get().partitionId() << 32
        block = _Block(number)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, data, bounds in bytes_of(batch.column("text")):
                texts = [data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                block.add(doc_ids[first : first + len(texts)], *aligner.align(texts))
                if block.links >= BLOCK_LINKS:
                    yield block.batch()
                    number += 1
                    block = _Block(number)
        if block.rows:
            yield block.batch()

    folder = run_folder(docs.sparkSession, "token_alignment")
    fields = ", ".join(f"{name}: {'string' if name == 'groups_sha256' else 'bigint'}" for name in DOCUMENT)
    schema = f"block bigint, pairs array<bigint>, docs array<bigint>, documents array<struct<{fields}>>, links binary"
    docs.select("doc_id", "text").mapInArrow(run, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def linked_ids(blocks: DataFrame) -> DataFrame:
    """(pair, id_a, id_b, docs, best): how many documents link two ids, and whether no id_b is linked to id_a in more."""
    seen = blocks.select(F.explode(F.arrays_zip("pairs", "docs")).alias("seen"))
    counts = seen.groupBy(F.col("seen.pairs").alias("pair")).agg(F.sum("seen.docs").alias("docs"))
    counts = counts.select("pair", F.shiftright("pair", 32).alias("id_a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("id_b"), "docs")
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("id_a")))


def score(blocks: DataFrame, ids: DataFrame) -> DataFrame:
    """Each document's numbers, with n_best, its links that are the best of their id_a, and count_sum, the documents of all links."""

    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        docs, best = np.zeros((2, known.num_rows), np.int64)
        docs[known["place"]], best[known["place"]] = known["docs"], known["best"]
        parts = []
        for rows, links in zip(block["documents"].to_pylist(), block["links"].to_pylist()):
            places, times = np.frombuffer(zlib.decompress(links), np.int32).reshape(2, -1)
            places = np.cumsum(places)
            ends = np.cumsum([0, *(r["n_pairs"] for r in rows)])
            for name, values in (("n_best", best), ("count_sum", docs)):
                sums = np.concatenate([[0], np.cumsum(values[places] * times)])[ends]
                for row, value in zip(rows, np.diff(sums).tolist()):
                    row[name] = value
            parts += rows
        return pa.Table.from_pylist([{name: row[name] for name in schema.names} for row in parts], schema)

    schema = pa.schema([(name, pa.string() if name == "groups_sha256" else pa.int64()) for name in SCORED])
    spark_schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'bigint'}" for name in SCORED)
    places = blocks.select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("place", "pair"))
    known = places.join(ids, "pair").select("in_block", "place", "docs", F.col("best").cast("bigint").alias("best"))
    return blocks.select("block", "documents", "links").groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(run, spark_schema)


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document, and how well its links agree with the whole corpus.

    tokenizers is the folder of both models, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    blocks = align(load(spark, sf_dir, "documents"), os.path.join(folder, BYTE_MODEL), os.path.join(folder, PIECE_MODEL))
    return score(blocks, linked_ids(blocks))
