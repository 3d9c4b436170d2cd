"""Near-duplicate classes: texts that share at least four fifths of their five-word shingles.

Texts with the same words are one node, however many copies there are. Nodes get ProbMinHash
signatures, cut into bands; nodes that agree in a whole band share a bucket. A shingle counts once
in a signature, as in the comparison, however often a text repeats it. Each bucket has two pivots,
the node with the smallest doc_id and one at random, and the others are first compared with these,
by the exact Jaccard similarity of their shingles. Linked nodes form classes, which leaves most
buckets with a single one. In the others all nodes of different classes are compared too, by matrix
products over blocks of nodes, so every similar pair that shares a bucket ends up in one class.

Every document gets the smallest doc_id of its class. Documents without a word (null, empty or
punctuation only) are a class each. Rows of one doc_id and text are one document; a null doc_id
gives no class its name unless nothing else is in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.probminhash import shingles, signatures
from tidepool.llm.words import Sequence, blocks, mix
from tidepool.session import checkpoint_root
from tidepool.sources.tables import load

SIMILARITY = 0.8
BLOCK_NODES, BLOCK_SET_BYTES = 1000, 1 << 22  # compared at once with as many others
COLUMNS = 4096
BANDS, ROWS = 28, 8  # finds a pair of similarity 0.8 with a chance of 99.4 %, and one of 0.3 with 0.2 %


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_hash, node, bands) of every text; one without a word has no node."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            count = len(block.bounds) - 1
            texts, elements, _ = shingles(block)
            slots = signatures(texts, elements, np.ones(len(texts)), count, BANDS * ROWS).reshape(count, BANDS, ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (count, 1))
            for row in range(ROWS):
                bands = mix(bands * np.uint64(31) + slots[:, :, row])
            nodes = Sequence(block.hashes).hashes(block.bounds[:-1], block.bounds[1:]).view(np.int64)
            rows = pa.array(np.arange(block.first, block.first + count))
            listed = pa.ListArray.from_arrays(np.arange(0, count * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(nodes, mask=np.diff(block.bounds) == 0), listed],
                names=["doc_id", "text_hash", "node", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, shingles): the sorted distinct shingles as packed 32-bit numbers, for comparing."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            texts, elements, _ = shingles(block)
            keys = np.unique(texts.astype(np.uint64) << np.uint64(32) | elements & np.uint64(2**32 - 1))
            cut = np.searchsorted(keys >> np.uint64(32), np.arange(len(block.bounds)))
            packed = pa.array([keys[a:b].astype(np.uint32).tobytes() for a, b in zip(cut, cut[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(block.first, len(packed)), packed], names=["node", "shingles"])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(len(a) + len(b) - common, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) that are similar enough."""
    for batch in batches:
        sides = [batch.column("a_shingles"), batch.column("b_shingles")]
        alike = [similarity(*(np.frombuffer(side[i].as_py(), np.uint32) for side in sides)) >= SIMILARITY for i in range(batch.num_rows)]
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def links_between(nodes: pa.Table) -> pa.Table:
    """(a, b) of all classes, named by root, that hold similar nodes of this table of (root, shingles)."""
    roots = nodes.column("root").to_numpy()
    sets = [np.frombuffer(x, np.uint32) for x in nodes.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    rows, places = (x[shared[places]] for x in (np.repeat(np.arange(len(sets)), sizes), places))
    places = (np.cumsum(shared) - 1)[places]
    order = np.argsort(places, kind="stable")
    rows, places = rows[order], places[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        here = slice(*np.searchsorted(places, [first, first + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[rows[here], places[here] - first] = 1
        common += held @ held.T
    alike = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3
    a, b = np.nonzero(alike & (roots[:, None] < roots))
    found = np.unique(np.stack([roots[a], roots[b]]), axis=1)
    return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})


def _link_classes(nodes: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Links (a, b) between the roots of classes that have similar nodes (node, bands) in one bucket."""
    rooted = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), F.explode("bands").alias("bucket"))
    sized = rooted.join(sets.select("node", F.length("shingles").alias("bytes")), "node")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("bytes") / BLOCK_SET_BYTES)).cast("int")
    mixed = sized.groupBy("bucket").agg(parts.alias("parts"), F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    # Every two blocks of a bucket meet in one group; a node goes to the groups of its own block.
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = rooted.join(mixed, "bucket").select("bucket", "node", "root", own.alias("own"), other.alias("other"))
    groups = dealt.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "root").join(sets, "node")
    return groups.groupBy("bucket", "i", "j").applyInArrow(lambda group: links_between(group), "a bigint, b bigint").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node that links (a, b) touch; root is the smallest node that it can reach.

    Edges are turned in alternation towards the smallest neighbour of each node, seen from larger
    and from smaller nodes, until every edge leads straight to a root.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct().checkpoint()
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        edges = small.where("node <> root").distinct().checkpoint()


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, class_id) of every document; text_hash is xxhash64 of the text."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = texts.mapInArrow(_sign, "doc_id bigint, text_hash bigint, node bigint, bands array<bigint>").checkpoint()
    worded = signed.where("node IS NOT NULL")
    nodes = worded.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("example"), F.first("bands").alias("bands")).checkpoint()
    members = nodes.select("node", F.col("example.doc_id").alias("doc_id"), F.explode("bands").alias("bucket"))
    pivots = members.groupBy("bucket").agg(F.min(F.struct("doc_id", "node")).alias("first"), F.min(F.struct(F.xxhash64("node"), "node")).alias("other"), F.count("*").alias("size"))
    pivots = pivots.where("size > 1").select("bucket", F.array("first.node", "other.node").alias("pivots"), (F.col("size") > 3).alias("crowded"))
    met = members.join(pivots, "bucket").select(F.explode(F.array_distinct("pivots")).alias("a"), F.col("node").alias("b"), "crowded").where("a <> b")
    pairs = met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("crowded").alias("crowded")).checkpoint()

    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    examples = nodes.join(compared, "node").select("node", "example.doc_id", "example.text_hash")
    same = texts["doc_id"].eqNullSafe(examples["doc_id"]) & (texts["text_hash"] == examples["text_hash"])
    sets = texts.join(examples, same).select("node", "text").mapInArrow(_shingle_sets, "node bigint, shingles binary").checkpoint()
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    roots = connected(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_verify, "a bigint, b bigint"))
    # Only buckets of four nodes or more have some that are no pivots and haven't met.
    crowd = nodes.join(pairs.where("crowded").select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "bands")
    more = _link_classes(crowd, sets, roots).checkpoint()
    if not more.isEmpty():
        roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    rooted = worded.select("doc_id", "text_hash", "node").join(roots, "node", "left").withColumn("node", F.coalesce("root", "node"))
    names = rooted.groupBy("node").agg(F.min("doc_id").alias("class_id"))
    alone = signed.where("node IS NULL").select("doc_id", "text_hash", F.col("doc_id").alias("class_id"))
    return rooted.join(names, "node").select("doc_id", "text_hash", "class_id").unionByName(alone).distinct()


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """docs with the smallest doc_id of every class only; all columns stay."""
    extra = duplicate_classes(docs).where("class_id <> doc_id OR doc_id IS NULL AND class_id IS NOT NULL")
    extra = extra.select(F.col("doc_id").alias("_extra_id"), F.col("text_hash").alias("_extra_hash"))
    same = docs["doc_id"].eqNullSafe(F.col("_extra_id")) & (F.xxhash64(docs["text"]) == F.col("_extra_hash"))
    return docs.join(extra, same, "left_anti")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return duplicate_classes(load(spark, sf_dir, "documents")).select("doc_id", "class_id")
