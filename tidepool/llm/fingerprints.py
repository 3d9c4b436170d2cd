"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

Blank lines part sections, line breaks part paragraphs, and a paragraph is cut into pieces of up to
six words that end early at punctuation. A piece's digest is a hash of its characters, the digest
of everything above it a hash of the digests below. Equal roots mean equal texts; where roots
differ, following the differing branches leads to the edited places.

A fingerprint is the root, a colon, and the digests of the pieces: pieces of a paragraph are parted
by spaces, paragraphs by ``/``, sections by ``|``. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root
from tidepool.sources.tables import load

PIECE = r"(?:[^\s.,;:!?]{1,40}\s*+){1,6}[.,;:!?\s]*+|[.,;:!?\s]++"
ROOT_LENGTH = 64


def fingerprint(text: Column) -> Column:
    """Root and piece digests of a text, as a string."""
    piece = lambda x: F.substring(F.md5(x), 1, 12)
    paragraph = lambda p: F.array_join(F.transform(F.regexp_extract_all(p, F.lit(PIECE), F.lit(0)), piece), " ")
    section = lambda s: F.array_join(F.transform(F.split(s, "\n"), paragraph), "/")
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    # The digest of a section covers those of its paragraphs, and theirs those of their pieces.
    digest = lambda s: F.sha2(F.array_join(F.transform(F.split(s, "/"), lambda p: F.sha2(p, 256)), ""), 256)
    tree = lambda whole: F.concat(F.sha2(F.array_join(F.transform(whole, digest), ""), 256), F.lit(":"), F.array_join(whole, "|"))
    return F.element_at(F.transform(F.array(sections), tree), 1)


def root(print_: Column) -> Column:
    """The part of a fingerprint that alone tells whether texts are equal."""
    return F.substring(print_, 1, ROOT_LENGTH)


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two fingerprints have in common: 1 for equal texts, 0 for none."""
    pieces = lambda p: F.filter(F.array_distinct(F.split(F.substring(p, ROOT_LENGTH + 2, 2**31 - 1), "[ /|]")), lambda x: x != "")
    share = lambda x: F.coalesce(2.0 * F.size(F.array_intersect(x["a"], x["b"])) / F.nullif(F.size(x["a"]) + F.size(x["b"]), F.lit(0)), F.lit(0.0))
    both = F.array(F.struct(pieces(a).alias("a"), pieces(b).alias("b")))
    return F.when(root(a) == root(b), 1.0).otherwise(F.element_at(F.transform(both, share), 1))


def edited_sections(before: Column, after: Column) -> Column:
    """Numbers, from 1, of the sections whose branches differ; sections that one text lacks differ."""
    sections = lambda p: F.split(F.substring(p, ROOT_LENGTH + 2, 2**31 - 1), r"\|")
    differs = lambda pair: ~pair["0"].eqNullSafe(pair["1"])
    numbered = F.transform(F.arrays_zip(sections(before), sections(after)), lambda pair, i: F.when(differs(pair), i + 1))
    return F.when(root(before) == root(after), F.array().cast("array<int>")).otherwise(F.array_compact(numbered))


def descending_neighbours(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next smaller id of each, and the largest for the smallest; null ids have none.

    Only ids are sorted. Ranges of ids are ordered side by side; one row per range joins them up.
    """
    checkpoint_root(ids.sparkSession)
    distinct = ids.where("doc_id IS NOT NULL").select("doc_id").distinct()
    ranged = distinct.repartitionByRange(F.desc("doc_id")).withColumn("part", F.spark_partition_id()).checkpoint()
    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    order = Window.orderBy(F.desc("top"))
    tops = tops.select("part", F.coalesce(F.lead("top").over(order), F.max("top").over(order)).alias("following"))
    within = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return ranged.withColumn("next_id", F.lead("doc_id").over(within)).join(tops, "part").select("doc_id", F.coalesce("next_id", "following").alias("next_id"))


def with_half_of_next(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text) with an edited text and the fingerprint of the next document by descending id.

    The edit puts the next document's first code points in place of the last half. Of rows with one
    doc_id, the smallest text stands for the document as a neighbour.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    halves = texts.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 2)).cast("int").alias("half"))
    wanted = descending_neighbours(docs).join(halves, "doc_id").select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "half")
    heads = texts.join(wanted, "doc_id").select("before", F.struct(F.expr("left(text, half)").alias("head"), fingerprint(F.col("text")).alias("next_fingerprint")).alias("next"))
    nexts = heads.groupBy("before").agg(F.min("next").alias("next")).withColumnRenamed("before", "doc_id")
    half = F.floor(F.length("text") / 2).cast("int")
    joined = texts.join(nexts, "doc_id", "left").withColumn("half", half)
    edited = F.concat(F.expr("left(text, length(text) - half)"), F.expr("left(next.head, half)"))
    alone = docs.where("doc_id IS NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    alone = alone.withColumn("edited", F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))")).withColumn("next_fingerprint", fingerprint(F.lit("")))
    return joined.select("doc_id", "text", edited.alias("edited"), "next.next_fingerprint").unionByName(alone)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they and its neighbour's are."""
    pairs = with_half_of_next(load(spark, sf_dir, "documents").select("doc_id", "text"))
    prints = pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "next_fingerprint",
    )
    return prints.select(
        "*",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    ).drop("next_fingerprint")
