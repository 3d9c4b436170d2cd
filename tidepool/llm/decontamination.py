"""Benchmark decontamination: find test passages in training documents and drop what leaks.

Texts are compared as words: letters of any script and digits, A-Z in lower case. Every run of
WINDOW words of a benchmark item is a window; an item with fewer words is one window of its own
size. All windows of all documents are matched by equality with the set of benchmark windows, so a
hit is a true repeat and not a hash collision. A document word inside any hit counts as hit.

Null texts have no words. Rows of one doc_id with one text are one document; a null doc_id is an id
like any other. Equal items share their hits. An item without an id hits too, but isn't listed. An empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import load

WINDOW = 10
#: Up to so many benchmark windows (of some 100 bytes each) are copied to every executor.
MAX_BROADCAST_WINDOWS = 300_000
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text as an array, none for null."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _windows(size: int) -> Column:
    """(start, size, window) of every run of size words in the column words."""
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1))
    run = lambda i: F.struct(i.alias("start"), F.lit(size).alias("size"), F.array_join(F.slice("words", i, size), " ").alias("window"))
    return F.coalesce(F.transform(starts, run), F.array().cast("array<struct<start:int,size:int,window:string>>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(window, size, item_id as text), once each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    full = items.where(F.size("words") >= window).select("item_id", F.inline(_windows(window)))
    short = items.where(F.size("words").between(1, window - 1)).select("item_id", F.size("words").alias("size"), F.array_join("words", " ").alias("window"))
    return full.select("window", "size", "item_id").unionByName(short).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, text_hash, n_words, n_hit and item_ids, the sorted ids of the items it holds windows of."""
    known = benchmark_windows(benchmark, window)
    sizes = {r["size"]: r["n"] for r in known.groupBy("size").agg(F.count("*").alias("n")).collect()}
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    # One more entry that equals no window keeps documents without a hit.
    itself = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("size"), F.concat(F.lit("#"), F.col("text_hash").cast("string")).alias("window")))
    entries = rows.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.inline(F.concat(itself, *[_windows(n) for n in sorted(sizes)])))
    hits = entries.join(known.select("window", "item_id", F.lit(True).alias("hit")), "window", "left").where("hit OR size = 0")
    covered = F.flatten(F.transform(F.collect_set(F.when(F.col("size") > 0, F.struct("start", "size"))), lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return hits.groupBy("doc_id", "text_hash", "n_words").agg(
        F.size(F.array_distinct(covered)).alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs without the documents that hold a benchmark window; all columns and repeated rows stay."""
    leaks = find_passages(docs, benchmark, window).where("n_hit > 0")
    leaks = leaks.select(F.col("doc_id").alias("_leak_id"), F.col("text_hash").alias("_leak_hash"))
    same = docs["doc_id"].eqNullSafe(F.col("_leak_id")) & (F.xxhash64(docs["text"]) == F.col("_leak_hash"))
    return docs.join(leaks, same, "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document occur in benchmark passages, and of how many items."""
    found = find_passages(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
