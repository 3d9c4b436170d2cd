"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, decides on all of them, and returns what
it keeps with the same columns; the last adds how often to use each document. Between stages the
documents are written as Parquet in the shared work folder and read again, so a lost executor costs
at most the stage at hand. ``sf_dir`` is the folder of input tables, for the benchmark and the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontamination, language, mixing, near_duplicates, repeats
from tidepool.session import run_folder
from tidepool.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those that are null or hold no letter.

    Where no language could be learned, every text is undetermined, and those with letters stay.
    """
    named = language.identify(docs, language.learn_profiles(docs))
    return named.where((F.col("lang_pred") != language.UNDETERMINED) | F.col("text").rlike(r"\p{L}")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    left = repeats.remove_repeats(docs).where("n_words > n_removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say how often to use each document so that the mix meets the target shares of quality."""
    labelled = load(spark, sf_dir, "labels").select("doc_id", mixing.label_domain().alias("domain"))
    return mixing.mix(docs, labelled, mixing.TARGETS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs, folder = load(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
