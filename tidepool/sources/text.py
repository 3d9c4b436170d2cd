"""Text-file sources: plain, nested folders and compressed files.

Files are read as lines split at ``\\n`` only, so a carriage return inside a line stays part of
it. gzip, bzip2 and zlib-deflate files are decompressed by Spark's Hadoop codecs while they are
read; xz has no codec there, so each xz file is streamed through the standard library's
decompressor inside a task.
"""

from __future__ import annotations

import lzma
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The declared one-column schema of a text file.
TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])
# Suffixes decompressed by Spark's own codecs.
CODEC_SUFFIXES = (".gz", ".bz2", ".deflate")
XZ_SUFFIX = ".xz"
COMPRESSED_SUFFIXES = (*CODEC_SUFFIXES, XZ_SUFFIX)


def _relative(path: Column, root: str) -> Column:
    """Path relative to ``root``, found after the root's last occurrence in the file URI."""
    marker = root.rstrip("/") + "/"
    return F.substring_index(path, marker, -1)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` as one ``value`` column, with a declared schema."""
    return spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files arriving in ``folder`` as a stream (a replayable, parallel line source)."""
    return spark.readStream.schema(TEXT_SCHEMA).option("lineSep", "\n").text(folder)


def read_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every line of every file under ``root`` and its sub-folders: ``file_path, line``.

    ``file_path`` is relative to ``root``. Recursive lookup turns off partition discovery, so
    folder names are never mistaken for columns.
    """
    reader = spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(root)
    # The metadata column is a percent-encoded URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return df.select(_relative(path, root).alias("file_path"), F.col("value").alias("line"))


def _strip_suffix(path: Column) -> Column:
    return F.regexp_replace(path, r"\.(gz|bz2|deflate|xz)$", "")


def read_compressed_tree(spark: SparkSession, root: str, batch_lines: int = 10_000) -> DataFrame:
    """Every decompressed line of gzip, bzip2, deflate and xz files under ``root``.

    ``file_path`` is relative to ``root`` without the compression suffix. No file is read as
    raw compressed bytes: codec files are decoded by Spark; each xz file is opened by a task
    through Arrow's file systems (local, HDFS, S3, ...) and decompressed as a stream, yielding
    ``batch_lines`` lines at a time, so a task's memory does not grow with the file.
    """
    def decompress_xz(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined inside the reader so the tasks need only the standard library, pandas and Arrow.
        import io
        from urllib.parse import quote

        from pyarrow import fs

        for pdf in batches:
            for path in pdf["path"]:
                filesystem, inner = fs.FileSystem.from_uri(quote(path, safe="/:@"))
                with filesystem.open_input_stream(inner) as raw, lzma.open(raw) as unpacked:
                    text = io.TextIOWrapper(unpacked, encoding="utf-8", newline="\n")
                    chunk = []
                    for line in text:
                        chunk.append(line[:-1] if line.endswith("\n") else line)
                        if len(chunk) >= batch_lines:
                            yield pd.DataFrame({"path": [path] * len(chunk), "line": chunk})
                            chunk = []
                    if chunk:
                        yield pd.DataFrame({"path": [path] * len(chunk), "line": chunk})

    coded = [read_tree(spark, root, f"*{suffix}") for suffix in CODEC_SUFFIXES]
    # Only the file listing is read here; the content column is never selected.
    xz_files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", f"*{XZ_SUFFIX}").load(root).select("path"))
    xz_lines = xz_files.mapInPandas(decompress_xz, "path string, line string").select(
        _relative(F.col("path"), root).alias("file_path"), "line")
    out = xz_lines
    for df in coded:
        out = out.unionByName(df)
    return out.select(_strip_suffix(F.col("file_path")).alias("file_path"), "line")
