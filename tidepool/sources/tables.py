"""Load the raw input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import table_path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def load_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the same table as a stream of files, with the batch table's schema (no inference).

    A table stored as a folder of part files is streamed as that folder. A table stored as one
    file cannot be streamed by its path, so its parent folder is streamed with a glob filter on
    the file name.
    """
    path = table_path(root, name)
    batch = load(spark, root, name)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
