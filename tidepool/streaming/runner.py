"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = False,
          interval: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``available_now`` drains the input and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed all input and stopped."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def read_files(spark: SparkSession, path: str, schema, fmt: str = "parquet",
               max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A replayable file stream with a declared schema; files are taken in modification order."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def batch_path(base: str, batch_id: int) -> str:
    """Output folder of one micro-batch; a replayed batch writes the same folder again."""
    return f"{base}/batch={batch_id}"
