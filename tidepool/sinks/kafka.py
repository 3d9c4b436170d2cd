"""Writing string records to a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def as_records(df: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """Project the ``key``/``value`` string columns a Kafka sink expects."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def to_topic(df: DataFrame, servers: str, topic: str, value: str, key: str | None = None) -> DataStreamWriter:
    """A stream writer sending ``value`` (and ``key``) to ``topic``; delivery is at-least-once."""
    return (as_records(df, value, key).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic))
