"""Kafka topics as streams of messages with Kafka's columns.

The reader needs Spark's Kafka connector on the classpath. Everything after it (decoding values
as UTF-8 text, splitting fields, windowing) works on any DataFrame with the same columns, which
is how it is tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a message as Spark's Kafka source delivers them.
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic``; offsets are tracked in the query checkpoint, so replay is exact."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def value_text(value: str | Column = "value") -> Column:
    """Message value bytes as text (null when they are not valid UTF-8)."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text), text)
