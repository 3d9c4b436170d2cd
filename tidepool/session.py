"""Session helpers: the shared work folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...); the setting is read from the
    session. Only a local session without the setting gets a fresh folder of its own, which is
    then registered so that ``DataFrame.checkpoint()`` uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its state"
        )
    root = tempfile.mkdtemp(prefix="tidepool-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """An empty DataFrame with ``schema``, built on the JVM side (no Python workers involved)."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])


def one_row(spark: SparkSession, **values) -> DataFrame:
    """A one-row DataFrame of literal values, built on the JVM side."""
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])


def streaming_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A sibling session (same SparkContext, its own SQL settings) for running a stream.

    A stateful stream keeps one state partition per shuffle partition, fixed when its checkpoint
    is created; this session sets that number to ``partitions`` (default: the cluster's default
    parallelism, one per core) without changing the caller's session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(partitions or spark.sparkContext.defaultParallelism))
    return session


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written to the path yet, and for no other reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return empty_frame(spark, schema)
