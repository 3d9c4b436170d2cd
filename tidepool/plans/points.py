"""Point filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import load


def x_greater_than(points: DataFrame, bound: float = 2.0) -> DataFrame:
    """Points with ``x > bound``. Spark orders NaN above every number, so NaN is excluded explicitly."""
    return points.where((F.col("x") > F.lit(bound)) & ~F.isnan("x"))


def filter_points(spark: SparkSession, root: str) -> DataFrame:
    """Points whose x is greater than 2; the predicate reaches the Parquet scan."""
    return x_greater_than(load(spark, root, "coordinates")).select("point_id", "x", "y")


# Reference SQL (DuckDB): NaN compares above every number there too, so it is excluded.
POINTS_RIGHT_OF_TWO_SQL = "SELECT point_id, x, y FROM coordinates WHERE x > 2.0 AND NOT isnan(x)"
