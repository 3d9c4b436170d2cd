"""Named tables and SQL: views over DataFrames, declared CSV output tables, positional inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepool.sinks.csv import EXACT_CSV_OPTIONS


def register(df: DataFrame, name: str) -> DataFrame:
    """Name a batch or streaming DataFrame so SQL can query it."""
    df.createOrReplaceTempView(name)
    return df


def create_csv_table(spark: SparkSession, name: str, path: str, columns: str, sep: str = ",",
                     options: dict[str, str] = EXACT_CSV_OPTIONS) -> str:
    """Declare a CSV table with a fixed schema at ``path`` that keeps every value exactly."""
    spark.catalog.createTable(name, path, "csv", StructType.fromDDL(columns), sep=sep, **options)
    return name


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into ``table`` matching columns by position, as SQL ``INSERT`` does."""
    df.write.insertInto(table, overwrite=overwrite)
