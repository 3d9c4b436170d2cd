"""CSV sources with a declared schema: strict, or lenient with a quarantine of malformed rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sinks.csv import EXACT_CSV_OPTIONS


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", header: bool = False,
             comment: str | None = None, quote: str = '"', options: dict[str, str] = EXACT_CSV_OPTIONS) -> DataFrame:
    """Strict CSV scan: a row that does not fit ``schema`` fails the job. Nulls read back as nulls."""
    reader = (spark.read.schema(schema).option("sep", sep).option("header", header).option("quote", quote)
              .options(**options).option("mode", "FAILFAST"))
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path)


def parse_csv_lines(lines: DataFrame, line: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Parse a column of CSV lines against ``schema``; adds ``_malformed`` (the raw line or null).

    Parsing each whole line with ``from_csv`` and a corrupt-record field decides validity before
    any column is selected, so the rows kept never depend on the columns a caller reads later.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField("_malformed", T.StringType(), True)])
    parsed = F.from_csv(F.col(line), with_corrupt.simpleString(),
                        {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"})
    out = lines.withColumn("_csv", parsed)
    return out.select("*", *[F.col(f"_csv.{f.name}").alias(f.name) for f in with_corrupt.fields]).drop("_csv")


def stream_csv(spark: SparkSession, folder: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """CSV files arriving in ``folder`` as a stream with a declared schema."""
    return spark.readStream.schema(schema).option("sep", sep).options(**EXACT_CSV_OPTIONS).csv(folder)


def read_export(spark: SparkSession, path: str, schema: T.StructType | str, columns: Sequence[str], record_sep: str = "\n", field_sep: str = ",",
                comment: str | None = "#") -> DataFrame:
    """Chosen ``columns`` of CSV files that begin with a header record; ``schema`` declares all their fields.

    Records end in ``record_sep`` and fields in ``field_sep``, one character each; records that begin with
    ``comment`` are skipped. Text in double quotes may hold any character, separators and line breaks
    too, and comes back exactly; quotes within are doubled. An empty field is null, ``""`` is an empty text.
    A record that doesn't fit the schema fails the job. As a separator may stand within quotes, a file
    is read by one task as a stream: exports should come in many files.
    """
    options = {
        "header": True, "multiLine": True, "lineSep": record_sep, "sep": field_sep, "quote": '"', "escape": '"', "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "",
        "nullValue": uuid.uuid4().hex,  # what the parser puts for empty fields; no file written before now holds it
    }
    reader = spark.read.schema(schema).options(**options)
    return (reader.option("comment", comment) if comment else reader).csv(path).select(*columns)
