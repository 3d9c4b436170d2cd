"""Employee CSV exports: strict and lenient reads, SQL over a declared output table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.records import EMPLOYEE_SCHEMA, parse_employees_csv, parse_employees_plain
from tidepool.operators.neighbours import with_neighbours
from tidepool.session import run_folder
from tidepool.sinks.csv import FILLED_CSV_OPTIONS
from tidepool.sinks.merge import read_current, write_next
from tidepool.sinks.tables import write_table
from tidepool.sources.csv import read_csv
from tidepool.sources.tables import load
from tidepool.tables import create_csv_table, insert_by_position


def employees_plain(spark: SparkSession, root: str) -> DataFrame:
    return parse_employees_plain(load(spark, root, "employee_lines"))


def csv_sql_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Employee lines with the declared schema ``EMPLOYEE_SCHEMA`` (id, name, age), through SQL into
    a CSV table declared with the same schema.

    Invalid lines go to ``{out}/quarantine`` with their line number; valid rows are selected by
    SQL from a temp view and inserted by position into a CSV table at ``{out}/employees``,
    overwriting it. Returns the rows of that table; its name is dropped again, the files stay.
    """
    out = out or run_folder(spark, "csv_sql_etl")
    schema = EMPLOYEE_SCHEMA
    parsed = employees_plain(spark, root)
    write_table(parsed.where(~F.col("valid")).select("line_no", "line", "reason"), f"{out}/quarantine")
    view = f"employees_{uuid.uuid4().hex[:8]}"
    typed = parsed.where("valid").select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.createOrReplaceTempView(view)
    result = spark.sql(f"SELECT * FROM {view}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    table = create_csv_table(spark, f"employees_out_{uuid.uuid4().hex[:8]}", f"{out}/employees", columns, options=FILLED_CSV_OPTIONS)
    insert_by_position(result, table, overwrite=True)
    spark.catalog.dropTempView(view)
    spark.sql(f"DROP TABLE {table}")
    return read_csv(spark, f"{out}/employees", schema, options=FILLED_CSV_OPTIONS)


def employee_csv_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Employee CSV with header, comment and quote handling; malformed rows are dropped.

    Validity is decided on the whole line before any column is selected, so the surviving
    rows never depend on which columns a caller reads.
    """
    parsed = parse_employees_csv(load(spark, root, "employee_lines"))
    return parsed.where("valid").select("line_no", "id", "name", "age")


def employee_versions(rows: DataFrame, lines_per_chunk: int = 100_000) -> DataFrame:
    """Every version of each employee in ``rows`` (id, line_no, name, age): a line with another name or age begins one."""
    by_line = lambda rows, value: with_neighbours(rows, ["id"], ["line_no", "name", "age"], F.floor(F.col("line_no") / lines_per_chunk), value)
    held = F.struct("name", "age")
    begun = by_line(rows.select("id", "line_no", "name", "age").distinct(), held).where(~F.col("before").eqNullSafe(held)).select("id", "line_no", "name", "age")
    return by_line(begun, F.col("line_no")).select(
        "id", F.col("place").cast("int").alias("version"), "name", "age", F.col("line_no").alias("from_line"), F.col("after").alias("to_line"))


def employee_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge employee exports into the staff table at ``table``, which keeps every earlier version of an employee.

    The stored versions count as the lines that began them, so merging an export again changes nothing.
    Exports must be merged in order of their line numbers.
    """
    table = table or run_folder(spark, "employee_history")
    rows = employee_csv_lenient(spark, root)
    stored, _ = read_current(spark, table)
    if stored is not None:
        rows = rows.unionByName(stored.select(F.col("from_line").alias("line_no"), "id", "name", "age"))
    return spark.read.parquet(write_next(spark, employee_versions(rows), table))


# Reference SQL (DuckDB) over ``employee_lines``: plain comma split, exactly three fields.
EMPLOYEES_PLAIN_SQL = """
SELECT TRY_CAST(trim(f[1], ' ') AS BIGINT) AS id, f[2] AS name, TRY_CAST(trim(f[3], ' ') AS INTEGER) AS age
FROM (SELECT string_split(line, ',') AS f FROM employee_lines)
WHERE len(f) = 3 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
  AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[3], ' ') AS INTEGER) IS NOT NULL
"""
