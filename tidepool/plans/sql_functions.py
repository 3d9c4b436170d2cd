"""SQL that calls user-registered scalar, table and aggregate functions.

Three functions are registered on the session and used from one SQL statement over the employee
export lines:

- ``employee_fields(line)``: a table function (Arrow-batched Python UDTF) that splits a line
  into ``id, name, age`` and yields nothing for lines that are not a valid record;
- ``name_initials(name)``: a vectorised scalar function (pandas UDF);
- ``age_median(age, n)``: an aggregate function (pandas grouped-aggregate UDF) giving the median
  age from ``(age, employees)`` pairs. Ages are counted per export file in SQL first, so the
  function sees one row per distinct age, never a whole file's rows.

The statement reports, per export file, the employee rows, distinct initials, the median age and
the plain mean age. A pandas aggregate cannot share a GROUP BY with built-in aggregates, so the
median is a second grouping joined on the file.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

# Reports per export file through the three registered functions.
EMPLOYEE_FILE_REPORT_SQL = """
WITH employees AS (
  SELECT e.file_path, f.id, f.name, f.age
  FROM {view} e, LATERAL employee_fields(e.line) f
),
counts AS (
  SELECT file_path, count(*) AS employees, count(DISTINCT name_initials(name)) AS initials,
         avg(age) AS mean_age
  FROM employees GROUP BY file_path
),
ages AS (
  SELECT file_path, age, count(*) AS n FROM employees GROUP BY file_path, age
),
medians AS (
  SELECT file_path, age_median(age, n) AS median_age FROM ages GROUP BY file_path
)
SELECT c.file_path, c.employees, c.initials, m.median_age, c.mean_age
FROM counts c JOIN medians m ON c.file_path = m.file_path
"""


def register_functions(spark: SparkSession) -> None:
    """Register the scalar, table and aggregate functions used by the report."""

    @udtf(returnType="id bigint, name string, age int", useArrow=True)
    class EmployeeFields:
        def eval(self, line):
            if line is None:
                return
            parts = line.split(",")
            if len(parts) != 3:
                return
            raw_id, raw_age = parts[0].strip(" "), parts[2].strip(" ")
            if not (re.fullmatch("[+-]?[0-9]+", raw_id) and re.fullmatch("[+-]?[0-9]+", raw_age)):
                return
            emp_id, age = int(raw_id), int(raw_age)
            if not (-(2**63) <= emp_id < 2**63 and -(2**31) <= age < 2**31):
                return
            yield emp_id, parts[1], age

    @F.pandas_udf("string")
    def name_initials(names: pd.Series) -> pd.Series:
        return names.fillna("").map(lambda s: "".join(w[0] for w in s.split() if w).upper())

    @F.pandas_udf("double")
    def age_median(ages: pd.Series, counts: pd.Series) -> float:
        # Median of ages given as (age, number of employees) pairs.
        order = ages.argsort()
        ages, counts = ages.iloc[order].to_numpy(), counts.iloc[order].to_numpy()
        total = counts.sum()
        cumulative = counts.cumsum()
        low = ages[(cumulative >= (total + 1) // 2).argmax()]
        high = ages[(cumulative >= total // 2 + 1).argmax()]
        return (float(low) + float(high)) / 2.0

    spark.udtf.register("employee_fields", EmployeeFields)
    spark.udf.register("name_initials", name_initials)
    spark.udf.register("age_median", age_median)


def employee_file_report(spark: SparkSession, lines: DataFrame) -> DataFrame:
    register_functions(spark)
    view = f"employee_lines_{uuid.uuid4().hex[:8]}"
    lines.createOrReplaceTempView(view)
    return spark.sql(EMPLOYEE_FILE_REPORT_SQL.format(view=view))


def sql_user_functions(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: employees, distinct initials, median and mean age, via registered functions."""
    lines = spark.read.parquet(f"{root}/employee_lines.parquet").select("file_path", "line")
    return employee_file_report(spark, lines)


# Reference SQL (DuckDB) for the report, with the three functions written out in SQL.
EMPLOYEE_FILE_REPORT_REFERENCE_SQL = r"""
WITH e AS (
  SELECT file_path, f[2] AS name, TRY_CAST(trim(f[3], ' ') AS INTEGER) AS age
  FROM (SELECT file_path, string_split(line, ',') AS f FROM employee_lines)
  WHERE len(f) = 3 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
    AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL AND TRY_CAST(trim(f[3], ' ') AS INTEGER) IS NOT NULL
)
SELECT file_path, count(*)::BIGINT AS employees,
       count(DISTINCT upper(array_to_string(list_transform(
           list_filter(string_split_regex(name, '\s+'), lambda w: w <> ''), lambda w: w[1]), '')))::BIGINT AS initials,
       median(age)::DOUBLE AS median_age, avg(age)::DOUBLE AS mean_age
FROM e GROUP BY file_path
"""
