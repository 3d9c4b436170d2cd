"""Parsers that turn raw input rows into typed records.

Each ``parse_*`` function takes the raw DataFrame and returns it with the typed columns added and
a boolean ``valid`` column (and, where a quarantine is kept, a ``reason`` column that is null for
valid rows). Nothing is dropped here, so one pass can feed both the parsed table and the
quarantine. ``valid_only`` keeps the good rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.parse import as_double, as_int, as_long, as_millis, field, fields, n_fields, trimmed

# The twelve keys of a click record, in the order of the output columns.
CLICK_FIELDS = [
    "browserType", "categoryID", "channelID", "city", "country", "entryTime",
    "leaveTime", "network", "produceID", "province", "source", "userID",
]

# Declared schema of a click record: every value is read as text, numbers included.
CLICK_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CLICK_FIELDS])

# Accept only standard JSON: no single-quoted strings, no NaN or Infinity literals.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A bare JSON number and what stands before it since the last one; steps over whole strings.
BARE_NUMBER = (
    r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])"
)
# Put after a record in an array: exactly two elements then mean exactly one object in the record.
CLOSING_RECORD = ',{"userID":"end"}]'

# Declared schema of an employee record.
EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
])


def valid_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("valid")).drop("valid", *(["reason"] if "reason" in df.columns else []))


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def parse_scores(df: DataFrame, line: str = "line", text_score: bool = False) -> DataFrame:
    """``student_id,course,score`` lines.

    Valid: at least three fields, field 0 a 64-bit decimal integer and field 2 a decimal number,
    both after trimming spaces. ``course`` is field 1 trimmed with case kept. With
    ``text_score`` the score stays text (so it compares as text); otherwise it is a double.
    """
    p = fields(line)
    score_text = trimmed(field(p, 2))
    out = df.select(
        "*",
        as_long(trimmed(field(p, 0))).alias("student_id"),
        trimmed(field(p, 1)).alias("course"),
        (score_text if text_score else as_double(score_text)).alias("score"),
        _flag((n_fields(p) >= 3) & as_long(trimmed(field(p, 0))).isNotNull()
              & as_double(score_text).isNotNull()).alias("valid"),
    )
    return out.withColumn(
        "reason",
        F.when(F.col("valid"), F.lit(None).cast("string"))
        .when(F.col(line).isNull(), F.lit("null line"))
        .when(n_fields(p) < 3, F.lit("too few fields"))
        .when(as_long(trimmed(field(p, 0))).isNull(), F.lit("bad student id"))
        .otherwise(F.lit("bad score")),
    )


def parse_classes(df: DataFrame, line: str = "line") -> DataFrame:
    """``student_id,class`` lines: field 0 a 64-bit integer, field 1 trimmed and not empty."""
    p = fields(line)
    cls = trimmed(field(p, 1))
    return df.select(
        "*",
        as_long(trimmed(field(p, 0))).alias("student_id"),
        cls.alias("class"),
        _flag((n_fields(p) >= 2) & as_long(trimmed(field(p, 0))).isNotNull() & (cls != "")).alias("valid"),
    )


def parse_bids(df: DataFrame, line: str = "line") -> DataFrame:
    """``ts_ms,bidder,item,price`` lines.

    Valid: at least four fields, field 0 event milliseconds that a timestamp can hold and field 3 a
    decimal number, after trimming spaces. Bidder and item are fields 1 and 2 trimmed.
    """
    p = fields(line)
    ts = as_millis(trimmed(field(p, 0)))
    price = as_double(trimmed(field(p, 3)))
    return df.select(
        "*",
        ts.alias("ts_ms"),
        trimmed(field(p, 1)).alias("bidder"),
        trimmed(field(p, 2)).alias("item"),
        price.alias("price"),
        _flag((n_fields(p) >= 4) & ts.isNotNull() & price.isNotNull()).alias("valid"),
    )


def parse_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """``key,value`` lines: value a 32-bit decimal integer after trimming; key kept exactly."""
    p = fields(line)
    value = as_int(trimmed(field(p, 1)))
    return df.select(
        "*",
        field(p, 0).alias("key"),
        value.alias("value"),
        _flag((n_fields(p) >= 2) & value.isNotNull()).alias("valid"),
    )


def parse_word_ticks(df: DataFrame, line: str = "line") -> DataFrame:
    """``word,event_ms`` lines: null and empty lines skipped, event ms a decimal integer."""
    p = fields(line)
    ts = as_millis(trimmed(field(p, 1)))
    return df.select(
        "*",
        trimmed(field(p, 0)).alias("word"),
        ts.alias("ts_ms"),
        _flag(F.col(line).isNotNull() & (F.col(line) != "") & (n_fields(p) >= 2) & ts.isNotNull()).alias("valid"),
    )


def parse_visits(df: DataFrame, line: str = "line") -> DataFrame:
    """``user_id,user_name,visit_ms,path`` lines, fields kept exactly.

    Adds ``n`` (field count), ``user_id``, ``user_name``, ``path`` (null when fewer than four
    fields) and ``visit_ms`` (field 2 trimmed as a 64-bit integer, else null).
    """
    p = fields(line)
    return df.select(
        "*",
        F.coalesce(n_fields(p), F.lit(0)).alias("n_fields"),
        field(p, 0).alias("user_id"),
        field(p, 1).alias("user_name"),
        as_millis(trimmed(field(p, 2))).alias("visit_ms"),
        F.when(n_fields(p) >= 4, field(p, 3)).alias("path"),
    )


def parse_clicks(df: DataFrame, json_col: str = "json") -> DataFrame:
    """JSON click records to twelve text columns, read with the declared :data:`CLICK_SCHEMA`.

    A record is valid when it parses as one JSON object holding all twelve keys with non-null
    values. Values become text: strings decoded, numbers as their JSON text. ``reason`` says why
    a record is quarantined.

    Bare numbers are put in quotes before parsing, so their text stays as sent (``1.50``, ``1e3``).
    The parsed record is spread into columns by a generator, so each record is parsed exactly once:
    later filters on the fields cannot be pushed beneath the parse, where they would re-parse the
    record once per referenced field.
    """
    quoted = F.regexp_replace(json_col, F.lit(BARE_NUMBER), F.lit('$1"$2"'))
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit(CLOSING_RECORD)), T.ArrayType(CLICK_SCHEMA), STRICT_JSON_OPTIONS)

    def spread(records: Column) -> Column:
        single = F.coalesce(F.size(records) == 2, F.lit(False))
        return F.struct(single.alias("_single"), *[F.when(single, F.get(records, F.lit(0))[name]).alias(name) for name in CLICK_FIELDS])

    out = df.select("*", F.inline(F.transform(F.array(parsed), spread)))
    complete = F.lit(True)
    for name in CLICK_FIELDS:
        complete = complete & F.col(name).isNotNull()
    reason = (
        F.when(complete, F.lit(None).cast("string"))
        .when(F.col(json_col).isNull(), F.lit("null record"))
        .when(~F.col("_single"), F.lit("malformed json"))
        .otherwise(F.lit("missing or null key"))
    )
    return out.select(*df.columns, *CLICK_FIELDS, reason.alias("reason"), complete.alias("valid"))


def parse_requests(df: DataFrame) -> DataFrame:
    """Broker messages whose value is UTF-8 text ``region,method``.

    Valid: the value bytes are valid UTF-8 and the text has at least two comma fields.
    ``region`` and ``method`` are fields 0 and 1 trimmed, case kept.
    """
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    p = fields(text)
    ok = _flag(utf8 & (n_fields(p) >= 2))
    return df.select(
        "*",
        F.when(ok, trimmed(field(p, 0))).alias("region"),
        F.when(ok, trimmed(field(p, 1))).alias("method"),
        ok.alias("valid"),
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~utf8, F.lit("invalid utf-8"))
        .when(~ok, F.lit("too few fields"))
        .alias("reason"),
    )


def parse_employees_plain(df: DataFrame, line: str = "line") -> DataFrame:
    """Employee lines ``id,name,age`` split at every comma, no quoting, header or comments.

    Valid: exactly three fields, id a 64-bit and age a 32-bit decimal integer after trimming.
    The name is field 1 exactly as written.
    """
    p = fields(line)
    emp_id = as_long(trimmed(field(p, 0)))
    age = as_int(trimmed(field(p, 2)))
    ok = _flag((n_fields(p) == 3) & emp_id.isNotNull() & age.isNotNull())
    return df.select(
        "*",
        emp_id.alias("id"),
        field(p, 1).alias("name"),
        age.alias("age"),
        ok.alias("valid"),
        F.when(ok, F.lit(None).cast("string"))
        .when(n_fields(p) != 3, F.lit("not three fields"))
        .when(emp_id.isNull(), F.lit("bad id"))
        .otherwise(F.lit("bad age"))
        .alias("reason"),
    )


# Commas that are followed by an even number of double quotes lie outside quoted fields.
_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(c: Column) -> Column:
    t = F.trim(c)
    return F.when((F.length(t) >= 2) & t.startswith('"') & t.endswith('"'),
                  t.substr(F.lit(2), F.length(t) - F.lit(2))).otherwise(t)


def parse_employees_csv(df: DataFrame, line: str = "line") -> DataFrame:
    """Employee lines read as CSV with a header, ``#`` comments and double-quoted fields.

    Header lines (``id,name,age``), blank lines and comment lines are skipped; fields split at
    commas outside double quotes and a quoted field loses its quotes. Valid: exactly three
    fields, id a 64-bit and age a 32-bit integer after trimming. The name is trimmed.
    """
    c = F.col(line)
    skipped = _flag((c == "id,name,age") | (F.trim(c) == "") | c.startswith("#"))
    p = F.split(c, _COMMA_OUTSIDE_QUOTES, -1)
    emp_id = as_long(trimmed(_unquote(field(p, 0))))
    age = as_int(trimmed(_unquote(field(p, 2))))
    ok = _flag(~skipped & (n_fields(p) == 3) & emp_id.isNotNull() & age.isNotNull())
    return df.select(
        "*",
        emp_id.alias("id"),
        trimmed(_unquote(field(p, 1))).alias("name"),
        age.alias("age"),
        ok.alias("valid"),
    )
