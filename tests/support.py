"""Compare a Spark result with a DuckDB result as multisets of rows (floats to 1e-9 relative)."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "text_lines", "word_ticks", "score_lines", "class_lines", "visit_lines", "click_log", "bid_lines",
    "pair_lines", "request_messages", "event_records", "employee_lines", "coordinates",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}")) if abs(v) < 2**53 else ("i", v)
    return ("s", str(v))


def rows_of(records) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in records)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = spark_df.collect()
    cols = spark_df.columns
    exp_rel = con.sql(sql)
    exp_cols = exp_rel.columns
    exp = exp_rel.fetchall()
    if [c.lower() for c in cols] != [c.lower() for c in exp_cols]:
        return False, f"columns {cols} != {exp_cols}"
    a, b = rows_of([tuple(r) for r in got]), rows_of(exp)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only spark {sorted(sa - sb)[:3]}; only duckdb {sorted(sb - sa)[:3]}"
