"""Visit log statistics: visits per user, distinct paths, path sequences and sessions.

Lines are ``user_id,user_name,visit_ms,path``; fields are kept exactly as written. Users are
skewed, so per-user work is either a partial aggregate or, for sessions, spread over time chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.records import parse_visits
from tidepool.operators.aggregates import count_and_distinct, distinct_rows, ordered_list_by_chunks
from tidepool.operators.neighbours import with_neighbours
from tidepool.operators.sessions import gap_sessions
from tidepool.session import run_folder
from tidepool.sinks.text import write_text
from tidepool.sources.tables import load

SESSION_GAP_MS = 30 * 60 * 1000


def visits(spark: SparkSession, root: str) -> DataFrame:
    return parse_visits(load(spark, root, "visit_lines"))


def visit_counts(parsed: DataFrame) -> DataFrame:
    """Per (user_id, user_name): lines with at least two fields and distinct field-3 paths."""
    return count_and_distinct(parsed.where(F.col("n_fields") >= 2), ["user_id", "user_name"], "path",
                              count_alias="visits", distinct_alias="distinct_paths")


def user_visits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visit count and number of distinct paths per user key of id and name.

    Also writes the two measures as two text outputs, ``{out}/visits`` and ``{out}/paths``, of
    tab-separated ``user_id, user_name, value`` lines.
    """
    out = out or run_folder(spark, "user_visits")
    visit_counts(visits(spark, root)).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    for name in ("visits", "distinct_paths"):
        text = counts.select(F.concat_ws("\t", "user_id", "user_name", F.col(name).cast("string")).alias("value"))
        write_text(text, f"{out}/{'visits' if name == 'visits' else 'paths'}")
    return counts


def distinct_visits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, name, path) triples with how many lines carry each."""
    parsed = visits(spark, root).where(F.col("n_fields") >= 4)
    return distinct_rows(parsed, ["user_id", "user_name", "path"], count_alias="copies")


def timed_visits(spark: SparkSession, root: str) -> DataFrame:
    """Lines with at least four fields and a decimal visit time."""
    return visits(spark, root).where((F.col("n_fields") >= 4) & F.col("visit_ms").isNotNull())


def visit_path_sequence(spark: SparkSession, root: str, chunk_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's paths in visit-time order (then arrival order), with first and last times.

    Paths are sorted within (user, ``chunk_ms`` of visit time) groups in parallel and the
    per-user step only concatenates the sorted chunks; the whole list is still one output row.
    """
    rows = timed_visits(spark, root)
    chunk = F.floor(F.col("visit_ms") / F.lit(chunk_ms)).cast("bigint")
    return ordered_list_by_chunks(
        rows, ["user_id"], "path", ["visit_ms", "seq"], chunk, "paths",
        chunk_aggs=[F.min("visit_ms").alias("_lo"), F.max("visit_ms").alias("_hi")],
        key_aggs=[F.min("_lo").alias("first_ms"), F.max("_hi").alias("last_ms")])


def visit_sessions(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each user's visits, split where the gap exceeds 30 minutes."""
    return gap_sessions(timed_visits(spark, root), ["user_id"], "visit_ms", gap_ms, "visits", ("path", "distinct_paths"))


# Reference SQL (DuckDB) over ``visit_lines``.
_VISIT_FIELDS = "SELECT seq, string_split(line, ',') AS f FROM visit_lines WHERE line IS NOT NULL"
VISITS_PER_USER_SQL = f"""
SELECT f[1] AS user_id, f[2] AS user_name, count(*)::BIGINT AS visits,
       count(DISTINCT CASE WHEN len(f) >= 4 THEN f[4] END)::BIGINT AS distinct_paths
FROM ({_VISIT_FIELDS}) WHERE len(f) >= 2 GROUP BY 1, 2
"""
DISTINCT_VISIT_TRIPLES_SQL = f"""
SELECT f[1] AS user_id, f[2] AS user_name, f[4] AS path, count(*)::BIGINT AS copies
FROM ({_VISIT_FIELDS}) WHERE len(f) >= 4 GROUP BY 1, 2, 3
"""
_TIMED_VISITS = f"""
SELECT seq, f[1] AS user_id, f[4] AS path, TRY_CAST(trim(f[3], ' ') AS BIGINT) AS ms
FROM ({_VISIT_FIELDS})
WHERE len(f) >= 4 AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(f[3], ' ') AS BIGINT) IS NOT NULL
"""
PATH_SEQUENCE_SQL = f"""
SELECT user_id, list(path ORDER BY ms, seq) AS paths, min(ms) AS first_ms, max(ms) AS last_ms
FROM ({_TIMED_VISITS}) GROUP BY user_id
"""
VISIT_SESSIONS_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 1800000 THEN 1 ELSE 0 END AS brk
  FROM ({_TIMED_VISITS})
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ms ROWS UNBOUNDED PRECEDING) AS sid FROM t
)
SELECT user_id, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       count(*)::BIGINT AS visits, count(DISTINCT path)::BIGINT AS distinct_paths
FROM s GROUP BY user_id, sid
"""


FUNNEL_STEPS = ("search", "item", "cart", "checkout")


def plain_path() -> Column:
    """The path up to its query string, without trailing slashes, A-Z in lower case."""
    lower = F.translate(F.split_part("path", F.lit("?"), F.lit(1)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(lower, r"/+\z", "")


def visit_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many users go from search to item, cart and checkout, in that order and at rising times.

    A user's earliest time for a step, after that for the step before, is a partial aggregate, so
    no user's visits are put in order.
    """
    path = plain_path()
    step = F.when(path == "/search", 1).when(path.rlike(r"(?s)\A/item/."), 2).when(path == "/cart", 3).when(path == "/checkout", 4)
    seen = timed_visits(spark, root).select("user_id", "visit_ms", step.alias("step")).where("step IS NOT NULL").distinct()
    reached = seen.where("step = 1").groupBy("user_id").agg(F.min("visit_ms").alias("t1"))
    for k in range(2, len(FUNNEL_STEPS) + 1):
        times = [f"t{i}" for i in range(1, k)]
        later = F.min(F.when(F.col("visit_ms") > F.col(times[-1]), F.col("visit_ms"))).alias(f"t{k}")
        reached = reached.join(seen.where(F.col("step") == k).drop("step"), "user_id", "left").groupBy("user_id", *times).agg(later)
    counts = reached.agg(F.array(*[F.count(f"t{k}") for k in range(1, len(FUNNEL_STEPS) + 1)]).alias("users"))
    steps = counts.select("users", F.posexplode("users").alias("i", "n"))
    before = F.when(F.col("i") > 0, F.get("users", F.col("i") - 1))
    return steps.select((F.col("i") + 1).alias("step"), F.col("n").alias("users"), (F.col("n") / F.nullif(before, F.lit(0))).alias("rate"))


VISIT_FUNNEL_SQL = f"""
WITH p AS (SELECT user_id, ms, lower(rtrim(string_split(path, '?')[1], '/')) AS path FROM ({_TIMED_VISITS})),
t1 AS (SELECT user_id, min(ms) AS t FROM p WHERE path = '/search' GROUP BY 1),
t2 AS (SELECT user_id, min(ms) AS t FROM p JOIN t1 USING (user_id) WHERE path LIKE '/item/_%' AND ms > t GROUP BY 1),
t3 AS (SELECT user_id, min(ms) AS t FROM p JOIN t2 USING (user_id) WHERE path = '/cart' AND ms > t GROUP BY 1),
t4 AS (SELECT user_id, min(ms) AS t FROM p JOIN t3 USING (user_id) WHERE path = '/checkout' AND ms > t GROUP BY 1),
n AS (SELECT 1 AS step, count(*) AS users FROM t1 UNION ALL SELECT 2, count(*) FROM t2
      UNION ALL SELECT 3, count(*) FROM t3 UNION ALL SELECT 4, count(*) FROM t4)
SELECT step::INTEGER AS step, users::BIGINT AS users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS rate FROM n
"""


def page_traffic(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS, chunk_ms: int = 60_000) -> DataFrame:
    """Views, visitors and time spent per page, and how many sessions begin, end or consist of it alone.

    A view is a distinct user, time and page. A user's views, by time and then page, are one session
    as long as no more than 30 minutes lie between them. Each view only needs its neighbours, so
    views are put in order by user and minute, and a busy user is spread over tasks.
    """
    page = F.coalesce(F.nullif(plain_path(), F.lit("")), F.lit("/"))
    views = timed_visits(spark, root).select("user_id", "visit_ms", page.alias("page")).distinct()
    chunk = F.floor(F.col("visit_ms") / chunk_ms)
    placed = with_neighbours(views, ["user_id"], ["visit_ms", "page"], chunk, F.col("visit_ms"))
    near = lambda later, earlier: F.coalesce(F.col(later) - F.col(earlier) <= gap_ms, F.lit(False))
    placed = placed.withColumn("entry", ~near("visit_ms", "before")).withColumn("exit", ~near("after", "visit_ms"))
    stay = F.when(~F.col("exit"), F.col("after") - F.col("visit_ms"))
    per_user = placed.groupBy("page", "user_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_if("entry").alias("entries"), F.count_if("exit").alias("exits"),
        F.count_if(F.col("entry") & F.col("exit")).alias("bounces"), F.sum(stay).alias("stay"))
    sums = [F.sum(c).alias(c) for c in ("views", "entries", "exits", "bounces", "stay")]
    pages = per_user.groupBy("page").agg(F.count(F.lit(1)).alias("visitors"), *sums)
    seconds = F.col("stay") / F.nullif(F.col("views") - F.col("exits"), F.lit(0)) / 1000
    return pages.select("page", "views", "visitors", "entries", "exits", "bounces", seconds.alias("avg_seconds"))


PAGE_TRAFFIC_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, ms, coalesce(nullif(lower(rtrim(string_split(path, '?')[1], '/')), ''), '/') AS page FROM ({_TIMED_VISITS})),
n AS (SELECT *, ms - lag(ms) OVER w AS since, lead(ms) OVER w - ms AS stay FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ms, page)),
s AS (SELECT *, coalesce(since > 1800000, true) AS entry, coalesce(stay > 1800000, true) AS exit FROM n)
SELECT page, count(*) AS views, count(DISTINCT user_id) AS visitors, count(*) FILTER (entry) AS entries, count(*) FILTER (exit) AS exits,
       count(*) FILTER (entry AND exit) AS bounces, avg(stay) FILTER (NOT exit) / 1000 AS avg_seconds
FROM s GROUP BY page
"""
