"""Word statistics over a corpus of text lines.

Lines are tokenized with :func:`tidepool.functions.tokens.tokens` (single-space split, trailing
empty tokens dropped, nothing folded). Counting is a grouped count, which Spark pre-aggregates on
every partition, so a very common word like ``the`` costs one partial row per partition, not one
shuffle row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.tokens import token_count, tokens
from tidepool.operators.sketches import approx_distinct
from tidepool.operators.topk import top_k
from tidepool.operators.windows import with_tumbling
from tidepool.session import run_folder, streaming_session, table_path
from tidepool.sinks.text import write_single_text
from tidepool.sources.tables import load_stream
from tidepool.streaming.runner import drain

# The declared one-column schema of the corpus.
LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])
REPORT_SEPARATOR = " ----- "


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The corpus lines, read with a declared one-column schema (only that column is scanned)."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(root, "text_lines"))


def token_rows(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``word`` plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(line)).alias("word"))


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(word, n)`` for every distinct token."""
    return token_rows(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row, ``total``: all tokens, repeats included. Sums array sizes; no row per token."""
    return lines.agg(F.coalesce(F.sum(token_count(line)), F.lit(0)).cast("bigint").alias("total"))


def report_lines(counts: DataFrame) -> DataFrame:
    """``word ----- n`` lines from a ``(word, n)`` table."""
    return counts.select(F.concat(F.col("word"), F.lit(REPORT_SEPARATOR), F.col("n").cast("string")).alias("line"))


def count_words_windowed(lines: DataFrame, size_ms: int = 5000, ts: str = "arrival_ts") -> DataFrame:
    """Token counts per word and tumbling window of ``ts``; works on a stream as well."""
    rows = token_rows(with_tumbling(lines, ts, size_ms), keep=("window_start", "window_end"))
    return rows.groupBy("word", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count every token of the corpus: ``(word, n)``."""
    return count_words(read_lines(spark, root))


def word_count_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the word counts as one text file of ``word ----- n`` lines and return its lines.

    The write refuses to replace an existing path. Only the final write runs as a single task;
    the counting before it stays parallel.
    """
    out = out or run_folder(spark, "word_count_report")
    write_single_text(report_lines(word_count(spark, root)), out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def top_word(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent token and its count; ties go to the smallest word."""
    return top_k(word_count(spark, root), 1, [F.desc("n"), F.asc("word")], rank_col=None).select("word", "n")


def top_k_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens, ranked 1..k; ties by word ascending."""
    best = top_k(word_count(spark, root), k, [F.desc("n"), F.asc("word")])
    return best.select("rank", "word", "n")


def total_words(spark: SparkSession, root: str) -> DataFrame:
    """Total number of tokens, repeats included."""
    return count_tokens(read_lines(spark, root))


def distinct_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct tokens."""
    return token_rows(read_lines(spark, root)).agg(F.count_distinct("word").alias("words"))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens (well within 5%)."""
    return token_rows(read_lines(spark, root)).agg(approx_distinct("word").cast("bigint").alias("words"))


def heavy_hitter_words(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with their (exact) counts.

    The total is a scalar subquery summing array sizes per line (no shuffle), evaluated once.
    """
    lines = read_lines(spark, root)
    counts = count_words(lines)
    total = count_tokens(lines).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select("word", "n")


def windowed_word_count(spark: SparkSession, root: str, size_ms: int = 5000, out: str | None = None) -> DataFrame:
    """Token counts per word in 5-second windows of arrival time, read as a stream.

    Every micro-batch writes its own counts, and these are added up once all input is processed.
    """
    from tidepool.streaming.jobs import partial_results_stream, read_merged_results

    out = out or run_folder(spark, "windowed_word_count")
    lines = load_stream(streaming_session(spark), root, "text_lines").select("line", "arrival_ts")
    drain(partial_results_stream(lines, lambda batch: count_words_windowed(batch, size_ms), f"{out}/counts", f"{out}/checkpoint",
                                 available_now=True))
    schema = "word string, window_start timestamp, window_end timestamp, n bigint"
    return read_merged_results(spark, f"{out}/counts", ["word", "window_start", "window_end"], {"n": "sum"}, schema)


# Reference SQL (DuckDB) over the ``text_lines`` table; tokens split as described above.
TOKENS_SQL = """
SELECT unnest(CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM text_lines WHERE line IS NOT NULL
"""
WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({TOKENS_SQL}) GROUP BY word"
TOP_WORD_SQL = f"SELECT word, n FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 1"
TOP_TEN_WORDS_SQL = (
    f"SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n "
    f"FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 10"
)
TOTAL_TOKENS_SQL = f"SELECT count(*)::BIGINT AS total FROM ({TOKENS_SQL})"
DISTINCT_TOKENS_SQL = f"SELECT count(DISTINCT word)::BIGINT AS words FROM ({TOKENS_SQL})"
WORD_REPORT_LINES_SQL = f"SELECT word || ' ----- ' || n::VARCHAR AS line FROM ({WORD_COUNTS_SQL})"
WINDOWED_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT (epoch_us(arrival_ts) // 1000) AS ms,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines WHERE line IS NOT NULL
)
SELECT word, make_timestamp((ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp((ms // 5000 + 1) * 5000 * 1000) AS window_end, count(*)::BIGINT AS n
FROM t GROUP BY ALL
"""


def word_weights_by_file(spark: SparkSession, root: str) -> DataFrame:
    """How typical each word is of each text file: its count weighted by how few files hold it."""
    lines = spark.read.parquet(table_path(root, "text_lines")).select("file_path", "line")
    counts = token_rows(lines, keep=("file_path",)).groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = counts.agg(F.count_distinct("file_path")).scalar()
    return counts.join(spread, "word").select("file_path", "word", "n", "files", (F.col("n") * F.log(all_files / F.col("files"))).alias("weight"))


WORD_WEIGHTS_SQL = f"""
WITH c AS (SELECT file_path, word, count(*) AS n FROM ({TOKENS_SQL.replace("SELECT unnest", "SELECT file_path, unnest")}) GROUP BY ALL),
w AS (SELECT word, count(*) AS files FROM c GROUP BY word)
SELECT file_path, word, n::BIGINT AS n, files::BIGINT AS files, n * ln((SELECT count(DISTINCT file_path) FROM c) / files) AS weight
FROM c JOIN w USING (word)
"""
