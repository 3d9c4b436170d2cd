"""Student scores and classes: parsing, joins and the best score per class and course.

Inputs are raw ``student_id,course,score`` and ``student_id,class`` lines, each with its arrival
position ``seq``. The class side (one line per student plus a few extras) is far smaller than the
scores; joins copy it to the workers when its measured size allows, so the scores are never
shuffled for the join. Arg-max aggregates are partial, so a popular class or course is reduced
on every partition first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.records import parse_classes, parse_scores, valid_only
from tidepool.operators.aggregates import best_row
from tidepool.operators.custom import map_batches_with_setup
from tidepool.operators.joins import broadcast_if_small, join_broadcast, last_per_key
from tidepool.session import run_folder
from tidepool.sinks.tables import write_table
from tidepool.sources.tables import load


def scores(spark: SparkSession, root: str, text_score: bool = False) -> DataFrame:
    """Valid score lines: ``seq, student_id, course, score``."""
    parsed = parse_scores(load(spark, root, "score_lines"), text_score=text_score)
    return valid_only(parsed).select("seq", "student_id", "course", "score")


def classes(spark: SparkSession, root: str) -> DataFrame:
    """Valid class lines: ``class_seq, student_id, class``."""
    parsed = valid_only(parse_classes(load(spark, root, "class_lines")))
    return parsed.select(F.col("seq").alias("class_seq"), "student_id", "class")


def best_per_class_course(rows: DataFrame) -> DataFrame:
    """Per (class, course) the row with the highest score; ties to the lowest score ``seq``."""
    best = best_row(rows, ["class", "course"], ["student_id", "score", "seq"],
                    [F.col("score"), -F.col("seq")])
    return best.select("class", "course", "student_id", "score", "seq")


def join_all_classes(score_rows: DataFrame, class_rows: DataFrame) -> DataFrame:
    """Every score with every class line of its student (inner, all matches)."""
    return join_broadcast(score_rows, class_rows, on="student_id")


def parse_score_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse score lines into a table and quarantine the lines that fail.

    Writes ``{out}/scores`` (seq, student_id, course, score) and ``{out}/quarantine`` (seq,
    line, reason) from one parse, kept in memory between the two writes, then returns the
    written score table.
    """
    out = out or run_folder(spark, "parse_score_lines")
    parsed = parse_scores(load(spark, root, "score_lines")).persist()
    try:
        write_table(parsed.where(~F.col("valid")).select("seq", "line", "reason"), f"{out}/quarantine")
        write_table(valid_only(parsed).select("seq", "student_id", "course", "score"), f"{out}/scores")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/scores")


def join_broadcast_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each score with every class of its student, the class side copied to all workers."""
    joined = join_all_classes(scores(spark, root), classes(spark, root))
    return joined.select("seq", "class_seq", "student_id", "course", "score", "class")


def best_score(spark: SparkSession, root: str) -> DataFrame:
    """Best score per class and course over all (score, class line) matches.

    Both sides are reduced before the join: scores to each student's best line per course, and
    class lines to distinct (student, class) pairs (repeats cannot change a maximum). The best of
    the students' bests is the best overall, ties still going to the lowest seq.
    """
    per_student = best_row(scores(spark, root), ["student_id", "course"], ["score", "seq"],
                           [F.col("score"), -F.col("seq")])
    pairs = classes(spark, root).select("student_id", "class").distinct()
    joined = per_student.join(broadcast_if_small(pairs), on="student_id")
    return best_per_class_course(joined)


def _lookup(spark: SparkSession, root: str, text_score: bool) -> DataFrame:
    last = last_per_key(scores(spark, root, text_score), "student_id", "seq", ["course", "score"])
    pairs = classes(spark, root).select("student_id", "class").distinct()
    return last.join(broadcast_if_small(pairs), on="student_id")


def best_score_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Best score per class and course where each class line sees only its student's last score."""
    return best_per_class_course(_lookup(spark, root, text_score=False))


def best_score_lookup_text(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`best_score_lookup`, but scores stay text and compare in code-point order."""
    return best_per_class_course(_lookup(spark, root, text_score=True))


def class_last_match(spark: SparkSession, root: str) -> DataFrame:
    """Current class of each student: the valid class line with the highest seq."""
    last = last_per_key(classes(spark, root), "student_id", "class_seq", ["class"])
    return last.select("student_id", "class", "class_seq")


def class_roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Students listed in more than one distinct class, with the sorted class list."""
    distinct = classes(spark, root).select("student_id", "class").distinct()
    per_student = distinct.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_classes"), F.array_sort(F.collect_list("class")).alias("classes"))
    return per_student.where(F.col("n_classes") >= 2)


def unmatched_scores(spark: SparkSession, root: str) -> DataFrame:
    """Valid score lines whose student has no valid class line."""
    ids = classes(spark, root).select("student_id").distinct()
    return scores(spark, root).join(broadcast_if_small(ids), on="student_id", how="left_anti").select(
        "seq", "student_id", "course", "score")


def course_score_range(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max and mean score per class and course over all (score, class line) matches.

    Every score line pairs with every class line of its student, but the pairs are never built:
    scores are summarised per (student, course) and class lines counted per (student, class),
    and the join weights each summary by its class-line count.
    """
    per_course = scores(spark, root).groupBy("student_id", "course").agg(
        F.count(F.lit(1)).alias("_n"), F.min("score").alias("_min"), F.max("score").alias("_max"),
        F.sum("score").alias("_sum"))
    per_class = classes(spark, root).groupBy("student_id", "class").agg(F.count(F.lit(1)).alias("_lines"))
    joined = per_course.join(broadcast_if_small(per_class), on="student_id")
    return joined.groupBy("class", "course").agg(
        F.sum(F.col("_n") * F.col("_lines")).alias("n"), F.min("_min").alias("min_score"),
        F.max("_max").alias("max_score"),
        (F.sum(F.col("_sum") * F.col("_lines")) / F.sum(F.col("_n") * F.col("_lines"))).alias("avg_score"))


# Reference SQL (DuckDB) over ``score_lines`` and ``class_lines``.
VALID_SCORES_SQL = r"""
SELECT seq, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS student_id, trim(f[2], ' ') AS course,
       TRY_CAST(trim(f[3], ' ') AS DOUBLE) AS score, trim(f[3], ' ') AS score_text
FROM (SELECT seq, string_split(line, ',') AS f FROM score_lines WHERE line IS NOT NULL)
WHERE len(f) >= 3 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""
VALID_CLASSES_SQL = """
SELECT seq AS class_seq, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS student_id, trim(f[2], ' ') AS class
FROM (SELECT seq, string_split(line, ',') AS f FROM class_lines WHERE line IS NOT NULL)
WHERE len(f) >= 2 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL AND trim(f[2], ' ') <> ''
"""
PARSED_SCORES_SQL = f"SELECT seq, student_id, course, score FROM ({VALID_SCORES_SQL})"
SCORES_WITH_CLASSES_SQL = f"""
SELECT s.seq, c.class_seq, s.student_id, s.course, s.score, c.class
FROM ({VALID_SCORES_SQL}) s JOIN ({VALID_CLASSES_SQL}) c USING (student_id)
"""
BEST_SCORE_PER_CLASS_COURSE_SQL = f"""
SELECT class, course, student_id, score, seq FROM ({SCORES_WITH_CLASSES_SQL})
QUALIFY row_number() OVER (PARTITION BY class, course ORDER BY score DESC, seq) = 1
"""
_LAST_SCORE_LOOKUP = """
WITH last AS (
  SELECT * FROM ({scores}) QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY seq DESC) = 1
)
SELECT c.class, l.course, l.student_id, l.{score} AS score, l.seq
FROM ({classes}) c JOIN last l USING (student_id)
QUALIFY row_number() OVER (PARTITION BY c.class, l.course ORDER BY l.{score} DESC, l.seq) = 1
"""
BEST_LAST_SCORE_SQL = _LAST_SCORE_LOOKUP.format(scores=VALID_SCORES_SQL, classes=VALID_CLASSES_SQL, score="score")
BEST_LAST_SCORE_TEXT_SQL = _LAST_SCORE_LOOKUP.format(
    scores=VALID_SCORES_SQL, classes=VALID_CLASSES_SQL, score="score_text")
CURRENT_CLASS_SQL = f"""
SELECT student_id, class, class_seq FROM ({VALID_CLASSES_SQL})
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY class_seq DESC) = 1
"""
ROSTER_CONFLICTS_SQL = f"""
SELECT student_id, count(DISTINCT class)::BIGINT AS n_classes, list_sort(list(DISTINCT class)) AS classes
FROM ({VALID_CLASSES_SQL}) GROUP BY student_id HAVING count(DISTINCT class) >= 2
"""
UNMATCHED_SCORES_SQL = f"""
SELECT seq, student_id, course, score FROM ({VALID_SCORES_SQL})
WHERE student_id NOT IN (SELECT student_id FROM ({VALID_CLASSES_SQL}))
"""
SCORE_RANGE_SQL = f"""
SELECT class, course, count(*)::BIGINT AS n, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS avg_score
FROM ({SCORES_WITH_CLASSES_SQL}) GROUP BY class, course
"""


def course_score_histogram(spark: SparkSession, root: str, width: float = 10.0) -> DataFrame:
    """Score distribution per course: valid score lines per ``width``-point bucket (lower bound)."""
    rows = scores(spark, root).withColumn("bucket", F.floor(F.col("score") / F.lit(width)) * F.lit(width))
    return rows.groupBy("course", F.col("bucket").cast("double").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))


COURSE_SCORE_HISTOGRAM_SQL = f"""
SELECT course, (floor(score / 10.0) * 10.0)::DOUBLE AS bucket, count(*)::BIGINT AS n
FROM ({VALID_SCORES_SQL}) GROUP BY 1, 2
"""


def course_ranks(counts: pd.DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per course: its scores in order, and the percentage of lines with a score no higher than each."""
    ranks = {}
    for course, rows in counts.sort_values("score").groupby("course"):
        ranks[course] = (rows["score"].to_numpy(), 100.0 * rows["n"].cumsum().to_numpy() / rows["n"].sum())
    return ranks


def add_percentiles(ranks: dict[str, tuple[np.ndarray, np.ndarray]], batch: pd.DataFrame) -> pd.DataFrame:
    """The batch with each score's percentile, looked up in the ranks of its course."""
    found = np.empty(len(batch))
    for course, rows in batch.groupby("course").indices.items():
        scores_in_order, percentiles = ranks[course]
        found[rows] = percentiles[np.searchsorted(scores_in_order, batch["score"].to_numpy()[rows])]
    return batch.assign(percentile=found)


def score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentile of every score within its course.

    Lines are counted per course and score first. A row function gets these counts, a few for each
    course, as side data and puts them in order once per task.
    """
    rows = scores(spark, root)
    counts = rows.groupBy("course", "score").agg(F.count(F.lit(1)).alias("n")).toPandas()
    schema = "seq bigint, student_id bigint, course string, score double, percentile double"
    return map_batches_with_setup(rows, course_ranks, add_percentiles, schema, side=counts)


SCORE_PERCENTILES_SQL = f"""
SELECT seq, student_id, course, score,
       100.0::DOUBLE * count(*) OVER (PARTITION BY course ORDER BY score) / count(*) OVER (PARTITION BY course) AS percentile
FROM ({VALID_SCORES_SQL})
"""


def report_cards(spark: SparkSession, root: str) -> DataFrame:
    """Current class, number of courses, average of the best scores and place in class of every student with a class.

    Places come from the number of students per class and average, not from the students themselves,
    so a large class isn't put in order in one task. Students without a score have no place.
    """
    best = scores(spark, root).groupBy("student_id", "course").agg(F.max("score").alias("score"))
    averages = best.groupBy("student_id").agg(F.count(F.lit(1)).alias("courses"), F.avg("score").alias("average"))
    cards = class_last_match(spark, root).select("student_id", "class").join(averages, "student_id", "left")
    by_average = Window.partitionBy("class").orderBy(F.desc_nulls_last("average"))
    ranks = cards.groupBy("class", "average").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("class").alias("_class"), F.col("average").alias("_average"),
        F.sum("n").over(Window.partitionBy("class")).alias("class_size"),
        (F.coalesce(F.sum("n").over(by_average.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).alias("_place"))
    placed = cards.join(ranks, (F.col("class") == F.col("_class")) & F.col("average").eqNullSafe(F.col("_average")))
    return placed.select("student_id", "class", F.coalesce("courses", F.lit(0)).cast("long").alias("courses"), "average",
                         F.when(F.col("average").isNotNull(), F.col("_place")).cast("int").alias("place"), "class_size")


REPORT_CARDS_SQL = f"""
WITH a AS (SELECT student_id, count(*) AS courses, avg(score) AS average
           FROM (SELECT student_id, course, max(score) AS score FROM ({PARSED_SCORES_SQL}) GROUP BY ALL) GROUP BY 1)
SELECT student_id, class, coalesce(courses, 0) AS courses, average,
       CASE WHEN average IS NOT NULL THEN rank() OVER (PARTITION BY class ORDER BY average DESC NULLS LAST) END::INTEGER AS place,
       count(*) OVER (PARTITION BY class) AS class_size
FROM ({CURRENT_CLASS_SQL}) LEFT JOIN a USING (student_id)
"""
