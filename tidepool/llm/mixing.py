"""Mix documents of uncertain domain so that the domains' tokens meet target weights.

A classifier learned from a labelled table gives each document a chance of belonging to each
domain. Every document then gets a rate, how often to use it: 1 as it is, 0 never, 2 twice. The
rates are the nonnegative least-squares fit of the expected tokens of each domain to its target,
found by projected gradient steps from 1. A step needs only the domains' totals, a handful of
numbers that Spark adds up over all documents.

The classifier looks at the beginnings of all words and signs, which find a word again under other
endings. Those whose share of texts differs most clearly between domains, by a chi-squared test on a
bounded sample of labelled documents, are marks. A text's score for a domain adds up how much more
often that domain's texts hold its marks than others do. Marks tend to come together, so each counts
only for a part, which keeps memberships soft.

Null texts have no tokens and no marks. Targets are scaled to add up to 1; a domain without a target
gets none. Without labels, or without targets for them, every rate is 1. Repeated rows each count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root
from tidepool.sources.tables import load

MARKS, LEAST_TEXTS = 1000, 5
MARK_WEIGHT, MOST_TELLING = 0.5, 3.0  # a mark's part, and the largest logarithm of a ratio of chances
BEGINNINGS = (5, 7)
SAMPLE_ROWS = 8_000
MOST_STEPS, CLOSE, CALM = 40, 1e-4, 1e-3
TOKEN = r"\S+"
#: Shares of tokens for texts of good and of poor quality and for toxic ones.
TARGETS = {"good": 0.85, "poor": 0.13, "toxic": 0.02}


@dataclass
class Domains:
    names: list[str]
    shares: list[float]  # of the labelled documents
    marks: list[str]
    weights: list[list[float]]  # [mark][domain]: what the mark adds to the domain's score


def label_domain() -> Column:
    """Domain of a row of labels (quality, toxic)."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")


def word_beginnings(text: Column) -> Column:
    """The lower-cased beginnings of all words of a text, signs included."""
    words = F.split(F.lower(text), r"\s")
    first = lambda n: F.transform(words, lambda w: F.substring(w, 1, n))
    return F.concat(*[first(n) for n in BEGINNINGS])


def learn_domains(docs: DataFrame, labelled: DataFrame, rows: int = SAMPLE_ROWS, marks: int = MARKS) -> Domains:
    """Learn from at most so many rows of labelled (doc_id, domain), those whose ids have the smallest hashes."""
    known = labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").select("doc_id", "domain")
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(rows))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(sample, "doc_id").checkpoint()
    counts = {r["domain"]: r["n"] for r in texts.groupBy("domain").agg(F.count("*").alias("n")).orderBy("domain").collect()}
    names, total = list(counts), sum(counts.values())
    shares = [n / total for n in counts.values()]
    beginnings = texts.select("domain", F.explode(F.array_distinct(word_beginnings(F.col("text")))).alias("mark")).where("mark <> ''")
    holding = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(names)]
    held = beginnings.groupBy("mark").agg(F.count("*").alias("n"), *holding).where((F.col("n") >= LEAST_TEXTS) & (F.col("n") < total))
    spread = F.col("n") * (1 - F.col("n") / F.lit(total))
    telling = sum((F.pow(F.col(f"n{i}") - F.col("n") * share, 2) / (spread * share) for i, share in enumerate(shares)), F.lit(0.0))
    # The most frequent come first, since a text's marks are looked up from the start of the list.
    found = sorted(held.orderBy(telling.desc(), "mark").limit(marks).collect(), key=lambda r: (-r["n"], r["mark"]))
    weights = []
    for r in found:
        chance = r["n"] / total
        ratios = [(r[f"n{i}"] + chance) / (n + 1) / chance for i, n in enumerate(counts.values())]
        weights.append([MARK_WEIGHT * max(-MOST_TELLING, min(MOST_TELLING, math.log(x))) for x in ratios])
    return Domains(names, shares, [r["mark"] for r in found], weights)


def with_memberships(docs: DataFrame, domains: Domains) -> DataFrame:
    """docs with tokens and the chances p0, p1, ... of the domains."""
    each = range(len(domains.names))
    # Marks hold no white space, so one text of all of them makes a short plan.
    marks = F.split(F.lit("\n".join(domains.marks)), "\n")
    found = F.array_intersect(marks, word_beginnings(F.coalesce("text", F.lit(""))))
    places = F.filter(F.transform(found, lambda m: F.array_position(marks, m).cast("int")), lambda at: at > 0)
    placed = docs.select(*docs.columns, F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN)).alias("tokens"), places.alias("_places"))

    def score(k: int) -> Column:
        # Without marks the list holds the empty word, which adds nothing.
        weights = F.split(F.lit(" ".join(repr(w[k]) for w in domains.weights) or "0"), " ").cast("array<double>")
        return F.aggregate("_places", F.lit(math.log(domains.shares[k])), lambda total, at: total + F.element_at(weights, at))

    scored = placed.select(*docs.columns, "tokens", *[score(k).alias(f"_s{k}") for k in each])
    # Differences of scores can't overflow as their exponentials could.
    chance = lambda k: 1 / sum((F.exp(F.least(F.col(f"_s{j}") - F.col(f"_s{k}"), F.lit(700.0))) for j in each), F.lit(0.0))
    return scored.select(*docs.columns, "tokens", *[chance(k).alias(f"p{k}") for k in each])


def fit_rates(members: DataFrame, goals: list[float]) -> Column:
    """The rate of each row of members (tokens, p0, p1, ...) that brings the domains' shares of all tokens to goals.

    Large rates cost a little (CALM), which settles goals that no rates can meet. A step moves each rate by a
    weighted sum of the document's chances and projects it onto nonnegative numbers. The misses and
    the domains' overlap (their number squared) give the weights; a step that leads too far is halved.
    """
    each = range(len(goals))
    pull, step = np.zeros(len(goals)), np.zeros(len(goals))
    cost = math.inf
    for _ in range(MOST_STEPS):
        rate = _rate(pull + step)
        used = F.when(rate > 0, F.col("tokens")).otherwise(0)
        totals = [F.sum(rate * F.col("tokens") * F.col(f"p{i}")) for i in each]
        overlaps = [F.sum(used * F.col(f"p{i}") * F.col(f"p{j}")) for i in each for j in each]
        tokens, squares, *sums = (float(x or 0) for x in members.agg(F.sum("tokens"), F.sum(rate * rate * F.col("tokens")), *totals, *overlaps).first())
        if not tokens:
            break
        sums = np.array(sums) / tokens
        miss = np.array(goals) - sums[: len(goals)] - CALM * (pull + step)
        now = squares / tokens / 2 + float(np.dot(CALM / 2 * (pull + step) - goals, pull + step))
        if now > cost:
            step = step / 2
            continue
        pull, cost = pull + step, now
        if np.abs(miss).max() < CLOSE:
            break
        step = np.linalg.solve(sums[len(goals) :].reshape(len(goals), -1) + CALM * np.eye(len(goals)), miss)
    return _rate(pull)


def _rate(pull: np.ndarray) -> Column:
    return F.greatest(F.lit(0.0), sum((F.col(f"p{i}") * float(x) for i, x in enumerate(pull)), F.lit(1.0)))


def learn_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> tuple[DataFrame, Domains, Column]:
    """docs' (doc_id, tokens, p0, p1, ...), the domains, and the rate as an expression over those columns."""
    checkpoint_root(docs.sparkSession)
    domains = learn_domains(docs, labelled)
    members = with_memberships(docs.select("doc_id", "text"), domains).drop("text").checkpoint()
    goals = [targets.get(d, 0.0) for d in domains.names]
    return members, domains, fit_rates(members, [g / sum(goals) for g in goals]) if sum(goals) else F.lit(1.0)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """docs with rate and copies, the rate rounded up or down by a hash of the id so that sums keep; those with no copy go."""
    _, domains, rate = learn_rates(docs, labelled, targets)
    row = F.struct(*[c for c in docs.columns if c not in ("rate", "copies")]).alias("_row")
    rated = with_memberships(docs.select("doc_id", "text", row), domains).select("_row.*", rate.alias("rate"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return rated.withColumn("copies", F.floor(F.col("rate") + chance)).where("copies > 0")


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate and chances of domains of every document, for a mix of mostly good and hardly any toxic text."""
    labelled = load(spark, sf_dir, "labels").select("doc_id", label_domain().alias("domain"))
    members, domains, rate = learn_rates(load(spark, sf_dir, "documents"), labelled, TARGETS)
    chances = [F.col(f"p{i}").alias(f"{name}_chance") for i, name in enumerate(domains.names)]
    return members.select("doc_id", F.col("tokens").cast("long").alias("n_tokens"), *chances, rate.alias("rate"))
