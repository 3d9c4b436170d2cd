"""Approximate aggregates with stated error bounds, all mergeable across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog registers: 2^14 registers give a relative standard error of
# about 0.8%, so a 5% bound is more than six errors away; each partial sketch is about 16 KiB.
DISTINCT_LG_K = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(c: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """HyperLogLog sketch of distinct values (Apache DataSketches), to be merged with others and estimated later.
    The sketch ignores empty text, so a letter is put before every value."""
    return F.hll_sketch_agg(F.concat(F.lit("x"), c), lg_k)


def approx_distinct(c: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Distinct count by such sketches; each partition builds one of fixed size and they merge, so the
    estimate costs the same whatever the key skew."""
    return F.hll_sketch_estimate(distinct_sketch(c, lg_k))


def approx_quantiles(c: str, quantiles: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Greenwald-Khanna quantiles; returned values are values of the input."""
    return F.percentile_approx(c, list(quantiles), accuracy)
