"""Extension points for user logic that has no built-in expression.

- :func:`map_batches_with_setup`: a function over Arrow batches with one setup per task and
  side data shipped once per executor (the row function with per-task setup and side data).
- :func:`combinable_group_reduce`: a user reduction over each group, with a combiner that first
  shrinks every partition's share of a group, so a hot key reaches the final reduce as a few
  partial rows instead of all of its rows.
- :func:`sort_partitions`: order rows inside each partition without a global sort.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame


# Partial rows that a task holds before it combines them.
MAX_PARTIAL_ROWS = 200_000
# Largest side data, pickled, that is copied to every executor.
MAX_SIDE_BYTES = 64 * 1024 * 1024


def map_batches_with_setup(df: DataFrame, setup: Callable[[Any], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                           schema: str, side: Any = None, max_side_bytes: int = MAX_SIDE_BYTES) -> DataFrame:
    """Apply ``fn(state, batch)`` to every Arrow batch; ``state = setup(side)`` runs once per task.

    ``side`` is sent to each executor once as a broadcast variable; its pickled size is checked
    against ``max_side_bytes`` first (larger side data belongs in a join instead).
    """
    if side is not None and len(pickle.dumps(side)) > max_side_bytes:
        raise ValueError(f"side data exceeds {max_side_bytes} bytes; join it instead of broadcasting it")
    shared = df.sparkSession.sparkContext.broadcast(side) if side is not None else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup(shared.value if shared is not None else None)
        for batch in batches:
            yield fn(state, batch)

    return df.mapInPandas(run, schema)


def combinable_group_reduce(df: DataFrame, keys: Sequence[str], combine: Callable[[pd.DataFrame], pd.DataFrame],
                            reduce: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str,
                            schema: str) -> DataFrame:
    """Reduce each group with ``reduce`` after ``combine`` has shrunk each partition's rows.

    ``combine`` receives one partition's rows (all keys) and returns partial rows with the key
    columns; ``reduce`` receives all partial rows of one key. ``combine`` must be able to take
    its own output again, as with any combiner.
    """
    keys = list(keys)

    def combine_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Partial rows are combined as they come, and handed on where the keys alone are too many to hold.
        partials = []
        for batch in batches:
            partials.append(combine(batch))
            if sum(map(len, partials)) > MAX_PARTIAL_ROWS:
                partials = [combine(pd.concat(partials, ignore_index=True))]
                if len(partials[0]) > MAX_PARTIAL_ROWS / 2:
                    yield partials.pop()
        if partials:
            yield combine(pd.concat(partials, ignore_index=True))

    partial = df.mapInPandas(combine_partition, partial_schema)
    return partial.groupBy(*keys).applyInPandas(reduce, schema)


def sort_partitions(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort rows within each partition only (no shuffle); a global order needs ``orderBy``."""
    return df.sortWithinPartitions(*order)
