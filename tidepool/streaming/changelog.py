"""Running counts as an add/retract changelog, kept in per-key streaming state.

For every micro-batch in which a key receives lines, the key's previous count is retracted
(``add = false``) and its new count added (``add = true``). State is one number per key, held in
Spark's state store and restored from the checkpoint on restart. Lines are counted where they are
read, so a key with most of the lines sends its state a few counts, not its lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.functions.records import parse_pairs, valid_only
from tidepool.operators.windows import with_tumbling
from tidepool.streaming.runner import start

CHANGELOG_SCHEMA = "key string, add boolean, n long"


def count_batches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(``keys``, ``n``): the rows of each key counted by themselves in every Arrow batch, without a shuffle or state."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.Table.from_batches([batch]).group_by(keys).aggregate([([], "count_all")])
            yield from counts.rename_columns([*keys, "n"]).to_batches()

    rows = rows.select(*keys)
    return rows.mapInArrow(count, StructType([*rows.schema, StructField("n", LongType())]))


def count_changelog_stream(pairs: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                           window_ms: int | None = None) -> StreamingQuery:
    """Append ``(key, add, n)`` changelog rows for the running line count of each key.

    With ``window_ms`` a key is updated once for each arrival window in the micro-batch, in their order,
    and every row begins with its ``window_start``.
    """
    extra = ["window_start"] if window_ms else []

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Defined here so the tasks need only pandas; the state holds the key's count so far.
        counts = pd.concat(batches)
        arrived = counts.groupby("window_start")["n"].sum().sort_index().items() if extra else [(None, counts["n"].sum())]
        total, rows = int(state.get[0]) if state.exists else 0, []
        for window, n in arrived:
            if total:
                rows.append((window, key[0], False, total))
            total += int(n)
            rows.append((window, key[0], True, total))
        state.update((total,))
        yield pd.DataFrame(rows, columns=["window_start", "key", "add", "n"])[[*extra, "key", "add", "n"]]

    keys = valid_only(parse_pairs(pairs))
    counts = count_batches(with_tumbling(keys, "arrival_ts", window_ms) if window_ms else keys, [*extra, "key"])
    schema = f"window_start timestamp, {CHANGELOG_SCHEMA}" if extra else CHANGELOG_SCHEMA
    changes = counts.groupBy("key").applyInPandasWithState(update, schema, "n long", "append", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("append").format("parquet").option("path", out)
    return start(writer, checkpoint, available_now)
