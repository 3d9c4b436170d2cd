"""Words, word hashes and n-gram hashes of many texts at once, as numpy arrays.

A batch of texts is worked on in blocks of about a megabyte, so memory stays bounded by the block
or by the longest single text. Equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _separators(is_separator: Callable[[int], bool]) -> np.ndarray:
    return np.array([is_separator(b) for b in range(256)])


LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SPACED = _separators(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
ALPHANUMERIC = _separators(lambda b: b < 0x80 and not chr(b).isalnum())
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_FOLDED_VALUES = _BYTE_VALUES[LOWER]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 2), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


class Sequence:
    """Hashes of any stretch of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power(pow(BASE, -1, 1 << 64), len(self.sums))
        stretch = (self.sums[ends] - self.sums[starts]) * inverse[starts]
        return mix(stretch + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Words of consecutive texts: text i of the block holds words bounds[i] to bounds[i + 1]."""

    first: int  # index of the block's first text in its batch
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of more than size bytes, and hashes of their first size bytes, ignoring the case of A-Z."""
        long = np.flatnonzero(self.ends - self.starts > size)
        return long, Sequence(_FOLDED_VALUES[self.data]).hashes(self.starts[long], self.starts[long] + size)

    def text_of(self, n: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Start of every n-gram that lies within one text, and the index of that text."""
        counts = np.maximum(np.diff(self.bounds) - n + 1, 0)
        texts = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        return np.arange(counts.sum()) - before[texts] + self.bounds[:-1][texts], texts


def bytes_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, bounds of the texts in them) of each block; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    bounds = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        yield at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def blocks(texts: pa.Array, separators: np.ndarray = ALPHANUMERIC) -> Iterator[Block]:
    """Words of all texts. ALPHANUMERIC words ignore the case of A-Z, SPACED words keep every byte."""
    values = _BYTE_VALUES if separators is SPACED else _FOLDED_VALUES
    for first, data, text_bounds in bytes_of(texts):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[text_bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        hashes = Sequence(values[data]).hashes(starts, ends)
        yield Block(first, data, starts, ends, hashes, np.searchsorted(starts, text_bounds))


def with_columns(docs: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """docs and the columns of schema, which compute fills per Arrow batch; they replace namesakes."""
    new = StructType.fromDDL(schema)
    made = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in made]

    def run(batches):
        for batch in batches:
            columns = [batch.column(f.name) for f in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in [*kept, *new]])

    return docs.mapInArrow(run, StructType([*kept, *new]))
