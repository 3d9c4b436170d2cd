"""Encode texts as SentencePiece ids that know which bytes of the text they stand for.

A text is first normalised: at every place the longest entry of the model's compiled character map
is replaced, spaces become U+2581 and one is put in front. For each normalised byte the place in the
text that it came from is recorded, so every piece can be projected back to a span of the text's
UTF-8 bytes. Then neighbouring pieces are merged, the best-scored pair first, and characters that
the vocabulary lacks become one id a byte. Ids and decoded texts equal those of the sentencepiece
library, without begin and end ids.

Texts are cut wherever two characters meet that stand side by side in no piece, mostly between words.
Nothing can be merged across such a cut, so each different stretch of a block of texts is merged once.

Null and empty texts have no ids and decode to an empty text. Repeated rows each get their own ids.
Texts of any length are encoded whole. Only byte-pair models with byte fallback, spaces in front of
words and no user-defined symbols are taken; others raise a ValueError.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2 as messages

from tidepool.llm.words import bytes_of
from tidepool.sources.tables import load

SPACE = "▁"
MARK = SPACE.encode()
PIECE_MODEL = "piece_bpe_32k.model"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SHORT = 60
REMEMBERED = 200_000  # words whose ids a worker keeps between blocks


class CharacterMap:
    """Compiled replacements: a double-array trie of UTF-8 keys and the texts its leaves point to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """End of the longest key that begins at start, and what replaces it."""
        units, found = self.units, None
        node = _child(units[0])
        for at in range(start, len(text)):
            node ^= text[at]
            unit = units[node]
            if unit & 0x800000FF != text[at]:
                break
            node ^= _child(unit)
            if unit & 0x100:
                found = at + 1, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        end, where = found
        return end, self.texts[where : self.texts.index(0, where)]


def _child(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


def joined(table: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table's texts at rows one after the other, as bytes, and where each begins; the end comes last."""
    if not len(rows):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = table.take(pa.array(rows))
    _, where, data = texts.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(where, np.int64)[: len(rows) + 1]


class PieceModel:
    def __init__(self, serialized: bytes):
        model = messages.ModelProto.FromString(serialized)
        types = {p.type for p in model.pieces}
        trained = model.trainer_spec
        if trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix or types - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("the model must be of byte pairs, with byte fallback, spaces in front and no user-defined symbols")
        self.rules = model.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.ranks = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        byte_of = {i: b for b, i in self.byte_ids.items()}
        plain = [bytes([byte_of[i]]) if i in byte_of else p.piece.encode() if p.type == NORMAL else b"" for i, p in enumerate(model.pieces)]
        self.sizes = np.array([len(p) for p in plain])  # in normalised bytes
        self.texts = pa.array([p.replace(MARK, b" ") if i not in byte_of else p for i, p in enumerate(plain)], pa.large_binary())
        self.together = np.zeros((256, 256), bool)  # bytes that stand side by side in some piece
        for piece in self.ids:
            data = np.frombuffer(piece.encode(), np.uint8)
            self.together[data[:-1], data[1:]] = True
        self.known: dict[bytes, list[int]] = {}

    def _replaced(self, text: bytes) -> Iterator[tuple[int, bytes, bool]]:
        """(start in text, normalised bytes, whether they are as in text), key by key or character by character."""
        at = 0
        while at < len(text):
            match = self.map.longest(text, at) if self.map else None
            if match:
                yield at, match[1], False
                at = match[0]
            else:
                end = at + 1
                while end < len(text) and text[end] & 0xC0 == 0x80:
                    end += 1
                yield at, text[at:end], True
                at = end

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and the place in text of each of them and of the end."""
        mark = MARK if self.rules.escape_whitespaces else b" "
        if self.map is None and not self.rules.remove_extra_whitespaces:
            data = np.frombuffer(text, np.uint8)
            source = np.repeat(np.arange(len(data)), np.where(data == 0x20, len(mark), 1))
            out, end = text.replace(b" ", mark), len(text)
        else:
            parts, source, end, after_space = [], [], len(text), self.rules.remove_extra_whitespaces
            for start, new, same in self._replaced(text):
                new = new.lstrip(b" ") if after_space else new
                for i, byte in enumerate(new):
                    parts.append(mark if byte == 0x20 else new[i : i + 1])
                    source += [start + i if same else start] * len(parts[-1])
                if new:
                    after_space = self.rules.remove_extra_whitespaces and new.endswith(b" ")
            out = b"".join(parts)
            while self.rules.remove_extra_whitespaces and out.endswith(mark):
                out = out[: -len(mark)]
                end = source[len(out)]
            source = source[: len(out)]
        if not out or not self.rules.add_dummy_prefix:
            return out, np.append(source, end).astype(np.int64)
        first = int(source[0])
        return mark + out, np.concatenate([[first] * len(mark), source, [end]]).astype(np.int64)

    def merge(self, word: str) -> list[int]:
        """Ids of a word: the pair with the best score is merged first, of equal ones that on the left."""
        parts = list(word)
        parts = self._merge_short(parts) if len(parts) <= SHORT else self._merge_long(parts)
        ids = []
        for part in parts:
            known = self.ids.get(part)
            ids += [known] if known is not None else [self.byte_ids[b] for b in part.encode()]
        return ids

    def _merge_short(self, parts: list[str]) -> list[str]:
        """Merge by looking through all pairs each time."""
        rank, none = self.ranks.get, math.inf
        ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], none)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same with the pairs in a heap, whose time hardly grows faster than the word."""
        size, heap = len(parts), []
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))

        def offer(i: int) -> None:
            both = parts[i] + parts[after[i]]
            rank = self.ranks.get(both)
            if rank is not None:
                heappush(heap, (rank, i, both))

        for i in range(size - 1):
            offer(i)
        while heap:
            _, i, both = heappop(heap)
            j = after[i]
            if not parts[i] or j >= size or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], after[i] = both, "", after[j]
            if after[i] < size:
                before[after[i]] = i
                offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p]

    def encode_normalised(self, data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised texts that stand one after the other in data, and where those of each text begin."""
        a = np.frombuffer(data, np.uint8)
        begins = np.zeros(len(a) + 1, bool)
        begins[bounds] = True
        begins[1:-1] |= ~self.together[a[:-1], a[1:]] & (a[1:] & 0xC0 != 0x80)
        cuts = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        words = words.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = []
        for word in words.dictionary.to_pylist():
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = self.merge(word.decode())
            ids.append(found)
        lists = pa.array(ids, pa.large_list(pa.int32())).take(words.indices)
        counts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        return lists.flatten().to_numpy(), counts[np.searchsorted(cuts, bounds)]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, where each text's ids begin, start and end in its text of the bytes that each id stands for)."""
        normal = [self.normalise(t) for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(n) for n, _ in normal])]).astype(np.int64)
        ids, first = self.encode_normalised(b"".join(n for n, _ in normal), bounds)
        ends = np.cumsum(self.sizes[ids])
        shift = np.repeat(np.arange(len(texts)), np.diff(first))  # every text has one more place than it has bytes
        source = np.concatenate([s for _, s in normal]) if normal else np.zeros(0, np.int64)
        return ids, first, source[ends - self.sizes[ids] + shift], source[ends + shift]

    def _front(self, ids: np.ndarray) -> int:
        """How many spaces before the text belong to the encoding."""
        count, some = 0, self.rules.add_dummy_prefix or self.rules.remove_extra_whitespaces
        for i in ids if some else ():
            piece = self.texts[int(i)].as_py()
            count += piece.startswith(b" ")
            if piece != b" " or not self.rules.remove_extra_whitespaces:
                break
        return count

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[bytes]:
        """The text of each list of ids, without the space that encoding put in front."""
        data, where = joined(self.texts, ids)
        return [data[where[a] + self._front(ids[a:b]) : where[b]].tobytes() for a, b in zip(first, first[1:])]


@lru_cache(maxsize=2)
def piece_model(serialized: bytes) -> PieceModel:
    """The model, read once in every worker."""
    return PieceModel(serialized)


def _add(rows: DataFrame, schema: str, column: str, compute: Callable[[pa.Array], Iterator[list]]) -> DataFrame:
    """rows and the columns of schema, which compute makes from column in blocks; they replace namesakes."""
    new = StructType.fromDDL(schema)
    made = {f.name.lower() for f in new}
    kept = [f for f in rows.schema if f.name.lower() not in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for columns in compute(batch.column(column)):
                old = [batch.column(f.name).slice(at, len(columns[0])) for f in kept]
                yield pa.RecordBatch.from_arrays(old + columns, names=[f.name for f in [*kept, *new]])
                at += len(columns[0])

    return rows.mapInArrow(run, StructType([*kept, *new]))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """docs with the ids of text, and starts and ends, the span of UTF-8 bytes that each id stands for."""
    serialized = Path(model_file).read_bytes()

    def compute(texts: pa.Array) -> Iterator[list]:
        model = piece_model(serialized)
        for _, data, bounds in bytes_of(texts):
            ids, first, starts, ends = model.encode([data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])])
            first = pa.array(first, pa.int32())
            yield [pa.ListArray.from_arrays(first, pa.array(x, pa.int32())) for x in (ids, starts, ends)]

    return _add(docs, "ids array<int>, starts array<int>, ends array<int>", "text", compute)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """encoded with decoded, the text of its ids."""
    serialized = Path(model_file).read_bytes()

    def compute(lists: pa.Array) -> Iterator[list]:
        first = np.concatenate([[0], np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)))]).astype(np.int64)
        texts = piece_model(serialized).decode(lists.flatten().to_numpy(zero_copy_only=False), first)
        yield [pa.array([t.decode(errors="replace") for t in texts], pa.string())]

    return _add(encoded, "decoded string", "ids", compute)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text that they decode to.

    tokenizers is the folder of the model, by default the one that TOKENIZER_DIR names.
    """
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = encode(load(spark, sf_dir, "documents").select("doc_id", "text"), model_file).select("doc_id", "ids")
    return decode(encoded, model_file).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
