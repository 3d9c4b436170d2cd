"""Web archives (WARC) with a two-level capture index.

Every capture becomes one gzip member of a ``.warc.gz`` file. Of captures with the same payload,
one is stored in full and the others as ``revisit`` records that refer to it.

The index lists captures by URL key: the host reversed, then the path (``com,example)/a?b``). Sorted
lines are packed into compressed blocks of BLOCK_LINES, and a sparse directory keeps each block's
first key and place. A look-up searches the directory and then one block by bisection, and reads
only the byte ranges that it needs.

Archives and index blocks are written in the given folder by whichever task makes them, under
names of their own; only files named in the results of finished tasks are ever read, so tasks that
are lost or run twice do no harm. Null payloads are empty, null URLs have an empty key.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root, run_folder
from tidepool.sources.tables import load

SHARED_PAYLOAD_BYTES = 1000
BLOCK_LINES = 3000
READ_BYTES = 4 << 20
GZIP = 31
CAPTURED = "2026-01-01T00:00:00Z"
ENTRY = "key string, page_id bigint, file string, position bigint, length bigint"
CAPTURE = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"


def url_key(url: str | None) -> str:
    """Sort key that keeps the pages of a host, and the hosts of a domain, together."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url or "", flags=re.I).partition("#")[0]
    host, path = re.match(r"([^/?]*)(.*)", rest, re.S).groups()
    host = re.sub(r":\d+$", "", host.rpartition("@")[2].lower())
    return ",".join(reversed(host.split("."))) + ")" + (path or "/") if url else ""


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record, compressed on its own so that it can be read on its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    pack = zlib.compressobj(3, zlib.DEFLATED, GZIP)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _parsed(record: bytes) -> tuple:
    """(page_id, url, type, digest, payload bytes, refers_to, payload) of one record; checks a full payload's digest."""
    head, _, rest = zlib.decompress(record, GZIP).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    full = fields["WARC-Type"] == "response"
    if full and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], digest, size, number("WARC-Refers-To"), payload if full else None


def _batches(rows: Iterator[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [(n, types[t]) for n, t in (f.split() for f in schema.split(", "))]
    held: list[tuple] = []
    weight = 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in held], t) for i, (_, t) in enumerate(fields)], names=[n for n, _ in fields])

    for row in rows:
        held.append(row)
        weight += sum(len(x) for x in row if isinstance(x, bytes))
        if len(held) >= size or weight >= READ_BYTES:
            yield batch()
            held, weight = [], 0
    if held:
        yield batch()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) into WARC files below folder; returns the index entries (key, page_id, file, position, length).

    The entries are checkpointed, so that no later use of them writes the archives again.
    """
    checkpoint_root(pages.sparkSession)
    captures = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = captures.where(F.octet_length("html") >= SHARED_PAYLOAD_BYTES).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    marked = captures.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("original"), F.col("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(folder)
        name, out, position = f"captures-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (batch.column(c)[i].as_py() for c in range(5))
                out = out or fs.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(page_id, url, html.encode(), digest, refers_to)
                out.write(record)
                yield url_key(url), page_id, name, position, len(record)
                position += len(record)
        if out:
            out.close()

    columns = marked.select("page_id", "url", "html", "digest", "refers_to")
    return columns.mapInArrow(lambda batches: _batches(write(batches), ENTRY), ENTRY).checkpoint()


def write_index(entries: DataFrame, folder: str) -> DataFrame:
    """Sort index entries into compressed blocks below folder; returns the directory, kept as a table there.

    A directory row has a block's first and last key, file, position and length.
    """
    directory = "first_key string, last_key string, file string, position bigint, length bigint"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(folder)
        name, out, position, rows = f"index-{uuid.uuid4().hex}.gz", None, 0, []

        def block() -> tuple:
            nonlocal position
            data = zlib.compress("\n".join(map(json.dumps, rows)).encode())
            out.write(data)
            position += len(data)
            return rows[0][0], rows[-1][0], name, position - len(data), len(data)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or fs.open_output_stream(f"{root}/{name}", compression=None)
                rows.append(row)
                if len(rows) == BLOCK_LINES:
                    yield block()
                    rows = []
        if rows:
            yield block()
        if out:
            out.close()

    ordered = entries.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(lambda batches: _batches(pack(batches), directory), directory).write.parquet(f"{folder}/directory")
    return entries.sparkSession.read.parquet(f"{folder}/directory")


def find_entries(directory: DataFrame, folder: str, urls: list[str] | None = None) -> DataFrame:
    """Index entries of the given URLs, or all entries. Only blocks that can hold a URL are read."""
    wanted = None if urls is None else sorted({url_key(u) for u in urls})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(folder)
        for batch in batches:
            for first, last, name, position, length in zip(*(c.to_pylist() for c in batch.columns)):
                keys = None if wanted is None else wanted[bisect_left(wanted, first) : bisect_right(wanted, last)]
                if keys == []:
                    continue
                with fs.open_input_file(f"{root}/{name}") as file:
                    lines = zlib.decompress(file.read_at(length, position)).decode().split("\n")
                if keys is None:
                    yield from map(json.loads, lines)
                    continue
                key_of = lambda line: json.loads(line)[0]
                for key in keys:
                    yield from map(json.loads, lines[bisect_left(lines, key, key=key_of) : bisect_right(lines, key, key=key_of)])

    if wanted is not None:
        directory = directory.where((F.col("last_key") >= F.lit(min(wanted, default=""))) & (F.col("first_key") <= F.lit(max(wanted, default=""))))
    return directory.mapInArrow(lambda batches: _batches(search(batches), ENTRY), ENTRY)


def read_captures(entries: DataFrame, folder: str) -> DataFrame:
    """The records behind index entries, read by range; neighbours in a file are read together."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(folder)
        name, file, held, start = None, None, b"", 0
        for batch in batches:
            for file_name, position, length in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "length"))):
                if file_name != name:
                    if file:
                        file.close()
                    name, file, held, start = file_name, fs.open_input_file(f"{root}/{file_name}"), b"", 0
                if not start <= position <= position + length <= start + len(held):
                    near = READ_BYTES if position <= start + len(held) else 0  # read ahead only in a run of neighbours
                    start, held = position, file.read_at(max(length, near), position)
                yield _parsed(held[position - start : position - start + length])
        if file:
            file.close()

    near = F.floor(F.col("position") / (16 * READ_BYTES))
    ordered = entries.repartition("file", near).sortWithinPartitions("file", "position")
    return ordered.mapInArrow(lambda batches: _batches(read(batches), CAPTURE), CAPTURE)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then report each capture as the archives hold it."""
    folder = run_folder(spark, "web_archive")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
    directory = write_index(write_archives(load(spark, sf_dir, "pages"), folder), folder)
    captures = read_captures(find_entries(directory, folder), folder)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
