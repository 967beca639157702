"""Web pages in WARC archives: written with repeated payloads stored once, and read back in order.

Each record is one gzip member, so a reader can begin at any record.  A page whose payload
occurs several times has one response record, that of the largest key; the others become
revisit records that refer to it and hold only the HTTP header.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.storage import file_folder, map_batches, new_file, open_folder

FILE_BYTES = 256 << 20
READ_BYTES = 1 << 16
_KEY, _FIRST = "X-Record-Key", "X-Refers-To-Key"


@dataclass
class Record:
    """What a record says, once its digest has been found right.  payload is None unless asked for."""

    headers: dict[str, str]
    payload_bytes: int
    payload: bytes | None


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


def _fields(pairs: list[tuple[str, str | None]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs if v is not None).encode("utf-8") + b"\r\n"


def record_bytes(number: int, key: str | None, url: str | None, payload: bytes, date: str, first: tuple[int, str | None] | None, level: int = 1) -> bytes:
    """One record as a gzip member; first names the response that a revisit refers to."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))])
    block = http if first else http + payload
    head = _fields([
        ("WARC-Type", "revisit" if first else "response"),
        ("WARC-Record-ID", f"<urn:record:{number}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%-._~") if url else "about:blank"),
        ("WARC-Payload-Digest", f"sha1:{base32_sha1(hashlib.sha1(payload).digest())}"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if first else None),
        ("WARC-Refers-To", f"<urn:record:{first[0]}>" if first else None),
        (_KEY, key),
        (_FIRST, first[1] if first else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ])
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head + block + b"\r\n\r\n") + packer.flush()


def _members(source) -> Iterator[Iterator[bytes]]:
    """For each gzip member, its bytes as they are decompressed."""
    waiting = source.read(READ_BYTES)

    def member() -> Iterator[bytes]:
        nonlocal waiting
        unpacker = zlib.decompressobj(wbits=31)
        while not unpacker.eof:
            if not waiting:
                waiting = source.read(READ_BYTES)
                if not waiting:
                    raise ValueError("the archive ends within a record")
            data = unpacker.decompress(waiting, READ_BYTES)
            waiting = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            yield data
        waiting = waiting or source.read(READ_BYTES)

    while waiting:
        yield member()


class _Counted:
    """An iterator of parts that knows how many bytes it has given."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.size = parts, 0

    def __iter__(self):
        return self

    def __next__(self) -> bytes:
        part = next(self.parts)
        self.size += len(part)
        return part


def _head(data: bytearray, parts: Iterator[bytes]) -> dict[str, str]:
    """Take the fields up to the first empty line off data, reading on as needed."""
    while (end := data.find(b"\r\n\r\n")) < 0:
        part = next(parts, None)
        if part is None:
            raise ValueError("a record ends within its header")
        data += part
    lines = bytes(data[:end]).decode("utf-8").split("\r\n")
    del data[: end + 4]
    return dict(line.split(": ", 1) for line in lines[1:])


def read_records(source, keep_payload: bool = False) -> Iterator[Record]:
    """Read an archive from its start, holding no more than a part of a record unless payloads are kept.

    Raises ValueError if a record's length or its payload's digest does not hold.
    """
    for parts in _members(source):
        data = bytearray()
        headers = _head(data, parts)
        if not {"WARC-Type", "Content-Length"} <= headers.keys():
            raise ValueError("a record has no type or length")
        held = len(data)
        counted = _Counted(parts)
        http = _head(data, counted)
        left = int(headers["Content-Length"]) - (held + counted.size - len(data))
        digest, kept, tail = hashlib.sha1(), [], bytearray()
        part, size = bytes(data), 0
        while part is not None:
            own = part[: left - size]
            digest.update(own)
            if keep_payload:
                kept.append(own)
            size += len(own)
            tail += part[len(own) :]
            part = next(parts, None)
        if size != left or tail != b"\r\n\r\n":
            raise ValueError("a record is not as long as it says")
        if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != f"sha1:{base32_sha1(digest.digest())}":
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
        yield Record(headers, int(http["Content-Length"]), b"".join(kept) if keep_payload else None)


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> tuple[str, list[str]]:
    """Write one record per page and return the archives' folder and names.

    A null page is an empty payload.  Of rows with equal keys and payloads one is the response.
    pages must give the same rows in the same order when it is read again, as files do.
    """
    folder = file_folder(pages.sparkSession, "warc")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(F.monotonically_increasing_id().alias("number"), F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    own = own.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    firsts = own.groupBy("digest").agg(F.max(F.struct("key", "number")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, names, size = None, [], 0
        for batch in batches:
            for number, k, address, text, first, first_key in zip(*(batch.column(i).to_pylist() for i in range(6))):
                if out is None or size > FILE_BYTES:
                    if out is not None:
                        out.close()
                    out, name = new_file(folder, ".warc.gz")
                    names.append(name)
                    size = 0
                refers = None if first is None or first == number else (first, None if first_key is None else str(first_key))
                data = record_bytes(number, None if k is None else str(k), address, text.encode("utf-8"), date, refers)
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string())})

    placed = own.join(firsts, "digest", "left").select("number", "key", "url", "html", F.col("first.number").alias("first"), F.col("first.key").alias("first_key"))
    return folder, [r["file"] for r in map_batches(placed, write, "file string").collect()]


def read_archives(spark: SparkSession, folder: str, names: list[str], key_type: str = "bigint") -> DataFrame:
    """One row per record of the archives, in which every length and digest has been checked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), kinds)], columns)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with system.open_input_stream(f"{path}/{name}") as source:
                    for r in read_records(source):
                        h = r.headers
                        rows.append((h.get(_KEY), r.payload_bytes, h["WARC-Payload-Digest"].removeprefix("sha1:"), h["WARC-Type"], h.get(_FIRST)))
                        if len(rows) == 10_000:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    listed = spark.createDataFrame([(n,) for n in names], "file string").repartition(max(1, len(names)))
    found = map_batches(listed, read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return found.withColumns({"page_id": F.col("page_id").cast(key_type), "refers_to": F.col("refers_to").cast(key_type)})
