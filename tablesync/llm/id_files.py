"""Files of token ids packed to the fewest bits that hold the vocabulary.

Every id takes the same number of bits, so a block of ids is unpacked by array operations
and any id is found without reading what stands before it.  A file holds::

    blocks of BLOCK ids each, packed, lowest bit first
    an Arrow stream with one row per document: its key and number of ids
    an Arrow stream with one row per block: the byte it begins at
    a fixed trailer: bits per id, ids, and where the two streams begin
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.storage import file_folder, map_batches, new_file, open_folder
from tablesync.llm.token_ids import encoder
from tablesync.llm.words import texts_of

BLOCK = 1 << 16
END_ID = 2
_TRAILER = struct.Struct("<8sIQQQ")
_MAGIC = b"IDBLOCKS"


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below the size of the vocabulary."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids[:, None].astype(np.uint32) >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(each.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, n: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype(np.uint32)
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return (each.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class IdWriter:
    """Writes documents' ids one group after another; memory holds one block and the documents' lengths."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.waiting: list[np.ndarray] = []
        self.held = self.ids = self.at = 0
        self.blocks: list[int] = []
        self.keys: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.keys.append(keys)
        self.lengths.append(lengths)
        self.waiting.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        if self.held >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            for i in range(0, whole, BLOCK):
                self._block(ids[i : i + BLOCK])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.at)
        data = pack_bits(ids, self.bits)
        self.out.write(data)
        self.at += len(data)

    def _table(self, **columns) -> int:
        began, held = self.at, io.BytesIO()
        table = pa.table(columns)
        with pa.ipc.new_stream(held, table.schema) as stream:
            stream.write_table(table)
        self.out.write(held.getvalue())
        self.at += len(held.getvalue())
        return began

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        documents = self._table(key=pa.chunked_array(self.keys), ids=np.concatenate(self.lengths))
        blocks = self._table(at=np.array(self.blocks, np.int64))
        self.out.write(_TRAILER.pack(_MAGIC, self.bits, self.ids, documents, blocks))
        self.out.close()


class IdReader:
    """Random access to a file of IdWriter."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        trailer = source.read_at(_TRAILER.size, size - _TRAILER.size)
        magic, self.bits, self.ids, documents, blocks = _TRAILER.unpack(trailer)
        if magic != _MAGIC:
            raise ValueError("not a file of packed ids")
        self.end = documents
        held = pa.ipc.open_stream(source.read_at(blocks - documents, documents)).read_all()
        self.keys, self.lengths = held["key"].combine_chunks(), held["ids"].to_numpy()
        self.blocks = pa.ipc.open_stream(source.read_at(size - _TRAILER.size - blocks, blocks)).read_all()["at"].to_numpy()

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from start up to stop; only the blocks that hold them are read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        out = []
        for b in range(first, last + 1):
            end = self.blocks[b + 1] if b + 1 < len(self.blocks) else self.end
            out.append(unpack_bits(self.source.read_at(int(end - self.blocks[b]), int(self.blocks[b])), self.bits, min(BLOCK, self.ids - b * BLOCK)))
        return np.concatenate(out)[start - first * BLOCK : stop - first * BLOCK]


def write_ids(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = END_ID) -> tuple[str, list[tuple[str, int]]]:
    """Write every text's ids, ordered by key over all files; returns the folder and each file's name and ids.

    Rows are dealt to tasks by ranges of the key; each task writes one file.  A null text has
    the end id alone; rows without a key come first, and rows of equal keys in the order of
    their text's hash.  The driver only sees one row per file.
    """
    spark = docs.sparkSession
    folder, spec = file_folder(spark, "token-ids"), spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer = None
        own = encoder(spec.value)
        for batch in batches:
            if writer is None:
                out, name = new_file(folder, ".ids")
                writer = IdWriter(out, bits_for(own.tokenizer.get_vocab_size()))
            for texts in texts_of(batch.column(1)):
                ids, bounds = own.encode(texts, end)
                writer.add(batch.column(0).slice(texts.first, len(texts)), ids, np.diff(bounds))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name], "ids": [writer.ids]})

    ordered = docs.select(F.col(key), F.col(text)).repartitionByRange(key).sortWithinPartitions(key, F.xxhash64(text))
    files = map_batches(ordered, write, "part long, file string, ids long").collect()
    return folder, [(f["file"], f["ids"]) for f in sorted(files, key=lambda f: f["part"])]


def read_documents(docs: DataFrame, folder: str, files: list[tuple[str, int]], key: str = "doc_id") -> DataFrame:
    """One row per document, read back from the files: its key, the ids before it, its ids' number and checksum.

    docs only gives the session and the key's type.
    """
    spark, rows, start = docs.sparkSession, [], 0
    for name, ids in files:
        rows.append((name, start))
        start += ids
    kind = dict(docs.dtypes)[key]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_file(f"{path}/{name}") as source:
                    reader = IdReader(source)
                    bounds = np.concatenate([[0], np.cumsum(reader.lengths)])
                    first = 0
                    while first < len(reader.lengths):
                        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 16 * BLOCK, "right")) - 1)
                        raw = memoryview(reader.read(int(bounds[first]), int(bounds[last])).astype("<u4").tobytes())
                        at = (4 * (bounds[first : last + 1] - bounds[first])).tolist()
                        crc = np.array([zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])], np.int64)
                        yield pa.RecordBatch.from_arrays([reader.keys.slice(first, last - first), pa.array(base + bounds[first:last]), pa.array(reader.lengths[first:last]), pa.array(crc)], ["doc_id", "start", "n_tokens", "ids_crc32"])
                        first = last

    listed = spark.createDataFrame(rows, "file string, base long").repartition(max(1, len(rows)))
    return map_batches(listed, read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
