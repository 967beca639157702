"""Passages that documents repeat from earlier ones, found exactly with suffix arrays.

Every string of 50 bytes has an anchor, the least hash among the shorter strings in it, so equal
strings have equal anchors.  Each segment of documents lists its anchors in sorted order; the lists
are cut into buckets and merged by binary search, which tells what anchors several documents share.
Only text around these is passed on, all text around one anchor to one shard.  A shard takes equal
pieces of text as one and sorts the suffixes of what different ones may share (Larsson and Sadakane's
refinement), takes their common prefixes (Kasai's walk, along all pieces at a time) and so learns which
document first has each string.

Whole copies of earlier documents are told by their hashes and take no part in this.  Most other text
is in one document only and never leaves its segment.  Pieces that a segment repeats are
passed on once.  An anchor that very many documents share gives way to another one wherever its
string has any, so that different surroundings of a common passage go to different shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.storage import file_folder, map_batches, new_file, open_folder, written
from tablesync.llm.words import Texts, rolling_hashes, spans_of, texts_of
from tablesync.operators.joins import Measured

LENGTH = 50
#: Bytes of the strings whose hashes are anchors.
ANCHOR = 16
#: An anchor in more documents than this is used only where a string has no other.
COMMON = 100_000
#: Text of the whole table for each bucket of anchors and each shard; a small part of it arrives there.
BUCKET_BYTES, SHARD_BYTES = 64 << 20, 1 << 20

_LAST = np.iinfo(np.int64).max
_TOP = np.uint64(1 << 63)


def _least(hashes: np.ndarray, n: int) -> np.ndarray:
    """The least of each n consecutive hashes."""
    width = 1
    while 2 * width <= n:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[: len(hashes) - n + width], hashes[n - width :]) if n > width else hashes


def _is_in(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def _begins(texts: Texts, length: int) -> np.ndarray:
    """Positions at which a string of the length lies within one text."""
    left = np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - np.arange(len(texts.data))
    return np.flatnonzero(left >= length)


def suffix_array(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of some texts in order, and the place of each; equal ones follow the order of their texts.

    Suffixes are sorted by their first seven bytes.  Those still equal are sorted by the rank of what
    follows, which doubles the compared length each time.
    """
    n, m = len(data), len(bounds) - 1
    text = np.repeat(np.arange(m), np.diff(bounds))
    left = bounds[1:][text] - np.arange(n)
    key, symbols = np.zeros(n, np.uint64), data.astype(np.uint64) + np.uint64(1)
    for j in range(7):
        key <<= np.uint64(9)
        key[: max(0, n - j)] += np.where(left[: max(0, n - j)] > j, symbols[j:], np.uint64(0))
    order = np.argsort(key)
    rank, place, length = np.zeros(n, np.int64), np.arange(n), 0
    key = key[order]
    while len(place):
        at = order[place]
        if length:
            follows = np.where(left[at] > length, rank[np.minimum(at + length, n - 1)] + m, text[at])
            key = rank[at] * (n + m) + follows
            ranked = np.argsort(key)
            at, key = at[ranked], key[ranked]
            order[place] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = np.maximum.accumulate(np.where(new, place, 0))
        place = place[~(new & np.append(new[1:], True))]
        length = 2 * length or 7
    return order, rank


def common_prefixes(data: np.ndarray, bounds: np.ndarray, order: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """By place in the suffix array, how many bytes a suffix shares with the one before; 0 for those shorter than length.

    From one position of a text to the next, the common prefix loses one byte at most.
    """
    size = np.diff(bounds)
    left = np.repeat(bounds[1:], size) - np.arange(len(data))
    found, held = np.zeros(len(data), np.int64), np.zeros(len(size), np.int64)
    for step in range(int(size.max(initial=0)) - length + 1):
        own = np.flatnonzero(size - step >= length)
        at = bounds[own] + step
        before = order[np.maximum(rank[at] - 1, 0)]
        most = np.where(rank[at] > 0, np.minimum(left[at], left[before]), 0)
        same = np.minimum(np.maximum(held[own] - 1, 0), most)
        open_ = np.flatnonzero(same < most)
        while len(open_):
            open_ = open_[data[at[open_] + same[open_]] == data[before[open_] + same[open_]]]
            same[open_] += 1
            open_ = open_[same[open_] < most[open_]]
        held[own] = found[rank[at]] = same
    return found


def _strings_found_again(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Those of the positions whose string of the length may begin at another of them too; its hash does."""
    hashes = rolling_hashes(data, length)[at]
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    again = np.zeros(len(at), bool)
    again[order[same]] = again[order[same + 1]] = True
    return at[again]


def first_owners(data: np.ndarray, bounds: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each position at which a string of the length begins in a text, the least owner of any text with that string.

    Equal texts are searched as one.  Suffixes are sorted only where different texts may share a string.
    """
    size = np.diff(bounds)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    same = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), buffers).dictionary_encode().indices.to_numpy()
    one = np.unique(same, return_index=True)[1]
    least = np.full(len(one), _LAST)
    np.minimum.at(least, same, owners)
    first = np.repeat(least[same], size)

    at = _begins(Texts(0, data, bounds), length)
    searched = np.zeros(len(size), bool)
    searched[one] = True
    at = _strings_found_again(data, at[np.repeat(searched, size)[at]], length)
    if len(at):
        new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1] + 1]))
        start, n = at[new], np.diff(np.append(new, len(at)))
        cuts = np.concatenate([[0], np.cumsum(n + length - 1)])
        place = np.repeat(start - cuts[:-1], np.diff(cuts)) + np.arange(cuts[-1])
        shared = data[place]
        order, rank = suffix_array(shared, cuts)
        differs = common_prefixes(shared, cuts, order, rank, length) < length
        least = np.minimum.reduceat(first[place][order], np.flatnonzero(differs))
        begins = _begins(Texts(0, shared, cuts), length)
        first[at] = least[np.cumsum(differs) - 1][rank[begins]]
    return first[np.repeat(bounds[one[same]] - bounds[:-1], size) + np.arange(len(data))]


def _read(uri: str, name: str) -> pa.Table:
    system, path = open_folder(uri)
    with system.open_input_file(f"{path}/{name}") as file:
        return pa.ipc.open_file(file).read_all()


def _numbers(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in rows[column].to_pylist() if v), kind)


def _segments(docs: DataFrame, uri: str, length: int, buckets: int) -> DataFrame:
    """Writes the texts to files, one per segment, and lists each segment's anchors with the number of its documents that have them."""
    mask = np.uint64((buckets << 32) - 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, name = new_file(uri, ".arrow")
            with file, pa.ipc.new_file(file, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            found = [np.zeros(0, np.uint64)]
            for texts in texts_of(batch.column(1)):
                at = _begins(texts, length)
                if not len(at):
                    continue
                key, owner = _least(rolling_hashes(texts.data, ANCHOR), length - ANCHOR + 1)[at] & mask, texts.owner(at)
                new = np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])
                key, owner = key[new], owner[new]
                order = np.lexsort((key, owner))
                key, owner = key[order], owner[order]
                found.append(key[np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])])
            key, times = np.unique(np.concatenate(found), return_counts=True)
            bucket = (key >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(key) else []
            key, times = key.astype(np.uint32), np.minimum(times, 65535).astype(np.uint16)
            own = [(int(bucket[low]), name, key[low:high].tobytes(), times[low:high].tobytes()) for low, high in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*own, (-1, name, b"", b"")), (pa.int64(), pa.string(), pa.binary(), pa.binary()))], ["bucket", "segment", "anchors", "times"])

    return written(map_batches(docs, scan, "bucket long, segment string, anchors binary, times binary"), "anchors")


def _shared(segments: DataFrame, common: int) -> DataFrame:
    """Each segment's anchors that several documents have, and, without a segment, those that very many have."""

    def merge(rows: pa.Table) -> pa.Table:
        lists = [np.frombuffer(v, np.uint32) for v in rows["anchors"].to_pylist()]
        anchors, inverse = np.unique(np.concatenate(lists), return_inverse=True)
        times = np.bincount(inverse, _numbers(rows, "times", np.uint16))
        several = anchors[times > 1]
        names, kept = rows["segment"].to_pylist(), [own[_is_in(own, several)].tobytes() for own in lists]
        most = anchors[times > common]
        bucket = rows["bucket"][0].as_py()
        out = [(s, bucket, k) for s, k in zip(names, kept) if k] + ([(None, bucket, most.tobytes())] if len(most) else [])
        return pa.table({c: pa.array([r[i] for r in out], t) for i, (c, t) in enumerate((("segment", pa.string()), ("bucket", pa.int64()), ("anchors", pa.binary())))})

    return written(segments.where("bucket >= 0").groupBy("bucket").applyInArrow(merge, "segment string, bucket long, anchors binary"), "shared-anchors")


def _codes(rows: pa.Table) -> np.ndarray:
    """The anchors of several buckets in ascending order."""
    parts = [np.frombuffer(v, np.uint32).astype(np.uint64) + (np.uint64(b) << np.uint64(32)) for b, v in zip(rows["bucket"].to_pylist(), rows["anchors"].to_pylist()) if v]
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *parts]))


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


_PIECES = "shard long, segment string, piece binary, size binary, doc binary, data binary"


def _pieces(segments: DataFrame, shared: DataFrame, uri: str, length: int, buckets: int, shards: int) -> DataFrame:
    """The text around shared anchors, by shard, and, as shard -1, where each segment has it."""
    mask = np.uint64((buckets << 32) - 1)
    most = segments.sparkSession.sparkContext.broadcast(_codes(shared.where("segment is null").toArrow()))

    def cut(rows: pa.Table) -> pa.Table:
        name, several = rows["segment"][0].as_py(), _codes(rows)
        docs = _read(uri, name)
        keys = docs[0].fill_null(_LAST).to_numpy()
        parts: list[list[np.ndarray]] = []
        data = []
        for texts in texts_of(docs[1]):
            at = _begins(texts, length)
            hashes = rolling_hashes(texts.data, ANCHOR)
            key = _least(hashes, length - ANCHOR + 1)[at] if len(at) else np.zeros(0, np.uint64)
            wanted = _is_in(key & mask, several)
            if not wanted.any():
                continue
            if len(most.value):
                hashes = (hashes >> np.uint64(1)) | np.where(_is_in(hashes & mask, most.value), _TOP, np.uint64(0))
                key = _least(hashes, length - ANCHOR + 1)[at]
            at, key = at[wanted], key[wanted]
            first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1])]))
            start, n = at[first], np.diff(np.append(first, len(at)))
            owner = texts.owner(start)
            parts.append([key[first], texts.hashes(start, start + n + length - 1), owner + texts.first, start - texts.bounds[owner], n])
            data.append((texts.data, start))
        if not parts:
            return pa.table({"shard": [-1], "segment": [name], **{c: pa.array([b""], pa.binary()) for c in ("piece", "size", "doc", "data")}})
        key, content, row, start, n = map(np.concatenate, zip(*parts))
        _, one, piece = np.unique(content, return_index=True, return_inverse=True)
        least = np.full(len(one), _LAST)
        np.minimum.at(least, piece, keys[row])
        group = np.repeat(np.arange(len(data)), [len(s) for _, s in data])[one]
        begin = np.concatenate([s for _, s in data])[one]
        shard = (key[one] % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.concatenate([[True], shard[order][1:] != shard[order][:-1], [True]]))
        out = [(-1, name, piece.astype(np.uint32).tobytes(), n.astype(np.uint32).tobytes(), row.astype(np.int64).tobytes(), start.astype(np.int64).tobytes())]
        for low, high in zip(cuts, cuts[1:]):
            own = order[low:high]
            size = n[one[own]] + length - 1
            text = b"".join(data[g][0][b : b + s].tobytes() for g, b, s in zip(group[own], begin[own], size))
            out.append((int(shard[own[0]]), name, own.astype(np.uint32).tobytes(), size.astype(np.uint32).tobytes(), least[own].tobytes(), _packed(text)))
        kinds = (pa.int64(), pa.string(), *[pa.binary()] * 4)
        return pa.table({c: pa.array(v, t) for c, v, t in zip(("shard", "segment", "piece", "size", "doc", "data"), zip(*out), kinds)})

    every = segments.where("bucket < 0").select("segment", F.lit(0).cast("long").alias("bucket"), F.lit(b"").alias("anchors"))
    rows = every.unionByName(shared.where("segment is not null")).groupBy("segment")
    return written(rows.applyInArrow(cut, _PIECES), "pieces")


def _earlier(pieces: DataFrame, length: int) -> DataFrame:
    """For each piece, its strings that stand in an earlier document than any that has this piece in its segment."""

    def search(rows: pa.Table) -> pa.Table:
        size, docs = _numbers(rows, "size", np.uint32).astype(np.int64), _numbers(rows, "doc", np.int64)
        bounds = np.concatenate([[0], np.cumsum(size)])
        data = np.frombuffer(b"".join(map(_unpacked, rows["data"].to_pylist())), np.uint8)
        first = first_owners(data, bounds, docs, length)
        text = np.repeat(np.arange(len(size)), size)
        at = np.flatnonzero(first < docs[text])
        at = at[bounds[1:][text[at]] - at >= length]
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (text[at][1:] != text[at][:-1]) | (first[at][1:] != first[at][:-1])])) if len(at) else at
        n, own = np.diff(np.append(new, len(at))), text[at[new]]
        start, value, piece = at[new] - bounds[own], first[at[new]], _numbers(rows, "piece", np.uint32)[own]
        ends = np.searchsorted(own, np.cumsum([0, *(len(p) // 4 for p in rows["piece"].to_pylist())]))
        names = rows["segment"].to_pylist()
        out = [(-2, names[i], *(x[a:b].astype(t).tobytes() for x, t in ((piece, np.uint32), (n, np.uint32), (value, np.int64), (start, np.int64)))) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        return pa.table({c: pa.array([r[i] for r in out], t) for i, (c, t) in enumerate(zip(("shard", "segment", "piece", "size", "doc", "data"), (pa.int64(), pa.string(), *[pa.binary()] * 4)))})

    return pieces.where("shard >= 0").groupBy("shard").applyInArrow(search, _PIECES)


def _later_copies(docs: DataFrame) -> DataFrame:
    """docs with whether an earlier one has the same text (copy)."""
    texts = docs.withColumn("one", F.xxhash64("text")).withColumn("two", F.xxhash64(F.lit(1), "text"))
    order = F.coalesce("key", F.lit(_LAST))
    several = texts.groupBy("one", "two").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first < last").drop("last")
    several = written(several, "copied-texts")
    joined = texts.join(Measured(several, several.count()).side(), ["one", "two"], "left")
    return joined.select("key", "text", F.coalesce(order > F.col("first"), F.lit(False)).alias("copy"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """One row per document: its key, its size in bytes, the spans of bytes it repeats, and the bytes that are left.

    A byte is repeated if it lies in any string of ``length`` bytes that also begins in a document
    with a smaller key.  Keys are whole numbers; documents without one come after all others, and
    documents with equal keys do not count as repeating each other.  Null is an empty text.
    ``length`` is 16 at least.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    judged = _later_copies(own)
    own = judged.where("not copy").drop("copy")
    buckets = 1 << max(0, (total // BUCKET_BYTES).bit_length())
    uri = file_folder(spark, "segments")
    segments = _segments(own, uri, length, buckets)
    pieces = _pieces(segments, _shared(segments, common), uri, length, buckets, max(1, total // SHARD_BYTES))

    def finish(rows: pa.Table) -> pa.Table:
        kind = rows["shard"].to_numpy()
        placed, earlier = rows.filter(pa.array(kind == -1)), rows.filter(pa.array(kind == -2))
        docs = _read(uri, rows["segment"][0].as_py())
        keys = docs[0].fill_null(_LAST).to_numpy()
        texts = next(texts_of(docs[1], 1 << 62))
        piece, n, row, start = (_numbers(placed, c, t).astype(np.int64) for c, t in (("piece", np.uint32), ("size", np.uint32), ("doc", np.int64), ("data", np.int64)))
        size, least = np.zeros(int(piece.max(initial=-1)) + 1, np.int64), np.full(int(piece.max(initial=-1)) + 1, _LAST)
        size[piece] = n
        np.minimum.at(least, piece, keys[row])
        begins = np.cumsum(size) - size
        # For each string of each piece, the first document that has it.
        first = np.repeat(least, size)
        p, m, value, offset = (_numbers(earlier, c, t).astype(np.int64) for c, t in (("piece", np.uint32), ("size", np.uint32), ("doc", np.int64), ("data", np.int64)))
        first[np.repeat(begins[p] + offset - np.cumsum(m) + m, m) + np.arange(m.sum())] = np.repeat(value, m)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        again = first[np.repeat(begins[piece], n) + step] < np.repeat(keys[row], n)
        gone = spans_of((np.repeat(texts.bounds[row] + start, n) + step)[again], length, len(texts.data))
        starts, stops = texts.runs(gone)
        owner = texts.owner(starts)
        spans = pa.StructArray.from_arrays([pa.array(starts - texts.bounds[owner]), pa.array(stops - texts.bounds[owner])], ["start", "stop"])
        left = np.concatenate([[0], np.cumsum(~gone)])[texts.bounds].astype(np.int32)
        return pa.table({
            "key": docs[0], "n_bytes": np.diff(texts.bounds), "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), spans),
            "kept": pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(left), pa.py_buffer(texts.data[~gone])]),
        })

    rows = pieces.where("shard = -1").unionByName(_earlier(pieces, length)).groupBy("segment")
    found = rows.applyInArrow(finish, "key long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    size = F.octet_length("text").cast("long")
    gone = size >= length
    spans = F.filter(F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("stop"))), lambda _: gone)
    copies = judged.where("copy").select("key", size.alias("n_bytes"), spans.alias("spans"), F.when(gone, F.lit(b"")).otherwise(F.encode("text", "UTF-8")).alias("kept"))
    return found.unionByName(copies).withColumnRenamed("key", key)
