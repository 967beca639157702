"""Rules that reject noisy documents and those that are little but lines seen all over a host.

A line is boilerplate if it stands in more documents of one host than a limit allows.
Copies of one document share their lines, which says nothing about the lines, so documents of
one class of near duplicates count once.
Boilerplate is taken out, and a document with hardly a word left is rejected.

The lines found are known to the tasks that read the texts, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.near_dups import duplicate_classes
from tablesync.llm.storage import map_batches, row_key, unused, written
from tablesync.llm.words import SPACED_WORD, Texts, Words, mix, per_text, span_hashes, spans_of, split, texts_of
from tablesync.operators.joins import Measured

LEAST_WORDS = 10
MOST_REPEATED = 20
REPEAT_WINDOW = 5
#: Documents of one host that may share a line.
LINE_LIMIT = 50
#: With fewer words left after its boilerplate is taken out, a document is rejected.
LEAST_LEFT = 5
#: Boilerplate lines that tasks hold at a time, eight bytes each; more are dealt with in further passes.
LINES_AT_ONCE = 4_000_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _grouped(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Values that are equal only within one text."""
    return values + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)


def _lines(texts: Texts, words: Words) -> tuple[np.ndarray, ...]:
    """Of each line with words: its first and last byte, its first and last word, and its text."""
    start, end = texts.runs(texts.data != 10)
    first, last = np.searchsorted(words.starts, start), np.searchsorted(words.starts, end)
    some = last > first
    return start[some], end[some], first[some], last[some], texts.owner(start[some])


def _line_hashes(texts: Texts, lines: tuple[np.ndarray, ...], hosts: np.ndarray) -> np.ndarray:
    """What tells apart the normalised lines of different hosts; hosts has a number for each text."""
    _, _, first, last, owner = lines
    return mix(span_hashes(split(texts, SPACED_WORD).hashes, first, last) + mix(hosts[owner]))


def _count(texts: Texts, words: Words, lines: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """The counts that the plain rules use, for each text."""
    data = texts.data
    chars = np.concatenate([[0], np.cumsum(SPACED_WORD[data] & ((data & 0xC0) != 0x80))])
    at, window = words.windows(REPEAT_WINDOW)
    _, inverse, times = np.unique(_grouped(window, np.searchsorted(words.bounds, at, "right") - 1), return_inverse=True, return_counts=True)
    repeated = spans_of(at[times[inverse] > 1], REPEAT_WINDOW, int(words.bounds[-1]))
    start, end, _, _, owner = lines
    again = np.ones(len(start), bool)
    again[np.unique(_grouped(texts.hashes(start, end), owner), return_index=True)[1]] = False
    return [
        words.counts, chars[texts.bounds[1:]] - chars[texts.bounds[:-1]], per_text(_SYMBOL[data], texts.bounds),
        np.bincount(owner[again], minlength=len(texts)), per_text(repeated, words.bounds),
    ]


def _take_out(texts: Texts, lines: tuple[np.ndarray, ...], gone: np.ndarray) -> pa.Array:
    """The texts without some of their lines."""
    start, end, _, _, owner = lines
    start, end, bound = start[gone], end[gone], texts.bounds[owner[gone] + 1]
    # A line goes with the line break after it, and the last line of a text with the one before.
    stays = ~spans_of(start, np.minimum(end + 1, bound) - start, len(texts.data))
    held = np.flatnonzero(stays)
    final = owner[gone][end == bound]
    before = np.searchsorted(held, texts.bounds[final + 1]) - 1
    some = before >= 0
    before = held[before[some]]
    stays[before[before >= texts.bounds[final[some]]]] = False
    bounds = np.concatenate([[0], np.cumsum(stays)])[texts.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(texts.data[stays]))


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """A written table with one row per document: its counts and its distinct lines, each with the words in all its places."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(4)):
                own = [batch.column(i).slice(texts.first, len(texts)) for i in range(4)]
                words = split(texts, SPACED_WORD, lower=False)
                lines = _lines(texts, words)
                _, _, first, last, owner = lines
                hashes = _line_hashes(texts, lines, own[3].to_numpy().view(np.uint64))
                _, one, inverse = np.unique(_grouped(hashes, owner), return_index=True, return_inverse=True)
                held = np.bincount(inverse, last - first, len(one)).astype(np.int64)
                order = np.argsort(owner[one], kind="stable")
                ends = np.searchsorted(owner[one][order], np.arange(len(texts) + 1)).astype(np.int32)
                listed = pa.StructArray.from_arrays([pa.array(hashes[one][order].view(np.int64)), pa.array(held[order])], ["line", "words"])
                yield pa.RecordBatch.from_arrays(
                    [*own[:3], *(pa.array(c.astype(np.int64)) for c in _count(texts, words, lines)), pa.ListArray.from_arrays(pa.array(ends), listed)],
                    ["row_key", "text_hash", "doc_id", *_COUNTS, "lines"],
                )

    own = docs.select(row_key(key, text, host).alias("row_key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"), F.col(key), F.xxhash64(host), F.col(text))
    columns = f"row_key long, text_hash long, doc_id {dict(docs.dtypes)[key]}, {', '.join(f'{c} long' for c in _COUNTS)}, lines array<struct<line: long, words: long>>"
    return written(map_batches(own, scan, columns), "measured")


def boilerplate(table: DataFrame, docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = LINE_LIMIT) -> DataFrame:
    """The lines that stand in more documents of one host than the limit, where near duplicates count once.

    table has the measures of docs.  Only lines in more rows than the limit can be boilerplate,
    so classes are looked up for these alone.
    """
    lines = table.select("text_hash", F.explode("lines.line").alias("line"))
    often = written(lines.groupBy("line").count().where(F.col("count") > limit).select("line"), "frequent-lines")
    rows = often.count()
    if not rows:
        return often
    placed = lines.join(Measured(often, rows).side(), "line").distinct()
    classes = duplicate_classes(docs, key, text).select("text_hash", "class_hash").distinct()
    each = placed.join(classes, "text_hash").select("line", "class_hash").distinct()
    return written(each.groupBy("line").count().where(F.col("count") > limit).select("line"), "boilerplate")


def _passes(lines: DataFrame) -> Iterator[tuple[bool, object]]:
    """The lines as sorted arrays of bounded size that all tasks can read, each with whether it is the last."""
    n = max(1, -(-lines.count() // LINES_AT_ONCE))
    for i in range(n):
        own = lines.where(F.pmod(F.xxhash64("line"), F.lit(n)) == i).toArrow()["line"].to_numpy()
        yield i == n - 1, lines.sparkSession.sparkContext.broadcast(np.sort(own))


def _among(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Which values stand in a sorted array."""
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", limit: int = LINE_LIMIT) -> DataFrame:
    """One row per document with its counts, whether the plain rules reject it, and whether it is kept.

    Null and empty texts have no words and are rejected.  Rows without a host form one host.
    """
    table = measured(docs, key, text, host)
    common = boilerplate(table, docs, key, text, limit)
    table = table.withColumn("removed", F.lit(0).cast("long"))
    for last, shared in _passes(common):

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column("lines")
                line, words = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
                of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                found = _among(line, shared.value)
                removed = np.bincount(of[found], words[found], len(lists)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(batch.column("removed").to_numpy() + removed)], batch.schema.names)

        table = map_batches(table, add, table.schema)
        table = table if last else written(table, "removed-lines")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    kept = ~failed & (F.col("n_words") - F.col("removed") >= LEAST_LEFT)
    return table.select("doc_id", *_COUNTS, failed.alias("base_failed"), kept.alias("kept"), F.col("removed").alias("n_boilerplate_words"), "row_key")


def cleaned(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", limit: int = LINE_LIMIT) -> DataFrame:
    """The documents that the rules keep, with boilerplate taken out of their texts; other columns stay as they are."""
    common = boilerplate(measured(docs, key, text, host), docs, key, text, limit)
    at, first = docs.columns.index(text), True
    # Hosts are told apart by a number, which goes with the texts for as long as lines are taken out.
    own = docs.select("*", F.xxhash64(host).alias(unused("host", docs.columns)))
    for last, shared in _passes(common):

        def edit(batches: Iterator[pa.RecordBatch], shared=shared, first=first, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts, stays = [pa.array([], pa.string())], [np.zeros(0, bool)]
                for texts in texts_of(batch.column(at)):
                    words = split(texts, SPACED_WORD, lower=False)
                    lines = _lines(texts, words)
                    hosts = batch.column(len(batch.columns) - 1).slice(texts.first, len(texts)).to_numpy().view(np.uint64)
                    gone = _among(_line_hashes(texts, lines, hosts).view(np.int64), shared.value)
                    good = np.ones(len(texts), bool)
                    if first:
                        counts = _count(texts, words, lines)
                        good &= (counts[0] >= LEAST_WORDS) & (100 * counts[4] <= MOST_REPEATED * counts[0])
                    if last:
                        _, _, begin, end, owner = lines
                        good &= words.counts - np.bincount(owner[gone], (end - begin)[gone], len(texts)) >= LEAST_LEFT
                    parts.append(_take_out(texts, lines, gone))
                    stays.append(good)
                columns = batch.columns
                columns[at] = pa.concat_arrays(parts)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(np.concatenate(stays)))

        own = map_batches(own, edit, own.schema)
        own, first = own if last else written(own, "edited"), False
    return own.select(*(own[f"`{c}`"] for c in docs.columns))
