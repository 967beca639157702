"""Test passages in training documents, found through a distributed positional index.

The index is a table of segments.  A segment covers some documents of one task and stores,
for each word in them, the ascending positions at which it stands.  It is written once and
then serves any number of test sets.  A phrase is looked up from its rarest word on: that
word's positions, less its place in the phrase, are the candidates, and the position lists of
the other words are intersected with them in order of rarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.storage import map_batches, written
from tablesync.llm.words import split, texts_of

WINDOW = 10
#: Test items are looked up in blocks of about this many words, which bounds what each task holds.
BLOCK_WORDS = 500_000


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The written index of all texts: per segment its documents and its words' positions."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                words = split(texts)
                order = np.argsort(words.hashes, kind="stable")
                ranked = words.hashes[order]
                first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, np.int64)
                keys = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment]),
                    pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                    pa.array([words.counts.tolist()], pa.list_(pa.int64())),
                    pa.array([ranked[first].tobytes()]),
                    pa.array([np.diff(np.append(first, len(ranked))).astype(np.uint32).tobytes()]),
                    pa.array([order.astype(np.uint32).tobytes()]),
                ], ["segment", "doc_ids", "n_words", "terms", "counts", "positions"])
                segment += 1

    kind = dict(docs.dtypes)[key]
    columns = f"segment long, doc_ids array<{kind}>, n_words array<long>, terms binary, counts binary, positions binary"
    return written(map_batches(docs.select(key, text), index, columns), "word-index")


@dataclass
class Segment:
    terms: np.ndarray
    counts: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Segment:
        return cls(np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.uint32).astype(np.int64), np.frombuffer(row["positions"], np.uint32).astype(np.int64), np.concatenate([[0], np.cumsum(row["n_words"])]).astype(np.int64))

    def __post_init__(self):
        self.begins = np.cumsum(self.counts) - self.counts
        #: Ascending, as positions ascend within each term.
        self.keyed = np.repeat(np.arange(len(self.terms)) << 32, self.counts) + self.positions

    def term(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word's term, or -1.  The words' hashes ascend; there may be far more of them than terms."""
        found = np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(hashes, self.terms), len(hashes) - 1)
        same = np.flatnonzero(hashes[at] == self.terms)
        found[at[same]] = same
        return found

    def has(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        key = (term << 32) + position
        at = np.minimum(np.searchsorted(self.keyed, key), len(self.keyed) - 1)
        return (position >= 0) & (self.keyed[at] == key)

    def phrases(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which phrase occurs and where it begins; terms has a row of term numbers per phrase."""
        possible = np.flatnonzero((terms >= 0).all(axis=1))
        if not len(possible):
            return possible, possible
        terms = terms[possible]
        order = np.argsort(self.counts[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), order[:, 0]]
        n = self.counts[rarest]
        phrase = np.repeat(np.arange(len(terms)), n)
        at = np.repeat(self.begins[rarest] - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = self.positions[at] - order[phrase, 0]
        for j in range(1, terms.shape[1]):
            place = order[phrase, j]
            held = self.has(terms[phrase, place], start + place)
            phrase, start = phrase[held], start[held]
        ends = self.bounds[np.searchsorted(self.bounds, start, "right")]
        held = (start >= 0) & (start + terms.shape[1] <= ends)
        return possible[phrase[held]], start[held]

    def near(self, terms: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of places with all terms in order and at most gap other words between neighbours."""
        if (terms < 0).any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lists = [self.positions[self.begins[t] : self.begins[t] + self.counts[t]] for t in terms]
        start = end = lists[0]
        for own in lists[1:]:
            if not len(end):
                break
            before = np.searchsorted(end, own) - 1
            held = (before >= 0) & (own - end[np.maximum(before, 0)] <= gap + 1)
            start, end = start[before[held]], own[held]
        same = np.searchsorted(self.bounds, start, "right") == np.searchsorted(self.bounds, end, "right")
        return start[same], end[same] + 1


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """The test items' keys and word hashes, a bounded number of words at a time.

    Tasks split and hash the texts; the driver only hands the hashes on, one block after the other.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                words = split(texts)
                own = np.split(words.hashes, np.cumsum(words.counts)[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array([w.tobytes() for w in own], pa.binary())], ["item", "words"])

    rows = written(map_batches(items.select(key, text), hashed, f"item {dict(items.dtypes)[key]}, words binary"), "test-items")
    held, words = [], 0
    for row in rows.where(F.length("words") > 0).toLocalIterator():
        own = np.frombuffer(row["words"], np.uint64)
        held.append((row["item"], own))
        words += len(own)
        if words >= BLOCK_WORDS:
            yield held
            held, words = [], 0
    if held:
        yield held


class Phrases:
    """Phrases of one length, listed under the word of each that is rarest among the test items.

    A segment looks up only phrases whose rarest word it holds, so its work follows what it shares
    with the test items and hardly their number.
    """

    def __init__(self, words: np.ndarray, items: np.ndarray, uses: np.ndarray):
        """words has a row of word numbers per phrase; uses counts how often each word stands in the items."""
        ranked = np.take_along_axis(words, np.argsort(uses[words], axis=1, kind="stable"), axis=1)
        order = np.argsort(ranked[:, 0], kind="stable")
        self.words, self.items, self.ranked = words[order], items[order], np.ascontiguousarray(ranked[order].T)
        self.bounds = np.searchsorted(self.ranked[0], np.arange(len(uses) + 1))

    def within(self, terms: np.ndarray) -> np.ndarray:
        """The numbers of the phrases whose words all have a term; terms has each word's, or -1."""
        held = np.flatnonzero(terms >= 0)
        n = self.bounds[held + 1] - self.bounds[held]
        some = np.repeat(self.bounds[held] - np.cumsum(n) + n, n) + np.arange(n.sum())
        for words in self.ranked[1:]:
            some = some[terms[words[some]] >= 0]
        return some


def find_passages(index: DataFrame, items: DataFrame, item_key: str = "item_id", text: str = "text", window: int = WINDOW, gap: int | None = None) -> DataFrame:
    """Where documents repeat test items: one row per document and item with the repeated spans of words.

    A span begins at a word counted from 0 and ends before another.  By default spans are made
    of all places at which ``window`` consecutive words of an item occur; an item of fewer words
    is looked up whole.  With ``gap``, whole items are found whose words follow each other with
    at most that many words between neighbours.  Items without words are never found.
    """
    spark, found = index.sparkSession, None
    item_kind = dict(items.dtypes)[item_key]
    columns = f"segment long, doc long, item_id {item_kind}, spans array<struct<start: long, stop: long>>"
    for block in _blocks(items, item_key, text):
        shared = spark.sparkContext.broadcast(block)

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, inverse = np.unique(np.concatenate([w for _, w in shared.value]), return_inverse=True)
            each = np.split(inverse, np.cumsum([len(w) for _, w in shared.value])[:-1])
            by_length: dict[int, list] = {}
            for i, words in enumerate(each):
                k = min(window, len(words))
                by_length.setdefault(k, []).append((np.lib.stride_tricks.sliding_window_view(words, k), i))
            uses = np.bincount(inverse, minlength=len(vocabulary))
            phrases = [(k, Phrases(np.concatenate([w for w, _ in own]), np.concatenate([np.full(len(w), i) for w, i in own]), uses)) for k, own in by_length.items()]
            for batch in batches:
                # One segment at a time leaves the Arrow buffers.
                for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                    segment = Segment.of(row)
                    terms = segment.term(vocabulary)
                    spans = []
                    if gap is None:
                        for k, listed in phrases:
                            some = listed.within(terms)
                            phrase, start = segment.phrases(terms[listed.words[some]])
                            spans.append((listed.items[some[phrase]], start, start + k))
                    else:
                        for i, words in enumerate(each):
                            start, stop = segment.near(terms[words], gap)
                            spans.append((np.full(len(start), i), start, stop))
                    item, start, stop = map(np.concatenate, zip(*spans))
                    if len(item):
                        yield _merged(row["segment"], segment.bounds, item, start, stop, [k for k, _ in shared.value])

        def _merged(segment, bounds, item, start, stop, keys) -> pa.RecordBatch:
            """Overlapping and touching spans of one item in one document become one."""
            order = np.lexsort((start, item))
            item, start, stop = item[order], start[order], stop[order]
            doc = np.searchsorted(bounds, start, "right") - 1
            new = np.ones(len(item), bool)
            new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > np.maximum.accumulate(stop + item * (1 << 40))[:-1] - item[1:] * (1 << 40))
            first = np.flatnonzero(new)
            last = np.maximum.reduceat(stop, first)
            item, doc, start = item[first], doc[first], start[first]
            group = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (doc[1:] != doc[:-1])]))
            spans = pa.StructArray.from_arrays([pa.array(start - bounds[doc]), pa.array(last - bounds[doc])], ["start", "stop"])
            listed = pa.ListArray.from_arrays(pa.array(np.append(group, len(item)), pa.int32()), spans)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(group), segment)), pa.array(doc[group]), pa.array([keys[i] for i in item[group]]), listed], ["segment", "doc", "item_id", "spans"])

        own = map_batches(index.drop("doc_ids"), look_up, columns)
        found = own if found is None else found.unionAll(own)
    return spark.createDataFrame([], columns) if found is None else found


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its words, those inside test passages, and the items these come from.

    Null and empty texts have no words.  Repeated rows are judged one by one.  Items that share
    a key count once, and items without a key are counted together but not listed.
    """
    index = build_index(docs, key, text)
    found = written(find_passages(index, items, text="text", window=window), "passages")
    at = ["segment", "doc"]
    words = found.select(*at, F.explode("spans").alias("s")).select(*at, F.explode(F.sequence("s.start", F.col("s.stop") - 1)).alias("word")).distinct().groupBy(*at).agg(F.count("*").alias("n_hit"))
    named = found.groupBy(*at).agg(F.collect_set(F.struct("item_id")).alias("items")).join(words, at)
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words"))).select("segment", F.col("pos").cast("long").alias("doc"), F.col("col.doc_ids").alias("doc_id"), F.col("col.n_words").alias("n_words"))
    listed = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i["item_id"].cast("string"))))
    return every.join(named, at, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(listed, F.lit("")), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
