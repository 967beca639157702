"""Near-duplicate documents by DartMinHash signatures and a banded join.

Texts are compared by their runs of five words, each weighted by how often it stands in the
text.  A banded join of signatures finds the texts that may be similar.  Whether they are is
decided on the words themselves, inside the tasks that hold them: a task compares a bounded
block of texts with another and returns just enough links to join what is similar, so even
where all texts of a large group resemble each other, fewer links than texts leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.dart_hash import signatures
from tablesync.llm.storage import map_batches, release_memory, row_key, unused, without, written
from tablesync.llm.words import Words, mix, split, texts_of, windows
from tablesync.operators.components import components
from tablesync.operators.joins import Measured

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
#: One task compares about this many texts with as many others, or fewer if they have more words than the second figure.
BLOCK, BLOCK_WORDS = 1000, 500_000
#: Cells of the matrices that texts are compared by, which bounds their memory.
CELLS = 1 << 20

#: After a group of more texts, free memory goes back to the machine at once.
LARGE_GROUP = 200

_AGAIN = np.uint64(0xD6E8FEB86659FD93)


def shingles(words: Words, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of k words of each text, their text, and how often they stand there; a shorter text is one run."""
    at, found = words.windows(k)
    owner = np.searchsorted(words.bounds, at, "right") - 1
    for n in range(1, k):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            own = np.concatenate([words.hashes[words.bounds[i] : words.bounds[i] + n] for i in short])
            _, whole = windows(own, np.arange(len(short) + 1) * n, n)
            found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    _, first, times = np.unique(found + mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return found[first], owner[first], times


def signed(texts: DataFrame) -> DataFrame:
    """Adds to doc_id, text_hash and text the number of shingles, the hash of each band and the signature; drops the text.

    Texts without words have no bands; they only equal themselves.
    """
    columns = ["doc_id", "text_hash", "length", "bands", "signature"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in texts_of(batch.column(2)):
                found, owner, times = shingles(split(own))
                rows = signatures(found, times.astype(float), owner, len(own), BANDS * ROWS)
                length = np.bincount(owner, times, len(own)).astype(np.int64)
                band = np.zeros((len(own), BANDS), np.uint64)
                for j in range(ROWS):
                    band = mix(band + rows[:, j::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                ends = np.concatenate([[0], np.cumsum(length > 0) * BANDS]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(own.first, len(own)), batch.column(1).slice(own.first, len(own)), pa.array(length),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(band[length > 0].ravel().view(np.int64))),
                    pa.array([r.tobytes() for r in rows.astype(np.uint16)], pa.binary()),
                ], columns)

    return map_batches(texts, sign, f"doc_id {dict(texts.dtypes)['doc_id']}, text_hash long, length long, bands array<long>, signature binary")


def word_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of the texts named in nodes, once per text, as 32-bit numbers.

    A shingle's second and later places in a text count as shingles of their own, which makes the
    share of common ones the weighted similarity.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in texts_of(batch.column(1)):
                found, owner, times = shingles(split(own))
                place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                each = (mix(np.repeat(found, times) + place.astype(np.uint64) * _AGAIN) >> np.uint64(32)).astype(np.uint32)
                of = np.repeat(owner, times)
                each = each[np.argsort(of, kind="stable")]
                ends = np.cumsum(np.bincount(of, minlength=len(own)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(own.first, len(own)), pa.array([s.tobytes() for s in np.split(each, ends[:-1])], pa.binary())], ["text_hash", "words"])

    side = Measured(nodes, nodes.count()).side()
    own = texts.join(side, "text_hash", "left_semi").select("text_hash", "text").dropDuplicates(["text_hash"])
    return map_batches(own, read, "text_hash long, words binary")


def _dealt(texts: DataFrame) -> DataFrame:
    """Deals the texts of a group to tasks that each compare one block of texts with one of others.

    texts has group, text_hash and root, whether a text is among those compared (one) and those that
    they are compared with (two), and the number of blocks of either kind (ones, twos).
    """
    i, j = (F.pmod(F.xxhash64("text_hash"), F.col(n)).cast("int") for n in ("ones", "twos"))

    def each(n: str, member: str) -> Column:
        return F.filter(F.sequence(F.lit(0), F.col(n).cast("int") - 1), lambda _: F.col(member))

    first = F.transform(each("twos", "one"), lambda s: F.struct(i.alias("i"), s.alias("j"), F.lit(True).alias("one"), (F.col("two") & (s == j)).alias("two")))
    second = F.transform(F.filter(each("ones", "two"), lambda s: ~F.col("one") | (s != i)), lambda s: F.struct(s.alias("i"), j.alias("j"), F.lit(False).alias("one"), F.lit(True).alias("two")))
    return texts.withColumn("task", F.explode(F.concat(first, second))).select("group", "task.i", "task.j", "text_hash", "root", "task.one", "task.two")


def _to_compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows on either side of a task, and which pairs of them are still to be compared."""
    node, root, one, two = (table[c].to_numpy() for c in ("text_hash", "root", "one", "two"))
    rows, others = np.flatnonzero(one), np.flatnonzero(two)
    # A pair whose texts stand on both sides would come up twice.
    once = ~two[rows][:, None] | (node[rows][:, None] < node[others])
    return rows, others, once & (root[rows][:, None] != root[others])


def _promising(dealt: DataFrame, first: DataFrame, similarity: float) -> DataFrame:
    """Rows of dealt whose signature comes near that of a text to compare them with."""
    least = similarity - 4 * (similarity * (1 - similarity) / (BANDS * ROWS)) ** 0.5

    def look(table: pa.Table) -> pa.Table:
        rows, others, open_ = _to_compare(table)
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(table), BANDS * ROWS)
        near = np.zeros(len(table), bool)
        for x, candidates in zip(rows, open_):
            own = others[candidates]
            own = own[(signature[own] == signature[x]).mean(axis=1) >= least]
            near[own] = True
            near[x] |= len(own) > 0
        return table.drop_columns(["signature"]).filter(pa.array(near))

    joined = dealt.join(first.select("text_hash", "signature"), "text_hash").select(*dealt.columns, "signature")
    return joined.groupBy("group", "i", "j").applyInArrow(look, dealt.schema)


def common_counts(sets: list[np.ndarray], rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many elements each set of rows shares with each of others, by products of 0-1 matrices."""
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    number = np.cumsum(np.concatenate([[False], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
    shared = np.bincount(number)[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(rows), len(others)), np.float32)
    width = max(1, CELLS // len(sets))
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        part = slice(*np.searchsorted(number, [low, low + width]))
        held = np.zeros((len(sets), min(width, int(number[-1]) + 1 - low)), np.float32)
        held[owner[part], number[part] - low] = 1
        common += held[rows] @ held[others].T
    return common


def spanning_links(near: np.ndarray, rows: np.ndarray, others: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Of the links in near, as many as join all that they join: fewer than there are texts."""
    row, column = np.full(n, -1), np.full(n, -1)
    row[rows], column[others] = np.arange(len(rows)), np.arange(len(others))
    seen, links = np.zeros(n, bool), []
    for start in rows[near.any(axis=1)]:
        open_ = [] if seen[start] else [start]
        seen[start] = True
        while open_:
            x = open_.pop()
            for found in (others[near[row[x]]] if row[x] >= 0 else [], rows[near[:, column[x]]] if column[x] >= 0 else []):
                for y in found:
                    if not seen[y]:
                        seen[y] = True
                        links.append((x, y))
                        open_.append(y)
    return links


def _links(dealt: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between texts that are similar enough, which join what the groups' similar pairs join."""

    def link(table: pa.Table) -> pa.Table:
        rows, others, open_ = _to_compare(table)
        node, own = table["text_hash"].to_numpy(), [np.frombuffer(w, np.uint32) for w in table["words"].to_pylist()]
        size = np.array([len(s) for s in own])
        common = common_counts(own, rows, others)
        near = open_ & (common >= similarity * (size[rows][:, None] + size[others] - common))
        a, b = np.array(spanning_links(near, rows, others, len(table)), np.int64).reshape(-1, 2).T
        if len(table) > LARGE_GROUP:
            del own, common, near
            release_memory()
        return pa.table({"a": node[a], "b": node[b]})

    return dealt.join(sets, "text_hash").select(*dealt.columns, "words").groupBy("group", "i", "j").applyInArrow(link, "a long, b long")


def _blocks(texts: str, words: str) -> Column:
    return F.ceil(F.greatest(F.col(texts) / BLOCK, F.col(words) / BLOCK_WORDS, F.lit(1)))


def _stars(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's most central text, the one that shares buckets with the most others."""
    central = members.groupBy("text_hash").agg(F.sum("size").alias("central"))
    leader = members.join(central, "text_hash").groupBy("bucket").agg(F.max(F.struct("central", "text_hash"))["text_hash"].alias("group"))
    rays = members.join(leader, "bucket").where("text_hash <> group").select("group", "text_hash", "length").distinct()
    sizes = rays.groupBy("group").agg(F.count("*").alias("n"), F.sum("length").alias("n_words")).select("group", _blocks("n", "n_words").alias("ones"))
    sides = rays.join(sizes, "group").select("group", "text_hash", F.lit(True).alias("one"), F.lit(False).alias("two"), "ones")
    centres = sizes.select("group", F.col("group").alias("text_hash"), F.lit(False).alias("one"), F.lit(True).alias("two"), "ones")
    return _dealt(sides.unionByName(centres).select("*", F.col("text_hash").alias("root"), F.lit(1).alias("twos")))


def _rest(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of buckets that are not joined yet.

    Most texts of a bucket usually share one root and need no comparison with each other, so they
    only meet the blocks of the others.
    """
    side = Measured(roots, roots.count()).side()
    placed = members.join(side, members["text_hash"] == side["node"], "left").select("bucket", "length", "text_hash", F.coalesce("root", "text_hash").alias("root"))
    each = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("length").alias("n_words"))
    largest = F.max(F.struct("n", "n_words", "root"))
    mixed = each.groupBy("bucket").agg(F.count("*").alias("roots"), largest.alias("l"), F.sum("n").alias("n"), F.sum("n_words").alias("n_words")).where("roots > 1")
    mixed = mixed.select("bucket", F.col("l.root").alias("main"), "n", "n_words", (F.col("n") - F.col("l.n")).alias("m"), (F.col("n_words") - F.col("l.n_words")).alias("m_words"))
    mixed = mixed.select("bucket", "main", _blocks("n", "n_words").alias("ones"), _blocks("m", "m_words").alias("twos"))
    return _dealt(placed.join(mixed, "bucket").select(F.col("bucket").alias("group"), "text_hash", "root", F.lit(True).alias("one"), (F.col("root") != F.col("main")).alias("two"), "ones", "twos"))


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its key, the hash of its text, and the hash that names its class.

    Documents are in one class if links join them.  Equal texts are linked, and so are texts
    whose weighted sets of word shingles are similar enough.  Null counts as an empty text.
    Every text is first compared with the most central text of each bucket that it shares, which
    settles large groups of copies in linear time; what remains unjoined is compared in blocks.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    every = written(signed(texts), "signatures")
    first = every.groupBy("text_hash").agg(*(F.first(c).alias(c) for c in ("length", "bands", "signature")))
    first = written(first, "distinct-signatures")
    buckets = first.select("text_hash", "length", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(buckets.join(sizes, "bucket"), "buckets")
    sets = written(word_sets(texts, written(members.select("text_hash").distinct(), "members")), "word-sets")
    links = written(_links(_stars(members), sets, similarity), "links")
    roots = components(links)
    promising = written(_promising(_rest(members, roots), first, similarity), "promising")
    more = written(_links(promising, sets, similarity), "links")
    if more.count():
        roots = components(links.unionByName(more))
    side = Measured(roots, roots.count()).side()
    return every.join(side, every["text_hash"] == side["node"], "left").select("doc_id", "text_hash", F.coalesce("root", "text_hash").alias("class_hash"))


def _with_class(classes: DataFrame, *facts: Column) -> DataFrame:
    """classes with facts about each class of several documents, null for documents alone in theirs.

    Only such classes are joined, so that they often fit in a broadcast and a class of any size stays where it is.
    """
    several = written(classes.groupBy("class_hash").agg(F.count("*").alias("class_size"), *facts).where("class_size > 1"), "class-sizes")
    return classes.join(Measured(several, several.count()).side(), "class_hash", "left")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its key, its class by the least key in it, and the number of documents there.

    The class of documents that all lack a key is null.
    """
    classes = written(duplicate_classes(docs, key, text, similarity), "classes")
    placed = _with_class(classes, F.min("doc_id").alias("least"))
    return placed.select("doc_id", F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"), "class_hash")


def deduplicated(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """docs with one row of each class: the one with the least key; a row without a key only stays if all lack one."""
    classes = written(duplicate_classes(docs, key, text, similarity).withColumn("row", F.xxhash64("doc_id", "text_hash")), "classes")
    judged = _with_class(classes, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("chosen")).where("class_size > 1")
    judged = written(judged.select("row", (F.col("row") == F.col("chosen")).alias("stays")), "judged")
    kept = without(docs, judged.where("not stays").select("row"), row_key(key, text))
    repeated = written(judged.where("stays").groupBy("row").count().where("count > 1").select("row"), "repeated")
    if not repeated.count():
        return kept
    row = unused("row", docs.columns)
    once = kept.withColumn(row, row_key(key, text)).join(repeated.select(F.col("row").alias(row)), row, "left_semi").dropDuplicates([row]).drop(row)
    return without(kept, repeated, row_key(key, text)).unionByName(once)
