"""Licence notices in documents, found by votes of word triples for alignments.

Every three consecutive words of a document are joined by their hash with the places where
they stand in the licence templates.  A match votes for a diagonal: how far the template is
shifted against the document.  A complete copy puts all its votes on one diagonal; a copy
with words added or left out spreads them over neighbouring ones, which are merged.  An
alignment holds if enough of the template's triples voted and its span is about as long as
the template.  Notices of related licences differ in a word or two and align at the same
place, where only the one with the highest share of its triples counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.license_texts import NOTICES, PHRASES
from tablesync.llm.storage import map_batches, written
from tablesync.llm.words import hash_words, split, texts_of, windows

K = 3
#: Diagonals at most so far apart belong to one alignment.
SHIFT = 4
#: The least share of a notice's triples that must vote for an alignment.
COVER = 0.7


def templates(phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> list[tuple]:
    """Rows of triple hash, template number, label, place of the triple, triples of the template, whether it is a phrase."""
    rows = []
    for number, (text, label, exact) in enumerate([(t, label, True) for t, label in phrases.items()] + [(t, label, False) for label, t in notices]):
        words = hash_words(text)
        at, grams = windows(words, np.array([0, len(words)]), K)
        if not len(at):
            raise ValueError(f"fewer than {K} words: {text}")
        rows += [(g, number, label, p, len(at), exact) for g, p in zip(grams.view(np.int64).tolist(), at.tolist())]
    return rows


def _words(docs: DataFrame, key: str, text: str, grams: bool) -> DataFrame:
    """Per document its number of words, or one row per triple.  ``text_hash`` tells apart texts that share a key."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                words = split(texts)
                own = texts.hashes(texts.bounds[:-1], texts.bounds[1:]).view(np.int64)
                keys = batch.column(0).slice(texts.first, len(texts))
                if not grams:
                    yield pa.RecordBatch.from_arrays([keys, pa.array(own), pa.array(words.counts)], ["doc_id", "text_hash", "n_words"])
                    continue
                at, gram = words.windows(K)
                doc = np.repeat(np.arange(len(texts)), np.maximum(words.counts - K + 1, 0))
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(doc)), pa.array(own[doc]), pa.array(gram.view(np.int64)), pa.array(at - words.bounds[doc])], ["doc_id", "text_hash", "gram", "at"])

    columns = "gram long, at long" if grams else "n_words long"
    return map_batches(docs.select(key, text), scan, f"doc_id {dict(docs.dtypes)[key]}, text_hash long, {columns}")


def _best(found: DataFrame) -> DataFrame:
    """Of alignments that share most of a span, the one with the highest score, or else of the longest template.

    Alignments are compared within runs of overlapping ones, which are short however long the document.
    """
    own = ["doc_id", "text_hash"]
    along = Window.partitionBy(*own).orderBy("start", "stop")
    reach = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.withColumn("new", F.coalesce((F.col("start") >= reach).cast("int"), F.lit(1))).withColumn("run", F.sum("new").over(along))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("rank"), (-F.col("triples")).alias("size"), "label", "exact", "start", "stop", "score")))

    def rivals(x: Column, y: Column) -> Column:
        shared = F.least(x["stop"], y["stop"]) - F.greatest(x["start"], y["start"])
        return 2 * shared > F.least(x["stop"] - x["start"], y["stop"] - y["start"])

    def add(chosen: Column, x: Column) -> Column:
        return F.when(F.exists(chosen, lambda y: rivals(x, y)), chosen).otherwise(F.concat(chosen, F.array(x)))

    chosen = runs.groupBy(*own, "run").agg(ranked.alias("all")).select(*own, F.aggregate("all", F.slice("all", 1, 1), add).alias("chosen"))
    return chosen.select(*own, F.inline("chosen")).select(*own, "label", "exact", "start", "stop", "score")


def alignments(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES, cover: float = COVER) -> DataFrame:
    """Where templates stand: doc_id, text_hash, label, exact, start and stop in words, and score (share of triples found).

    Exact phrases need all their words in a row.  Notices compete for a place, phrases do not.  The templates are broadcast; their size does
    not depend on the documents.
    """
    places = docs.sparkSession.createDataFrame(templates(phrases, notices), "gram long, template int, label string, place int, triples int, exact boolean")
    own = ["doc_id", "text_hash", "template", "label", "exact", "triples"]
    # Repeated rows of a document cast the same votes, which count once.
    votes = _words(docs, key, text, True).join(F.broadcast(places), "gram").select(*own, "at", "place").distinct()
    diagonals = votes.groupBy(*own, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.count("*").alias("votes"), F.min("at").alias("start"), F.max("at").alias("last"))
    complete = diagonals.where("exact and votes = triples").select("doc_id", "text_hash", "label", "exact", F.col("diagonal").alias("start"), (F.col("last") + K).alias("stop"), F.lit(1.0).alias("score"))
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    new = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT).cast("int"), F.lit(1))
    merged = diagonals.where("not exact").withColumn("new", new).withColumn("group", F.sum("new").over(along))
    merged = merged.groupBy(*own, "group").agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), (F.max("last") + K).alias("stop"))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("triples"))
    fits = F.col("stop") - F.col("start") <= F.ceil((F.col("triples") + K - 1) * 1.25)
    near = merged.withColumn("score", share).where((F.col("score") >= cover) & fits)
    return complete.unionByName(_best(near))


def _joined(labels) -> Column:
    return F.concat_ws(",", F.array_sort(F.collect_set(labels)))


def license_labels(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its licences.

    n_base counts the places of the exact phrases; first_word and last_word are the first and
    the last of them (null without any).  labels also has those of the notices.  score is the
    best alignment's, and 0 without one.  Null and empty texts have no words.
    """
    found = written(alignments(docs, key, text), "licences")
    base = F.when(F.col("exact"), F.col("start"))
    each = found.groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        _joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), _joined("label").alias("labels"), F.max("score").alias("score"),
    )
    every = _words(docs, key, text, False)
    return every.join(each, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
