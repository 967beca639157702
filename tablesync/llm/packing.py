"""Packing of documents into training sequences of fixed length by column generation.

1. Each document's ids are cut into pieces: whole sequences first, the rest as one piece.
2. The pieces' lengths, rounded up to units, give a histogram of bounded size.
3. A linear program over patterns (how many pieces of which lengths share a sequence)
   covers that histogram with the fewest sequences.  Its columns are generated: the current
   prices of the lengths go into a knapsack, solved by dynamic programming, and the best
   pattern enters the program until none improves it.
4. The patterns' counts are rounded down, and what remains is packed largest piece first.
5. Pieces are ranked within their length, and ranks are dealt to the patterns' places by a
   join with the patterns, so that no step on the driver grows with the documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.ranks import numbered
from tablesync.llm.storage import map_batches, written
from tablesync.llm.token_ids import encoder
from tablesync.llm.words import texts_of

SEQUENCE = 4096
UNITS = 256
END_ID = 2

PIECES = "doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long"


def cut_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = END_ID, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids, its length and its ids' checksum.

    Null and empty texts have one id, the end id, and so one piece.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(spec.value)
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                ids, bounds = own.encode(texts, end)
                total = np.diff(bounds)
                n = -(-total // sequence)
                doc = np.repeat(np.arange(len(texts)), n)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * sequence
                length = np.minimum(sequence, total[doc] - start)
                at = bounds[doc] + start
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                keys = batch.column(0).take(pa.array(doc + texts.first))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, (start, length, np.array(crc, np.int64), total[doc]))], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_batches(docs.select(key, text), pieces, PIECES.format(key=dict(docs.dtypes)[key]))


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The pattern of greatest total price; prices[j] is that of a piece of j units, and prices[0] is not used."""
    units = len(prices) - 1
    worth, last = np.zeros(units + 1), np.zeros(units + 1, int)
    for room in range(1, units + 1):
        each = worth[room - 1 :: -1][:room] + prices[1 : room + 1]
        last[room] = j = int(each.argmax()) + 1
        worth[room] = each[j - 1]
    pattern, room = np.zeros(units + 1), units
    while room:
        pattern[last[room]] += 1
        room -= last[room]
    return float(worth[units]), pattern


def generate_columns(need: np.ndarray, most_rounds: int = 5_000) -> tuple[np.ndarray, np.ndarray]:
    """The linear program's patterns (one a row, by units) and how often each is used.

    need[j] is the number of pieces of j units; need[0] is not used.  The revised simplex
    method keeps the inverse of the basis.  Demands are raised by tiny random amounts, since
    equal ratios could make it circle.  It stops once the prices prove that the cover is within
    a thousandth of the best, or after most_rounds pivots; the cover is valid in any case.
    """
    sizes = np.flatnonzero(need)
    units, m = len(need) - 1, len(sizes)
    patterns = np.zeros((m, units + 1))
    patterns[np.arange(m), sizes] = units // sizes
    inverse = np.diag(1.0 / patterns[np.arange(m), sizes])
    used = inverse @ (need[sizes] + np.random.default_rng(1).uniform(0.001, 0.01, m))
    for _ in range(most_rounds):
        prices = np.zeros(units + 1)
        prices[sizes] = inverse.sum(axis=0)
        worth, pattern = best_pattern(np.maximum(prices, 0))
        pattern[prices <= 0] = 0
        if worth <= 1.001:
            break
        enters = inverse @ pattern[sizes]
        rows = np.flatnonzero(enters > 1e-9)
        out = rows[(np.maximum(used[rows], 0) / enters[rows]).argmin()]
        step = max(used[out], 0) / enters[out]
        used -= step * enters
        used[out] = step
        inverse[out] /= enters[out]
        others = np.arange(m) != out
        inverse[others] -= np.outer(enters[others], inverse[out])
        patterns[out] = pattern
    return patterns, np.maximum(used, 0)


def plan_sequences(need: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How often each pattern is used, together covering exactly the pieces needed."""
    if not need.any():
        return []
    left, plan = need.astype(np.int64).copy(), []
    patterns, used = generate_columns(need)
    for i in np.argsort(-used, kind="stable"):
        pattern = patterns[i].astype(np.int64)
        held = pattern > 0
        times = min(int(used[i] + 1e-6), int((left[held] // pattern[held]).min()))
        if times:
            plan.append((times, pattern))
            left -= times * pattern
    rest: Counter = Counter()
    while left.any():
        room, pattern = len(need) - 1, np.zeros(len(need), np.int64)
        while room and (fitting := np.flatnonzero(left[: room + 1])).size:
            size = int(fitting[-1])
            n = min(int(left[size]), room // size)
            pattern[size] += n
            left[size] -= n
            room -= n * size
        # The same pattern again, for as long as the pieces last.
        held = pattern > 0
        more = int((left[held] // pattern[held]).min())
        left -= more * pattern
        rest[tuple(pattern)] += 1 + more
    return plan + [(times, np.array(p)) for p, times in rest.items()]


def pack(pieces: DataFrame, sequence: int = SEQUENCE, units: int = UNITS) -> DataFrame:
    """pieces with sequence_id, counted from 0, and the offset of each piece in its sequence.

    pieces is a written table of cut_pieces.  An empty one gives no rows.  Where the unit does not
    divide the sequence, a piece longer than all whole units has a sequence of its own.
    """
    spark, unit = pieces.sparkSession, -(-sequence // units)
    units = sequence // unit
    sized = pieces.withColumn("_units", F.least(F.ceil(F.col("length") / unit), F.lit(units)).cast("int"))
    need = np.zeros(units + 1, np.int64)
    for size, n in sized.groupBy("_units").count().collect():
        need[size] = n
    places, first, given = [], 0, np.zeros(units + 1, np.int64)
    for times, pattern in plan_sequences(need):
        for size in np.flatnonzero(pattern).tolist():
            n = int(pattern[size])
            places.append((size, int(given[size]), int(given[size]) + n * times, n, first))
            given[size] += n * times
        first += times
    table = F.broadcast(spark.createDataFrame(places, "_units int, _from long, _to long, _each long, _first long"))
    ranked = numbered(sized, ["_units"], ["doc_id", "start", "length", "ids_crc32"], "_rank").alias("p")
    placed = ranked.join(table.alias("t"), (F.col("p._units") == F.col("t._units")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    within = F.col("_rank") - F.col("_from")
    placed = placed.select("p.*", (F.col("_first") + F.floor(within / F.col("_each"))).cast("long").alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_units"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).drop("_units", "_rank")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """All documents packed into sequences; one row per piece."""
    return pack(written(cut_pieces(docs, tokenizer, key, text, sequence=sequence), "pieces"), sequence, min(UNITS, sequence))
