"""Hard negatives: rows that an embedding puts close to an anchor although they belong elsewhere.

Vectors are turned into whole numbers, so every score is exact and ties are real ties.  Scores
come from fast single-precision matrix products all the same: the components are taken modulo
several small primes, each product is then small enough to be exact, and the Chinese remainder
theorem gives back the signed score.  Windows over the few best candidates of each block of rows
choose the positives and, below each of them, the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.storage import written
from tablesync.operators.joins import DEFAULT_BROADCAST_BYTES

#: Whole steps that one unit of a component is divided into.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A negative's score lies between this share of the positive's score, in percent, and all of it.
LEAST_PERCENT = 80
#: Rows and anchors that a task scores against each other, and rows that it holds scores of at a time.
ROW_BLOCK, ANCHOR_BLOCK, CHUNK = 50_000, 1000, 2048

_EXACT = 1 << 24


def moduli(components: int, largest: int) -> list[int]:
    """The largest primes whose residues give exact single-precision products, enough for scores up to a size."""
    found: list[int] = []
    p = min(int(2 * (_EXACT / max(components, 1)) ** 0.5) - 2, 4093)
    while prod(found) <= 4 * largest:
        while p > 1 and any(p % q == 0 for q in range(2, int(p**0.5) + 1)):
            p -= 1
        if p < 2:
            raise ValueError(f"vectors of {components} components with scores up to {largest} are too large")
        found.append(p)
        p -= 1
    return found


def _near_zero(x: np.ndarray, p: int) -> np.ndarray:
    """x modulo p, as the remainder nearest to zero."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def exact_scores(rows: np.ndarray, anchors: np.ndarray, primes: list[int]) -> np.ndarray:
    """The inner product of each row with each anchor, both matrices of whole numbers."""
    digits: list[np.ndarray] = []
    total, weight = np.zeros((len(rows), len(anchors)), np.int64), 1
    for i, p in enumerate(primes):
        one, two = ((((m + p // 2) % p) - p // 2).astype(np.float32) for m in (rows, anchors))
        digit = _near_zero(one @ two.T, p)
        # Mixed-radix digits: what the earlier ones already account for is taken away and divided out.
        for q, earlier in zip(primes[:i], digits):
            digit = _near_zero((digit - _near_zero(earlier, p)) * np.float32((pow(q, -1, p) + p // 2) % p - p // 2), p)
        digits.append(digit)
        total += digit.astype(np.int64) * weight
        weight *= p
    return total


_BLOCK = "n long, uid binary, id binary, label binary, vector binary, bounds binary"


def _block(rows: pa.Table) -> pa.Table:
    """Rows of uid, id, label, vector and bounds as one row of arrays, in ascending order of their ids."""
    rows = rows.combine_chunks().sort_by([("id", "ascending"), ("uid", "ascending")])
    own = {c: rows[c].to_numpy() for c in ("uid", "id", "label")} | {c: rows[c].combine_chunks().flatten().to_numpy() for c in ("vector", "bounds")}
    return pa.table({"n": [len(rows)]} | {c: pa.array([x.astype(np.int64).tobytes()], pa.binary()) for c, x in own.items()})


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows in blocks of a bounded size, made where the rows lie."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in (batch.slice(at, size) for at in range(0, len(batch), size)):
                if n + len(part) > size:
                    yield from _block(pa.Table.from_batches(held)).to_batches()
                    held, n = [], 0
                held.append(part)
                n += len(part)
        if n:
            yield from _block(pa.Table.from_batches(held)).to_batches()

    return rows.select("uid", "id", "label", "vector", "bounds").mapInArrow(pack, _BLOCK)


def _arrays(row: dict, side: str) -> list[np.ndarray]:
    n = row[f"{side}n"]
    return [np.frombuffer(row[side + c], np.int64).reshape(n, -1) if c in ("vector", "bounds") else np.frombuffer(row[side + c], np.int64) for c in ("uid", "id", "label", "vector", "bounds")]


def _best(score: np.ndarray, possible: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and anchor of each anchor's n highest possible scores, the first rows on ties."""
    masked = np.where(possible, score, np.iinfo(np.int64).min)
    rows, anchors = [], np.arange(score.shape[1])
    for _ in range(min(n, len(score))):
        top = masked.argmax(axis=0)
        rows.append(np.where(possible[top, anchors], top, -1))
        masked[top, anchors] = np.iinfo(np.int64).min
        possible[top, anchors] = False
    row, anchor = np.concatenate(rows), np.tile(anchors, len(rows))
    return row[row >= 0], anchor[row >= 0]


def _below(score: np.ndarray, other: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and bound of the n highest scores up to each of an anchor's bounds, but not far below it.

    Every anchor has its bounds in descending order; bounds of an anchor with fewer repeat its last.
    """
    low = LEAST_PERCENT * bounds.min(axis=1)
    row, anchor = np.nonzero(other & (score <= bounds[:, 0]) & (100 * score >= low))
    own = score[row, anchor]
    order = np.lexsort((row, -own, anchor))
    row, anchor, own = row[order], anchor[order], own[order]
    begins = np.searchsorted(anchor, np.arange(len(bounds) + 1))
    found = []
    for k in range(bounds.shape[1]):
        bound = bounds[:, k]
        # How many of an anchor's candidates lie above the bound.
        above = np.concatenate([[0], np.cumsum(own > bound[anchor])])
        first = begins[:-1] + above[begins[1:]] - above[begins[:-1]]
        at = first[:, None] + np.arange(n)
        inside = at < begins[1:, None]
        inside[inside] = 100 * own[at[inside]] >= LEAST_PERCENT * np.repeat(bound, inside.sum(axis=1))
        if k:
            inside[bound == bounds[:, k - 1]] = False
        of = np.nonzero(inside)[0]
        found.append((row[at[inside]], of, bound[of]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _scored(rows: DataFrame, anchors: DataFrame, primes: list[int], negatives: bool) -> DataFrame:
    """For each anchor the best rows of each block: of its own label, or of others below its bounds.

    Every block of rows meets every block of anchors.  Anchors are a stated set of queries.
    """
    n = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    dealt = anchors.select(F.pmod(F.xxhash64("uid"), F.lit(n)).cast("long").alias("of"), "uid", "id", "label", "vector", "bounds")
    held = dealt.groupBy("of").applyInArrow(lambda key, rows: _block(rows).append_column("of", pa.array([key[0].as_py()])), f"{_BLOCK}, of long")
    held = written(held, "anchor-blocks")
    size = held.agg(F.sum(F.octet_length("vector") + 4 * F.octet_length("uid"))).first()[0] or 0
    blocks = held.select("of", *(F.col(c).alias(f"a_{c}") for c in ("n", "uid", "id", "label", "vector", "bounds")))
    side = F.broadcast(blocks) if size <= DEFAULT_BROADCAST_BYTES else blocks
    pairs = rows.withColumn("of", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                uid, key, label, vector, _ = _arrays(pair, "")
                a_uid, _, a_label, a_vector, bounds = _arrays(pair, "a_")
                found = []
                for at in range(0, len(uid), CHUNK):
                    own = slice(at, at + CHUNK)
                    scores = exact_scores(vector[own], a_vector, primes)
                    same = label[own][:, None] == a_label
                    if negatives:
                        row, anchor, bound = _below(scores, ~same, bounds, NEGATIVES)
                    else:
                        row, anchor = _best(scores, same & (uid[own][:, None] != a_uid), POSITIVES)
                        bound = np.zeros(len(row), np.int64)
                    found.append((a_uid[anchor], bound, scores[row, anchor], key[own][row], uid[own][row]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["anchor", "bound", "score", "id", "uid"])

    best = pairs.join(side, "of").mapInArrow(score, "anchor long, bound long, score long, id long, uid long")
    place = F.row_number().over(Window.partitionBy("anchor", "bound").orderBy(F.desc("score"), "id", "uid"))
    return best.withColumn("rank", place).where(F.col("rank") <= (NEGATIVES if negatives else POSITIVES))


def mine(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives the hardest negatives: anchor_id, positive_id, rank, negative_id and both scores.

    Positives are an anchor's best other rows of its label, negatives the best rows of other labels
    that score no higher than the positive and not far lower.  Ties go to the smaller key, which is a
    whole number.  Rows without a key, a label or a vector, or with a component that is null or not
    finite, take no part.  A shorter vector counts as having zeros at its end.  Repeated rows are rows
    of their own.
    """
    value = F.col(vector)
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE))
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & value.isNotNull() & sound)
    own = own.select(F.monotonically_increasing_id().alias("uid"), F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    own = written(own, "whole-vectors")
    size, largest = own.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    largest = int(largest or 0) + 1
    if 100 * largest >= 1 << 62:
        raise ValueError("scores do not fit in 64-bit numbers")
    primes = moduli(size or 1, largest)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(size or 1) - F.size("vector"))
    own = own.withColumn("vector", F.concat("vector", zeros)).withColumn("bounds", F.array(F.lit(0).cast("long")))
    blocks = written(_blocks(own, ROW_BLOCK), "vector-blocks")
    anchors = own.where("is_anchor")
    positives = written(_scored(blocks, anchors, primes, False), "positives")
    bounds = positives.groupBy("anchor").agg(F.sort_array(F.collect_list("score"), asc=False).alias("bounds"))
    last = F.array_repeat(F.element_at("bounds", -1), F.lit(POSITIVES) - F.size("bounds"))
    bounded = anchors.drop("bounds").join(bounds.select(F.col("anchor").alias("uid"), F.concat("bounds", last).alias("bounds")), "uid")
    negatives = _scored(blocks, written(bounded, "bounded-anchors"), primes, True)
    chosen = positives.select("anchor", F.col("score").alias("bound"), F.col("id").alias("positive_id"))
    named = anchors.select(F.col("uid").alias("anchor"), F.col("id").alias("anchor_id"))
    return chosen.join(negatives, ["anchor", "bound"]).join(named, "anchor").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("bound").alias("positive_score"), F.col("score").alias("negative_score")
    )
