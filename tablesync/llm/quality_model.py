"""A generalised additive model with pairwise interactions that scores the quality of texts.

Each measure of a text is cut into bins.  Boosting goes round the measures: for one after
another it grows a shallow tree on that measure alone against the current errors and adds a
small part of it to the measure's table.  Then pairs of measures that explain what is left
get tables of their own in the same way.  A text's score is the logistic function of the sum
of its table entries, so every score can be explained by looking them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.llm.storage import map_batches
from tablesync.llm.text_stats import NAMES, measures
from tablesync.llm.words import texts_of

#: At most so many labelled documents are used for fitting, those of the least hashed keys.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3


@dataclass
class AdditiveModel:
    """Tables of log odds by bin, for single measures and for pairs of them."""

    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, "right") for c, v in zip(self.cuts, values.T)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of measures."""
        total = np.full(len(values), self.base)
        if self.cuts and len(values):
            b = self.bins(values)
            for i, table in enumerate(self.single):
                total += table[b[:, i]]
            for (i, j), table in self.pairs.items():
                total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _split(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """The best cut of a row of bins in two, and how much it gains."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_w = gradient.sum(), weight.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = g**2 / w + (all_g - g) ** 2 / (all_w - w) - all_g**2 / all_w
    gain = np.where((w >= least) & (all_w - w >= least), gain, 0)
    at = int(gain.argmax()) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, 0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4, least: float = 5.0) -> np.ndarray:
    """Step values by bin of a tree with few leaves."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        gains = [_split(gradient[a:b], weight[a:b], least) for a, b in parts]
        best = max(range(len(parts)), key=lambda i: gains[i][0])
        if gains[best][0] <= 1e-9:
            break
        a, b = parts.pop(best)
        parts += [(a, a + gains[best][1]), (a + gains[best][1], b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    return out


def _grid_tree(gradient: np.ndarray, weight: np.ndarray, least: float = 5.0) -> tuple[float, np.ndarray]:
    """A tree on two measures: one cut of the first, then one cut of the second on each side."""
    out, gain = np.zeros(gradient.shape), 0.0
    _, at = _split(gradient.sum(axis=1), weight.sum(axis=1), least)
    for rows in (slice(0, at), slice(at, None)):
        own, cut = _split(gradient[rows].sum(axis=0), weight[rows].sum(axis=0), least)
        gain += own
        for columns in (slice(0, cut), slice(cut, None)):
            out[rows, columns] = gradient[rows, columns].sum() / (weight[rows, columns].sum() + 1.0)
    return gain, out


def fit(values: np.ndarray, good: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.2, pairs: int = 5) -> AdditiveModel:
    """Fit the tables to rows of measures and their labels.  Labels of one kind, or none, give a constant score."""
    n = len(good)
    share = (good.sum() + 0.5) / (n + 1)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if not n or good.all() or not good.any():
        return model
    model.cuts = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
    b = model.bins(values)
    size = [len(c) + 1 for c in model.cuts]
    model.single = [np.zeros(s) for s in size]
    total = np.full(n, model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(rounds):
        for i, s in enumerate(size):
            g, w = errors()
            step = rate * shallow_tree(np.bincount(b[:, i], g, s), np.bincount(b[:, i], w, s), least=1.0)
            model.single[i] += step
            total += step[b[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        g, w = errors()
        at, shape = b[:, i] * size[j] + b[:, j], (size[i], size[j])
        return np.bincount(at, g, size[i] * size[j]).reshape(shape), np.bincount(at, w, size[i] * size[j]).reshape(shape)

    chosen = sorted(combinations(range(len(size)), 2), key=lambda p: -_grid_tree(*grid(*p), least=1.0)[0])[:pairs]
    model.pairs = {p: np.zeros((size[p[0]], size[p[1]])) for p in chosen}
    for _ in range(rounds // 3):
        for i, j in chosen:
            step = rate * _grid_tree(*grid(i, j), least=1.0)[1]
            model.pairs[i, j] += step
            total += step[b[:, i], b[:, j]]
    return model


def held_out(key: Column) -> Column:
    """One document in five, by its key, is kept from learning; so are rows without a key."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit to a bounded sample of labelled documents that are not held out.

    Only the measures of the sample's texts reach the driver.  Null labels are left out.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_good")).where(F.col("_good").isNotNull() & F.col("_key").isNotNull() & ~held_out(F.col("_key")))
    sample = known.orderBy(F.xxhash64("_key"), "_key", "_good").limit(sample_rows).dropDuplicates(["_key"])
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key").select("_good", "_text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in texts_of(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(own.first, len(own)), pa.array(measures(own).tolist(), pa.list_(pa.float64()))], ["good", "measures"])

    # Repeated keys in docs could exceed the sample's bound.
    rows = map_batches(texts, measure, "good int, measures array<double>").limit(2 * sample_rows).collect()
    values = np.array([r["measures"] for r in rows]).reshape(len(rows), len(NAMES))
    order = np.lexsort(values.T)
    return fit(values[order], np.array([r["good"] for r in rows], float)[order] > 0)


def scored(docs: DataFrame, model: AdditiveModel, text: str = "text", name: str = "score") -> DataFrame:
    """docs with a score from 0 to 1 in a further column; null and empty texts get one too."""
    if name in docs.columns:
        raise ValueError(f"there is a column {name} already")
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [shared.value.score(measures(own)) for own in texts_of(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *each]))], [*batch.schema.names, name])

    return map_batches(docs, score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))

