"""DartMinHash signatures of weighted sets.

Every element owns a region as high as its weight.  Darts hit the plane at random but in the
same way for every set, since they come from hashes of the element, the unit layer of its
region and a running number.  A dart has a rank and a coordinate, and a set keeps the
earliest dart of each coordinate that falls into its regions.  Two sets keep the same dart
with a probability equal to their weighted Jaccard similarity.  Only as many darts are thrown
as the coordinates need, so a large set costs about one hash per element, not one per
element and coordinate.
"""

from __future__ import annotations

import numpy as np

from tablesync.llm.words import mix

_NONE, _LOW, _HALF = np.uint64(2**64 - 1), np.uint64(2**32 - 1), np.uint64(32)
#: Cells are worked on together with those of similar limits.
_STEPS = [0, 2, 4, 8, 16, 32, 64, 256, 1024, 1 << 20, float("inf")]
_LAYER, _NEXT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def _unit(hashes: np.ndarray) -> np.ndarray:
    """A number above 0 and below 1 from the upper bits."""
    return ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, coordinates: int) -> np.ndarray:
    """A row of dart numbers per set.

    elements are 64-bit hashes, each with its weight and the set it belongs to, once per set.
    The rows of sets without any weight are 0.
    """
    best = np.full(sets * coordinates, _NONE, np.uint64)
    weight = np.bincount(owner, weights, sets)
    open_ = weight > 0
    # With so many darts a coordinate is missed about once in fifty sets.
    limit = np.where(open_, coordinates * (np.log(coordinates) + 4) / np.maximum(weight, 1e-300), 0)
    layers = np.ceil(weights).astype(np.int64)
    cell = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(cell)) - np.repeat(np.cumsum(layers) - layers, layers)
    height = np.minimum(weights[cell] - layer, 1.0)
    hashes = mix(elements[cell] + layer.astype(np.uint64) * _LAYER)
    of = owner[cell]
    while open_.any():
        for low, high in zip(_STEPS, _STEPS[1:]):
            own = np.flatnonzero(open_[of] & (limit[of] > low) & (limit[of] <= high))
            if len(own):
                _throw(best, hashes[own], height[own], of[own], limit[of[own]], coordinates)
        # A set with a coordinate that no dart has reached gets all darts up to twice the rank.
        open_ &= (best.reshape(sets, coordinates) == _NONE).any(axis=1)
        limit = np.where(open_, 2 * limit, limit)
    return np.where((weight > 0)[:, None], best.reshape(sets, coordinates) & _LOW, 0).astype(np.uint32)


def _throw(best: np.ndarray, cells: np.ndarray, height: np.ndarray, owner: np.ndarray, limit: np.ndarray, coordinates: int) -> None:
    """All darts of the cells with a rank below the limit; their ranks follow a Poisson process."""
    rank, first = np.zeros(len(cells)), 0
    partial = bool((height < 1).any())
    while len(cells):
        # About as many darts at a time as the limit lets through, in columns.
        n = int(max(1, limit.max() // 2))
        darts = mix(cells[:, None] + np.arange(first, first + n, dtype=np.uint64) * _NEXT)
        first += n
        ranks = -np.log(_unit(darts))
        ranks[:, 0] += rank
        if n > 1:
            np.cumsum(ranks, axis=1, out=ranks)
        row, column = np.nonzero(ranks < limit[:, None])
        hit, at = mix(darts[row, column]), ranks[row, column]
        if partial:
            inside = _unit(mix(hit)) < height[row]
            row, hit, at = row[inside], hit[inside], at[inside]
        value = (at.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF) | (hit & _LOW)
        # The upper half of the hash, scaled to the number of coordinates.
        np.minimum.at(best, owner[row] * coordinates + (((hit >> _HALF) * np.uint64(coordinates)) >> _HALF).astype(np.int64), value)
        rank = ranks[:, -1]
        near = np.flatnonzero(rank < limit)
        cells, height, owner, limit, rank = cells[near], height[near], owner[near], limit[near], rank[near]
