"""Array kernels over the UTF-8 bytes of a column of texts.

A task receives texts as Arrow batches.  Their bytes already lie side by side in one
buffer, so words, word hashes and word windows of many documents are found with a few
array operations instead of a loop over words.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are processed in groups of about this many bytes; a longer text forms a group alone.
GROUP_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words made of ASCII letters and digits and of everything outside ASCII.
ALNUM_WORD = np.zeros(256, bool)
ALNUM_WORD[48:58] = ALNUM_WORD[65:91] = ALNUM_WORD[97:123] = ALNUM_WORD[128:] = True

#: Words are what stands between ASCII white space.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[32] = SPACED_WORD[9:14] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, GROUP_BYTES + 2)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if size <= 8 * GROUP_BYTES:
            _powers[base] = have
    return have[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the codes of each span, the same wherever the span stands."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of the k bytes from each position on."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[k:] - total[:-k]) * _power(_INVERSE, max(0, len(data) - k + 1))) if len(data) >= k else total[:0]


@dataclass
class Texts:
    """Some texts of a batch: their bytes, and where each text begins (one more entry ends the last)."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.bounds, at, "right") - 1

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run of member bytes within one text."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = member
        here, before = inside[1:], inside[:-1]
        return np.flatnonzero(here & (edge | ~before)), np.flatnonzero(before & (edge | ~here))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
        return span_hashes(_BYTE_CODES[self.data if data is None else data], starts, ends) | np.uint64(1)


@dataclass
class Words:
    """The words of some texts in order."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: For each text, the number of words before it; one more entry for all.
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first word and hash of each k consecutive words of one text."""
        return windows(self.hashes, self.bounds, k)


def windows(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + hashes[j : j + n]
    own = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(k, n + k) <= own)
    return at, mix(total[at])


def split(texts: Texts, member: np.ndarray = ALNUM_WORD, lower: bool = True) -> Words:
    """Words as the longest runs of member bytes, compared without regard to ASCII case if lower."""
    starts, ends = texts.runs(member[texts.data])
    hashes = texts.hashes(starts, ends, LOWER[texts.data] if lower else None)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def texts_of(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """The texts of a string column, in groups of bounded size; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + group_bytes, "right")) - 1)
        last = min(last, n)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def hash_words(text: str, member: np.ndarray = ALNUM_WORD) -> np.ndarray:
    """The word hashes of one text."""
    return np.concatenate([split(t, member).hashes for t in texts_of(pa.array([text or ""], pa.string()))])


def spans_of(at: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in one of the spans that begin at ``at``."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, at, 1)
    np.add.at(step, np.minimum(at + length, n), -1)
    return np.cumsum(step[:-1]) > 0


def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marked positions each text has."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


class WordTable:
    """A hash table from word hashes to slots, worked on by whole arrays; callers keep values by slot."""

    def __init__(self, bits: int = 20):
        self.keys = np.zeros(1 << bits, np.uint64)
        self.size = 0

    def room(self, more: int) -> bool:
        """Whether so many further words still leave enough free slots for short searches."""
        return 8 * (self.size + more) <= 5 * len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each hash, and which of them the table lacks."""
        last, missing = len(self.keys) - 1, [np.zeros(0, np.int64)]
        slots = (hashes & np.uint64(last)).astype(np.int64)
        unsettled = np.flatnonzero(self.keys[slots] != hashes)
        while len(unsettled):
            free = self.keys[slots[unsettled]] == 0
            missing.append(unsettled[free])
            unsettled = unsettled[~free]
            slots[unsettled] = (slots[unsettled] + 1) & last
            unsettled = unsettled[self.keys[slots[unsettled]] != hashes[unsettled]]
        return slots, np.concatenate(missing)

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Take in distinct hashes that are not there yet; returns their slots."""
        last, left = len(self.keys) - 1, np.arange(len(hashes))
        slots = (hashes & np.uint64(last)).astype(np.int64)
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = hashes[free]
            left = left[self.keys[slots[left]] != hashes[left]]
            slots[left] = (slots[left] + 1) & last
        self.size += len(hashes)
        return slots


def bits_for(words: int) -> int:
    """Size of a table, as a power of two, that takes so many words and more."""
    return max(20, int(4 * words).bit_length())
