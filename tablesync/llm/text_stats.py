"""Measures of whole texts that tell prose from noise, worked out for many texts at once."""

from __future__ import annotations

import numpy as np

from tablesync.llm.words import SPACED_WORD, Texts, per_text, split

NAMES = [
    "log_words", "letters", "upper", "digits", "signs", "commas", "stops", "bangs", "bars", "other_ascii", "outside_ascii",
    "word_length", "distinct_words", "same_as_before", "repeated_pairs", "words_per_line", "odd_word_ends", "upper_words",
]


def _classes() -> np.ndarray:
    """For each byte value, the measures it counts for."""
    table = np.zeros((256, 9))
    groups = [
        [*range(65, 91), *range(97, 123), *range(128, 256)], range(65, 91), range(48, 58), b"#*$%&<>@^~=+_{}[]\\",
        b",", b".", b"!?", b"|", b"-'\"();:/`",
    ]
    for i, g in enumerate(groups):
        table[list(g), i] = 1
    return table


_CLASSES = _classes()


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which values stood earlier in the same text."""
    own = hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first = np.unique(own, return_index=True)
    again = np.ones(len(own), bool)
    again[first] = False
    return again


def measures(texts: Texts) -> np.ndarray:
    """A row of NAMES for each text; all are 0 for a text without words."""
    n, data, bounds = len(texts), texts.data, texts.bounds
    bytes_of = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(bounds, bounds[1:])]) if n else np.zeros((0, 256))
    total = np.maximum(np.diff(bounds), 1)[:, None]
    shares = (bytes_of @ _CLASSES) / total
    outside = bytes_of[:, 128:].sum(axis=1) / total[:, 0]
    words = split(texts, SPACED_WORD, lower=False)
    count = words.counts
    owner, some = words.owner(), np.maximum(count, 1)
    same = np.zeros(len(owner), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    pairs = np.zeros(len(owner), bool)
    if len(owner) > 1:
        at = np.flatnonzero(owner[1:] == owner[:-1])
        pairs[at] = _repeated(words.hashes[at] * np.uint64(3) + words.hashes[at + 1], owner[at])
    last = data[words.ends - 1] if len(owner) else np.zeros(0, np.uint8)
    second = data[np.minimum(words.starts + 1, len(data) - 1)] if len(owner) else last
    columns = [
        np.log1p(count), *shares.T, outside,
        _sums(words.ends - words.starts, words.bounds) / some,
        1 - per_text(_repeated(words.hashes, owner), words.bounds) / some,
        per_text(same, words.bounds) / some,
        per_text(pairs, words.bounds) / some,
        np.minimum(count / (bytes_of[:, 10] + 1), 200),
        per_text(np.isin(last, np.frombuffer(b"#*$%&|<>!@^~=+_", np.uint8)), words.bounds) / some,
        per_text((second >= 65) & (second <= 90), words.bounds) / some,
    ]
    return np.where(count[:, None] > 0, np.stack(columns, axis=1), 0.0)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
