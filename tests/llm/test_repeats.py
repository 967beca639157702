"""Repeated passages against a plain search, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablesync.llm import repeats


def plain_repeats(rows, length=50):
    """(key, bytes, removed spans, bytes left), by a table of every string's first document."""
    first: dict = {}
    texts = [(key, (text or "").encode()) for key, text in rows]
    order = [key if key is not None else 2**63 - 1 for key, _ in texts]
    for place, (_, data) in zip(order, texts):
        for i in range(len(data) - length + 1):
            own = data[i : i + length]
            first[own] = min(place, first.get(own, place))
    out = []
    for place, (key, data) in zip(order, texts):
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < place:
                gone[i + 1 : i + length + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        out.append((key, len(data), [tuple(map(int, e)) for e in edges.reshape(-1, 2)], bytes(np.frombuffer(data, np.uint8)[~gone[1:-1]])))
    return sorted(out, key=str)


def test_suffixes_and_common_prefixes_equal_a_sort():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) for _ in range(60)] + [b"ab" * 30] * 3 + [b"", b"\xff\x00"]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    order, rank = repeats.suffix_array(data, bounds)
    suffixes = sorted((t[i:], n, bounds[n] + i) for n, t in enumerate(texts) for i in range(len(t)))
    assert order.tolist() == [s[2] for s in suffixes] and (rank[order] == np.arange(len(data))).all()
    found = repeats.common_prefixes(data, bounds, order, rank, 5)
    for place, (one, two) in enumerate(zip(suffixes, suffixes[1:])):
        if len(two[0]) >= 5:
            same = next((i for i, (a, b) in enumerate(zip(one[0], two[0])) if a != b), min(len(one[0]), len(two[0])))
            assert found[place + 1] == same


@pytest.mark.parametrize("common", [100_000, 3])
def test_repeats_equal_a_plain_search(spark, common):
    """Passages of 49, 50 and more bytes at any place, whole copies, very common passages, and texts that repeat themselves."""
    rng = random.Random(3)

    def letters(n):
        return "".join(rng.choice("abcdefgh é中") for _ in range(n))

    passages = [letters(n) for n in (44, 49, 50, 51, 80, 400)]
    rows = [(i, letters(rng.randint(0, 90)) + "".join(rng.choice(passages) + letters(rng.choice([0, 1, 30])) for _ in range(rng.randint(0, 3))) + letters(5)) for i in rng.sample(range(1000), 120)]
    rows += [(2000 + i, passages[4] + letters(20)) for i in range(40)] + [(3000, "x" * 500), (3001, "x" * 60), (3001, "x" * 49), (3001, "x" * 60)]
    rows += [(rows[0][0], rows[0][1]), (None, passages[5]), (None, passages[5]), (5000, None), (5001, ""), (-4, passages[5][7:300])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, segment string, shard int").repartition(5)
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in repeats.without_repeats(docs, common=common).collect()]
    assert sorted(found, key=str) == plain_repeats(rows)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_only_text_that_different_pieces_share_is_sorted(monkeypatch):
    """Equal pieces are searched as one, and text that only one piece has is not sorted, on made-up letters."""
    rng = random.Random(5)
    letters = ["".join(rng.choice("abcd") for _ in range(n)).encode() for n in (300, 400, 500, 70)]
    texts = [letters[0]] * 30 + [letters[1] + letters[3], letters[3] + letters[2], letters[1] + letters[3], b"x" * 55, b"x" * 60, letters[0][:50]]
    owners = np.array(rng.sample(range(100), len(texts)))
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    sizes, sort = [], repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda data, bounds: sizes.append(len(data)) or sort(data, bounds))
    found = repeats.first_owners(data, bounds, owners, 50)
    for text, begin in zip(texts, bounds):
        for i in range(len(text) - 49):
            assert found[begin + i] == min(o for o, t in zip(owners, texts) if text[i : i + 50] in t)
    assert sizes == [2 * 50 + 2 * 70 + 55 + 60]
