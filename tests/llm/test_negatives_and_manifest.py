"""Hard negatives and the Merkle manifest against plain loops, on small made-up tables."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import hard_negatives, merkle


def plain_negatives(rows):
    own = [(i, k, label, [math.floor(256 * x) for x in v]) for i, (k, v, label) in enumerate(rows)
           if k is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, k, label, v in own:
        if k % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), m, j, other) for j, m, other, w in own if j != i)
        for ps, positive, *_ in [s for s in scored if s[3] == label][:5]:
            found = [(-ns, m) for ns, m, _, other in scored if other != label and 80 * -ps <= 100 * -ns <= 100 * -ps][:5]
            out += [(k, positive, n + 1, m, -ps, ns) for n, (ns, m) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(50_000, 1000, 2048), (37, 7, 16)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, blocks):
    for name, value in zip(("ROW_BLOCK", "ANCHOR_BLOCK", "CHUNK"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.3, 0.7, 2.0]) for _ in range(6)], rng.randint(0, 3)) for i in range(300)]
    rows += [(1000 + i, [0.5] * 6, i % 2) for i in range(60)]
    rows += [(3, None, 1), (10, [None] * 6, 1), (20, [float("nan")] * 6, 1), (30, [float("inf")] * 6, 2), (40, [1.0] * 6, None), (None, [1.0] * 6, 1), rows[1], (50, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string").repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives([(k, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for k, v, label in rows])
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_are_exact_at_any_size():
    rng = np.random.default_rng(2)
    for size in (3, 300, 10**6):
        a, b = rng.integers(-size, size + 1, (40, 96)), rng.integers(-size, size + 1, (30, 96))
        assert (hard_negatives.exact_scores(a, b, hard_negatives.moduli(96, 96 * size * size)) == a @ b.T).all()
    with pytest.raises(ValueError):
        hard_negatives.moduli(1 << 22, 1 << 60)


def h(text):
    return sha256(text.encode()).hexdigest()


def plain_proofs(rows):
    """Key, leaf, subroot, root, proof and folded root of (key, group, leaf, found)."""

    def climb(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([h("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
        return levels

    def way(levels, i):
        for level in levels[:-1]:
            run = i // 8 * 8
            yield "".join(level[run:i]), "".join(level[i + 1 : run + 8])
            i //= 8

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([r[2] for r in groups[g]]) for g in names}
    top = climb([trees[g][-1][0] for g in names])
    out = []
    for n, g in enumerate(names):
        for i, (key, _, leaf, found) in enumerate(groups[g]):
            path = [*way(trees[g], i), *way(top, n)]
            for left, right in path:
                found = h(left + found + right)
            out.append((key, leaf, trees[g][-1][0], top[-1][0], h("".join(a + b for a, b in path)), found, found == top[-1][0]))
    return out


@pytest.mark.parametrize("depth", [4, 1])
def test_proofs_equal_a_plain_tree(spark, depth):
    """With superblocks of one level, trees of a few hundred leaves need several passes."""
    rng = random.Random(8)
    for rows in (
        [(i, rng.choice(["en", "en", "de", None, "", "é"]), h(f"a{i}"), h(f"a{i if i % 3 else -i}")) for i in range(600)] + [(7, "en", h("b"), h("b"))] * 2 + [(None, None, h("c"), h("c")), (5000, "single", h("d"), h("e"))],
        [(1, "en", h("only"), h("only"))],
        [(i, f"g{i}", h(str(i)), h(str(i))) for i in range(70)],
    ):
        table = spark.createDataFrame(rows, "doc_id long, `group` string, leaf string, found string").repartition(4)
        found = [tuple(r) for r in merkle.proofs(table, depth=depth).collect()]
        assert sorted(found, key=str) == sorted(plain_proofs(rows), key=str)
    assert merkle.proofs(table.limit(0)).count() == 0


def test_leaves_tell_nulls_lengths_and_bytes_apart(spark):
    rows = [(None, "a"), ("", "a"), ("é", None), ("-", "1:a")]
    found = spark.createDataFrame(rows, "x string, y string").select(merkle.leaf_hash(F.col("x"), F.col("y"))).collect()
    assert [r[0] for r in found] == [h("-1:a"), h("0:1:a"), h("2:é-"), h("1:-3:1:a")]
