"""Placement of rows in shards by a weighted hash tree of regions, racks and shards.

At each level every child makes a draw from the hash of the row's key and the child's name,
scaled by the child's weight (the sum of the shards below it), and the least draw wins.  A
child therefore receives keys in proportion to its weight.  When a weight changes, the draws
of all other children stay as they were, so keys move only into or out of the subtree whose
weight changed.  A shard added in a region of its own takes keys only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: region name -> rack name -> shard number -> weight
Topology = dict[str, dict[str, dict[int, float]]]


def topology(shards: int, regions: int = 2, racks: int = 2, planned: int = 8) -> Topology:
    """The planned shards spread evenly over regions and racks; each shard beyond them has its own region."""
    tree: Topology = {}
    per_region = -(-planned // regions)
    per_rack = -(-per_region // racks)
    for s in range(shards):
        region = f"region{s // per_region}" if s < planned else f"added{s}"
        rack = f"rack{s % per_region // per_rack}" if s < planned else "rack0"
        tree.setdefault(region, {}).setdefault(rack, {})[s] = 1.0
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _descend(key: Column, node: dict, path: str) -> Column:
    """The number of the shard below node that the key comes to."""
    children = [(name, below) for name, below in node.items() if _weight(below) > 0]
    if not children:
        raise ValueError(f"no weight below {path or 'the root'}")

    def result(name, below) -> Column:
        return _descend(key, below, f"{path}/{name}") if isinstance(below, dict) else F.lit(int(name))

    if len(children) == 1:
        return result(*children[0])
    # The upper 53 bits of the hash as a number between 0 and 1; -ln of it is an exponential draw.
    uniform = [(F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53)) for name, _ in children]
    draws = [F.struct((-F.log(u) / F.lit(_weight(below))).alias("draw"), F.lit(i).alias("child")) for i, (u, (_, below)) in enumerate(zip(uniform, children))]
    chosen = F.array_min(F.array(*draws))["child"]
    return F.element_at(F.transform(F.array(chosen), lambda c: _pick(c, [result(*x) for x in children])), 1)


def _pick(chosen: Column, results: list[Column]) -> Column:
    """Only the winning child's branch is evaluated."""
    out = F.when(chosen == 0, results[0])
    for i, r in enumerate(results[1:], 1):
        out = out.when(chosen == i, r)
    return out


def with_shard(df: DataFrame, key: str, tree: Topology, name: str = "shard") -> DataFrame:
    """df with the shard of each row.  Equal keys share a shard; so do all rows without a key."""
    return df.withColumn(name, _descend(df[key], tree, "").cast("int"))
