"""A Merkle manifest: one hash that vouches for every row of a dataset, with a proof for each row.

The rows of a group, in order of their keys, are the leaves of a tree in which every eight
neighbours are hashed into one; the groups' roots are the leaves of one more such tree.  Trees are
cut into superblocks of 4096 neighbours, which are four levels deep.  One pass up reduces each superblock to its top node, and
few nodes are left after it.  On the way down the nodes of a superblock meet, in one cogrouped
exchange, the one path that leads from its top to the root; what is missing of each row's proof lies
inside the superblock.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.storage import written
from tablesync.operators.joins import Measured

ARITY, DEPTH = 8, 4


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(*values: Column) -> Column:
    """One hash over some values: each as its length in bytes, a colon and its text, or a dash if null."""

    def named(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(named, values)), 256)


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """leaves with their place in their tree, from 0, and the number of leaves there.

    Rows are sorted by ranges, so a tree of any size is spread over tasks; only the number of rows
    in each range is added up over them.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "ordered-leaves")
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = written(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "ranges")
    return ranged.join(Measured(parts, parts.count()).side(), ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _levels(digests: list[str], size: int, depth: int) -> list[list[str]]:
    """A superblock's nodes level by level, up to its top; size is the number of nodes in the whole tree."""
    levels = [digests]
    while len(levels) <= depth and (size > ARITY**depth or len(levels[-1]) > 1):
        own = levels[-1]
        levels.append([hashed("".join(own[i : i + ARITY])) for i in range(0, len(own), ARITY)])
    return levels


def _block(depth: int) -> Column:
    return F.floor(F.col("place") / ARITY**depth).cast("long").alias("block")


def _reduced(nodes: DataFrame, depth: int) -> DataFrame:
    """The top node of each superblock, placed in a tree of these nodes."""

    def reduce(own: pd.DataFrame) -> pd.DataFrame:
        own, size = own.sort_values("place"), int(own["size"].iloc[0])
        top = _levels(own["digest"].tolist(), size, depth)[-1][0]
        return pd.DataFrame({"tree": own["tree"].iloc[:1], "digest": [top], "size": [-(-size // ARITY**depth)], "place": own["block"].iloc[:1]})

    return nodes.select("tree", "digest", "size", "place", _block(depth)).groupBy("tree", "block").applyInPandas(reduce, "tree string, digest string, size long, place long")


def _paths(own: pd.DataFrame, outer: pd.DataFrame, depth: int) -> list[str]:
    """Each node's way to the root: the hashes left and right of it, level by level, from a superblock and the path above it."""
    levels = _levels(own["digest"].tolist(), int(own["size"].iloc[0]), depth)
    paths = [outer["path"].iloc[0]]
    for level in reversed(levels[:-1]):
        runs = ["".join(level[i : i + ARITY]) for i in range(0, len(level), ARITY)]
        width = len(level[0])
        above = [p and f";{p}" for p in paths]
        paths = [f"{runs[i // ARITY][: i % ARITY * width]}|{runs[i // ARITY][(i % ARITY + 1) * width :]}{above[i // ARITY]}" for i in range(len(level))]
    return paths


def folded(leaf: str, path: str) -> str:
    """The root that a leaf leads to along its path."""
    for level in path.split(";") if path else []:
        left, right = level.split("|")
        leaf = hashed(f"{left}{leaf}{right}")
    return leaf


def _climbed(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """leaves, the tops of their superblocks, the tops of those, and so on until each tree has one node."""
    steps = [leaves]
    while (steps[-1].agg(F.max("size")).first()[0] or 0) > 1:
        steps.append(written(_reduced(steps[-1], depth), "tree-nodes"))
    return steps


def _descended(steps: list[DataFrame | None], outer: DataFrame, depth: int) -> DataFrame:
    """The path of each superblock of steps[0], from the paths of the trees' roots: tree, place, subroot, root, path."""

    def descend(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        return pd.DataFrame({"tree": own["tree"], "place": own["place"], "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0], "path": _paths(own, above, depth)})

    for nodes in reversed(steps[1:-1]):
        own = nodes.select("*", _block(depth)).groupBy("tree", "block")
        outer = written(own.cogroup(outer.groupBy("tree", "place")).applyInPandas(descend, outer.schema), "paths")
    return outer


def proofs(rows: DataFrame, key: str = "doc_id", depth: int = DEPTH) -> DataFrame:
    """One row per row of a dataset: its leaf, both roots above it, its proof's hash, and whether a copy of it still fits.

    rows has a key, the group it belongs to (group), the hash of the row when the manifest was made
    (leaf) and the hash of the copy that is checked (found).  Groups follow each other by their UTF-8
    bytes and rows by their keys, null before all others; rows with equal keys are ordered by their
    leaves.  A group or dataset of one leaf has that leaf as its root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    # Sorting by ranges reads its input twice, and the rows behind the hashes may be long.
    leaves = written(rows.select(F.col(key).alias("key"), tree.alias("tree"), F.col("leaf").alias("digest"), "found"), "hashes")
    leaves = written(placed(leaves, "key", "digest", "found"), "leaves")
    steps = _climbed(leaves, depth)
    groups = steps[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    groups = written(placed(groups, "group"), "group-roots")
    upper = _climbed(groups, depth)
    top = upper[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.lit("").alias("path"))
    over = _descended([None, *upper], top, depth)
    named = groups.select("place", "group", "digest")
    outer = over.join(named, "place").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "path")
    outer = _descended(steps, written(outer, "paths"), depth)

    def finish(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        subroot, root = above["subroot"].iloc[0], above["root"].iloc[0]
        paths = _paths(own, above, depth)
        roots = [folded(leaf, path) for leaf, path in zip(own["found"], paths)]
        return pd.DataFrame({
            key: own["key"], "leaf": own["digest"], "subroot": subroot, "root": root,
            "proof_sha256": [hashed(p.replace(";", "").replace("|", "")) for p in paths], "folded_root": roots, "verified": [r == root for r in roots],
        })

    kind = dict(leaves.dtypes)["key"]
    own = leaves.select("*", _block(depth)).groupBy("tree", "block").cogroup(outer.groupBy("tree", "place"))
    return own.applyInPandas(finish, f"`{key}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
