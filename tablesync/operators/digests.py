"""Comparing the keys of two sides by digests of key groups.

Two sides that agree nearly everywhere need not be compared key by key: each side is summed up
in one small row per group of keys, and only groups whose rows differ are opened.  Digests can
be kept, so a side that has not changed need not be read again to be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.joins import Measured

#: Keys that share a group, about; an opened group costs this many keys a side.
KEYS_PER_GROUP = 1_000


def group_count(keys: int, keys_per_group: int = KEYS_PER_GROUP) -> int:
    return max(1, -(-keys // keys_per_group))


def in_groups(keys: DataFrame, groups: int, key: str = "id") -> DataFrame:
    """keys with their group, which depends on the key and the number of groups alone."""
    return keys.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(groups)))


def key_digests(keys: DataFrame, groups: int, key: str = "id") -> DataFrame:
    """One row per group that holds keys: their number and two sums of their hashes.

    Neither repeated keys nor their order change a digest.  Sums are taken bit by bit (exclusive
    or), so they cannot overflow.
    """
    distinct = in_groups(keys.select(key).where(F.col(key).isNotNull()).distinct(), groups, key)
    # A group is one hash's remainder, so the second hash is of other text.
    return distinct.groupBy("key_group").agg(
        F.count(F.lit(1)).alias("keys"),
        F.bit_xor(F.xxhash64(key)).alias("digest_1"),
        F.bit_xor(F.xxhash64(F.concat(F.lit("/"), F.reverse(key)))).alias("digest_2"),
    )


def differing_groups(source: DataFrame, target: DataFrame) -> DataFrame:
    """Groups whose digests differ, or that only one side has."""
    row = F.struct("keys", "digest_1", "digest_2")
    both = source.select("key_group", row.alias("s")).join(target.select("key_group", row.alias("t")), "key_group", "full_outer")
    return both.where(~F.col("s").eqNullSafe(F.col("t"))).select("key_group")


def one_sided_keys(source: DataFrame, target: DataFrame, opened: Measured, groups: int, key: str = "id") -> DataFrame:
    """Keys of the opened groups that one side lacks, with the side that has them ('source' or 'target').

    Keys of other groups are dropped where they are read, before any shuffle, as long as the opened
    groups are few enough to be broadcast.
    """
    sides = [
        in_groups(df.select(key).where(F.col(key).isNotNull()), groups, key).join(opened.side(), "key_group", "left_semi").select(key, F.lit(side).alias("side"))
        for df, side in ((source, "source"), (target, "target"))
    ]
    found = sides[0].unionByName(sides[1]).groupBy(key).agg(F.min("side").alias("side"), F.max("side").alias("_other"))
    return found.where(F.col("side") == F.col("_other")).drop("_other")
