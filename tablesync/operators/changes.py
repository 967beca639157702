"""The difference between two states of an entity table, as rows that other copies can apply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.joins import Measured
from tablesync.operators.tombstones import is_active


def change_set(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """New rows of the keys whose rows changed, with what changed.

    ``new`` has one row per key and no key fewer than ``old``, which may hold several rows of one.
    ``change`` is 'insert', 'delete' (an active row became a tombstone) or 'update'; ``old_rows``
    counts the rows that the new one replaces; ``differing`` names the columns that differ from the
    old rows' greatest values: null for an insert, empty when only surplus copies went.
    """
    columns = [c for c in new.columns if c != key]
    before = old.groupBy(key).agg(
        F.count(F.lit(1)).alias("old_rows"), F.max(is_active()).alias("_was_active"), F.struct(*(F.max(c).alias(c) for c in columns)).alias("_old")
    )
    both = new.join(before, key, "left").withColumn("old_rows", F.coalesce("old_rows", F.lit(0).cast("bigint")))
    names = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in new.columns if c != key)))
    found = both.withColumn("differing", F.when(F.col("old_rows") > 0, names))
    kind = F.when(F.col("old_rows") == 0, "insert").when(F.col("_was_active") & ~is_active(), "delete").otherwise("update")
    changed = (F.col("old_rows") != 1) | (F.size("differing") > 0)
    return found.where(changed).select(*new.columns, kind.alias("change"), "old_rows", "differing")


def apply_changes(old: DataFrame, changes: Measured, key: str = "id") -> DataFrame:
    """The new state of a table, from its old state and a change set alone."""
    side = changes.df.select(key)
    kept = old.join(F.broadcast(side) if changes.small() else side, key, "left_anti")
    return kept.unionByName(changes.df.select(*old.columns))
