"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def numbered(df: DataFrame, group: list[str], order: list[str], name: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """df with a number from 0 for each row of a group.

    One window over a group would sort a group with a third of all rows in one task.  Rows
    are therefore dealt into buckets by a hash of the order columns and numbered there; a
    bucket begins after the rows of the group's earlier buckets, which only needs the
    bucket's counts.  The order columns must tell apart all rows that are not equal, and
    group columns hold no nulls.  df is read three times, so it should be a written table.
    """
    buckets = max(1, -(-df.count() // rows_per_bucket))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*group, "_bucket"]
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys).agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return dealt.withColumn("_own", own).join(offsets, keys).withColumn(name, (F.col("_before") + F.col("_own") - 1).cast("long")).drop("_bucket", "_own", "_before")
