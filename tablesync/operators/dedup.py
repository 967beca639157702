"""Deduplication: latest record per key, duplicate audits and duplicate repair.

Keys can be very hot (one source record may hold a large share of all changes).
Choosing one row per key is a ``row_number() == 1`` filter, which Spark plans as a
group limit on both sides of the shuffle, and collapsing duplicates is a per-key
aggregate with map-side combine; either way a hot key reaches its final task as at
most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.joins import Measured


def top_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order``; all columns returned unchanged.

    ``row_number() == 1`` over a key window plans as a group limit applied before
    the shuffle as well as after it, so every map task sends at most one row per
    key: a hot key never arrives at one task as a whole group.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(
    df: DataFrame,
    key: str = "id",
    time_col: str = "modified_at",
    arrival: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """Most recently modified record per key; ties go to the earliest arrival.

    A record without a time ranks below any record with one.  ``arrival`` lists
    columns where a smaller value arrived earlier.  Rows equal in all of these are
    copies of one landed record, so any of them may be kept.
    """
    order = [F.col(time_col).desc_nulls_last()] + [F.col(a).asc_nulls_last() for a in arrival]
    return top_per_key(df, key, order)


def keep_latest_synced(df: DataFrame, key: str = "id") -> DataFrame:
    """One whole stored row per key: greatest ``synced_at``, then the other columns in
    table order, each greatest first with nulls lowest."""
    order = ["synced_at"] + [c for c in df.columns if c not in (key, "synced_at")]
    return top_per_key(df, key, [F.col(c).desc_nulls_last() for c in order])


def duplicate_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys with more than one row and their row counts (shuffles only the key)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def collapse_all(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key, each column the maximum of its rows, independently.

    Text compares by code point, booleans with true above false, nulls ignored; the
    result can combine values from different rows.
    """
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in cols]).select(*df.columns)


def collapse_duplicates(
    df: DataFrame,
    key: str = "id",
    duplicates: Measured | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Collapse only the keys that have several rows; other rows pass unchanged.

    Finding duplicates shuffles the key column alone.  With no duplicates the input
    is returned as it is; otherwise only rows of duplicated keys are aggregated, and
    the duplicate key set is broadcast when its measured size allows.
    """
    if duplicates is None:
        duplicates = Measured(duplicate_counts(df, key).select(key))
    # ``duplicates`` holds exactly one column, the key.
    if duplicates.rows == 0:
        return df
    dup = duplicates.side(max_broadcast_rows)
    single = df.join(dup, key, "left_anti")
    merged = collapse_all(df.join(dup, key, "left_semi"), key)
    return single.unionByName(merged)


def census(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: total_rows, distinct_ids and their difference, tombstones included."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(F.col(key)).alias("distinct_ids")
    ).withColumn("duplicates", F.col("total_rows") - F.col("distinct_ids"))
