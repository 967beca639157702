"""Soft deletes: flags, views, restores and retention of tombstones.

A row is *active* when ``is_deleted`` is false **or null**; a null flag predates the
column's default.  The documented view ``active_view`` is the one exception: it keeps
only rows whose flag is exactly false.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.timestamps import ntz_literal
from tablesync.operators.joins import Measured


def is_active() -> Column:
    """False or null flag: the row is current."""
    return ~F.col("is_deleted").eqNullSafe(True)


def active_rows(df: DataFrame) -> DataFrame:
    return df.where(is_active())


def deleted_rows(df: DataFrame) -> DataFrame:
    """Tombstones, whatever their deletion time (null included)."""
    return df.where(F.col("is_deleted").eqNullSafe(True))


def status_label(df: DataFrame) -> DataFrame:
    """Every row plus ``status``: 'Deleted' for a true flag, otherwise 'Active'."""
    return df.withColumn(
        "status", F.when(F.col("is_deleted").eqNullSafe(True), F.lit("Deleted")).otherwise(F.lit("Active"))
    )


def active_view(df: DataFrame, name: str | None = None) -> DataFrame:
    """Rows whose flag is exactly false; registered as a temporary view when named."""
    view = df.where(F.col("is_deleted").eqNullSafe(False))
    if name:
        view.createOrReplaceTempView(name)
    return view


def _flag(df: DataFrame, hit: Column, run_ts: dt.datetime) -> DataFrame:
    cols = []
    for c in df.columns:
        if c == "is_deleted":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "deleted_at":
            cols.append(F.when(hit, ntz_literal(run_ts)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def _mark(df: DataFrame, keys: Measured, key: str, max_broadcast_rows: int | None) -> DataFrame:
    """``df`` with ``_hit`` true for rows whose key is in ``keys``."""
    marked = keys.df.select(key, F.lit(True).alias("_hit"))
    if keys.small(max_broadcast_rows):
        marked = F.broadcast(marked)
    return df.join(marked, key, "left")


def soft_delete(
    df: DataFrame, keys: Measured, run_ts: dt.datetime, key: str = "id", max_broadcast_rows: int | None = None
) -> DataFrame:
    """Flag every row whose key is in ``keys`` (already deleted copies too) and stamp
    ``deleted_at`` with the run time; other columns and rows are unchanged."""
    if keys.rows == 0:
        return df
    cols = df.columns
    marked = _mark(df, keys, key, max_broadcast_rows)
    return _flag(marked, F.col("_hit").isNotNull(), run_ts).select(*cols)


def _counted(keys: DataFrame) -> Measured:
    """A key set with its rows counted but nothing persisted: reading keys twice is cheap."""
    return Measured(keys, keys.count())


def soft_delete_not_in(
    df: DataFrame, source_keys: DataFrame, run_ts: dt.datetime, key: str = "id", max_broadcast_rows: int | None = None
) -> DataFrame:
    """Flag every row whose key is absent from the source, restamping old tombstones.

    Written as an anti join to the source keys, not SQL ``NOT IN``, which matches nothing
    as soon as the key list holds a null.  Rows without a key are absent too.  Only keys
    are shuffled to find the absent ones; the table itself meets them in a broadcast when
    their count allows.
    """
    cols = df.columns
    absent = df.select(key).where(F.col(key).isNotNull()).distinct().join(source_keys.select(key), key, "left_anti")
    marked = _mark(df, _counted(absent), key, max_broadcast_rows)
    return _flag(marked, F.col("_hit").isNotNull() | F.col(key).isNull(), run_ts).select(*cols)


def restore_deleted(
    df: DataFrame, source_keys: DataFrame, key: str = "id", max_broadcast_rows: int | None = None
) -> DataFrame:
    """Undelete tombstones whose key is alive at the source: clear flag and time."""
    alive = deleted_rows(df).select(key).distinct().join(source_keys.select(key), key, "left_semi")
    joined = _mark(df, _counted(alive), key, max_broadcast_rows)
    back = F.col("is_deleted").eqNullSafe(True) & F.col("_hit").isNotNull()
    out = []
    for c in df.columns:
        if c == "is_deleted":
            out.append(F.when(back, F.lit(False)).otherwise(F.col(c)).alias(c))
        elif c == "deleted_at":
            out.append(F.when(back, F.lit(None).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def retention_cutoff(run_ts: dt.datetime, years: int = 1) -> Column:
    """The run time minus whole years."""
    return F.timestamp_add("YEAR", F.lit(-years), ntz_literal(run_ts))


def expired(run_ts: dt.datetime, years: int = 1) -> Column:
    """Tombstones deleted strictly before the cutoff; a null time never expires."""
    return F.col("is_deleted").eqNullSafe(True) & (F.col("deleted_at") < retention_cutoff(run_ts, years))


def expired_tombstones(df: DataFrame, run_ts: dt.datetime, years: int = 1) -> DataFrame:
    return df.where(expired(run_ts, years))


def purge_tombstones(df: DataFrame, run_ts: dt.datetime, years: int = 1) -> DataFrame:
    """The live table without expired tombstones (null comparisons keep the row)."""
    return df.where(~expired(run_ts, years).eqNullSafe(True))


def deletions_by_month(df: DataFrame, count_name: str = "contacts_deleted") -> DataFrame:
    """Tombstones per calendar month of deletion; null times form one null month."""
    month = F.make_timestamp_ntz(
        F.year("deleted_at"), F.month("deleted_at"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    return deleted_rows(df).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias(count_name))


def deletion_audit(df: DataFrame, key: str = "id", columns: tuple[str, ...] = ("email", "firstname", "lastname")) -> DataFrame:
    """Deleted rows with their names and detection time, newest deletion first."""
    return deleted_rows(df).select(key, *columns, "deleted_at").orderBy(
        F.col("deleted_at").desc_nulls_last(),
        F.col(key).asc(),
        *[F.col(c).asc_nulls_last() for c in columns],
    )


def status_counts(df: DataFrame) -> DataFrame:
    """One row: rows flagged false, null, true, and in total (rows, not ids)."""
    flag = F.col("is_deleted")
    return df.agg(
        F.count_if(flag.eqNullSafe(False)).alias("active_rows"),
        F.count_if(flag.isNull()).alias("null_flag_rows"),
        F.count_if(flag.eqNullSafe(True)).alias("deleted_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
