"""Merging change batches into an entity table.

The table is plain Parquet, so an upsert computes the table's next contents with
joins instead of updating rows in place.  Two physical strategies give identical
results and are chosen by the measured size of the batch:

* **small batch** (the usual incremental run): the batch is broadcast, the table
  streams through a broadcast left join once, and new keys are found with a scan of
  the table's key column only.  The table is never shuffled.
* **large batch** (first loads, catch-ups): one full outer join on the key, which
  shuffles both sides once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.timestamps import ntz_literal
from tablesync.operators.joins import Measured, fits
from tablesync.spec import ObjectSpec


def _null_ntz() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def stamp_audit_columns(batch: DataFrame, spec: ObjectSpec, run_ts: dt.datetime) -> DataFrame:
    """Entity-shaped rows for a batch: its values, ``synced_at`` = the run time, not deleted.

    One run time per run, so every row carries the same ``synced_at``.
    """
    return batch.select(
        F.col(spec.key),
        *[F.col(c) for c in spec.value_columns],
        ntz_literal(run_ts).alias("synced_at"),
        F.lit(False).alias("is_deleted"),
        _null_ntz().alias("deleted_at"),
    )


def _batch_side(batch: DataFrame, spec: ObjectSpec) -> DataFrame:
    return batch.select(
        F.col(spec.key), F.lit(True).alias("_b_in"), *[F.col(c).alias(f"_b_{c}") for c in spec.value_columns]
    )


def _newest_stored(target: DataFrame, spec: ObjectSpec, keys: DataFrame | None) -> DataFrame:
    """Greatest stored ``modified_at`` per key (optionally only for ``keys``)."""
    t = target if keys is None else target.join(keys, spec.key, "left_semi")
    return t.groupBy(spec.key).agg(F.max("modified_at").alias("_stored_max"))


def _apply_flag(only_if_newer: bool) -> Column:
    if not only_if_newer:
        return F.col("_b_in").isNotNull()
    newer = F.col("_b_modified_at").isNotNull() & (
        F.col("_stored_max").isNull() | (F.col("_stored_max") < F.col("_b_modified_at"))
    )
    return F.col("_b_in").isNotNull() & newer


def _merged_row(spec: ObjectSpec, run_ts: dt.datetime, apply: Column, is_new: Column) -> list[Column]:
    cols = [F.col(spec.key)]
    for c in spec.value_columns:
        cols.append(F.when(is_new | apply, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
    cols.append(F.when(is_new | apply, ntz_literal(run_ts)).otherwise(F.col("synced_at")).alias("synced_at"))
    cols.append(F.when(is_new, F.lit(False)).otherwise(F.col("is_deleted")).alias("is_deleted"))
    cols.append(F.when(is_new, _null_ntz()).otherwise(F.col("deleted_at")).alias("deleted_at"))
    return cols


def _inserted_row(b: DataFrame, spec: ObjectSpec, run_ts: dt.datetime) -> DataFrame:
    return stamp_audit_columns(
        b.select(spec.key, *[F.col(f"_b_{c}").alias(c) for c in spec.value_columns]), spec, run_ts
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    spec: ObjectSpec,
    run_ts: dt.datetime,
    only_if_newer: bool = False,
    measured_batch: Measured | None = None,
    max_broadcast_rows: int | None = None,
    present: Measured | None = None,
    mark_inserted: bool = False,
) -> DataFrame:
    """Merge a batch with one row per key into the table.

    Every table row whose key is in the batch, duplicates included, takes all of the
    batch's values (nulls overwrite) and ``synced_at`` = run time, keeping its delete
    columns, so a tombstone stays deleted.  Batch keys without a row are inserted as
    not deleted.  Other rows are unchanged.

    With ``only_if_newer`` a key's rows are overwritten only when the batch time is
    non-null and later than the greatest stored ``modified_at`` of that key (or that
    is null); new keys are inserted either way.

    ``present`` may give the batch keys that already have a row, when the caller
    has measured them.  With ``mark_inserted`` a last column ``_inserted`` is true on
    the rows of new keys, so callers can count inserts in an aggregate they run anyway.
    """
    target = target.select(*spec.columns)
    if measured_batch is None:
        measured_batch = Measured(batch)
    rows = measured_batch.rows
    b = _batch_side(batch, spec)
    if fits(batch, rows, max_broadcast_rows):
        keys = batch.select(spec.key)
        if only_if_newer:
            b = b.join(_newest_stored(target, spec, F.broadcast(keys)), spec.key, "left")
        joined = target.join(F.broadcast(b), spec.key, "left")
        updated = joined.select(*_merged_row(spec, run_ts, _apply_flag(only_if_newer), F.lit(False)))
        if present is None:
            present = Measured(target.select(spec.key).join(F.broadcast(keys), spec.key, "left_semi").distinct(), rows)
        # ``present`` is a subset of the measured batch keys, so its size is bounded.
        new = b.join(F.broadcast(present.df), spec.key, "left_anti")
        inserted = _inserted_row(new, spec, run_ts)
        if mark_inserted:
            updated = updated.withColumn("_inserted", F.lit(False))
            inserted = inserted.withColumn("_inserted", F.lit(True))
        return updated.unionByName(inserted)
    if only_if_newer:
        b = b.join(_newest_stored(target, spec, None), spec.key, "left")
    joined = target.withColumn("_t_in", F.lit(True)).join(b, spec.key, "full_outer")
    is_new = F.col("_t_in").isNull()
    extra = [is_new.alias("_inserted")] if mark_inserted else []
    return joined.select(*_merged_row(spec, run_ts, _apply_flag(only_if_newer), is_new), *extra)


def insert_missing(
    target: DataFrame,
    records: DataFrame,
    spec: ObjectSpec,
    run_ts: dt.datetime,
    max_broadcast_rows: int | None = None,
) -> tuple[Measured, Measured]:
    """Rows to insert for keys the table lacks entirely (a tombstone counts as present).

    ``records`` holds one source record per key.  Returns the stamped rows to insert
    and the keys asked for, both persisted and measured.
    """
    keys = Measured(records.select(spec.key))
    if keys.small(max_broadcast_rows):
        present = target.select(spec.key).join(keys.side(max_broadcast_rows), spec.key, "left_semi").distinct()
        # ``present`` is a subset of the measured keys, so it is bounded as well.
        fresh = records.join(F.broadcast(present), spec.key, "left_anti")
    else:
        fresh = records.join(target.select(spec.key), spec.key, "left_anti")
    return Measured(stamp_audit_columns(fresh, spec, run_ts)), keys


def over_width(spec: ObjectSpec) -> Column:
    """Array of the names of columns whose text is longer than its declared width."""
    checks = [
        F.when(F.char_length(F.col(c)) > spec.width(c), F.lit(c))
        for c in (spec.key,) + spec.text_columns
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def stage_batch(batch: DataFrame, spec: ObjectSpec, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Shape a deduplicated batch like the target; set aside rows over a declared width.

    Returns ``(staged, rejected)``: staged rows in table column order and types with
    the audit columns stamped; rejected rows keep their values (nothing is truncated)
    with ``over_width``, the names of the columns that do not fit.
    """
    checked = batch.withColumn("_over", over_width(spec))
    staged = stamp_audit_columns(checked.where(F.size("_over") == 0), spec, run_ts)
    rejected = checked.where(F.size("_over") > 0).select(
        spec.key, *spec.value_columns, F.col("_over").alias("over_width")
    )
    return staged, rejected
