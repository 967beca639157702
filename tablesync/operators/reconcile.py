"""Key reconciliation: compare the source's live keys with the table's active keys.

Key sets are never collected.  Differences are anti joins on the key column alone,
and the large sides (the snapshot and the table) are shuffled only as key columns.
Reconciliation compares keys only, so an update the feed missed for a key that is
present on both sides is healed only by ``repair_values`` (see ``missed_updates`` for an audit).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.timestamps import ntz_literal
from tablesync.operators.dedup import latest_per_key
from tablesync.operators.tombstones import is_active
from tablesync.spec import ObjectSpec


def source_keys(snapshot_records: DataFrame, key: str = "id") -> DataFrame:
    """Distinct live source keys."""
    return snapshot_records.select(key).distinct()


def active_keys(table: DataFrame, key: str = "id") -> DataFrame:
    """Distinct keys with at least one active row."""
    return table.where(is_active()).select(key).distinct()


def missing_keys(src_keys: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """Source keys without an active row; keys held only as tombstones are missing."""
    return src_keys.join(active_keys(table, key), key, "left_anti")


def vanished_keys(src_keys: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """Keys active in the table but absent from the source."""
    return active_keys(table, key).join(src_keys, key, "left_anti")


def lookup_by_keys(snapshot_records: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Source records for the given keys; every listing of a key is returned."""
    return snapshot_records.join(keys, key, "left_semi")


def latest_listing(snapshot_records: DataFrame, key: str = "id") -> DataFrame:
    """One source record per key: latest modified time, ties earliest listing."""
    return latest_per_key(snapshot_records, key, "modified_at", ("listed_at",))


def key_flags(table: DataFrame, snapshot_records: DataFrame, key: str = "id") -> DataFrame:
    """Per key, from both sides, shuffling key-sized columns only.

    Columns: key, ``rows`` (table rows, null when absent), ``has_active``, ``listed``,
    and ``inserted`` when the table marks freshly inserted rows in ``_inserted``.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.max(is_active()).alias("has_active")]
    extra = []
    if "_inserted" in table.columns:
        aggs.append(F.max("_inserted").alias("inserted"))
        extra = [F.coalesce("inserted", F.lit(False)).alias("inserted")]
    t = table.groupBy(key).agg(*aggs)
    s = source_keys(snapshot_records, key).withColumn("listed", F.lit(True))
    return t.join(s, key, "full_outer").select(
        key,
        "rows",
        *extra,
        F.coalesce("has_active", F.lit(False)).alias("has_active"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def reappeared_tombstones(table: DataFrame, snapshot_records: DataFrame, key: str = "id") -> DataFrame:
    """Keys held only as tombstones that are alive at the source again."""
    tomb = table.groupBy(key).agg(
        F.max(is_active()).alias("_any_active"), F.max("deleted_at").alias("deleted_at")
    ).where(~F.col("_any_active"))
    src = latest_listing(snapshot_records.join(tomb.select(key), key, "left_semi"), key)
    return tomb.join(src, key, "inner").select(key, "deleted_at", F.col("modified_at").alias("source_modified_at"))


def validate_counts(snapshot_records: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """One row: distinct source keys, active rows (rows, not keys), match and difference."""
    none = F.lit(None).cast("bigint")
    src = snapshot_records.agg(F.count_distinct(key).alias("source_count"), none.alias("target_count"))
    tgt = table.agg(none.alias("source_count"), F.count_if(is_active()).alias("target_count"))
    both = src.unionByName(tgt).agg(
        F.max("source_count").alias("source_count"), F.max("target_count").alias("target_count")
    )
    return both.select(
        "source_count",
        "target_count",
        (F.col("source_count") == F.col("target_count")).alias("counts_match"),
        (F.col("source_count") - F.col("target_count")).alias("difference"),
    )


def repair_values(table: DataFrame, listing: DataFrame, spec: ObjectSpec, run_ts: dt.datetime) -> DataFrame:
    """The table made equal to the full source listing, by value.

    Both have one row per key.  A listed key takes the source's values, even older ones, unless its
    row is active and has them already; such rows keep their ``synced_at``.  Active rows that are not
    listed become tombstones.  A second run changes nothing.  Both sides are shuffled once.
    """
    values = spec.value_columns
    src = listing.select(spec.key, F.struct(*values).alias("_source"))
    both = table.withColumn("_stored", F.lit(True)).join(src, spec.key, "full_outer")
    listed, stored = F.col("_source").isNotNull(), F.col("_stored").isNotNull()
    same = stored & is_active() & F.struct(*values).eqNullSafe(F.col("_source"))
    taken, gone = listed & ~same, ~listed & is_active()
    run, none = ntz_literal(run_ts), F.lit(None).cast("timestamp_ntz")
    return both.select(
        spec.key,
        *(F.when(taken, F.col("_source")[c]).otherwise(F.col(c)).alias(c) for c in values),
        F.when(taken, run).otherwise(F.col("synced_at")).alias("synced_at"),
        F.when(taken, False).when(gone, True).otherwise(F.col("is_deleted")).alias("is_deleted"),
        F.when(taken, none).when(gone, run).otherwise(F.col("deleted_at")).alias("deleted_at"),
    )


def stale_causes(listing: DataFrame, table: DataFrame, changes: DataFrame, watermark: dt.datetime | None, key: str = "id") -> DataFrame:
    """Listed records whose stored modified time is not the source's, and why.

    'no_time': the source gives none; 'pending': the change landed and the next scan reads it;
    'skipped': it landed, but the watermark is past it; 'unreadable': it may be among landed changes
    whose time cannot be read; 'not_landed': the feed never had it.  Landed changes are reduced to
    one row per key and time before they are joined on both, so a record with very many changes
    does not meet its own in one task.
    """
    source = listing.groupBy(key).agg(F.max("modified_at").alias("source_modified_at"))
    stored = table.groupBy(key).agg(F.max("modified_at").alias("target_modified_at"))
    current = F.coalesce(F.col("source_modified_at") == F.col("target_modified_at"), F.lit(False))
    stale = source.join(stored, key, "left").where(~current)
    landed = changes.groupBy(key, F.col("modified_at").alias("source_modified_at")).agg(F.min("landed_at").alias("first_landed_at"))
    unread = changes.where("modified_at IS NULL").select(key, F.lit(True).alias("_unread")).distinct()
    found = stale.join(landed.where("source_modified_at IS NOT NULL"), [key, "source_modified_at"], "left").join(unread, key, "left")
    ahead = F.lit(True) if watermark is None else F.col("source_modified_at") >= ntz_literal(watermark)
    has_landed = F.col("first_landed_at").isNotNull()
    cause = F.when(F.col("source_modified_at").isNull(), "no_time").when(has_landed & ahead, "pending").when(has_landed, "skipped")
    cause = cause.when(F.col("_unread"), "unreadable").otherwise("not_landed")
    return found.select(key, "source_modified_at", "target_modified_at", "first_landed_at", cause.alias("cause"))
