"""Sync runs: keep an entity table in step with the source.

One run of one object is:

    read rows changed since the watermark -> keep the latest per key -> upsert
    -> (reconciling runs) recover keys the feed missed, soft-delete vanished keys
    -> collapse duplicate keys -> write the table -> save state
    -> fail when the validated counts differ

Three kinds of run share the steps:

* ``initial`` (no watermark): the full source listing, one row per key, is upserted
  and counts are validated.  No recovery and no soft delete.
* ``incremental``: changes since the watermark are upserted, duplicates collapsed
  and the cadence counter advanced.  No validation.
* ``reconcile``: the incremental steps plus recovery of missing keys, soft deletes
  of vanished keys and count validation; the counter is reset.

Everything up to the table write is one lazy plan.  Only small measured sets (the
change batch, key differences, duplicate keys) are counted before the write; their
counts choose broadcast or shuffle joins.  The entity table itself is shuffled only
as a key column, except where a large batch makes a full outer join the cheaper
plan.  State is written after the table, so a run that stops in between leaves the
previous state current, and the run can be repeated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.timestamps import ntz_literal
from tablesync.operators.dedup import collapse_duplicates, latest_per_key
from tablesync.operators.joins import Measured
from tablesync.operators.merge import stamp_audit_columns, upsert
from tablesync.operators.reconcile import key_flags, latest_listing
from tablesync.operators.state import (
    OUTCOME_SCHEMA,
    advance_counter,
    merge_sync_state,
    reconcile_decision,
)
from tablesync.operators.tombstones import is_active, restore_deleted, soft_delete
from tablesync.plans.maintenance import STATE_TABLE, ensure_tables, read_state
from tablesync.sources.landed import LandedSource, arrival_columns
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import STATE_SCHEMA, ObjectSpec

@dataclass(frozen=True)
class SyncOptions:
    """Settings of a sync run.  Fixes that change the classic behaviour are opt-in."""

    run_ts: dt.datetime
    frequency: int = 10
    skip_if_counts_match: bool = True
    restore: bool = False
    only_if_newer: bool = False
    monotonic: bool = False
    fail_on_mismatch: bool = True
    max_broadcast_rows: int | None = None
    max_delete_fraction: float | None = None


@dataclass
class SyncResult:
    object_type: str
    run_kind: str
    table: DataFrame
    state: DataFrame
    report: dict = field(default_factory=dict)


class DeleteGuard(RuntimeError):
    """Raised before anything is written when a reconciling run would soft-delete more
    than ``max_delete_fraction`` of the active keys (for example after an empty or
    partial source listing)."""


class CountMismatch(RuntimeError):
    """Raised after state is saved when the validated counts differ."""

    def __init__(self, result: SyncResult):
        r = result.report
        super().__init__(
            f"{result.object_type}: source has {r['source_count']} ids, target has "
            f"{r['target_count']} active rows (difference {r['source_count'] - r['target_count']})"
        )
        self.result = result


def stored_state(wh: Warehouse, object_type: str):
    """The object's state row on the driver (the state table is one row per object)."""
    rows = read_state(wh).where(F.col("object_type") == object_type).collect()
    return rows[0] if rows else None


def decide_run_kind(wh: Warehouse, spec: ObjectSpec, options: SyncOptions) -> str:
    row = stored_state(wh, spec.object_type)
    if row is None or row["watermark"] is None:
        return "initial"
    d = reconcile_decision(
        wh.spark, read_state(wh), (spec.object_type,), options.frequency, options.skip_if_counts_match
    ).where(F.col("object_type") == spec.object_type).collect()[0]
    return "reconcile" if d["run"] else "incremental"


def change_scan(changes: DataFrame, watermark, options: SyncOptions) -> DataFrame:
    """Changes with ``watermark <= modified < run + 1 ms`` (no lower bound without one)."""
    upper = F.timestamp_add("MILLISECOND", F.lit(1), ntz_literal(options.run_ts))
    scan = changes.where(F.col("modified_at") < upper)
    if watermark is not None:
        scan = scan.where(F.col("modified_at") >= ntz_literal(watermark))
    if "modified_day" in changes.columns:
        # Records stored by day: the days outside the range are never read.
        scan = scan.where(F.col("modified_day") <= f"{options.run_ts + dt.timedelta(milliseconds=1):%Y-%m-%d}")
        if watermark is not None:
            scan = scan.where(F.col("modified_day") >= f"{watermark:%Y-%m-%d}")
    return scan


def change_batch(scan: DataFrame, spec: ObjectSpec, arrival: list[str] | None = None) -> DataFrame:
    """The scan deduplicated: latest record per key, earliest arrival on ties."""
    arrival = arrival or arrival_columns(spec)
    cols = [spec.key, *spec.value_columns, *arrival]
    return latest_per_key(scan.select(*cols), spec.key, "modified_at", arrival).drop(*arrival)


def _measure_batch(batch: DataFrame) -> tuple[Measured, object]:
    """Persist a batch; one job gives its row count and newest time."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    row = batch.agg(F.count(F.lit(1)).alias("rows"), F.max("modified_at").alias("newest")).collect()[0]
    return Measured(batch, row["rows"]), row["newest"]


def _measure_duplicates(table: DataFrame, key: str) -> tuple[Measured, int, int]:
    """Keys with several rows (a shuffle of key-sized columns only), the surplus rows,
    and the number of keys the upsert inserted."""
    per_key = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("_inserted").alias("inserted")
    )
    dups = per_key.where(F.col("row_count") > 1).select(key).persist(StorageLevel.MEMORY_AND_DISK)
    row = per_key.agg(
        F.count_if(F.col("row_count") > 1).alias("keys"),
        F.sum(F.when(F.col("row_count") > 1, F.col("row_count") - 1)).alias("surplus"),
        F.count_if("inserted").alias("inserted"),
    ).collect()[0]
    return Measured(dups, row["keys"]), int(row["surplus"] or 0), int(row["inserted"])


def _save_state(wh: Warehouse, outcome: dict, spec: ObjectSpec, options: SyncOptions, decision: bool | None) -> DataFrame:
    state = read_state(wh)
    o = wh.spark.createDataFrame([tuple(outcome[c] for c in OUTCOME_SCHEMA.fieldNames())], OUTCOME_SCHEMA)
    merged = merge_sync_state(state, o, options.run_ts)
    if decision is not None:
        d = wh.spark.createDataFrame([(spec.object_type, decision)], "object_type string, run boolean")
        merged = advance_counter(merged, d, options.run_ts)
    return wh.write(STATE_TABLE, merged.select(*STATE_SCHEMA.fieldNames()), note=f"{spec.object_type} sync")


def _finish(result: SyncResult, options: SyncOptions) -> SyncResult:
    r = result.report
    if r.get("counts_match") is False and options.fail_on_mismatch:
        raise CountMismatch(result)
    return result


def _write_counted(wh: Warehouse, spec: ObjectSpec, table: DataFrame, note: str) -> tuple[DataFrame, dict]:
    """Write the table; total and active rows are observed during the write itself."""
    obs = Observation()
    observed = table.select(*spec.columns).observe(
        obs, F.count(F.lit(1)).alias("total_rows"), F.count_if(is_active()).alias("target_count")
    )
    written = wh.write(spec.object_type, observed, note=note)
    return written, dict(obs.get)


def sync_object(
    wh: Warehouse,
    source: LandedSource,
    spec: ObjectSpec,
    options: SyncOptions,
    run_kind: str | None = None,
) -> SyncResult:
    """Run one sync of one object against the warehouse; returns table, state and report.

    Raises ``CountMismatch`` after saving state when a validated run's counts differ
    and ``options.fail_on_mismatch`` is set.
    """
    wh.refresh()
    kind = run_kind or decide_run_kind(wh, spec, options)
    if kind == "initial":
        return _initial(wh, source, spec, options)
    return _changes_run(wh, source, spec, options, reconcile=(kind == "reconcile"))


def _target(wh: Warehouse, spec: ObjectSpec) -> DataFrame | None:
    if wh.exists(spec.object_type):
        return wh.read(spec.object_type).select(*spec.columns)
    return None


def _merge_batch(wh: Warehouse, spec: ObjectSpec, batch: Measured, options: SyncOptions) -> DataFrame:
    """Upsert the batch into the current table; rows of new keys carry ``_inserted``."""
    target = _target(wh, spec)
    if target is None:
        return stamp_audit_columns(batch.df, spec, options.run_ts).withColumn("_inserted", F.lit(True))
    return upsert(
        target, batch.df, spec, options.run_ts, options.only_if_newer, batch, options.max_broadcast_rows,
        mark_inserted=True,
    )


def _initial(wh: Warehouse, source: LandedSource, spec: ObjectSpec, options: SyncOptions) -> SyncResult:
    fetched_obs = Observation()
    snap = source.snapshot_records(spec).observe(fetched_obs, F.count(F.lit(1)).alias("rows"))
    batch, watermark = _measure_batch(latest_per_key(snap, spec.key, "modified_at", ("listed_at",)).drop("listed_at"))
    fetched = fetched_obs.get["rows"]
    merged = _merge_batch(wh, spec, batch, options)
    dups, surplus, inserted = _measure_duplicates(merged, spec.key)
    updated = batch.rows - inserted
    merged = collapse_duplicates(merged, spec.key, dups, options.max_broadcast_rows)
    table, counts = _write_counted(wh, spec, merged, "initial sync")
    match = batch.rows == counts["target_count"]
    state = _save_state(
        wh,
        {
            "object_type": spec.object_type,
            "new_watermark": watermark,
            "records_synced": batch.rows,
            "source_count": batch.rows,
            "target_count": counts["target_count"],
            "counts_match": match,
            "validated": True,
        },
        spec,
        options,
        None,
    )
    report = {
        "object_type": spec.object_type,
        "run_kind": "initial",
        "fetched": int(fetched),
        "batch_keys": batch.rows,
        "duplicates_dropped": int(fetched) - batch.rows,
        "inserted": batch.rows - updated,
        "updated": updated,
        "recovered": 0,
        "records_synced": batch.rows,
        "soft_deleted": 0,
        "duplicate_rows_removed": surplus,
        "total_rows": counts["total_rows"],
        "source_count": batch.rows,
        "target_count": counts["target_count"],
        "counts_match": match,
        "watermark": watermark,
    }
    batch.release()
    dups.release()
    return _finish(SyncResult(spec.object_type, "initial", table, state, report), options)


def _changes_run(
    wh: Warehouse, source: LandedSource, spec: ObjectSpec, options: SyncOptions, reconcile: bool
) -> SyncResult:
    row = stored_state(wh, spec.object_type)
    stored_wm = row["watermark"] if row else None
    fetched_obs = Observation()
    scan = change_scan(source.change_records(spec), stored_wm, options).observe(
        fetched_obs, F.count(F.lit(1)).alias("rows")
    )
    arrival = source.arrival_columns(spec) if hasattr(source, "arrival_columns") else None
    batch, batch_wm = _measure_batch(change_batch(scan, spec, arrival))
    n_fetched = int(fetched_obs.get["rows"])
    table = _merge_batch(wh, spec, batch, options)

    report = {
        "object_type": spec.object_type,
        "run_kind": "reconcile" if reconcile else "incremental",
        "fetched": n_fetched,
        "batch_keys": batch.rows,
        "duplicates_dropped": n_fetched - batch.rows,
        "recovered": 0,
        "soft_deleted": 0,
    }
    held = [batch]
    new_wm = batch_wm
    flags = None
    if reconcile:
        snap = source.snapshot_records(spec)
        if options.restore:
            table = restore_deleted(table, snap.select(spec.key))
        flags = key_flags(table, snap, spec.key).persist(StorageLevel.MEMORY_AND_DISK)
        f = flags.agg(
            F.count_if("listed").alias("source_count"),
            F.count_if(F.col("listed") & ~F.col("has_active")).alias("missing"),
            F.count_if(F.col("listed") & F.col("rows").isNull()).alias("absent"),
            F.count_if(F.col("has_active") & ~F.col("listed")).alias("vanished"),
            F.count_if(F.col("rows") > 1).alias("dups"),
            F.sum(F.when(F.col("rows") > 1, F.col("rows") - 1)).alias("surplus"),
            F.count_if("inserted").alias("inserted"),
            F.count_if("has_active").alias("active_keys"),
        ).collect()[0]
        inserted_keys = f["inserted"]
        if options.max_delete_fraction is not None and f["vanished"] > options.max_delete_fraction * f["active_keys"]:
            flags.unpersist()
            batch.release()
            raise DeleteGuard(
                f"{spec.object_type}: {f['vanished']} of {f['active_keys']} active keys would be soft-deleted; "
                f"the limit is {options.max_delete_fraction:.0%}"
            )
        missing = Measured(flags.where(F.col("listed") & ~F.col("has_active")).select(spec.key), f["missing"])
        absent = Measured(flags.where(F.col("listed") & F.col("rows").isNull()).select(spec.key), f["absent"])
        vanished = Measured(flags.where(F.col("has_active") & ~F.col("listed")).select(spec.key), f["vanished"])
        dups = Measured(flags.where(F.col("rows") > 1).select(spec.key), f["dups"])
        looked_up = snap.join(missing.side(options.max_broadcast_rows), spec.key, "left_semi")
        recovered, rec_wm = _measure_batch(latest_listing(looked_up, spec.key).drop("listed_at"))
        inserted = stamp_audit_columns(
            recovered.df.join(absent.side(options.max_broadcast_rows), spec.key, "left_semi"), spec, options.run_ts
        ).withColumn("_inserted", F.lit(False))
        table = table.unionByName(inserted)
        table = soft_delete(table, vanished, options.run_ts, spec.key, options.max_broadcast_rows)
        table = collapse_duplicates(table, spec.key, dups, options.max_broadcast_rows)
        new_wm = max([w for w in (batch_wm, rec_wm) if w is not None], default=None)
        report.update(
            recovered=missing.rows,
            soft_deleted=vanished.rows,
            duplicate_rows_removed=int(f["surplus"] or 0),
            source_count=f["source_count"],
        )
        held.append(recovered)
    else:
        dups, surplus, inserted_keys = _measure_duplicates(table, spec.key)
        table = collapse_duplicates(table, spec.key, dups, options.max_broadcast_rows)
        report.update(duplicate_rows_removed=surplus)
        held.append(dups)
    report.update(inserted=inserted_keys, updated=batch.rows - inserted_keys)

    written, counts = _write_counted(wh, spec, table, report["run_kind"] + " sync")
    if options.monotonic and stored_wm is not None and new_wm is not None:
        new_wm = max(new_wm, stored_wm)
    report["records_synced"] = batch.rows + report["recovered"]
    report["total_rows"] = counts["total_rows"]
    report["watermark"] = new_wm if new_wm is not None else stored_wm
    if reconcile:
        report["target_count"] = counts["target_count"]
        report["counts_match"] = report["source_count"] == counts["target_count"]
    else:
        report.update(source_count=None, target_count=None, counts_match=None)
    outcome = {
        "object_type": spec.object_type,
        "new_watermark": new_wm,
        "records_synced": report["records_synced"],
        "source_count": report["source_count"],
        "target_count": report["target_count"],
        "counts_match": report["counts_match"],
        "validated": reconcile,
    }
    state = _save_state(wh, outcome, spec, options, reconcile)
    for m in held:
        m.release()
    if flags is not None:
        flags.unpersist()
    return _finish(SyncResult(spec.object_type, report["run_kind"], written, state, report), options)


REPORT_COLUMNS = (
    "object_type string, run_kind string, fetched bigint, batch_keys bigint, inserted bigint, "
    "updated bigint, recovered bigint, soft_deleted bigint, duplicate_rows_removed bigint, "
    "source_count bigint, target_count bigint, counts_match boolean"
)


def report_frame(spark: SparkSession, reports: list[dict]) -> DataFrame:
    names = [c.split()[0] for c in REPORT_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in reports], REPORT_COLUMNS)


def sync_all(
    wh: Warehouse,
    source: LandedSource,
    specs: list[ObjectSpec],
    options: SyncOptions,
    stop_quietly: bool = False,
) -> list[dict]:
    """Ensure the tables, then sync each object in order by its reconcile decision.

    The first object whose counts differ stops the job after saving its state: later
    objects do not run.  With ``stop_quietly`` the reports so far are returned instead
    of raising.
    """
    ensure_tables(wh, specs)
    reports = []
    for spec in specs:
        try:
            reports.append(sync_object(wh, source, spec, replace(options, fail_on_mismatch=True)).report)
        except CountMismatch as err:
            reports.append(err.result.report)
            if not stop_quietly:
                raise
            break
    return reports
