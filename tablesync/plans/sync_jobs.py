"""Sync jobs over a folder of landed source tables and current warehouse tables.

Each job runs in its own warehouse (see ``context.warehouse``), writes the new
entity table and then the state row, and returns the table it wrote.  A validated
run whose counts differ saves its state and then raises ``CountMismatch``; these
jobs catch it and return what was written, because the written table is the job's
result either way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.state import change_precheck as precheck_row
from tablesync.operators.state import count_changes as changes_per_object
from tablesync.plans import context
from tablesync.plans.maintenance import backfill_in_chunks as backfill
from tablesync.plans.maintenance import ensure_tables
from tablesync.plans.replay import replay
from tablesync.plans.sync import CountMismatch, SyncOptions, SyncResult, report_frame, sync_all, sync_object
from tablesync.plans.monitoring_jobs import change_keys
from tablesync.session import new_work_folder
from tablesync.sources.landed import flatten_feed
from tablesync.spec import COMPANIES, CONTACTS, STATE_SCHEMA, ObjectSpec


def run_sync(
    spark: SparkSession,
    folder: str,
    spec: ObjectSpec,
    kind: str,
    run_ts: dt.datetime | None = None,
    tables: tuple[str, ...] = ("contacts", "companies", "sync_metadata"),
    **options,
) -> SyncResult:
    """One sync run of ``kind`` ('initial', 'incremental' or 'reconcile') of one object."""
    wh = context.warehouse(spark, folder, tables)
    opts = SyncOptions(run_ts=context.run_time(spark, run_ts), **options)
    try:
        return sync_object(wh, context.source(spark, folder), spec, opts, run_kind=kind)
    except CountMismatch as err:
        return err.result


def contacts_first_load(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """First load with no watermark: the full listing, one row per id, becomes the table.

    Runs on a warehouse without contacts table or state: both are created empty, then
    the loaded table and the state row are written.
    """
    wh = context.warehouse(spark, folder, ())
    ensure_tables(wh, [CONTACTS])
    opts = SyncOptions(run_ts=context.run_time(spark, run_ts))
    try:
        return sync_object(wh, context.source(spark, folder), CONTACTS, opts, run_kind="initial").table
    except CountMismatch as err:
        return err.result.table


def contacts_incremental_sync(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Ordinary run: upsert changes since the watermark, collapse duplicates, count the run."""
    return run_sync(spark, folder, CONTACTS, "incremental", run_ts).table


def contacts_reconcile_sync(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Full run: upsert, recover missed ids, soft-delete vanished ids, collapse, validate."""
    return run_sync(spark, folder, CONTACTS, "reconcile", run_ts).table


def contacts_reconcile_with_restore(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Reconciling run that first undeletes tombstoned ids alive at the source."""
    return run_sync(spark, folder, CONTACTS, "reconcile", run_ts, restore=True).table


def companies_incremental_sync(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Ordinary companies run from raw change pages."""
    return run_sync(spark, folder, COMPANIES, "incremental", run_ts).table


def companies_reconcile_sync(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Full reconciling companies run from raw change pages."""
    return run_sync(spark, folder, COMPANIES, "reconcile", run_ts).table


SYNC_REPORT_COLUMNS = (
    "fetched", "batch_keys", "duplicates_dropped", "inserted", "updated", "recovered", "records_synced",
    "soft_deleted", "total_rows", "source_count", "target_count", "counts_match",
)


def sync_report(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Metrics row of one reconciling contacts run."""
    r = run_sync(spark, folder, CONTACTS, "reconcile", run_ts).report
    schema = ", ".join(f"{c} {'boolean' if c == 'counts_match' else 'bigint'}" for c in SYNC_REPORT_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in SYNC_REPORT_COLUMNS)], schema)


def sync_all_objects(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Ensure tables, then sync contacts and companies by their reconcile decisions.

    The first object whose counts differ stops the job after saving its state; the
    report then holds the objects that ran.
    """
    wh = context.warehouse(spark, folder)
    opts = SyncOptions(run_ts=context.run_time(spark, run_ts))
    reports = sync_all(wh, context.source(spark, folder), [CONTACTS, COMPANIES], opts, stop_quietly=True)
    return report_frame(spark, reports)


def precheck_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per object: distinct ids changed at or after its watermark."""
    return changes_per_object(spark, change_keys(spark, folder), context.state_table(spark, folder))


def sync_if_changed(
    spark: SparkSession, folder: str, run_ts: dt.datetime | None = None, min_changes: int = 1
) -> DataFrame:
    """Run the full sync only when the pre-check finds at least ``min_changes`` changes."""
    counts = precheck_counts(spark, folder).select("object_type", "changed").persist()
    ran = counts.where(F.col("changed") >= min_changes).limit(1).count() > 0
    if ran:
        wh = context.warehouse(spark, folder)
        opts = SyncOptions(run_ts=context.run_time(spark, run_ts))
        sync_all(wh, context.source(spark, folder), [CONTACTS, COMPANIES], opts, stop_quietly=True)
    return counts.withColumn("ran", F.lit(ran))


def change_precheck(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row: changes per object since its watermark and whether a sync is needed."""
    return precheck_row(precheck_counts(spark, folder), context.run_time(spark, run_ts))


def count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per object: watermark and distinct ids changed at or after it."""
    return precheck_counts(spark, folder)


def backfill_in_chunks(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the contact listing into an empty table in retryable key chunks."""
    wh = context.warehouse(spark, folder, tables=())
    staging = new_work_folder(spark, "backfill")
    return backfill(wh, context.source(spark, folder), CONTACTS, context.run_time(spark, run_ts), staging)


def batch_replay_sync(spark: SparkSession, folder: str, frequency: int = 10) -> DataFrame:
    """The contacts table after every landed batch was applied as a sync run of its own, in order.

    The table is written before the state row, which is as the last run leaves it.
    """
    wh, source = context.warehouse(spark, folder), context.source(spark, folder)
    state = wh.read("sync_metadata")
    own = state.where(F.col("object_type") == CONTACTS.object_type).first()
    table, row = replay(wh.read("contacts"), flatten_feed(source.contact_feed(), CONTACTS), source.snapshot_records(CONTACTS), own, CONTACTS, frequency)
    written = wh.write("contacts", table, note="replay of all batches")
    now = spark.createDataFrame([tuple(row[c] for c in STATE_SCHEMA.fieldNames())], STATE_SCHEMA)
    wh.write("sync_metadata", state.where(F.col("object_type") != CONTACTS.object_type).unionByName(now), note="replay of all batches")
    return written
