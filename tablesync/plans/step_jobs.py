"""Jobs for the individual steps of a contacts sync, each over the whole tables.

They expose what a reconciling run computes on the way (the change scan, the
deduplicated batch, the upserted table, key differences, recovered and flagged
rows, state updates), so each step can be inspected and checked on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.timestamps import ntz_literal, parse_time_duckdb
from tablesync.operators import reconcile as rc
from tablesync.operators import state as st
from tablesync.operators import tombstones as tb
from tablesync.operators.dedup import latest_per_key as latest
from tablesync.operators.joins import Measured
from tablesync.operators.merge import insert_missing as insert_rows
from tablesync.operators.merge import stage_batch as stage
from tablesync.operators.merge import stamp_audit_columns as stamp
from tablesync.operators.merge import upsert as merge
from tablesync.plans import context
from tablesync.sources import ingest
from tablesync.sources.landed import flatten_feed, page_records
from tablesync.spec import COMPANIES, CONTACTS

BATCH_COLUMNS = ("ingest_seq", "batch_id", "id") + CONTACTS.value_columns


def _watermark(spark: SparkSession, folder: str, object_type: str = "contacts"):
    rows = context.state_table(spark, folder).where(F.col("object_type") == object_type).collect()
    return rows[0]["watermark"] if rows else None


def scan_incremental(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None, keep_raw: bool = False) -> DataFrame:
    """Landed contact records with ``watermark <= modified < run + 1 ms``."""
    R = context.run_time(spark, run_ts)
    W = _watermark(spark, folder)
    f = flatten_feed(context.source(spark, folder).contact_feed(), CONTACTS, keep_raw=keep_raw)
    upper = F.timestamp_add("MILLISECOND", F.lit(1), ntz_literal(R))
    f = f.where(F.col("modified_at") < upper)
    if W is not None:
        f = f.where(F.col("modified_at") >= ntz_literal(W))
    return f.select(*BATCH_COLUMNS, *(["raw_modified"] if keep_raw else []))


def latest_per_key(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The change batch: latest record per id, earliest arrival on ties."""
    return latest(scan_incremental(spark, folder, run_ts), "id", "modified_at", ("ingest_seq",))


def stamp_audit_columns(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The batch with the sync time and the default not-deleted state."""
    return stamp(latest_per_key(spark, folder, run_ts), CONTACTS, context.run_time(spark, run_ts))


def stage_batch(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The batch shaped like the table; rows over a declared width are set aside and
    reported in the ``stage_rejects`` table with the names of the columns that do not fit."""
    staged, rejected = stage(latest_per_key(spark, folder, run_ts), CONTACTS, context.run_time(spark, run_ts))
    context.warehouse(spark, folder, ()).write("stage_rejects", rejected, note="over declared width")
    return staged


def preview_changes(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Raw modified-time text of the first three fetched records, skipping empty ones.

    A top-3 by arrival: a deliberate limit, planned as a per-partition top-k.
    """
    first = scan_incremental(spark, folder, run_ts, keep_raw=True).orderBy("ingest_seq").limit(3)
    return first.where(F.col("raw_modified").isNotNull() & (F.col("raw_modified") != "")).select(
        "ingest_seq", F.col("raw_modified").alias("lastmodifieddate")
    ).orderBy("ingest_seq")


def _batch(spark, folder, run_ts):
    return latest_per_key(spark, folder, run_ts).drop("ingest_seq", "batch_id")


def upsert(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None, only_if_newer: bool = False) -> DataFrame:
    """The contacts table with the change batch merged in."""
    R = context.run_time(spark, run_ts)
    return merge(context.contacts(spark, folder), _batch(spark, folder, run_ts), CONTACTS, R, only_if_newer)


def upsert_if_newer(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Upsert that never lets an older change overwrite a newer stored one."""
    return upsert(spark, folder, run_ts, only_if_newer=True)


def _snapshot(spark, folder):
    return context.source(spark, folder).snapshot_records(CONTACTS)


def scan_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids of every live source contact."""
    return rc.source_keys(_snapshot(spark, folder))


def scan_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids with an active contacts row."""
    return rc.active_keys(context.contacts(spark, folder))


def missing_keys(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Source ids without an active row after the upsert."""
    return rc.missing_keys(scan_source_keys(spark, folder), upsert(spark, folder, run_ts))


def vanished_keys(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Ids active after the upsert but absent from the source listing."""
    return rc.vanished_keys(scan_source_keys(spark, folder), upsert(spark, folder, run_ts))


def lookup_by_keys(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Source records of the missing ids (every listing of each)."""
    keys = missing_keys(spark, folder, run_ts)
    return rc.lookup_by_keys(_snapshot(spark, folder), keys).select(
        "id", "listed_at", *CONTACTS.value_columns
    )


def _missing_records(spark: SparkSession, folder: str, table: DataFrame) -> DataFrame:
    snap = _snapshot(spark, folder)
    keys = rc.missing_keys(rc.source_keys(snap), table)
    return rc.latest_listing(rc.lookup_by_keys(snap, keys)).drop("listed_at")


def insert_missing(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The contacts table plus recovered rows for missing ids the table lacks entirely."""
    R = context.run_time(spark, run_ts)
    table = context.contacts(spark, folder)
    records = _missing_records(spark, folder, upsert(spark, folder, run_ts))
    rows, _ = insert_rows(table, records, CONTACTS, R)
    return table.unionByName(rows.df)


def self_heal(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Recovered rows only: missing ids with no row at all, built from the listing."""
    R = context.run_time(spark, run_ts)
    table = context.contacts(spark, folder)
    rows, _ = insert_rows(table, _missing_records(spark, folder, table), CONTACTS, R)
    return rows.df


def high_watermark(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Newest modified time over the batch and the recovered records; null when none."""
    table = upsert(spark, folder, run_ts)
    times = _batch(spark, folder, run_ts).select("modified_at").unionByName(
        _missing_records(spark, folder, table).select("modified_at")
    )
    return times.agg(F.max("modified_at").alias("watermark"))


def soft_delete(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rows of vanished ids flagged deleted and stamped; others unchanged."""
    R = context.run_time(spark, run_ts)
    keys = Measured(vanished_keys(spark, folder, run_ts))
    return tb.soft_delete(context.contacts(spark, folder), keys, R)


def soft_delete_not_in(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every row whose id is not listed at the source, flagged and restamped."""
    R = context.run_time(spark, run_ts)
    return tb.soft_delete_not_in(context.contacts(spark, folder), scan_source_keys(spark, folder), R)


def restore_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstones whose id is alive at the source again, undeleted."""
    return tb.restore_deleted(context.contacts(spark, folder), scan_source_keys(spark, folder))


def reappeared_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held only as tombstones that are alive at the source again."""
    return rc.reappeared_tombstones(context.contacts(spark, folder), _snapshot(spark, folder))


def validate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source ids against active rows, per object."""
    src = context.source(spark, folder)
    parts = [
        rc.validate_counts(src.snapshot_records(spec), context.entity_table(spark, folder, spec)).select(
            F.lit(spec.object_type).alias("object_type"), "*"
        )
        for spec in (CONTACTS, COMPANIES)
    ]
    return parts[0].unionByName(parts[1])


def read_sync_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's stored watermark; a missing row or null means never synced."""
    return st.read_sync_state(spark, context.state_table(spark, folder))


def reconcile_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each object reconciles on this run, and why."""
    return st.reconcile_decision(spark, context.state_table(spark, folder))


def advance_counter(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The state table with each object's cadence counter advanced by its decision."""
    state = context.state_table(spark, folder)
    return st.advance_counter(state, st.reconcile_decision(spark, state), context.run_time(spark, run_ts))


def format_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Each watermark as ISO text ending in Z and as epoch milliseconds."""
    return st.format_watermark(context.state_table(spark, folder))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw modified-time text of each feed row with its parsed UTC value."""
    f = flatten_feed(context.source(spark, folder).contact_feed(), CONTACTS, keep_raw=True)
    return f.select("ingest_seq", F.col("raw_modified").alias("raw"), F.col("modified_at").alias("parsed"))


def flatten_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows as target columns."""
    f = flatten_feed(context.source(spark, folder).contact_feed(), CONTACTS)
    return f.select("ingest_seq", "id", *CONTACTS.value_columns)


def flatten_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Records inside valid company pages as target columns."""
    r = page_records(context.source(spark, folder).company_pages(), COMPANIES)
    return r.select("page_seq", "position", "id", *COMPANIES.value_columns)


# Independent DuckDB statements of some steps, over the tables as views.
_T = parse_time_duckdb
NORMALIZE_TIMESTAMPS_SQL = (
    f"SELECT ingest_seq, properties.lastmodifieddate AS raw, {_T('properties.lastmodifieddate')} AS parsed "
    "FROM contact_feed"
)
FLATTEN_CONTACTS_SQL = (
    "SELECT ingest_seq, contact_id AS id, properties.email AS email, properties.firstname AS firstname, "
    "properties.lastname AS lastname, properties.phone AS phone, properties.jobtitle AS jobtitle, "
    f"properties.company AS company, {_T('properties.createdate')} AS created_at, "
    f"{_T('properties.lastmodifieddate')} AS modified_at FROM contact_feed"
)
SCAN_SOURCE_KEYS_SQL = "SELECT DISTINCT contact_id AS id FROM contact_snapshot"
SCAN_ACTIVE_KEYS_SQL = "SELECT DISTINCT id FROM contacts WHERE is_deleted IS DISTINCT FROM true"
RESTORE_DELETED_SQL = (
    "SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at, synced_at, "
    "CASE WHEN is_deleted AND id IN (SELECT contact_id FROM contact_snapshot) THEN false ELSE is_deleted END AS is_deleted, "
    "CASE WHEN is_deleted AND id IN (SELECT contact_id FROM contact_snapshot) THEN NULL ELSE deleted_at END AS deleted_at "
    "FROM contacts"
)
SOFT_DELETE_NOT_IN_SQL = (
    "SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at, synced_at, "
    "CASE WHEN id IN (SELECT contact_id FROM contact_snapshot) THEN is_deleted ELSE true END AS is_deleted, "
    "CASE WHEN id IN (SELECT contact_id FROM contact_snapshot) THEN deleted_at "
    "ELSE TIMESTAMP '2024-04-01 00:00:00' END AS deleted_at FROM contacts"
)
VALIDATE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{o}' AS object_type, s.n AS source_count, t.n AS target_count, s.n = t.n AS counts_match, "
    f"s.n - t.n AS difference FROM (SELECT count(DISTINCT {k}) AS n FROM {o[:-1] if o == 'contacts' else 'company'}_snapshot) s, "
    f"(SELECT count(*) AS n FROM {o} WHERE is_deleted IS DISTINCT FROM true) t"
    for o, k in (("contacts", "contact_id"), ("companies", "company_id"))
)
FORMAT_WATERMARK_SQL = (
    "SELECT object_type, CASE WHEN watermark IS NULL THEN NULL ELSE strftime(watermark, '%Y-%m-%dT%H:%M:%S') || "
    "CASE WHEN microsecond(watermark) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(microsecond(watermark) % 1000000 AS VARCHAR), 6, '0') END || 'Z' END "
    "AS watermark_text, CAST(epoch_ms(watermark) AS BIGINT) AS watermark_ms FROM sync_metadata"
)
READ_SYNC_STATE_SQL = (
    "SELECT o.object_type, s.watermark, s.watermark IS NULL AS never_synced, "
    "CAST(coalesce(s.runs_since_reconcile, 0) AS BIGINT) AS runs_since_reconcile "
    "FROM (SELECT 'contacts' AS object_type UNION SELECT 'companies' UNION SELECT object_type FROM sync_metadata) o "
    "LEFT JOIN sync_metadata s USING (object_type)"
)


def ingest_contact_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed contact records read with their declared schema, flattened and checked.

    Records the table cannot hold go to the ``contact_quarantine`` table with their
    reasons, and null-time counts per landing batch to ``contact_null_times``.
    """
    good, bad, null_times = ingest.ingest_contact_feed(context.source(spark, folder).contact_feed())
    wh = context.warehouse(spark, folder, ())
    wh.write("contact_quarantine", bad, note="ingest")
    wh.write("contact_null_times", null_times, note="ingest")
    return good


def ingest_company_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw company pages parsed into one row per record, in arrival order.

    Malformed pages go to ``page_quarantine`` and records the table cannot hold to
    ``company_quarantine``, each with a reason.
    """
    good, bad, bad_pages = ingest.ingest_company_pages(context.source(spark, folder).company_pages())
    wh = context.warehouse(spark, folder, ())
    wh.write("page_quarantine", bad_pages, note="ingest")
    wh.write("company_quarantine", bad, note="ingest")
    return good
