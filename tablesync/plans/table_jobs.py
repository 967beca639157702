"""Jobs over the entity tables: tombstone views and audits, duplicate audits and
repair, whole-table replacement, schema set-up, and the outbound payload export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import tombstones as tb
from tablesync.operators.dedup import census, duplicate_counts
from tablesync.operators.dedup import collapse_duplicates as collapse
from tablesync.operators.dedup import keep_latest_synced as latest_synced
from tablesync.operators.export import compact_properties as compact, export_batches as pack
from tablesync.plans import context
from tablesync.plans import maintenance
from tablesync.session import new_work_folder
from tablesync.spec import COMPANIES, CONTACTS

ENTITY_TABLES = (CONTACTS, COMPANIES)


def active_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows not flagged deleted; a null flag counts as active."""
    return tb.active_rows(context.contacts(spark, folder))


def deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows flagged deleted, whatever their deletion time."""
    return tb.deleted_rows(context.contacts(spark, folder))


def status_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with a plain 'Deleted' or 'Active' label."""
    return tb.status_label(context.contacts(spark, folder))


def active_view(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose flag is exactly false, registered as the view ``active_contacts``."""
    return tb.active_view(context.contacts(spark, folder), "active_contacts")


def archive_tombstones(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append tombstones deleted more than a year before the run to an archive."""
    wh = context.warehouse(spark, folder, ("contacts",))
    return maintenance.archive_tombstones(wh, "contacts", context.run_time(spark, run_ts), "contacts_archive")


def tombstone_retention(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Archive expired tombstones, then drop them from the live table."""
    wh = context.warehouse(spark, folder, ("contacts",))
    live, _ = maintenance.tombstone_retention(wh, "contacts", context.run_time(spark, run_ts), "contacts_archive")
    return live


def deletions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstones per calendar month of deletion."""
    return tb.deletions_by_month(context.contacts(spark, folder))


def deletion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted contacts with names, email and detection time, newest first."""
    return tb.deletion_audit(context.contacts(spark, folder))


def _per_table(spark: SparkSession, folder: str, build) -> DataFrame:
    parts = [
        build(context.entity_table(spark, folder, spec)).select(F.lit(spec.object_type).alias("table_name"), "*")
        for spec in ENTITY_TABLES
    ]
    return parts[0].unionByName(parts[1])


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by deletion status per entity table."""
    return _per_table(spark, folder, tb.status_counts)


def duplicate_census(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids and their difference per entity table."""
    return _per_table(spark, folder, census)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with more than one row per entity table."""
    return _per_table(spark, folder, duplicate_counts)


def collapse_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per id, each column the maximum of the id's rows."""
    return collapse(context.contacts(spark, folder))


def keep_latest_synced(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per id: the most recently synced one."""
    return latest_synced(context.contacts(spark, folder))


def verify_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct ids per table, plus one overall result."""
    per = _per_table(spark, folder, census).select(
        "table_name", F.col("total_rows").alias("rows"), "distinct_ids",
        (F.col("total_rows") == F.col("distinct_ids")).alias("is_unique"),
    )
    overall = per.agg(
        F.lit("all").alias("table_name"), F.sum("rows").alias("rows"), F.sum("distinct_ids").alias("distinct_ids"),
        F.bool_and("is_unique").alias("is_unique"),
    )
    return per.unionByName(overall)


def cleanup_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report, collapse and rewrite both entity tables; verify uniqueness."""
    wh = context.warehouse(spark, folder, ("contacts", "companies"))
    return maintenance.cleanup_duplicates(wh, ["contacts", "companies"])


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the contacts table with its collapsed contents in one step."""
    wh = context.warehouse(spark, folder, ("contacts",))
    return maintenance.replace_table(wh, "contacts", collapse(wh.read("contacts")))


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing tables and list every table's columns."""
    wh = context.warehouse(spark, folder)
    return maintenance.ensure_tables(wh, list(ENTITY_TABLES))


def compact_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound property bag per contacts row."""
    return compact(context.contacts(spark, folder), CONTACTS)


def export_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Active contacts packed into JSON payloads of at most 100 records, written as text."""
    records = compact(tb.active_rows(context.contacts(spark, folder)), CONTACTS)
    return pack(records, new_work_folder(spark, "payloads"))


# Independent DuckDB statements of the jobs above, over the tables as views.
ACTIVE_ROWS_SQL = "SELECT * FROM contacts WHERE is_deleted IS DISTINCT FROM true"
DELETED_ROWS_SQL = "SELECT * FROM contacts WHERE is_deleted = true"
STATUS_LABEL_SQL = "SELECT *, CASE WHEN is_deleted THEN 'Deleted' ELSE 'Active' END AS status FROM contacts"
ACTIVE_VIEW_SQL = "SELECT * FROM contacts WHERE is_deleted = false"
ARCHIVE_TOMBSTONES_SQL = (
    "SELECT * FROM contacts WHERE is_deleted = true AND deleted_at < TIMESTAMP '2023-04-01 00:00:00'"
)
TOMBSTONE_RETENTION_SQL = (
    "SELECT * FROM contacts WHERE NOT (is_deleted = true AND deleted_at < TIMESTAMP '2023-04-01 00:00:00') "
    "OR is_deleted IS NULL OR deleted_at IS NULL"
)
DELETIONS_BY_MONTH_SQL = (
    "SELECT date_trunc('month', deleted_at) AS month, count(*) AS contacts_deleted "
    "FROM contacts WHERE is_deleted = true GROUP BY 1"
)
DELETION_AUDIT_SQL = (
    "SELECT id, email, firstname, lastname, deleted_at FROM contacts WHERE is_deleted = true "
    "ORDER BY deleted_at DESC NULLS LAST, id, email NULLS LAST, firstname NULLS LAST, lastname NULLS LAST"
)
STATUS_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE is_deleted = false) AS active_rows, "
    f"count(*) FILTER (WHERE is_deleted IS NULL) AS null_flag_rows, "
    f"count(*) FILTER (WHERE is_deleted = true) AS deleted_rows, count(*) AS total_rows FROM {t}"
    for t in ("contacts", "companies")
)
DUPLICATE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, count(DISTINCT id) AS distinct_ids, "
    f"count(*) - count(DISTINCT id) AS duplicates FROM {t}"
    for t in ("contacts", "companies")
)
DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS row_count FROM {t} GROUP BY id HAVING count(*) > 1"
    for t in ("contacts", "companies")
)
COLLAPSE_DUPLICATES_SQL = (
    "SELECT id, max(email) AS email, max(firstname) AS firstname, max(lastname) AS lastname, max(phone) AS phone, "
    "max(jobtitle) AS jobtitle, max(company) AS company, max(created_at) AS created_at, "
    "max(modified_at) AS modified_at, max(synced_at) AS synced_at, max(is_deleted) AS is_deleted, "
    "max(deleted_at) AS deleted_at FROM contacts GROUP BY id"
)
KEEP_LATEST_SYNCED_SQL = (
    "SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at, synced_at, "
    "is_deleted, deleted_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC NULLS LAST, "
    "email DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, phone DESC NULLS LAST, "
    "jobtitle DESC NULLS LAST, company DESC NULLS LAST, created_at DESC NULLS LAST, modified_at DESC NULLS LAST, "
    "is_deleted DESC NULLS LAST, deleted_at DESC NULLS LAST) AS rn FROM contacts) WHERE rn = 1"
)
VERIFY_UNIQUE_SQL = (
    "WITH t AS (" + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM {t}"
        for t in ("contacts", "companies")
    ) + ") SELECT table_name, rows, distinct_ids, rows = distinct_ids AS is_unique FROM t "
    "UNION ALL SELECT 'all', CAST(sum(rows) AS BIGINT), CAST(sum(distinct_ids) AS BIGINT), "
    "bool_and(rows = distinct_ids) FROM t"
)
REPLACE_TABLE_SQL = COLLAPSE_DUPLICATES_SQL
