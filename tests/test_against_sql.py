"""Each job compared, over whole tables, with an independent DuckDB statement of it."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_rows, spark_rows
from tablesync.plans import audit_jobs as aj
from tablesync.plans import history_jobs as hj
from tablesync.plans import monitoring_jobs as mj
from tablesync.plans import sql_text as q
from tablesync.plans import step_jobs as sj
from tablesync.plans import sync_jobs as yj
from tablesync.plans import table_jobs as tj

CASES = [
    (tj.active_rows, tj.ACTIVE_ROWS_SQL, False),
    (tj.deleted_rows, tj.DELETED_ROWS_SQL, False),
    (tj.status_label, tj.STATUS_LABEL_SQL, False),
    (tj.active_view, tj.ACTIVE_VIEW_SQL, False),
    (tj.archive_tombstones, tj.ARCHIVE_TOMBSTONES_SQL, False),
    (tj.tombstone_retention, tj.TOMBSTONE_RETENTION_SQL, False),
    (tj.deletions_by_month, tj.DELETIONS_BY_MONTH_SQL, False),
    (tj.deletion_audit, tj.DELETION_AUDIT_SQL, True),
    (tj.status_summary, tj.STATUS_SUMMARY_SQL, False),
    (tj.duplicate_census, tj.DUPLICATE_CENSUS_SQL, False),
    (tj.duplicate_keys, tj.DUPLICATE_KEYS_SQL, False),
    (tj.collapse_duplicates, tj.COLLAPSE_DUPLICATES_SQL, False),
    (tj.keep_latest_synced, tj.KEEP_LATEST_SYNCED_SQL, False),
    (tj.verify_unique, tj.VERIFY_UNIQUE_SQL, False),
    (tj.replace_table, tj.REPLACE_TABLE_SQL, False),
    (sj.normalize_timestamps, sj.NORMALIZE_TIMESTAMPS_SQL, False),
    (sj.flatten_contacts, sj.FLATTEN_CONTACTS_SQL, False),
    (sj.scan_incremental, q.SCAN_INCREMENTAL_SQL, False),
    (sj.latest_per_key, q.LATEST_PER_KEY_SQL, False),
    (sj.stamp_audit_columns, q.STAMP_AUDIT_COLUMNS_SQL, False),
    (sj.stage_batch, q.STAGE_BATCH_SQL, False),
    (sj.preview_changes, q.PREVIEW_CHANGES_SQL, True),
    (sj.flatten_companies, q.FLATTEN_COMPANIES_SQL, False),
    (sj.upsert, q.UPSERT_SQL, False),
    (sj.upsert_if_newer, q.UPSERT_IF_NEWER_SQL, False),
    (sj.missing_keys, q.MISSING_KEYS_SQL, False),
    (sj.vanished_keys, q.VANISHED_KEYS_SQL, False),
    (sj.lookup_by_keys, q.LOOKUP_BY_KEYS_SQL, False),
    (sj.insert_missing, q.INSERT_MISSING_SQL, False),
    (sj.self_heal, q.SELF_HEAL_SQL, False),
    (sj.soft_delete, q.SOFT_DELETE_SQL, False),
    (sj.high_watermark, q.HIGH_WATERMARK_SQL, False),
    (sj.scan_source_keys, sj.SCAN_SOURCE_KEYS_SQL, False),
    (sj.scan_active_keys, sj.SCAN_ACTIVE_KEYS_SQL, False),
    (sj.restore_deleted, sj.RESTORE_DELETED_SQL, False),
    (sj.soft_delete_not_in, sj.SOFT_DELETE_NOT_IN_SQL, False),
    (sj.validate_counts, sj.VALIDATE_COUNTS_SQL, False),
    (sj.format_watermark, sj.FORMAT_WATERMARK_SQL, False),
    (sj.read_sync_state, sj.READ_SYNC_STATE_SQL, False),
    (mj.change_volume_by_day, q.CHANGE_VOLUME_BY_DAY_SQL, False),
    (yj.count_changes, q.COUNT_CHANGES_SQL, False),
    (yj.change_precheck, q.CHANGE_PRECHECK_SQL, False),
    (mj.landing_lag, q.LANDING_LAG_SQL, False),
    (sj.reconcile_decision, q.RECONCILE_DECISION_SQL, False),
    (sj.advance_counter, q.ADVANCE_COUNTER_SQL, False),
    (sj.reappeared_tombstones, q.REAPPEARED_TOMBSTONES_SQL, False),
    (mj.missed_updates_audit, q.MISSED_UPDATES_AUDIT_SQL, False),
    (mj.contact_company_match, q.CONTACT_COMPANY_MATCH_SQL, False),
    (tj.compact_properties, q.COMPACT_PROPERTIES_SQL, False),
    (sj.ingest_contact_feed, q.INGEST_CONTACT_FEED_SQL, False),
    (sj.ingest_company_pages, q.INGEST_COMPANY_PAGES_SQL, False),
    (tj.ensure_tables, q.ENSURE_TABLES_SQL, False),
    (tj.cleanup_duplicates, q.CLEANUP_DUPLICATES_SQL, False),
    (yj.sync_if_changed, q.SYNC_IF_CHANGED_SQL, False),
    (yj.sync_all_objects, q.SYNC_ALL_OBJECTS_SQL, False),
    (mj.sync_lag, q.SYNC_LAG_SQL, False),
    (mj.most_changed_records, q.MOST_CHANGED_RECORDS_SQL, False),
    (mj.duplicate_emails, q.DUPLICATE_EMAILS_SQL, False),
    (mj.same_person_groups, q.SAME_PERSON_GROUPS_SQL, False),
    (yj.contacts_incremental_sync, q.CONTACTS_INCREMENTAL_SYNC_SQL, False),
    (yj.contacts_reconcile_sync, q.CONTACTS_RECONCILE_SYNC_SQL, False),
    (yj.contacts_reconcile_with_restore, q.CONTACTS_RECONCILE_WITH_RESTORE_SQL, False),
    (yj.companies_incremental_sync, q.COMPANIES_INCREMENTAL_SYNC_SQL, False),
    (yj.companies_reconcile_sync, q.COMPANIES_RECONCILE_SYNC_SQL, False),
    (yj.sync_report, q.SYNC_REPORT_SQL, False),
    (yj.contacts_first_load, q.CONTACTS_FIRST_LOAD_SQL, False),
    (hj.land_new_changes, hj.LAND_NEW_CHANGES_SQL, False),
    (hj.contact_history, hj.CONTACT_HISTORY_SQL, False),
    (hj.account_growth, hj.ACCOUNT_GROWTH_SQL, False),
    (hj.page_completeness_audit, hj.PAGE_COMPLETENESS_AUDIT_SQL, False),
    (yj.backfill_in_chunks, q.BACKFILL_IN_CHUNKS_SQL, False),
    (aj.landing_gaps, aj.LANDING_GAPS_SQL, False),
    (aj.key_digest_diff, aj.KEY_DIGEST_DIFF_SQL, False),
    (aj.contacts_value_repair, aj.CONTACTS_VALUE_REPAIR_SQL, False),
    (aj.contacts_change_set, aj.CONTACTS_CHANGE_SET_SQL, False),
    (aj.stale_contact_causes, aj.STALE_CONTACT_CAUSES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql, ordered):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck, sql), ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql, ordered):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(duck_odd, sql), ordered)
