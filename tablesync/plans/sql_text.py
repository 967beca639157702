"""DuckDB statements of the sync steps and runs, over the tables as views.

They restate, in plain SQL and independently of the Spark code, what each job
returns; the tests compare the two over whole tables.  Run time 2024-04-01 00:00:00.
"""

from __future__ import annotations

from tablesync.functions.text import NORM_DUCKDB
from tablesync.functions.timestamps import parse_time_duckdb as t
from tablesync.spec import COMPANIES, CONTACTS, ObjectSpec

RUN = "TIMESTAMP '2024-04-01 00:00:00'"
UPPER = "TIMESTAMP '2024-04-01 00:00:00.001'"


def _props(spec: ObjectSpec, src: str) -> str:
    return ", ".join(f"{src}.{c} AS {c}" for c in spec.text_columns)


FEED_RECORDS = (
    f"SELECT ingest_seq, batch_id, landed_at, contact_id AS id, {_props(CONTACTS, 'properties')}, "
    f"{t('properties.createdate')} AS created_at, {t('properties.lastmodifieddate')} AS modified_at, "
    "properties.lastmodifieddate AS raw_modified FROM contact_feed"
)

_PAGE_JSON = (
    '{"total":"BIGINT","results":[{"id":"VARCHAR","properties":{'
    + ",".join(f'"{c}":"VARCHAR"' for c in COMPANIES.text_columns + ("createdate", "hs_lastmodifieddate"))
    + "}}]}"
)
PAGE_RECORDS = f"""
SELECT page_seq, position, batch_id, landed_at, page_total, rec.id AS id,
       {_props(COMPANIES, 'rec.properties')},
       {t('rec.properties.createdate')} AS created_at, {t('rec.properties.hs_lastmodifieddate')} AS modified_at
FROM (SELECT page_seq, batch_id, landed_at, j.total AS page_total, unnest(j.results) AS rec,
             unnest(range(len(j.results))) AS position
      FROM (SELECT page_seq, batch_id, landed_at, from_json(body, '{_PAGE_JSON}') AS j
            FROM (SELECT * FROM company_pages WHERE json_valid(body)))
      WHERE j.results IS NOT NULL)
"""


def listing(spec: ObjectSpec) -> str:
    table = "contact_snapshot" if spec is CONTACTS else "company_snapshot"
    return (
        f"SELECT listed_at, {spec.source_key} AS id, {_props(spec, 'properties')}, "
        f"{t('properties.createdate')} AS created_at, {t(f'properties.{spec.modified_property}')} AS modified_at "
        f"FROM {table}"
    )


def latest(sql: str, order: str) -> str:
    """One row per id: the first in ``order``."""
    return f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn FROM ({sql})) WHERE rn = 1"


def _values(spec: ObjectSpec) -> list[str]:
    return list(spec.text_columns) + ["created_at", "modified_at"]


def run_ctes(spec: ObjectSpec, newer_only: bool = False, restore: bool = False) -> str:
    """CTEs of one run: scan, b (batch), up (after upsert), skeys, t1, snap, missing,
    ins (inserted recovered rows), t2, vanished, t3 (before collapse)."""
    target = spec.object_type
    records = FEED_RECORDS if spec is CONTACTS else PAGE_RECORDS
    arrival = "ingest_seq" if spec is CONTACTS else "page_seq, position"
    values = _values(spec)
    vals = ", ".join(values)
    apply = "b.id IS NOT NULL"
    if newer_only:
        apply = "(b.id IS NOT NULL AND b.modified_at IS NOT NULL AND (e.stored IS NULL OR e.stored < b.modified_at))"
    b_cols = ", ".join(f"CASE WHEN {apply} THEN b.{c} ELSE c.{c} END AS {c}" for c in values)
    newest = (
        f", e AS (SELECT id, max(modified_at) AS stored FROM {target} GROUP BY id)" if newer_only else ""
    )
    join_e = " LEFT JOIN e ON c.id = e.id" if newer_only else ""
    t1 = "SELECT * FROM up"
    if restore:
        t1 = (
            f"SELECT id, {vals}, synced_at, CASE WHEN is_deleted AND id IN (SELECT id FROM skeys) THEN false "
            "ELSE is_deleted END AS is_deleted, CASE WHEN is_deleted AND id IN (SELECT id FROM skeys) THEN NULL "
            "ELSE deleted_at END AS deleted_at FROM up"
        )
    return f"""
WITH scan AS (SELECT * FROM ({records}) WHERE modified_at < {UPPER}
         AND modified_at >= (SELECT watermark FROM sync_metadata WHERE object_type = '{target}')),
b AS ({latest('SELECT * FROM scan', 'modified_at DESC NULLS LAST, ' + arrival)}){newest},
up AS (
  SELECT c.id, {b_cols}, CASE WHEN {apply} THEN {RUN} ELSE c.synced_at END AS synced_at, c.is_deleted, c.deleted_at
  FROM {target} c LEFT JOIN b ON c.id = b.id{join_e}
  UNION ALL
  SELECT id, {vals}, {RUN}, false, NULL FROM b WHERE id NOT IN (SELECT id FROM {target})
),
skeys AS (SELECT DISTINCT {spec.source_key} AS id FROM {'contact_snapshot' if spec is CONTACTS else 'company_snapshot'}),
t1 AS ({t1}),
snap AS ({latest(listing(spec), 'modified_at DESC NULLS LAST, listed_at')}),
missing AS (SELECT id FROM skeys WHERE id NOT IN (SELECT id FROM t1 WHERE is_deleted IS DISTINCT FROM true)),
ins AS (SELECT id, {vals}, {RUN} AS synced_at, false AS is_deleted, CAST(NULL AS TIMESTAMP) AS deleted_at
        FROM snap WHERE id IN (SELECT id FROM missing) AND id NOT IN (SELECT id FROM t1)),
t2 AS (SELECT * FROM t1 UNION ALL SELECT * FROM ins),
vanished AS (SELECT DISTINCT id FROM t2 WHERE is_deleted IS DISTINCT FROM true AND id NOT IN (SELECT id FROM skeys)),
t3 AS (SELECT id, {vals}, synced_at,
       CASE WHEN id IN (SELECT id FROM vanished) THEN true ELSE is_deleted END AS is_deleted,
       CASE WHEN id IN (SELECT id FROM vanished) THEN {RUN} ELSE deleted_at END AS deleted_at FROM t2)"""


def collapsed(spec: ObjectSpec, source: str) -> str:
    cols = _values(spec) + ["synced_at", "is_deleted", "deleted_at"]
    return f"SELECT id, {', '.join(f'max({c}) AS {c}' for c in cols)} FROM {source} GROUP BY id"


def run_sql(spec: ObjectSpec, reconcile: bool, restore: bool = False) -> str:
    """The table after an incremental or a reconciling run."""
    return run_ctes(spec, restore=restore) + "\n" + collapsed(spec, "t3" if reconcile else "up")


def report_sql(spec: ObjectSpec) -> str:
    """Metrics row of one reconciling run."""
    return run_ctes(spec) + f""",
result AS ({collapsed(spec, 't3')})
SELECT (SELECT count(*) FROM scan) AS fetched,
       (SELECT count(*) FROM b) AS batch_keys,
       (SELECT count(*) FROM scan) - (SELECT count(*) FROM b) AS duplicates_dropped,
       (SELECT count(*) FROM b WHERE id NOT IN (SELECT id FROM {spec.object_type})) AS inserted,
       (SELECT count(*) FROM b WHERE id IN (SELECT id FROM {spec.object_type})) AS updated,
       (SELECT count(*) FROM missing) AS recovered,
       (SELECT count(*) FROM b) + (SELECT count(*) FROM missing) AS records_synced,
       (SELECT count(*) FROM vanished) AS soft_deleted,
       (SELECT count(*) FROM result) AS total_rows,
       (SELECT count(*) FROM skeys) AS source_count,
       (SELECT count(*) FROM result WHERE is_deleted IS DISTINCT FROM true) AS target_count,
       (SELECT count(*) FROM skeys) = (SELECT count(*) FROM result WHERE is_deleted IS DISTINCT FROM true) AS counts_match"""


def first_load_sql(spec: ObjectSpec) -> str:
    vals = ", ".join(_values(spec))
    snap = latest(listing(spec), "modified_at DESC NULLS LAST, listed_at")
    return f"SELECT id, {vals}, {RUN} AS synced_at, false AS is_deleted, CAST(NULL AS TIMESTAMP) AS deleted_at FROM ({snap})"


ENTITY = "id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at, synced_at, is_deleted, deleted_at"

UPSERT_SQL = run_ctes(CONTACTS) + "\nSELECT * FROM up"
UPSERT_IF_NEWER_SQL = run_ctes(CONTACTS, newer_only=True) + "\nSELECT * FROM up"
MISSING_KEYS_SQL = run_ctes(CONTACTS) + "\nSELECT id FROM missing"
VANISHED_KEYS_SQL = run_ctes(CONTACTS) + (
    "\nSELECT DISTINCT id FROM up WHERE is_deleted IS DISTINCT FROM true AND id NOT IN (SELECT id FROM skeys)"
)
LOOKUP_BY_KEYS_SQL = run_ctes(CONTACTS) + (
    f"\nSELECT id, listed_at, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at "
    f"FROM ({listing(CONTACTS)}) WHERE id IN (SELECT id FROM missing)"
)
INSERT_MISSING_SQL = run_ctes(CONTACTS) + (
    f"\nSELECT {ENTITY} FROM contacts UNION ALL "
    f"SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at, {RUN}, false, NULL "
    "FROM snap WHERE id IN (SELECT id FROM missing) AND id NOT IN (SELECT id FROM contacts)"
)
SELF_HEAL_SQL = (
    f"WITH snap AS ({latest(listing(CONTACTS), 'modified_at DESC NULLS LAST, listed_at')}) "
    f"SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at, {RUN} AS synced_at, "
    "false AS is_deleted, CAST(NULL AS TIMESTAMP) AS deleted_at FROM snap "
    "WHERE id NOT IN (SELECT id FROM contacts)"
)
SOFT_DELETE_SQL = run_ctes(CONTACTS) + (
    ", v AS (SELECT DISTINCT id FROM up WHERE is_deleted IS DISTINCT FROM true AND id NOT IN (SELECT id FROM skeys)) "
    "SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at, synced_at, "
    "CASE WHEN id IN (SELECT id FROM v) THEN true ELSE is_deleted END AS is_deleted, "
    f"CASE WHEN id IN (SELECT id FROM v) THEN {RUN} ELSE deleted_at END AS deleted_at FROM contacts"
)
HIGH_WATERMARK_SQL = run_ctes(CONTACTS) + (
    "\nSELECT max(modified_at) AS watermark FROM (SELECT modified_at FROM b UNION ALL "
    "SELECT modified_at FROM snap WHERE id IN (SELECT id FROM missing))"
)
SCAN_INCREMENTAL_SQL = (
    "SELECT ingest_seq, batch_id, id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at "
    f"FROM ({FEED_RECORDS}) WHERE modified_at < {UPPER} "
    "AND modified_at >= (SELECT watermark FROM sync_metadata WHERE object_type = 'contacts')"
)
LATEST_PER_KEY_SQL = latest(SCAN_INCREMENTAL_SQL, "modified_at DESC NULLS LAST, ingest_seq")
STAMP_AUDIT_COLUMNS_SQL = (
    f"SELECT id, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at, {RUN} AS synced_at, "
    f"false AS is_deleted, CAST(NULL AS TIMESTAMP) AS deleted_at FROM ({LATEST_PER_KEY_SQL})"
)
STAGE_BATCH_SQL = STAMP_AUDIT_COLUMNS_SQL + (
    " WHERE length(id) <= 50 AND coalesce(length(phone), 0) <= 50 AND "
    + " AND ".join(f"coalesce(length({c}), 0) <= 255" for c in ("email", "firstname", "lastname", "jobtitle", "company"))
)
PREVIEW_CHANGES_SQL = (
    f"SELECT ingest_seq, raw_modified AS lastmodifieddate FROM (SELECT * FROM ({FEED_RECORDS}) "
    f"WHERE modified_at < {UPPER} AND modified_at >= (SELECT watermark FROM sync_metadata WHERE object_type = 'contacts') "
    "ORDER BY ingest_seq LIMIT 3) WHERE raw_modified IS NOT NULL AND raw_modified <> '' ORDER BY ingest_seq"
)
FLATTEN_COMPANIES_SQL = (
    "SELECT page_seq, position, id, name, domain, industry, city, country, created_at, modified_at "
    f"FROM ({PAGE_RECORDS})"
)
CONTACTS_INCREMENTAL_SYNC_SQL = run_sql(CONTACTS, reconcile=False)
CONTACTS_RECONCILE_SYNC_SQL = run_sql(CONTACTS, reconcile=True)
CONTACTS_RECONCILE_WITH_RESTORE_SQL = run_sql(CONTACTS, reconcile=True, restore=True)
COMPANIES_INCREMENTAL_SYNC_SQL = run_sql(COMPANIES, reconcile=False)
COMPANIES_RECONCILE_SYNC_SQL = run_sql(COMPANIES, reconcile=True)
SYNC_REPORT_SQL = report_sql(CONTACTS)
CONTACTS_FIRST_LOAD_SQL = first_load_sql(CONTACTS)
BACKFILL_IN_CHUNKS_SQL = CONTACTS_FIRST_LOAD_SQL

def norm(x: str) -> str:
    return NORM_DUCKDB.format(x=x)


OBJECTS = "(SELECT 'contacts' AS object_type UNION SELECT 'companies' UNION SELECT object_type FROM sync_metadata)"
DISTINCT_FEED = f"SELECT * FROM ({FEED_RECORDS}) QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1"
DISTINCT_PAGE_RECORDS = f"SELECT * FROM ({PAGE_RECORDS}) QUALIFY row_number() OVER (PARTITION BY page_seq, position) = 1"
CHANGE_KEYS = (
    f"SELECT 'contacts' AS object_type, id, modified_at FROM ({FEED_RECORDS}) "
    f"UNION ALL SELECT 'companies', id, modified_at FROM ({PAGE_RECORDS})"
)
COUNT_CHANGES_SQL = f"""
WITH c AS (SELECT r.object_type, count(DISTINCT r.id) AS n FROM ({CHANGE_KEYS}) r
           JOIN sync_metadata s ON r.object_type = s.object_type WHERE r.modified_at >= s.watermark GROUP BY 1)
SELECT o.object_type, s.watermark,
       CAST(CASE WHEN s.watermark IS NULL THEN 1 ELSE coalesce(c.n, 0) END AS BIGINT) AS changed
FROM {OBJECTS} o LEFT JOIN sync_metadata s USING (object_type) LEFT JOIN c USING (object_type)
"""
CHANGE_PRECHECK_SQL = f"""
WITH n AS ({COUNT_CHANGES_SQL})
SELECT coalesce((SELECT changed FROM n WHERE object_type = 'contacts'), 1) > 0
       OR coalesce((SELECT changed FROM n WHERE object_type = 'companies'), 1) > 0 AS has_changes,
       coalesce((SELECT changed FROM n WHERE object_type = 'contacts'), 1) AS contacts_changed,
       coalesce((SELECT changed FROM n WHERE object_type = 'companies'), 1) AS companies_changed,
       {RUN} AS checked_at
"""
_LANDED = (
    f"SELECT 'contacts' AS object_type, batch_id, id, landed_at, modified_at FROM ({DISTINCT_FEED}) "
    f"UNION ALL SELECT 'companies', batch_id, id, landed_at, modified_at FROM ({DISTINCT_PAGE_RECORDS})"
)
_LAG = "(epoch_us(landed_at) - epoch_us(modified_at)) / 1000000.0"
LANDING_LAG_SQL = f"""
SELECT object_type, CAST(landed_at AS DATE) AS landing_day, count(*) AS records,
       count(*) FILTER (WHERE modified_at IS NULL) AS unparsable,
       count(*) FILTER (WHERE {_LAG} > 3600) AS late_records,
       avg({_LAG}) AS avg_lag_seconds, max({_LAG}) AS max_lag_seconds
FROM ({_LANDED}) GROUP BY 1, 2
"""
STREAM_BATCH_METRICS_SQL = f"""
SELECT object_type, batch_id, count(*) AS records, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE modified_at IS NOT NULL AND {_LAG} > 3600) AS late_records,
       count(*) FILTER (WHERE modified_at IS NULL) AS unparsable, min(landed_at) AS first_landed_at
FROM ({_LANDED}) GROUP BY 1, 2
"""
_REASON = (
    "CASE WHEN s.object_type IS NULL THEN 'first_sync' "
    "WHEN s.source_count IS NULL OR s.target_count IS NULL THEN 'unknown_counts' "
    "WHEN s.source_count <> s.target_count THEN 'count_mismatch' "
    "WHEN coalesce(s.runs_since_reconcile, 0) >= 10 THEN 'periodic' ELSE 'counts_match' END"
)
RECONCILE_DECISION_SQL = (
    f"SELECT o.object_type, {_REASON} <> 'counts_match' AS run, {_REASON} AS reason "
    f"FROM {OBJECTS} o LEFT JOIN sync_metadata s USING (object_type)"
)
ADVANCE_COUNTER_SQL = f"""
SELECT s.object_type, s.watermark, s.records_synced, s.source_count, s.target_count, s.counts_match,
       CAST(CASE WHEN s.watermark IS NULL THEN s.runs_since_reconcile
                 WHEN {_REASON} <> 'counts_match' THEN 0 ELSE coalesce(s.runs_since_reconcile, 0) + 1 END AS BIGINT)
         AS runs_since_reconcile,
       CASE WHEN s.watermark IS NOT NULL AND {_REASON} <> 'counts_match' THEN {RUN} ELSE s.last_reconciled_at END
         AS last_reconciled_at,
       s.updated_at
FROM sync_metadata s
"""
_CONTACT_LATEST = latest(listing(CONTACTS), "modified_at DESC NULLS LAST, listed_at")
REAPPEARED_TOMBSTONES_SQL = f"""
WITH t AS (SELECT id, max(deleted_at) AS deleted_at FROM contacts GROUP BY id
           HAVING bool_and(coalesce(is_deleted, false)))
SELECT t.id, t.deleted_at, s.modified_at AS source_modified_at FROM t JOIN ({_CONTACT_LATEST}) s USING (id)
"""
_CURRENT_CONTACTS = f"SELECT * FROM ({collapsed(CONTACTS, 'contacts')}) WHERE is_deleted IS DISTINCT FROM true"
CURRENT_COMPANIES = f"SELECT * FROM ({collapsed(COMPANIES, 'companies')}) WHERE is_deleted IS DISTINCT FROM true"
_DIFF = ", ".join(
    f"CASE WHEN tg.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in CONTACTS.text_columns + ("modified_at",)
)
MISSED_UPDATES_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT tg.id, tg.modified_at AS target_modified_at, s.modified_at AS source_modified_at,
         list_filter([{_DIFF}], lambda x: x IS NOT NULL) AS differing
  FROM ({_CURRENT_CONTACTS}) tg JOIN ({_CONTACT_LATEST}) s ON tg.id = s.id)
WHERE len(differing) > 0
"""
CONTACT_COMPANY_MATCH_SQL = f"""
WITH d AS (SELECT {norm('domain')} AS k, min(id) AS cid FROM ({CURRENT_COMPANIES}) WHERE {norm('domain')} IS NOT NULL GROUP BY 1),
     n AS (SELECT {norm('name')} AS k, min(id) AS cid FROM ({CURRENT_COMPANIES}) WHERE {norm('name')} IS NOT NULL GROUP BY 1),
     x AS (SELECT id, CASE WHEN contains(email, '@') THEN {norm("regexp_extract(email, '@([^@]*)$', 1)")} END AS email_domain,
                  {norm('company')} AS cn FROM ({_CURRENT_CONTACTS}))
SELECT x.id, x.email_domain, d.cid AS by_domain, n.cid AS by_name,
       (d.cid IS NOT NULL OR n.cid IS NOT NULL) AS linked, coalesce(d.cid = n.cid, false) AS agree
FROM x LEFT JOIN d ON x.email_domain = d.k LEFT JOIN n ON x.cn = n.k
"""
_ENTRIES = ", ".join(f"{{'k': '{c}', 'v': {c}}}" for c in CONTACTS.text_columns)
COMPACT_PROPERTIES_SQL = (
    f"SELECT id, map_from_entries(list_filter([{_ENTRIES}], lambda e: e.k IN ('email', 'firstname', 'lastname') "
    "OR (e.v IS NOT NULL AND e.v <> ''))) AS properties FROM contacts"
)
_WIDTHS_OK = " AND ".join(
    [f"coalesce(length({c}), 0) <= {CONTACTS.width(c)}" for c in CONTACTS.text_columns]
)
INGEST_CONTACT_FEED_SQL = f"""
SELECT ingest_seq, id, batch_id, landed_at, email, firstname, lastname, phone, jobtitle, company, created_at, modified_at
FROM ({DISTINCT_FEED}) WHERE length(trim(id)) BETWEEN 1 AND 50 AND {_WIDTHS_OK}
"""
_COMPANY_WIDTHS_OK = " AND ".join(f"coalesce(length({c}), 0) <= 255" for c in COMPANIES.text_columns)
INGEST_COMPANY_PAGES_SQL = f"""
SELECT page_seq, position, batch_id, landed_at, page_total, id, name, domain, industry, city, country, created_at, modified_at
FROM ({DISTINCT_PAGE_RECORDS}) WHERE length(trim(coalesce(id, ''))) BETWEEN 1 AND 50 AND {_COMPANY_WIDTHS_OK}
"""
ENSURE_TABLES_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ' ELSE data_type END AS data_type
FROM information_schema.columns WHERE table_name IN ('contacts', 'companies', 'sync_metadata')
"""

_TAKE = (
    "w.id IS NOT NULL AND (o.id IS NULL OR (w.modified_at IS NOT NULL AND "
    "(o.modified_at IS NULL OR o.modified_at < w.modified_at)))"
)
# Final table of the newer-only contacts stream, with synced_at left out (it is the
# time of whichever micro-batch applied the row).
CONTACTS_STREAM_SYNC_SQL = f"""
WITH w AS ({latest(FEED_RECORDS, 'modified_at DESC NULLS LAST, ingest_seq')}),
     o AS ({collapsed(CONTACTS, 'contacts')})
SELECT coalesce(o.id, w.id) AS id,
       {', '.join(f'CASE WHEN {_TAKE} THEN w.{c} ELSE o.{c} END AS {c}' for c in _values(CONTACTS))},
       CAST(NULL AS TIMESTAMP) AS synced_at,
       CASE WHEN o.id IS NULL THEN false ELSE o.is_deleted END AS is_deleted,
       CASE WHEN o.id IS NULL THEN NULL ELSE o.deleted_at END AS deleted_at
FROM o FULL OUTER JOIN w ON o.id = w.id
"""

CLEANUP_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before,
       (SELECT count(DISTINCT id) FROM {t}) AS keys_before,
       (SELECT count(*) FROM (SELECT id FROM {t} GROUP BY id HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {t} GROUP BY id HAVING count(*) > 1))
         AS surplus_rows,
       (SELECT count(*) FROM ({collapsed(spec, t)})) AS rows_after,
       (SELECT count(DISTINCT id) FROM ({collapsed(spec, t)})) AS keys_after,
       true AS is_unique"""
    for t, spec in (("contacts", CONTACTS), ("companies", COMPANIES))
)
SYNC_IF_CHANGED_SQL = f"""
WITH n AS ({COUNT_CHANGES_SQL})
SELECT object_type, changed, (SELECT max(changed) FROM n) >= 1 AS ran FROM n
"""


def _object_run_report(spec: ObjectSpec) -> str:
    """One report row for the run the stored state chooses for the object."""
    target = spec.object_type
    values = _values(spec)
    vals = ", ".join(values)
    reason = _REASON.replace("s.", "st.")
    first = ", ".join(f"CASE WHEN l.id IS NOT NULL THEN l.{c} ELSE c.{c} END AS {c}" for c in values)
    listing_table = "contact_snapshot" if spec is CONTACTS else "company_snapshot"
    return run_ctes(spec) + f""",
st AS (SELECT * FROM sync_metadata WHERE object_type = '{target}'),
kind AS (SELECT CASE WHEN (SELECT watermark FROM st) IS NULL THEN 'initial'
                     WHEN (SELECT {reason} FROM (SELECT 1 AS one) LEFT JOIN st ON true) <> 'counts_match' THEN 'reconcile'
                     ELSE 'incremental' END AS k),
iup AS (
  SELECT c.id, {first}, CASE WHEN l.id IS NOT NULL THEN {RUN} ELSE c.synced_at END AS synced_at, c.is_deleted, c.deleted_at
  FROM {target} c LEFT JOIN snap l ON c.id = l.id
  UNION ALL SELECT id, {vals}, {RUN}, false, NULL FROM snap WHERE id NOT IN (SELECT id FROM {target})),
ini AS ({collapsed(spec, 'iup')}),
inc AS ({collapsed(spec, 'up')}),
rec AS ({collapsed(spec, 't3')})
SELECT '{target}' AS object_type, k AS run_kind,
  CASE k WHEN 'initial' THEN (SELECT count(*) FROM {listing_table}) ELSE (SELECT count(*) FROM scan) END AS fetched,
  CASE k WHEN 'initial' THEN (SELECT count(*) FROM snap) ELSE (SELECT count(*) FROM b) END AS batch_keys,
  CASE k WHEN 'initial' THEN (SELECT count(*) FROM snap WHERE id NOT IN (SELECT id FROM {target}))
         ELSE (SELECT count(*) FROM b WHERE id NOT IN (SELECT id FROM {target})) END AS inserted,
  CASE k WHEN 'initial' THEN (SELECT count(*) FROM snap WHERE id IN (SELECT id FROM {target}))
         ELSE (SELECT count(*) FROM b WHERE id IN (SELECT id FROM {target})) END AS updated,
  CASE k WHEN 'reconcile' THEN (SELECT count(*) FROM missing) ELSE 0 END AS recovered,
  CASE k WHEN 'reconcile' THEN (SELECT count(*) FROM vanished) ELSE 0 END AS soft_deleted,
  CASE k WHEN 'initial' THEN (SELECT count(*) FROM iup) - (SELECT count(*) FROM ini)
         WHEN 'incremental' THEN (SELECT count(*) FROM up) - (SELECT count(*) FROM inc)
         ELSE (SELECT count(*) FROM t3) - (SELECT count(*) FROM rec) END AS duplicate_rows_removed,
  CASE k WHEN 'initial' THEN (SELECT count(*) FROM snap) WHEN 'reconcile' THEN (SELECT count(*) FROM skeys) END AS source_count,
  CASE k WHEN 'initial' THEN (SELECT count(*) FROM ini WHERE is_deleted IS DISTINCT FROM true)
         WHEN 'reconcile' THEN (SELECT count(*) FROM rec WHERE is_deleted IS DISTINCT FROM true) END AS target_count,
  CASE k WHEN 'initial' THEN (SELECT count(*) FROM snap) = (SELECT count(*) FROM ini WHERE is_deleted IS DISTINCT FROM true)
         WHEN 'reconcile' THEN (SELECT count(*) FROM skeys) = (SELECT count(*) FROM rec WHERE is_deleted IS DISTINCT FROM true)
         END AS counts_match
FROM kind"""


# Both objects in order; an object whose validated counts differ stops the job, so
# the objects after it have no row.
SYNC_ALL_OBJECTS_SQL = f"""
WITH c AS ({_object_run_report(CONTACTS)}),
     k AS ({_object_run_report(COMPANIES)})
SELECT * FROM c UNION ALL SELECT * FROM k WHERE (SELECT counts_match FROM c) IS DISTINCT FROM false
"""

SYNC_LAG_SQL = f"""
WITH p AS (SELECT r.object_type, count(*) AS pending_records, count(DISTINCT r.id) AS pending_ids,
                  max(r.modified_at) AS newest_change
           FROM ({CHANGE_KEYS}) r LEFT JOIN sync_metadata s ON r.object_type = s.object_type
           WHERE r.modified_at < {UPPER} AND (s.watermark IS NULL OR r.modified_at >= s.watermark) GROUP BY 1)
SELECT object_type, s.watermark, p.newest_change, coalesce(p.pending_records, 0) AS pending_records,
       coalesce(p.pending_ids, 0) AS pending_ids,
       (epoch_us(p.newest_change) - epoch_us(s.watermark)) / 1000000.0 AS lag_seconds
FROM sync_metadata s FULL JOIN p USING (object_type)
"""

_VERSIONS = f"SELECT DISTINCT object_type, id, modified_at FROM ({CHANGE_KEYS}) WHERE modified_at IS NOT NULL"
CHANGE_VOLUME_BY_DAY_SQL = f"""
SELECT object_type, CAST(modified_at AS DATE) AS day, count(*) AS versions, count(DISTINCT id) AS changed_ids
FROM ({_VERSIONS}) GROUP BY 1, 2
"""
MOST_CHANGED_RECORDS_SQL = f"""
WITH c AS (SELECT object_type, id, count(*) AS versions FROM ({_VERSIONS}) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY object_type ORDER BY versions DESC, id) AS rank FROM c)
SELECT object_type, CAST(rank AS INTEGER) AS rank, id, versions FROM r WHERE rank <= 10
"""
DUPLICATE_EMAILS_SQL = f"""
WITH e AS (SELECT DISTINCT id, {norm('email')} AS email_norm FROM ({_CURRENT_CONTACTS}))
SELECT email_norm, list_sort(list(id)) AS ids, count(*) AS id_count
FROM e WHERE email_norm IS NOT NULL GROUP BY email_norm HAVING count(*) > 1
"""
SAME_PERSON_GROUPS_SQL = f"""
WITH RECURSIVE c AS ({_CURRENT_CONTACTS}),
     r AS (SELECT id, email, firstname, lastname, phone FROM c
           UNION SELECT contact_id, properties.email, properties.firstname, properties.lastname, properties.phone FROM contact_feed WHERE contact_id IN (SELECT id FROM c)),
     n AS (SELECT id, {norm('email')} AS e, {norm('firstname')} AS f, {norm('lastname')} AS l, NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS p FROM r),
     k AS (SELECT id, [e] AS key FROM n WHERE e IS NOT NULL UNION SELECT id, [f, l, p] FROM n WHERE f IS NOT NULL AND l IS NOT NULL AND p IS NOT NULL),
     s AS (SELECT id, min(id) OVER (PARTITION BY key) AS least FROM k),
     link AS (SELECT id AS a, least AS b FROM s WHERE id <> least UNION SELECT least, id FROM s WHERE id <> least),
     w AS (SELECT id, id AS other FROM c UNION SELECT w.id, link.b FROM w JOIN link ON w.other = link.a)
SELECT id, min(other) AS person_id, count(*) AS contacts FROM w GROUP BY id
"""
