"""Jobs that compare the tables with their source, and that look at how changes arrive.

Each job has beside it a DuckDB statement of what it returns, where SQL can state it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import changes, digests, landings, reconcile, sketches
from tablesync.operators.dedup import collapse_duplicates
from tablesync.operators.joins import Measured
from tablesync.operators.tombstones import active_rows
from tablesync.plans import context
from tablesync.plans.monitoring_jobs import change_records
from tablesync.plans.sql_text import CONTACTS_RECONCILE_SYNC_SQL, DISTINCT_PAGE_RECORDS, FEED_RECORDS, RUN, collapsed, latest, listing
from tablesync.plans.sync_jobs import run_sync
from tablesync.sources.landed import flatten_feed
from tablesync.spec import COMPANIES, CONTACTS


def landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of the feeds: each unbroken spell of landings, and the silence after it."""
    source = context.source(spark, folder)
    parts = [
        df.groupBy(number).agg(F.min("landed_at").alias("landed_at")).select(F.lit(spec.object_type).alias("object_type"), "landed_at")
        for df, number, spec in ((source.contact_feed(), "ingest_seq", CONTACTS), (source.company_pages(), "page_seq", COMPANIES))
    ]
    return landings.landing_spells(parts[0].unionByName(parts[1]))


LANDING_GAPS_SQL = """
WITH l AS (SELECT DISTINCT 'contacts' AS object_type, ingest_seq AS n, landed_at FROM contact_feed
           UNION ALL SELECT DISTINCT 'companies', page_seq, landed_at FROM company_pages),
     o AS (SELECT *, coalesce(landed_at - lag(landed_at) OVER w > INTERVAL 15 MINUTE, true) AS opens FROM l WINDOW w AS (PARTITION BY object_type ORDER BY landed_at)),
     s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY object_type ORDER BY landed_at) AS spell FROM o),
     g AS (SELECT object_type, min(landed_at) AS started_at, max(landed_at) AS ended_at, count(*) AS landings FROM s GROUP BY object_type, spell)
SELECT *, (epoch_us(lead(started_at) OVER (PARTITION BY object_type ORDER BY started_at)) - epoch_us(ended_at)) / 1e6 AS quiet_seconds FROM g
"""


def key_digest_diff(spark: SparkSession, folder: str, keys_per_group: int = digests.KEYS_PER_GROUP) -> DataFrame:
    """Ids that only the source or only the table has, found through stored digests of id groups."""
    wh, source = context.warehouse(spark, folder, ()), context.source(spark, folder)
    parts = []
    for spec in (CONTACTS, COMPANIES):
        listed = source.snapshot(spec).select(F.col(spec.source_key).alias("id"))
        active = active_rows(context.entity_table(spark, folder, spec)).select("id")
        groups = digests.group_count(listed.count(), keys_per_group)
        for side, keys in (("source", listed), ("target", active)):
            own = digests.key_digests(keys, groups).select(F.lit(spec.object_type).alias("object_type"), F.lit(side).alias("side"), "*")
            stored = wh.append("key_digests", own, batch_key=f"{spec.object_type}-{side}")
        of = stored.where(F.col("object_type") == spec.object_type)
        differ = digests.differing_groups(of.where("side = 'source'"), of.where("side = 'target'"))
        opened = Measured(differ, differ.count())
        found = digests.one_sided_keys(listed, active, opened, groups)
        parts.append(found.select(F.lit(spec.object_type).alias("object_type"), "id", "side"))
    return parts[0].unionByName(parts[1])


KEY_DIGEST_DIFF_SQL = " UNION ALL ".join(
    f"SELECT '{spec.object_type}' AS object_type, id, '{side}' AS side FROM ({one} EXCEPT {two})"
    for spec in (CONTACTS, COMPANIES)
    for listed, active in [(f"SELECT {spec.source_key} AS id FROM {spec.source_key.split('_')[0]}_snapshot", f"SELECT id FROM {spec.object_type} WHERE is_deleted IS DISTINCT FROM true")]
    for side, one, two in (("source", listed, active), ("target", active, listed))
)


def stored_key_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """About how many records changed on each day, in the week up to it, and so far, from stored daily summaries.

    The last landed day is stored by a run of its own, as a daily run does.
    """
    wh, records = context.warehouse(spark, folder, ()), change_records(spark, folder).select("object_type", "id", "landed_at")
    newest = records.agg(F.date_from_unix_date(F.floor(F.unix_seconds(F.max("landed_at")) / 86_400).cast("int"))).first()[0]
    sketches.store_sketches(wh, records, until=newest)
    return sketches.distinct_over_ranges(sketches.store_sketches(wh, records))


#: The exact numbers that the estimates stand for.
EXACT_KEY_COUNTS_SQL = f"""
WITH r AS (SELECT 'contacts' AS object_type, id, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM ({FEED_RECORDS})
           UNION ALL SELECT 'companies', id, CAST(timezone('UTC', landed_at) AS DATE) FROM ({DISTINCT_PAGE_RECORDS})),
     k AS (SELECT DISTINCT * FROM r WHERE id IS NOT NULL), d AS (SELECT DISTINCT object_type, day FROM k)
SELECT d.object_type, d.day, count(DISTINCT id) FILTER (WHERE k.day = d.day) AS day_ids,
       count(DISTINCT id) FILTER (WHERE k.day > d.day - 7) AS week_ids, count(DISTINCT id) AS total_ids
FROM d JOIN k ON k.object_type = d.object_type AND k.day <= d.day GROUP BY d.object_type, d.day
"""


def contacts_value_repair(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The contacts table made equal to the full source listing, by value: also heals updates the feed missed."""
    wh, source = context.warehouse(spark, folder, ("contacts",)), context.source(spark, folder)
    listed = source.snapshot_records(CONTACTS)
    fixed = reconcile.repair_values(collapse_duplicates(wh.read("contacts")), reconcile.latest_listing(listed), CONTACTS, context.run_time(spark, run_ts))
    table = wh.write("contacts", fixed, note="repair by value")
    counts = reconcile.validate_counts(listed, table).first()
    if not counts["counts_match"]:
        raise RuntimeError(f"{counts['source_count']} listed contacts, but {counts['target_count']} active rows after the repair")
    return table


_VALUES = [*CONTACTS.text_columns, "created_at", "modified_at"]
CONTACTS_VALUE_REPAIR_SQL = f"""
WITH o AS ({collapsed(CONTACTS, 'contacts')}), s AS ({latest(listing(CONTACTS), 'modified_at DESC NULLS LAST, listed_at')}),
     j AS (SELECT coalesce(o.id, s.id) AS key, o, s, o.id IS NOT NULL AND s.id IS NOT NULL AND o.is_deleted IS DISTINCT FROM true
                  AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM s.{c}" for c in _VALUES)} AS same, s.id IS NOT NULL AS listed FROM o FULL JOIN s ON o.id = s.id)
SELECT key AS id, {", ".join(f"CASE WHEN listed THEN s.{c} ELSE o.{c} END AS {c}" for c in _VALUES)},
       CASE WHEN listed AND NOT same THEN {RUN} ELSE o.synced_at END AS synced_at,
       CASE WHEN listed AND NOT same THEN false WHEN NOT listed THEN true ELSE o.is_deleted END AS is_deleted,
       CASE WHEN listed AND NOT same THEN NULL WHEN NOT listed AND o.is_deleted IS DISTINCT FROM true THEN {RUN} ELSE o.deleted_at END AS deleted_at
FROM j
"""


def contacts_change_set(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The rows that a reconciling contacts run changes, and what changed; a stored copy of the table follows by them alone."""
    old = context.contacts(spark, folder)
    new = run_sync(spark, folder, CONTACTS, "reconcile", run_ts).table
    copy = context.warehouse(spark, folder, ("contacts",))
    found = copy.write("contacts_changes", changes.change_set(old, new), note="change set")
    copy.write("contacts", changes.apply_changes(copy.read("contacts"), Measured(found, found.count())), note="follow the change set")
    return found


_REST = [c for c in CONTACTS.columns if c != "id"]
CONTACTS_CHANGE_SET_SQL = f"""
WITH n AS ({CONTACTS_RECONCILE_SYNC_SQL}), c AS ({collapsed(CONTACTS, 'contacts')}),
     k AS (SELECT id, count(*) AS old_rows, bool_or(is_deleted IS DISTINCT FROM true) AS was FROM contacts GROUP BY id),
     j AS (SELECT n.*, CASE WHEN old_rows IS NULL THEN 'insert' WHEN was AND n.is_deleted THEN 'delete' ELSE 'update' END AS change, coalesce(old_rows, 0) AS old_rows,
                  CASE WHEN old_rows > 0 THEN list_filter([{", ".join(f"CASE WHEN n.{x} IS DISTINCT FROM c.{x} THEN '{x}' END" for x in _REST)}], lambda x: x IS NOT NULL) END AS differing
           FROM n LEFT JOIN k ON n.id = k.id LEFT JOIN c ON n.id = c.id)
SELECT * FROM j WHERE old_rows <> 1 OR len(differing) > 0
"""


def stale_contact_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts that are behind the source listing, and why."""
    source = context.source(spark, folder)
    state = context.state_table(spark, folder).where(F.col("object_type") == CONTACTS.object_type).first()
    feed = flatten_feed(source.contact_feed(), CONTACTS).select("id", "modified_at", "landed_at")
    return reconcile.stale_causes(source.snapshot_records(CONTACTS), context.contacts(spark, folder), feed, state and state["watermark"])


STALE_CONTACT_CAUSES_SQL = f"""
WITH s AS (SELECT id, max(modified_at) AS m FROM ({listing(CONTACTS)}) GROUP BY id), t AS (SELECT id, max(modified_at) AS modified_at FROM contacts GROUP BY id),
     f AS (SELECT id, modified_at, landed_at FROM ({FEED_RECORDS})), w AS (SELECT max(watermark) AS w FROM sync_metadata WHERE object_type = 'contacts'),
     j AS (SELECT s.id, m AS source_modified_at, t.modified_at AS target_modified_at,
                  (SELECT min(landed_at) FROM f WHERE f.id = s.id AND f.modified_at = m) AS first_landed_at, s.id IN (SELECT id FROM f WHERE modified_at IS NULL) AS unread
           FROM s LEFT JOIN t ON s.id = t.id WHERE (m = t.modified_at) IS NOT true)
SELECT j.* EXCLUDE (unread), CASE WHEN source_modified_at IS NULL THEN 'no_time' WHEN first_landed_at IS NOT NULL AND (w IS NULL OR source_modified_at >= w) THEN 'pending'
       WHEN first_landed_at IS NOT NULL THEN 'skipped' WHEN unread THEN 'unreadable' ELSE 'not_landed' END AS cause
FROM j, w
"""


def sync_schedule_replay(spark: SparkSession, folder: str) -> DataFrame:
    """How often other sync schedules would have run over the landed history, and how long changes would have waited."""
    return landings.replay_schedules(change_records(spark, folder, distinct_landings=True).select("landed_at"))
