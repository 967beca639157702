"""Monitoring jobs over the landed feeds and the entity tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import analytics, people
from tablesync.operators.dedup import collapse_duplicates
from tablesync.operators.reconcile import latest_listing
from tablesync.operators.tombstones import active_rows
from tablesync.plans import context
from tablesync.sources.landed import flatten_feed, page_records
from tablesync.spec import COMPANIES, CONTACTS

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def feed_records(spark: SparkSession, folder: str, distinct_landings: bool = False) -> DataFrame:
    """Contact feed rows as ``object_type, id, landed_at, batch_id, modified_at``."""
    f = flatten_feed(context.source(spark, folder).contact_feed(), CONTACTS)
    if distinct_landings:
        f = f.select("ingest_seq", "id", "landed_at", "batch_id", "modified_at").dropDuplicates(["ingest_seq"])
    return f.select(F.lit("contacts").alias("object_type"), "id", "landed_at", "batch_id", "modified_at")


def page_change_records(spark: SparkSession, folder: str, distinct_landings: bool = False) -> DataFrame:
    """Records inside valid company pages as ``object_type, id, landed_at, batch_id, modified_at``."""
    r = page_records(context.source(spark, folder).company_pages(), COMPANIES)
    if distinct_landings:
        r = r.select("page_seq", "position", "id", "landed_at", "batch_id", "modified_at").dropDuplicates(["page_seq", "position"])
    return r.select(F.lit("companies").alias("object_type"), "id", "landed_at", "batch_id", "modified_at")


def change_records(spark: SparkSession, folder: str, distinct_landings: bool = False) -> DataFrame:
    return feed_records(spark, folder, distinct_landings).unionByName(
        page_change_records(spark, folder, distinct_landings)
    )


def change_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``object_type, id, modified_at`` of every landed change record."""
    return change_records(spark, folder).select("object_type", "id", "modified_at")


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay per object and landing day."""
    return analytics.landing_lag(change_records(spark, folder, distinct_landings=True))


def change_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct versions and distinct records modified per object and day."""
    return analytics.change_volume_by_day(change_records(spark, folder))


def most_changed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The ten records with the most distinct versions per object."""
    return analytics.most_changed_records(change_records(spark, folder), 10)


def current_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Active rows of the contacts table after collapsing duplicate ids."""
    return active_rows(collapse_duplicates(context.contacts(spark, folder)))


def missed_updates_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows whose stored values differ from the source listing."""
    src = latest_listing(context.source(spark, folder).snapshot_records(CONTACTS))
    return analytics.missed_updates(current_contacts(spark, folder), src, CONTACTS.text_columns)


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Emails shared by several current contacts once case and blanks are ignored."""
    return analytics.duplicate_emails(current_contacts(spark, folder).where(F.col("email").isNotNull()))


def same_person_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Current contacts that are one person by an email, or a name and phone, they have or once had: to merge at the source."""
    feed = context.source(spark, folder).contact_feed().select(F.col(CONTACTS.source_key).alias("id"), "properties.*")
    return people.person_groups(current_contacts(spark, folder), feed)


def contact_company_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each current contact linked to its company by email domain and by name."""
    comp = active_rows(collapse_duplicates(context.companies(spark, folder)))
    return analytics.contact_company_match(current_contacts(spark, folder), comp)


def approx_source_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct live source ids per object."""
    src = context.source(spark, folder)
    parts = [
        src.snapshot(spec).select(F.lit(spec.object_type).alias("object_type"), F.col(spec.source_key).alias("id"))
        for spec in (CONTACTS, COMPANIES)
    ]
    keys = parts[0].unionByName(parts[1])
    return keys.groupBy("object_type").agg(F.approx_count_distinct("id", 0.005).cast("bigint").alias("approx_ids"))


def sync_lag(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per object: watermark, newest landed change before the run, pending records and
    ids, and how many seconds the watermark trails that change."""
    R = context.run_time(spark, run_ts)
    upper = F.timestamp_add("MILLISECOND", F.lit(1), F.lit(R.isoformat(sep=" ")).cast("timestamp_ntz"))
    return analytics.sync_lag(change_keys(spark, folder), context.state_table(spark, folder), upper)


def _pending(spark: SparkSession, folder: str, run_ts: dt.datetime | None) -> DataFrame:
    """Change records with ``watermark <= modified < run + 1 ms`` per object."""
    R = context.run_time(spark, run_ts)
    wm = context.state_table(spark, folder).select("object_type", "watermark")
    upper = F.timestamp_add("MILLISECOND", F.lit(1), F.lit(R.isoformat(sep=" ")).cast("timestamp_ntz"))
    c = change_keys(spark, folder).join(F.broadcast(wm), "object_type", "left")
    return c.where(
        (F.col("modified_at") < upper)
        & (F.col("watermark").isNull() | (F.col("modified_at") >= F.col("watermark")))
    )


def approx_change_quantiles(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Approximate quantiles of pending change times per object; null without values."""
    pending = _pending(spark, folder, run_ts)
    q = analytics.approx_time_quantiles(pending, QUANTILES)
    grid = spark.createDataFrame(
        [(o, float(x)) for o in ("contacts", "companies") for x in QUANTILES], "object_type string, q double"
    )
    return grid.join(q, ["object_type", "q"], "left").select("object_type", "q", "value")


def slice_by_time(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Adjacent windows of under 10,000 contact changes covering the pending range."""
    R = context.run_time(spark, run_ts)
    state = context.state_table(spark, folder).where(F.col("object_type") == "contacts").collect()
    W = state[0]["watermark"] if state else None
    records = context.source(spark, folder).change_records(CONTACTS)
    upper = R + dt.timedelta(milliseconds=1)
    if W is None:
        W = records.agg(F.min("modified_at")).collect()[0][0] or R
    rows = records.where(
        (F.col("modified_at") >= F.lit(W.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (F.col("modified_at") < F.lit(upper.isoformat(sep=" ")).cast("timestamp_ntz"))
    )
    return analytics.time_slices(rows, W, upper)
