"""Landing store, past values, growth and completeness on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tablesync.functions.timestamps import parse_time
from tablesync.operators import history
from tablesync.plans import context
from tablesync.plans.maintenance import ensure_tables
from tablesync.plans.sync import SyncOptions, sync_object
from tablesync.session import new_work_folder
from tablesync.sources.landed import parse_pages
from tablesync.sources.landing_store import LandingStore, StoredSource
from tablesync.spec import COMPANIES, CONTACTS

T0 = dt.datetime(2024, 1, 31, 22)


def test_periods_neither_overlap_nor_leave_gaps(spark):
    """Changes hours and days apart; a value that returns opens a period of its own."""
    own = [("a", 0, "x"), ("a", 1, "x"), ("a", 5, "y"), ("a", 80, "y"), ("a", 81, "x"), ("a", 200, None), ("a", 201, ""), ("b", 3, None), ("a", 81, "late copy")]
    rows = [(i, key, T0 + dt.timedelta(hours=h), v, *[None] * 5) for i, (key, h, v) in enumerate(own)] + [(99, "a", None, "no time", *[None] * 5)]
    changes = spark.createDataFrame(rows, "ingest_seq long, id string, modified_at timestamp_ntz, " + ", ".join(f"{c} string" for c in CONTACTS.text_columns))
    found = history.validity_periods(changes, CONTACTS).orderBy("id", "valid_from").collect()
    at = {h: T0 + dt.timedelta(hours=h) for h in range(300)}
    assert [(r.id, r.valid_from, r.valid_to, r.email) for r in found] == [
        ("a", at[0], at[5], "x"), ("a", at[5], at[81], "y"), ("a", at[81], at[200], "x"), ("a", at[200], at[201], None), ("a", at[201], None, ""), ("b", at[3], None, None),
    ]


def test_last_total_is_the_number_of_contacts_left(spark, sf001):
    from tablesync.plans.history_jobs import account_growth

    growth = account_growth(spark, sf001)
    last = growth.groupBy("company_id").agg(F.max_by("total", "month").alias("total"), (F.sum("gained") - F.sum("lost")).alias("left"))
    assert last.where("total <> left OR total < 0").count() == 0 and growth.count() > 0


def test_completeness_of_batches(spark):
    """Several searches in one batch, a repeated page, a page that is cut short, and a total that is missing."""

    def page(n, total, more):
        return json.dumps({"total": total, "results": [{"id": str(i)} for i in range(n)]} | ({"paging": {"next": {"after": "1"}}} if more else {}))

    rows = [(1, 1, page(2, 3, True)), (2, 1, page(1, 3, False)), (3, 1, page(4, 4, False)), (3, 1, page(4, 4, False)), (4, 2, page(2, 2, False)[:-9]), (5, 3, page(1, 2, False)), (6, 4, page(0, None, False)), (7, 5, "[]")]
    pages = spark.createDataFrame([(s, b, T0, body) for s, b, body in rows], "page_seq long, batch_id long, landed_at timestamp, body string")
    parsed = parse_pages(pages).select("page_seq", "batch_id", F.when(F.col("results").isNotNull(), F.size("results")).alias("n_records"), "page_total", "has_next")
    found = history.page_completeness(parsed).orderBy("batch_id").collect()
    assert [tuple(r) for r in found] == [(1, 3, 0, 7, 7, True), (2, 1, 1, 0, 0, False), (3, 1, 0, 1, 2, False), (4, 1, 0, 0, 0, True), (5, 1, 1, 0, 0, False)]


def test_store_gains_each_record_once_and_syncs_read_only_their_days(spark, sf001):
    wh, source = context.warehouse(spark, sf001), context.source(spark, sf001)
    store = LandingStore(wh)
    for until in ("2024-02-01 00:00:00 UTC", "2024-03-30 12:00:00 UTC", None, None):
        run = store.land(source, CONTACTS, until)
    stored = store.records(CONTACTS)
    assert stored.count() == source.contact_feed().select("ingest_seq").distinct().count()
    assert stored.where(F.col("run") == run).count() == 0, "one more run adds nothing"
    options = SyncOptions(run_ts=dt.datetime(2024, 4, 1), fail_on_mismatch=False)
    from tablesync.plans.sync import change_scan

    plan = change_scan(stored, dt.datetime(2024, 3, 30), options)._jdf.queryExecution().toString()
    assert "modified_day" in plan.split("PartitionFilters: [")[-1].split("]")[0]
    one = sync_object(wh, StoredSource(store, sf001), CONTACTS, options, run_kind="incremental").table
    two = sync_object(context.warehouse(spark, sf001), source, CONTACTS, options, run_kind="incremental").table
    assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_tables_without_delete_columns_read_their_defaults(spark, sf001):
    folder = new_work_folder(spark, "old-tables")
    for name in ("contacts", "companies", "sync_metadata"):
        spark.read.parquet(f"{sf001}/{name}.parquet").drop("is_deleted", "deleted_at").write.parquet(f"{folder}/{name}.parquet")
    wh = context.warehouse(spark, folder)
    ensure_tables(wh, [CONTACTS, COMPANIES])
    assert wh.read("contacts").where("is_deleted = false AND deleted_at IS NULL").count() == wh.read("contacts").count() > 0


def test_date_with_a_zone_is_midnight_there(spark):
    texts = ["2024-01-01Z", "2024-01-01+02:00", "2024-01-01", "2024-01", "2024-01-01T10:00Z"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time("t")).collect()
    assert [r[0] for r in found] == [dt.datetime(2024, 1, 1), dt.datetime(2023, 12, 31, 22), dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 1, 10)]
