"""Properties of the runs over whole tables: replays change only audit columns, a
restoring reconcile leaves unique keys equal to the source keys, and results do not
depend on partition counts or the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from tablesync.operators.merge import upsert
from tablesync.plans import context, monitoring_jobs, step_jobs, sync_jobs
from tablesync.spec import CONTACTS

RUN = dt.datetime(2024, 4, 1)


def test_replayed_batch_changes_only_the_sync_time(spark, sf001):
    table = context.contacts(spark, sf001)
    batch = step_jobs.latest_per_key(spark, sf001).drop("ingest_seq", "batch_id")
    once = upsert(table, batch, CONTACTS, RUN)
    twice = upsert(once, batch, CONTACTS, RUN + dt.timedelta(minutes=5))
    cols = [c for c in CONTACTS.columns if c != "synced_at"]
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0


def test_restoring_reconcile_leaves_unique_keys_equal_to_the_source(spark, sf001):
    result = sync_jobs.contacts_reconcile_with_restore(spark, sf001)
    assert result.count() == result.select("id").distinct().count()
    active = {r["id"] for r in result.where(~F.col("is_deleted").eqNullSafe(True)).select("id").collect()}
    source = {r["id"] for r in step_jobs.scan_source_keys(spark, sf001).collect()}
    assert active == source


def test_results_do_not_depend_on_partition_counts(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append((spark_rows(sync_jobs.contacts_reconcile_sync(spark, sf001)),
                         spark_rows(monitoring_jobs.most_changed_records(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(runs[0][0], runs[1][0])
    assert_same_rows(runs[0][1], runs[1][1])


def test_results_do_not_depend_on_the_session_zone(spark, sf001):
    jobs = (sync_jobs.contacts_reconcile_sync, monitoring_jobs.landing_lag, monitoring_jobs.slice_by_time)
    utc = [spark_rows(job(spark, sf001)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [spark_rows(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, other):
        assert_same_rows(b, a)
