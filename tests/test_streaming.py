"""Streaming jobs: results equal a statement of them, do not depend on how the landed
files are cut into micro-batches, and survive a stop, a restart and a replay."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows, spark_rows
from tablesync.plans import context
from tablesync.plans import sql_text as q
from tablesync.session import new_work_folder
from tablesync.spec import CONTACTS
from tablesync.sources.warehouse import Warehouse
from tablesync.streaming import jobs
from tablesync.streaming.contacts_stream import PROGRESS_TABLE, apply_micro_batch, start_contacts_stream
from tablesync.streaming.landing_monitor import batch_metrics, landed_facts, start_landing_monitor


def _without_synced_at(df):
    return df.withColumn("synced_at", F.lit(None).cast("timestamp_ntz"))


def _land_in_parts(spark, folder: str, name: str, parts: int) -> str:
    """Write a landed table as several files, in landing order, into a new folder."""
    out = tempfile.mkdtemp(prefix=f"landing-{name}-")
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    order = "ingest_seq" if name == "contact_feed" else "page_seq"
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(out)
    return out


def test_stream_sync_matches_sql(spark, sf001, duck):
    result = jobs.contacts_stream_sync(spark, sf001)
    assert_same_rows(spark_rows(_without_synced_at(result)), duck_rows(duck, q.CONTACTS_STREAM_SYNC_SQL))


def test_stream_sync_on_odd_rows(spark, odd, duck_odd):
    result = jobs.contacts_stream_sync(spark, odd)
    assert_same_rows(spark_rows(_without_synced_at(result)), duck_rows(duck_odd, q.CONTACTS_STREAM_SYNC_SQL))


def test_stream_sync_independent_of_micro_batches_and_restart(spark, sf001, duck):
    landing = _land_in_parts(spark, sf001, "contact_feed", 6)
    wh = context.warehouse(spark, sf001, ("contacts",))
    checkpoint = new_work_folder(spark, "stream-test")
    query = start_contacts_stream(spark, f"{landing}/*.parquet", wh, checkpoint, max_files_per_trigger=2)
    query.awaitTermination()
    first_versions = len(wh.history("contacts"))
    assert first_versions >= 4, "several micro-batches were applied"
    # A restart on the same checkpoint finds nothing new and changes nothing.
    again = start_contacts_stream(spark, f"{landing}/*.parquet", wh, checkpoint, max_files_per_trigger=2)
    again.awaitTermination()
    assert len(wh.history("contacts")) == first_versions
    assert_same_rows(spark_rows(_without_synced_at(wh.read("contacts"))), duck_rows(duck, q.CONTACTS_STREAM_SYNC_SQL))


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    wh = context.warehouse(spark, sf001, ("contacts",))
    feed = context.source(spark, sf001).contact_feed()
    run = dt.datetime(2024, 4, 1)
    assert apply_micro_batch(wh, feed, 0, CONTACTS, run, "s")
    versions = len(wh.history("contacts"))
    progress = wh.read(PROGRESS_TABLE).count()
    assert not apply_micro_batch(wh, feed, 0, CONTACTS, run, "s")
    assert len(wh.history("contacts")) == versions
    assert wh.read(PROGRESS_TABLE).count() == progress


def test_landing_monitor_matches_sql(spark, sf001, duck):
    assert_same_rows(spark_rows(jobs.stream_batch_metrics(spark, sf001)), duck_rows(duck, q.STREAM_BATCH_METRICS_SQL))


def test_landing_monitor_independent_of_micro_batches(spark, sf001, duck):
    feed = _land_in_parts(spark, sf001, "contact_feed", 5)
    pages = _land_in_parts(spark, sf001, "company_pages", 3)
    wh = Warehouse(spark, new_work_folder(spark, "monitor-test"))
    checkpoint = new_work_folder(spark, "monitor-checkpoint")
    for query in start_landing_monitor(spark, f"{feed}/*.parquet", f"{pages}/*.parquet", wh, checkpoint):
        query.awaitTermination()
    assert_same_rows(spark_rows(batch_metrics(landed_facts(wh))), duck_rows(duck, q.STREAM_BATCH_METRICS_SQL))


def _plain_stream(stored: list, feed: list, parts: int = 4) -> list[tuple]:
    """Number, start, rows, inserted and updated ids of each micro-batch, by a loop over rows of (id, time) and (seq, id, time)."""
    newest: dict = {}
    for key, time in stored:
        newest[key] = max((t for t in (time, newest.get(key)) if t), default=None)
    first, last = min(f[0] for f in feed), max(f[0] for f in feed)
    out = []
    for n in range(parts):
        own = [f for f in feed if parts * (f[0] - first) // (last - first + 1) == n]
        latest: dict = {}
        for _, key, time in own:
            latest[key] = max((t for t in (time, latest.get(key)) if t), default=None)
        inserted = [k for k in latest if k not in newest]
        updated = [k for k, t in latest.items() if k in newest and t and (newest[k] is None or newest[k] < t)]
        newest |= {k: latest[k] for k in inserted + updated}
        if own:
            out.append((str(n), 1 if n < 2 else 2, len(own), len(inserted), len(updated)))
    return out


def test_restarted_stream_goes_on_where_it_stopped(spark, odd, duck_odd):
    result = jobs.contacts_stream_restart(spark, odd).cache()
    table = result.where("part = 'contacts'").select(*CONTACTS.columns)
    assert_same_rows(spark_rows(_without_synced_at(table)), duck_rows(duck_odd, q.CONTACTS_STREAM_SYNC_SQL))
    stored = duck_rows(duck_odd, "SELECT id, modified_at FROM contacts")
    feed = duck_rows(duck_odd, f"SELECT ingest_seq, id, modified_at FROM ({q.FEED_RECORDS})")
    progress = result.where("part = 'progress'").select("id", "start_no", "rows_read", "inserted", "updated").orderBy("id")
    assert [tuple(r) for r in progress.collect()] == _plain_stream(stored, feed)
