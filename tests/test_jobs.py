"""Jobs whose result has no single SQL statement: checked against brute force,
exact round trips, error bounds and plan shape."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesync.operators import generate as gen
from tablesync.operators.analytics import time_slices
from tablesync.plans import context, maintenance, monitoring_jobs, sample_jobs, step_jobs, sync_jobs
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import COMPANIES, CONTACTS

RUN = dt.datetime(2024, 4, 1)


def _slices_by_hand(times, lower, upper, cap, top_ms=6 * 3600 * 1000, min_ms=1000):
    """Sequential recursive split, the way the windows are defined."""
    offsets = sorted(int((t - lower) / dt.timedelta(milliseconds=1)) for t in times)
    span = int((upper - lower) / dt.timedelta(milliseconds=1))

    def rows(a, b):
        return sum(1 for m in offsets if a <= m < b)

    out = []

    def walk(a, b):
        n = rows(a, b)
        if n >= cap and b - a > min_ms:
            half = max(min_ms, (b - a) // 2)
            walk(a, a + half)
            walk(a + half, b)
        else:
            out.append((a, b, n))

    a = 0
    while a < span:
        walk(a, min(a + top_ms, span))
        a += top_ms
    return [(lower + dt.timedelta(milliseconds=x), lower + dt.timedelta(milliseconds=y), n, n >= cap) for x, y, n in out]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_time_slices_match_sequential_split(spark, request, which):
    folder = request.getfixturevalue(which)
    records = context.source(spark, folder).change_records(CONTACTS).where(F.col("modified_at").isNotNull())
    lower = dt.datetime(2024, 3, 10, 6, 0, 0, 250000)
    upper = RUN + dt.timedelta(milliseconds=1)
    rows = records.where(F.col("modified_at") >= F.lit("2024-03-10 06:00:00.25").cast("timestamp_ntz")).where(
        F.col("modified_at") < F.lit("2024-04-01 00:00:00.001").cast("timestamp_ntz")
    )
    times = [r["modified_at"] for r in rows.select("modified_at").collect()]
    for cap in (10_000, 40, 3):
        got = sorted(tuple(r) for r in time_slices(rows, lower, upper, cap=cap).collect())
        expected = _slices_by_hand(times, lower, upper, cap)
        assert got == expected
        assert sum(r[2] for r in got) == len(times)
        assert all(got[i][1] == got[i + 1][0] for i in range(len(got) - 1)), "adjacent and disjoint"
        assert got[0][0] == lower and got[-1][1] == upper


def test_approximate_key_count_within_two_percent(spark, sf001):
    approx = {r["object_type"]: r["approx_ids"] for r in monitoring_jobs.approx_source_key_count(spark, sf001).collect()}
    src = context.source(spark, sf001)
    for spec in (CONTACTS, COMPANIES):
        exact = src.snapshot(spec).select(spec.source_key).distinct().count()
        assert abs(approx[spec.object_type] - exact) <= 0.02 * exact + 1


def test_approximate_quantiles_within_one_percent_of_rank(spark, sf001):
    result = monitoring_jobs.approx_change_quantiles(spark, sf001).collect()
    pending = monitoring_jobs._pending(spark, sf001, None)
    for obj in ("contacts", "companies"):
        values = sorted(r["modified_at"] for r in pending.where(F.col("object_type") == obj).select("modified_at").collect())
        for r in (x for x in result if x["object_type"] == obj):
            share = sum(1 for v in values if v <= r["value"]) / len(values)
            assert abs(share - r["q"]) <= 0.01 + 1 / len(values)


def test_generated_samples_are_deterministic_and_linked(spark):
    a = gen.generate_companies(spark, 37, seed=5, partitions=1)
    b = gen.generate_companies(spark, 37, seed=5, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len({r["domain"] for r in rows}) == 37
    assert all(r["industry"] in gen.INDUSTRIES and r["name"] and r["city"] and r["country"] for r in rows)
    c1 = gen.generate_linked_contacts(spark, 120, a, 37, seed=5, partitions=1)
    c2 = gen.generate_linked_contacts(spark, 120, b, 37, seed=5, partitions=5)
    assert sorted(c1.collect()) == sorted(c2.collect())
    by_domain = {r["domain"]: r["name"] for r in rows}
    for r in c1.collect():
        domain = r["email"].split("@", 1)[1]
        assert by_domain[domain] == r["company"]
        assert r["email"].startswith(f"{r['firstname'].lower()}.{r['lastname'].lower()}.{r['contact_index']}@")
        assert r["jobtitle"] in gen.JOB_TITLES
    alone = gen.generate_linked_contacts(spark, 4, a.limit(0), 0, seed=5).collect()
    assert len(alone) == 4 and all(r["company"] and "@" in r["email"] for r in alone)


def test_sample_load_exports_every_record(spark, sf001):
    out = {r["object_type"]: r for r in sample_jobs.sample_data_load(spark, sf001, num_contacts=250, num_companies=3).collect()}
    assert out["contacts"]["exported"] == 250 and out["companies"]["exported"] == 3
    assert out["contacts"]["payloads"] >= math.ceil(250 / 100)


def test_backfill_independent_of_chunks_and_reruns(spark, sf001):
    src = context.source(spark, sf001)
    results = []
    for chunks in (1, 3):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="backfill-wh-"))
        staging = tempfile.mkdtemp(prefix="backfill-")
        results.append(sorted(maintenance.backfill_in_chunks(wh, src, CONTACTS, RUN, staging, chunks=chunks).collect()))
        if chunks == 3:
            again = maintenance.backfill_in_chunks(wh, src, CONTACTS, RUN, staging, chunks=chunks)
            assert sorted(again.collect()) == results[-1]
    first_load = sorted(sync_jobs.contacts_first_load(spark, sf001).collect())
    assert results[0] == results[1] == first_load


def test_ensure_tables_creates_only_what_is_missing(spark, sf001):
    empty = Warehouse(spark, tempfile.mkdtemp(prefix="ensure-"))
    listing = maintenance.ensure_tables(empty, [CONTACTS, COMPANIES]).collect()
    assert {r["table_name"] for r in listing} == {"contacts", "companies", "sync_metadata"}
    assert all(empty.read(t).count() == 0 for t in ("contacts", "companies", "sync_metadata"))
    versions = {t: len(empty.history(t)) for t in ("contacts", "companies", "sync_metadata")}
    again = maintenance.ensure_tables(empty, [CONTACTS, COMPANIES]).collect()
    assert sorted(again) == sorted(listing)
    assert versions == {t: len(empty.history(t)) for t in versions}
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in listing}
    assert types[("contacts", "modified_at")] == "TIMESTAMP_NTZ" and types[("sync_metadata", "records_synced")] == "BIGINT"


def test_soft_delete_columns_added_in_place(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="migrate-"))
    old = context.contacts(spark, sf001).drop("is_deleted", "deleted_at")
    wh.write("contacts", old)
    path = wh.current("contacts").path
    maintenance.add_soft_delete_columns(wh, "contacts")
    maintenance.add_soft_delete_columns(wh, "contacts")
    migrated = wh.read("contacts")
    assert wh.current("contacts").path == path, "no data rewritten"
    assert migrated.columns == list(CONTACTS.columns) and migrated.count() == old.count()
    assert migrated.where("is_deleted = false AND deleted_at IS NULL").count() == old.count()


def test_replacement_is_invisible_until_committed(spark, sf001):
    wh = context.warehouse(spark, sf001, ("contacts",))
    before = wh.read("contacts").count()
    # A job that stops after writing data but before committing leaves the old table current.
    wh.read("contacts").limit(5).write.parquet(f"{wh.root}/contacts/v000001-stopped")
    assert wh.read("contacts").count() == before
    replaced = maintenance.replace_table(wh, "contacts", wh.read("contacts").limit(0))
    assert replaced.count() == 0 and replaced.columns == list(CONTACTS.columns)


def test_sync_if_changed_writes_nothing_without_changes(spark, sf001):
    counts = sync_jobs.precheck_counts(spark, sf001)
    assert {r["object_type"] for r in counts.collect()} >= {"contacts", "companies"}
    far = dt.datetime(2030, 1, 1)
    state = context.state_table(spark, sf001).withColumn("watermark", F.lit(far).cast("timestamp_ntz"))
    from tablesync.operators.state import count_changes

    none = count_changes(spark, monitoring_jobs.change_keys(spark, sf001), state).collect()
    assert all(r["changed"] == 0 for r in none)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_limit_groups_before_the_shuffle(spark, sf001):
    batch = step_jobs.latest_per_key(spark, sf001)
    plan = _plan(batch)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for job in (step_jobs.upsert, step_jobs.missing_keys, monitoring_jobs.landing_lag, monitoring_jobs.slice_by_time):
        text = _plan(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_small_batch_upsert_does_not_shuffle_the_table(spark, sf001):
    df = step_jobs.upsert(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    contacts_scans = [line for line in plan.splitlines() if "contacts.parquet" in line]
    assert contacts_scans, "the table is scanned"
    assert "SortMergeJoin" not in plan


def test_json_page_files_give_the_same_records_and_sync(spark, sf001):
    from tablesync.plans.sync import SyncOptions, sync_object
    from tablesync.sources.landed import LandedSource, PageFileSource, file_page_records, read_page_files

    pages = spark.read.parquet(f"{sf001}/company_pages.parquet").orderBy("page_seq").limit(40).collect()
    folder = tempfile.mkdtemp(prefix="pages-")
    for i, page in enumerate(pages):
        with open(f"{folder}/page-{i:05d}.json", "w", encoding="utf-8") as fh:
            fh.write(page["body"])
    # A page cut short, made up for the test: it must contribute no records.
    with open(f"{folder}/page-99999.json", "w", encoding="utf-8") as fh:
        fh.write(pages[0]["body"][: len(pages[0]["body"]) // 2])
    records = file_page_records(read_page_files(spark, folder))
    expected = LandedSource(spark, sf001).change_records(COMPANIES).where(
        F.col("page_seq").isin([p["page_seq"] for p in pages])
    )
    cols = ["id", *COMPANIES.value_columns]
    assert sorted(records.select(*cols).collect()) == sorted(expected.select(*cols).collect())
    wh = context.warehouse(spark, sf001)
    source = PageFileSource(spark, folder, LandedSource(spark, sf001))
    result = sync_object(wh, source, COMPANIES, SyncOptions(run_ts=RUN, fail_on_mismatch=False), run_kind="incremental")
    assert result.report["fetched"] == records.where(
        F.col("modified_at") >= F.lit("2024-03-12 18:30:00").cast("timestamp_ntz")
    ).count()


def test_command_line_runs_twice_on_one_warehouse(spark, sf001, capsys):
    from tablesync.__main__ import main

    wh_dir = tempfile.mkdtemp(prefix="cli-")
    args = ["--landed", sf001, "--warehouse", wh_dir, "--seed", sf001, "--run-time", "2024-04-01T00:00:00"]
    assert main(["sync", *args]) == 1, "reappeared tombstones fail validation after state is saved"
    first = capsys.readouterr().out.strip().splitlines()
    assert len(first) == 1 and '"counts_match": false' in first[0]
    assert main(["sync", *args[:4], "--run-time", "2024-04-01T00:05:00", "--restore"]) == 0
    second = capsys.readouterr().out.strip().splitlines()
    assert len(second) == 2 and all('"counts_match": true' in line for line in second)
    state = {r["object_type"]: r for r in Warehouse(spark, wh_dir).read("sync_metadata").collect()}
    assert state["contacts"]["runs_since_reconcile"] == 0 and state["contacts"]["counts_match"] is True
