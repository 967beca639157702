"""Time parsing, concurrent writers, interrupted maintenance and exact slicing on hand-built cases."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tablesync.functions.timestamps import parse_time
from tablesync.operators.analytics import time_slices
from tablesync.operators.export import pack_payloads
from tablesync.plans import context, maintenance
from tablesync.sources.warehouse import ConcurrentWrite, Warehouse
from tablesync.spec import CONTACTS

RUN = dt.datetime(2024, 4, 1)

TIMES = {
    "1704067200123": "2024-01-01 00:00:00.123", "0001704067200123": "2024-01-01 00:00:00.123", "253402300799999": "9999-12-31 23:59:59.999",
    "253402300800000": None, "999999999999999": None, "9" * 40: None, "1704067200123\n": None, "2024-01-01T10:00:00Z\n": None, "2024-01-01\n": None,
    "2024-01-01T10:00:00+0200": "2024-01-01 08:00:00", "2024-01-01T10:00:00.5+02": "2024-01-01 08:00:00.5", "2024-01-01T10:00-0330": "2024-01-01 13:30:00",
    "2024-01-01T10:00:00+02:00": "2024-01-01 08:00:00", "2024-01-01 10:00": "2024-01-01 10:00:00", "2024-02-30": None, "0001-01-01T00:00:00+02:00": None, "": None, "N/A": None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_forms(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", parse_time("t").cast("string").alias("v")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.t: r.v for r in rows} == TIMES


def test_second_writer_of_a_version_fails(spark):
    root = tempfile.mkdtemp(prefix="two-writers-")
    one, two = Warehouse(spark, root), Warehouse(spark, root)
    one.write("t", spark.range(1))
    two.refresh()
    assert two.read("t").count() == 1
    one.write("t", spark.range(2))
    with pytest.raises(ConcurrentWrite):
        two.write("t", spark.range(3))
    two.refresh()
    assert two.read("t").count() == 2
    two.write("t", spark.range(4))
    one.refresh()
    assert one.read("t").count() == 4 and [v.version for v in one.history("t")] == [1, 2, 3]


def test_threads_share_a_warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="threads-"))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: wh.write(f"t{i}", spark.range(i)), range(8)))
    assert [wh.read(f"t{i}").count() for i in range(8)] == list(range(8))


def test_only_a_missing_log_means_no_tables(spark, tmp_path):
    (tmp_path / "_versions").write_text("")
    wh = Warehouse(spark, str(tmp_path))
    assert not Warehouse(spark, str(tmp_path / "absent")).exists("t")
    wh.log_path  # a folder that cannot be written to is an error, not an empty log
    with pytest.raises(Exception):
        wh.write("t", spark.range(1))


def test_retention_after_a_stop_archives_each_row_once(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="retention-"))
    old, new = dt.datetime(2022, 1, 1), dt.datetime(2024, 3, 1)
    rows = [("1", True, old), ("2", True, old), ("2", True, old), ("3", True, new), ("4", False, None)]
    wh.write("t", spark.createDataFrame(rows, "id string, is_deleted boolean, deleted_at timestamp_ntz"))
    maintenance.archive_tombstones(wh, "t", RUN, "t_archive")
    wh.write("t", wh.read("t").unionAll(spark.createDataFrame([("5", True, old)], wh.schema("t"))))
    live, moved = maintenance.tombstone_retention(wh, "t", RUN, "t_archive")
    assert [r.id for r in moved.collect()] == ["5"]
    assert sorted(r.id for r in wh.read("t_archive").collect()) == ["1", "2", "2", "5"]
    assert sorted(r.id for r in live.collect()) == ["3", "4"]


def test_one_chunk_can_be_loaded_alone(spark, sf001):
    source, staging = context.source(spark, sf001), tempfile.mkdtemp(prefix="chunks-")
    path, missing = maintenance.load_chunks(source, CONTACTS, RUN, staging, chunks=4, only=[2])
    assert missing == [0, 1, 3]
    first = set(spark.read.parquet(path).inputFiles())
    assert maintenance.load_chunks(source, CONTACTS, RUN, staging, only=[2])[1] == [0, 1, 3]
    assert maintenance.load_chunks(source, CONTACTS, RUN, staging)[1] == []
    after = spark.read.parquet(path)
    assert first <= set(after.inputFiles()), "a loaded chunk is not written again"
    assert after.count() == after.select("id").distinct().count() == source.snapshot_records(CONTACTS).select("id").distinct().count()


def test_stopped_backfill_keeps_its_finished_groups(spark, sf001, monkeypatch):
    source, staging, calls = context.source(spark, sf001), tempfile.mkdtemp(prefix="chunks-"), []
    whole = maintenance.latest_per_key

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return whole(*args)

    monkeypatch.setattr(maintenance, "latest_per_key", stops)
    with pytest.raises(RuntimeError):
        maintenance.load_chunks(source, CONTACTS, RUN, staging, chunks=5, per_job=2)
    path, missing = maintenance.load_chunks(source, CONTACTS, RUN, staging, only=[])
    assert missing == [2, 3, 4]
    maintenance.load_chunks(source, CONTACTS, RUN, staging, per_job=2)
    assert len(calls) == 4 and spark.read.parquet(path).count() == source.snapshot_records(CONTACTS).select("id").distinct().count()


def test_slices_cover_the_range_exactly(spark):
    rng = random.Random(7)
    for _ in range(4):
        lower = dt.datetime(2024, 3, 7) + dt.timedelta(microseconds=rng.choice([1, 1000]) * rng.randrange(10**7))
        upper = lower + dt.timedelta(milliseconds=rng.randrange(10**6, 9 * 10**7), microseconds=rng.choice([0, 7]))
        inside = [(upper - lower) * rng.random() ** 3 + lower for _ in range(300)] + [lower, upper - dt.timedelta(microseconds=1)]
        out = sorted(time_slices(spark.createDataFrame([(t,) for t in inside], "modified_at timestamp_ntz"), lower, upper, cap=20).collect())
        assert out[0].window_start == lower and out[-1].window_end == upper
        assert all(a.window_end == b.window_start for a, b in zip(out, out[1:]))
        assert [r.rows for r in out] == [sum(r.window_start <= t < r.window_end for t in inside) for r in out]
        assert all(r.overflow == (r.rows >= 20) for r in out)


def test_payloads_do_not_depend_on_partitions(spark):
    records = spark.range(250).select(F.col("id").alias("i"), F.create_map(F.lit("n"), F.col("id").cast("string")).alias("properties"))
    found = [sorted(map(tuple, pack_payloads(records.repartition(n), 100, "i").collect())) for n in (1, 7)]
    assert found[0] == found[1] and [n for _, n in found[0]] in ([100, 100, 50], [100, 50, 100], [50, 100, 100])
