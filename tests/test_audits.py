"""Digests, sketches, change sets, repairs and replayed schedules against plain loops and exact counts."""

from __future__ import annotations

import datetime as dt

from helpers import duck_rows
from pyspark.sql import functions as F

from tablesync.operators import changes, digests, landings, reconcile, sketches
from tablesync.operators.dedup import collapse_duplicates
from tablesync.operators.joins import Measured
from tablesync.plans import audit_jobs, context
from tablesync.plans.monitoring_jobs import change_records
from tablesync.spec import CONTACTS

T0 = dt.datetime(2024, 1, 31, 22, 7, tzinfo=dt.timezone.utc)


def test_only_differing_groups_are_opened(spark):
    ids = [f"{i}" for i in range(5000)]
    one = spark.createDataFrame([(i,) for i in ids + ids[:50] + ["only here", "01", " 7"]], "id string")
    two = spark.createDataFrame([(i,) for i in reversed(ids)] + [("only there",), (None,)], "id string")
    for groups in (1, 7, 500):
        opened = Measured(digests.differing_groups(digests.key_digests(one, groups), digests.key_digests(two, groups)))
        assert opened.rows == len({r[0] for r in digests.in_groups(spark.createDataFrame([("only here",), ("01",), (" 7",), ("only there",)], "id string"), groups).select("key_group").collect()})
        found = {tuple(r) for r in digests.one_sided_keys(one, two, opened, groups).collect()}
        assert found == {("only here", "source"), ("01", "source"), (" 7", "source"), ("only there", "target")}
    same = Measured(digests.differing_groups(digests.key_digests(two, 9), digests.key_digests(two.union(two), 9)))
    assert same.rows == 0 and digests.one_sided_keys(one, two, same, 9).count() == 0, "groups that agree are not compared by id"


def test_sketches_are_close_to_exact_counts(spark, sf001, duck, odd, duck_odd):
    for folder, con in ((sf001, duck), (odd, duck_odd)):
        exact = {r[:2]: r[2:] for r in duck_rows(con, audit_jobs.EXACT_KEY_COUNTS_SQL)}
        found = {(r[0], r[1]): r[2:] for r in audit_jobs.stored_key_sketches(spark, folder).collect()}
        assert found.keys() == exact.keys() and exact
        assert all(abs(a - e) <= 0.02 * e + 1 for k in exact for a, e in zip(found[k], exact[k]))


def test_sketches_ignore_row_order_and_keep_stored_days(spark, sf001):
    wh, records = context.warehouse(spark, sf001, ()), change_records(spark, sf001).select("object_type", "id", "landed_at")
    first = sketches.store_sketches(wh, records, until=dt.date(2024, 2, 1)).select("object_type", "day", F.md5("sketch")).collect()
    after = sketches.store_sketches(wh, records)
    assert {tuple(r) for r in first} <= {tuple(r) for r in after.select("object_type", "day", F.md5("sketch")).collect()}
    n = after.count()
    assert sketches.store_sketches(wh, records).count() == n == after.select("object_type", "day").distinct().count()
    ids = spark.range(30_000).select(F.lit("a").alias("object_type"), F.col("id").cast("string"), F.lit(T0).alias("landed_at")).coalesce(1)
    up, down = (sketches.distinct_over_ranges(sketches.daily_sketches(ids.orderBy(o).coalesce(1))).first() for o in (F.asc("id"), F.desc("id")))
    assert up == down and abs(up.total_ids - 30_000) < 600


def test_change_set_turns_old_table_into_new(spark, sf001):
    old = context.contacts(spark, sf001)
    new = reconcile.repair_values(collapse_duplicates(old), reconcile.latest_listing(context.source(spark, sf001).snapshot_records(CONTACTS)), CONTACTS, dt.datetime(2024, 4, 1))
    found = Measured(changes.change_set(old, new))
    after = changes.apply_changes(old, found)
    assert after.exceptAll(new).count() == new.exceptAll(after).count() == 0
    assert 0 < found.rows < new.count()


def test_second_value_repair_changes_nothing(spark, odd):
    listing = reconcile.latest_listing(context.source(spark, odd).snapshot_records(CONTACTS))
    once = reconcile.repair_values(collapse_duplicates(context.contacts(spark, odd)), listing, CONTACTS, dt.datetime(2024, 4, 1))
    again = reconcile.repair_values(once, listing, CONTACTS, dt.datetime(2024, 5, 1))
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0


def test_silence_of_exactly_the_gap_ends_no_spell(spark):
    minutes = [0, 0, 15, 30, 45.0001, 60, 200]
    rows = [("a", T0 + dt.timedelta(minutes=m)) for m in minutes] + [("b", T0)]
    found = landings.landing_spells(spark.createDataFrame(rows, "object_type string, landed_at timestamp")).orderBy("object_type", "started_at").collect()
    assert [(r.object_type, r.landings, r.quiet_seconds) for r in found] == [("a", 4, 900.006), ("a", 2, 8400.0), ("a", 1, None), ("b", 1, None)]


def replayed(arrivals: list[dt.datetime], minutes: int, least: int) -> tuple:
    """A schedule replayed check by check."""
    now = min(arrivals).replace(hour=0, minute=0, second=0, microsecond=0)
    left, sizes, waits, checks = sorted(arrivals), [], [], 0
    while not checks or now < max(arrivals):
        now, checks = now + dt.timedelta(minutes=minutes), checks + 1
        ready = [a for a in left if a <= now]
        if len(ready) >= least:
            sizes, waits, left = sizes + [len(ready)], waits + [(now - a).total_seconds() for a in ready], left[len(ready):]
    mean = round(sum(waits) / len(waits), 6) if waits else None
    return minutes, least, checks, len(sizes), checks - len(sizes), len(waits), len(left), max(sizes, default=0), mean, max(waits, default=None)


def test_schedules_equal_a_plain_replay(spark):
    midnight = T0.replace(hour=0, minute=0)
    steps = [0, 0, 300, 300.5, 301, 899, 900, 901, 5000, 5000, 5000, 5001, 20_000, 90_000, 90_001, 90_000.25]
    for arrivals in ([midnight + dt.timedelta(seconds=s) for s in steps], [T0] * 3, [midnight]):
        rows = spark.createDataFrame([(a,) for a in arrivals], "landed_at timestamp")
        found = {(*r[:8], r[8] if r[8] is None else round(r[8], 6), r[9]) for r in landings.replay_schedules(rows, (5, 15, 60), (1, 3, 100)).collect()}
        assert found == {replayed(arrivals, i, t) for i in (5, 15, 60) for t in (1, 3, 100)}


def test_schedules_sync_or_keep_every_record(spark, sf001):
    found = audit_jobs.sync_schedule_replay(spark, sf001).collect()
    total = change_records(spark, sf001, distinct_landings=True).count()
    assert len(found) == 6 and all(r.synced + r.left_over == total and r.runs + r.skipped == r.checks for r in found)
