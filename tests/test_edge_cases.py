"""Edge cases on small hand-built rows: ordering ties, null overwrites, reappearing
tombstones, column-wise collapse, watermark boundaries, empty inputs, retention,
payload sizes, and equality of the broadcast and shuffle plans."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesync.functions.text import derive_domain
from tablesync.functions.timestamps import parse_time, watermark_millis, watermark_text
from tablesync.operators import tombstones as tb
from tablesync.operators.dedup import collapse_duplicates, keep_latest_synced, latest_per_key
from tablesync.operators.export import compact_properties, export_batches
from tablesync.operators.merge import upsert
from tablesync.operators.state import advance_counter, count_changes, reconcile_decision
from tablesync.plans.sync import CountMismatch, SyncOptions, sync_all, sync_object
from tablesync.sources.ingest import ingest_company_pages
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import CONTACTS, STATE_SCHEMA

RUN = dt.datetime(2024, 4, 1)
T1, T2, T3 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)
CHANGE_SCHEMA = (
    "ingest_seq bigint, batch_id bigint, landed_at timestamp, id string, email string, firstname string, "
    "lastname string, phone string, jobtitle string, company string, created_at timestamp_ntz, modified_at timestamp_ntz"
)
LISTING_SCHEMA = (
    "id string, listed_at timestamp, email string, firstname string, lastname string, phone string, jobtitle string, "
    "company string, created_at timestamp_ntz, modified_at timestamp_ntz"
)


def contact(id, email=None, first=None, modified=T1, synced=T1, deleted=False, deleted_at=None, phone=None):
    return (id, email, first, None, phone, None, None, T1, modified, synced, deleted, deleted_at)


def table(spark, rows):
    return spark.createDataFrame(rows, CONTACTS.entity_schema)


def change(seq, id, modified, email=None, phone=None, first=None):
    return (seq, 1, dt.datetime(2024, 3, 31), id, email, first, None, phone, None, None, T1, modified)


def listed(id, modified=T1, email=None, at=dt.datetime(2024, 3, 31, 23, 40)):
    return (id, at, email, None, None, None, None, None, T1, modified)


class Frames:
    """Change records and a source listing built in the test (made-up contacts)."""

    def __init__(self, spark, changes, listing):
        self.changes = spark.createDataFrame(changes, CHANGE_SCHEMA)
        self.listing = spark.createDataFrame(listing, LISTING_SCHEMA)

    def change_records(self, spec):
        return self.changes

    def snapshot_records(self, spec):
        return self.listing


def warehouse(spark, contacts_rows, state_rows):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="edge-wh-"))
    if contacts_rows is not None:
        wh.write("contacts", table(spark, contacts_rows))
    if state_rows is not None:
        wh.write("sync_metadata", spark.createDataFrame(state_rows, STATE_SCHEMA))
    return wh


def state(watermark, runs=0, source=10, target=10):
    return ("contacts", watermark, 1, source, target, source == target, runs, None, T1)


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_time_parsing_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cases = [
            ("1704067200123", dt.datetime(2024, 1, 1, 0, 0, 0, 123000)),
            ("20240101", dt.datetime(1970, 1, 1, 5, 37, 20, 101000)),
            ("2024-01-01T10:00:00.500Z", dt.datetime(2024, 1, 1, 10, 0, 0, 500000)),
            ("2024-01-01T10:00:00+02:00", dt.datetime(2024, 1, 1, 8, 0)),
            ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10, 0)),
            ("2024-11-03T06:30:00Z", dt.datetime(2024, 11, 3, 6, 30)),
            ("2024-01-01", dt.datetime(2024, 1, 1)),
            ("", None), ("junk", None), ("2024-01", None), ("T10:00", None), (" 2024-01-01", None),
            ("2024-02-30", None), (None, None),
        ]
        df = spark.createDataFrame([(c,) for c, _ in cases], "x string").select(parse_time("x").alias("t"))
        assert [r["t"] for r in df.collect()] == [e for _, e in cases]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_watermark_formats(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 6, 0, 0, 250000),), (dt.datetime(2024, 3, 12, 18, 30),), (None,)], "w timestamp_ntz"
    ).select(watermark_text(F.col("w")).alias("text"), watermark_millis(F.col("w")).alias("ms"))
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("2024-03-10T06:00:00.250000Z", 1710050400250), ("2024-03-12T18:30:00Z", 1710268200000), (None, None)]


def test_latest_wins_ties_go_to_first_arrival_and_nulls_rank_last(spark):
    rows = [
        change(1, "a", T1), change(2, "a", T3, email="newest"), change(3, "a", T2),
        change(4, "b", T1, email="first"), change(5, "b", T1, email="second"),
        change(6, "c", None, email="no time"), change(7, "c", T1, email="timed"),
    ]
    batch = latest_per_key(spark.createDataFrame(rows, CHANGE_SCHEMA))
    got = {r["id"]: r["email"] for r in batch.collect()}
    assert got == {"a": "newest", "b": "first", "c": "timed"}


@pytest.mark.parametrize("max_rows", [0, 1000])
def test_upsert_null_overwrite_no_recency_and_newer_only(spark, max_rows):
    target = table(spark, [contact("1", phone="555", modified=T2), contact("2", modified=T2, deleted=True, deleted_at=T1),
                           contact("2", modified=T1)])
    batch = spark.createDataFrame(
        [("1", None, None, None, None, None, None, T1, T1), ("2", "x@a.test", None, None, None, None, None, T1, T3),
         ("3", "new@a.test", None, None, None, None, None, T1, T1)],
        "id string, email string, firstname string, lastname string, phone string, jobtitle string, company string, "
        "created_at timestamp_ntz, modified_at timestamp_ntz",
    )
    plain = upsert(target, batch, CONTACTS, RUN, max_broadcast_rows=max_rows)
    rows = sorted(tuple(r) for r in plain.collect())
    one = [r for r in rows if r[0] == "1"][0]
    assert one[4] is None and one[8] == T1 and one[9] == RUN, "null overwrites, older time overwrites"
    twos = [r for r in rows if r[0] == "2"]
    assert len(twos) == 2 and all(r[1] == "x@a.test" and r[9] == RUN for r in twos)
    assert sorted(r[10] for r in twos) == [False, True], "delete columns stay as they were"
    three = [r for r in rows if r[0] == "3"][0]
    assert three[10] is False and three[11] is None and three[9] == RUN
    newer = by_id(upsert(target, batch, CONTACTS, RUN, only_if_newer=True, max_broadcast_rows=max_rows).where("id = '1'"))
    assert newer["1"]["phone"] == "555" and newer["1"]["modified_at"] == T2, "an older change never overwrites"


def test_upsert_plans_agree(spark, sf001):
    from tablesync.plans import context
    from tablesync.plans.step_jobs import latest_per_key as batch_job

    target = context.contacts(spark, sf001)
    batch = batch_job(spark, sf001).drop("ingest_seq", "batch_id")
    for newer in (False, True):
        small = upsert(target, batch, CONTACTS, RUN, newer, max_broadcast_rows=10**9)
        large = upsert(target, batch, CONTACTS, RUN, newer, max_broadcast_rows=0)
        assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0


def test_collapse_is_column_wise_and_keep_latest_takes_whole_row(spark):
    rows = [
        ("7", "zed@a.test", "Ann", None, None, None, None, T1, T1, T1, False, None),
        ("7", "amy@a.test", "Zoe", None, None, None, None, T1, T1, T2, True, T2),
        ("8", "solo@a.test", "Solo", None, None, None, None, T1, T1, T1, None, None),
    ]
    df = table(spark, rows)
    c = by_id(collapse_duplicates(df))
    assert (c["7"]["email"], c["7"]["firstname"], c["7"]["is_deleted"]) == ("zed@a.test", "Zoe", True)
    assert c["8"]["is_deleted"] is None, "a column null in every copy stays null"
    k = by_id(keep_latest_synced(df))
    assert (k["7"]["email"], k["7"]["firstname"], k["7"]["is_deleted"]) == ("amy@a.test", "Zoe", True)


def test_documented_delete_and_counts(spark):
    wh = warehouse(spark, [contact("123"), contact("124"), contact("125")], [state(T1, runs=10, source=3, target=3)])
    src = Frames(spark, [], [listed("123"), listed("125")])
    result = sync_object(wh, src, CONTACTS, SyncOptions(run_ts=RUN), run_kind="reconcile")
    rows = by_id(result.table)
    assert rows["124"]["is_deleted"] is True and rows["124"]["deleted_at"] == RUN
    assert result.report["target_count"] == 2 and result.report["counts_match"] is True
    st = result.state.collect()[0]
    assert st["runs_since_reconcile"] == 0 and st["last_reconciled_at"] == RUN


def test_reappeared_tombstone_fails_validation_unless_restored(spark):
    rows = [contact("1"), contact("2", deleted=True, deleted_at=T1)]
    src = Frames(spark, [], [listed("1"), listed("2")])
    wh = warehouse(spark, rows, [state(T1, runs=10, source=2, target=2)])
    with pytest.raises(CountMismatch) as err:
        sync_object(wh, src, CONTACTS, SyncOptions(run_ts=RUN), run_kind="reconcile")
    assert err.value.result.report["recovered"] == 1
    saved = wh.read("sync_metadata").collect()[0]
    assert saved["counts_match"] is False, "state is saved before the failure"
    assert by_id(wh.read("contacts"))["2"]["is_deleted"] is True
    wh2 = warehouse(spark, rows, [state(T1, runs=10, source=2, target=2)])
    ok = sync_object(wh2, src, CONTACTS, SyncOptions(run_ts=RUN, restore=True), run_kind="reconcile")
    assert ok.report["counts_match"] is True and by_id(ok.table)["2"]["is_deleted"] is False


def test_boundary_change_is_fetched_again_and_counted(spark):
    wh = warehouse(spark, [contact("1", modified=T2)], [state(T2)])
    src = Frames(spark, [change(1, "1", T2, email="again")], [listed("1")])
    result = sync_object(wh, src, CONTACTS, SyncOptions(run_ts=RUN), run_kind="incremental")
    assert result.report["fetched"] == 1 and by_id(result.table)["1"]["email"] == "again"
    changes = src.changes.select(F.lit("contacts").alias("object_type"), "id", "modified_at")
    counts = count_changes(spark, changes, spark.createDataFrame([state(T2)], STATE_SCHEMA))
    assert {r["object_type"]: r["changed"] for r in counts.collect()} == {"contacts": 1, "companies": 1}
    strict = count_changes(spark, changes, spark.createDataFrame([state(T2)], STATE_SCHEMA), strict=True)
    assert {r["object_type"]: r["changed"] for r in strict.collect()}["contacts"] == 0


@pytest.mark.parametrize("monotonic,expected", [(False, T1), (True, T3)])
def test_watermark_can_move_back_unless_monotonic(spark, monotonic, expected):
    wh = warehouse(spark, [contact("1", modified=T3)], [state(T3, runs=10)])
    src = Frames(spark, [], [listed("1", modified=T3), listed("2", modified=T1)])
    result = sync_object(wh, src, CONTACTS, SyncOptions(run_ts=RUN, monotonic=monotonic), run_kind="reconcile")
    assert result.state.collect()[0]["watermark"] == expected


def test_quiet_run_keeps_watermark_and_counts(spark):
    wh = warehouse(spark, [contact("1", modified=T2)], [state(T2, runs=3, source=5, target=5)])
    result = sync_object(wh, Frames(spark, [], []), CONTACTS, SyncOptions(run_ts=RUN), run_kind="incremental")
    st = result.state.collect()[0]
    assert (st["watermark"], st["records_synced"], st["source_count"], st["runs_since_reconcile"]) == (T2, 0, 5, 4)
    assert st["updated_at"] == RUN


def test_cadence_reconciles_every_eleventh_run(spark):
    st = spark.createDataFrame([("contacts", T1, 1, 5, 5, True, 0, None, T1)], STATE_SCHEMA)
    ran = []
    for run in range(2, 24):
        d = reconcile_decision(spark, st, ("contacts",))
        if d.collect()[0]["run"]:
            ran.append(run)
        st = spark.createDataFrame(advance_counter(st, d, RUN).collect(), STATE_SCHEMA)
    assert ran == [12, 23]


def test_empty_listing_flags_everything_and_passes(spark):
    wh = warehouse(spark, [contact("1"), contact("2")], [state(T1, runs=10, source=2, target=2)])
    result = sync_object(wh, Frames(spark, [], []), CONTACTS, SyncOptions(run_ts=RUN), run_kind="reconcile")
    assert all(r["is_deleted"] for r in result.table.collect())
    assert result.report["counts_match"] is True and result.report["source_count"] == 0


def test_empty_first_load_leaves_watermark_null(spark):
    wh = warehouse(spark, None, None)
    result = sync_object(wh, Frames(spark, [], []), CONTACTS, SyncOptions(run_ts=RUN))
    assert result.run_kind == "initial" and result.table.count() == 0
    assert result.state.collect()[0]["watermark"] is None


def test_sync_all_stops_after_first_mismatch(spark):
    wh = warehouse(spark, [contact("1"), contact("2", deleted=True, deleted_at=T1)], [state(T1, runs=10, source=2, target=2)])
    reports = sync_all(wh, Frames(spark, [], [listed("1"), listed("2")]), [CONTACTS, CONTACTS], SyncOptions(run_ts=RUN),
                       stop_quietly=True)
    assert len(reports) == 1 and reports[0]["counts_match"] is False


@pytest.mark.parametrize("max_rows", [0, 1000])
def test_source_keys_with_nulls_delete_and_restore(spark, max_rows):
    """Null keys in the source listing match nothing; old tombstones are restamped; live ones return."""
    df = table(spark, [contact("1"), contact("2"), contact("2", deleted=True, deleted_at=T1), contact("3", deleted=True, deleted_at=T1)])
    source = spark.createDataFrame([("1",), (None,), ("1",)], "id string")
    gone = [(r["id"], r["is_deleted"], r["deleted_at"]) for r in tb.soft_delete_not_in(df, source, RUN, max_broadcast_rows=max_rows).collect()]
    assert sorted(gone) == [("1", False, None), ("2", True, RUN), ("2", True, RUN), ("3", True, RUN)]
    source = spark.createDataFrame([("2",), (None,), ("2",)], "id string")
    back = [(r["id"], r["is_deleted"], r["deleted_at"]) for r in tb.restore_deleted(df, source, max_broadcast_rows=max_rows).collect()]
    assert sorted(back, key=str) == [("1", False, None), ("2", False, None), ("2", False, None), ("3", True, T1)]


def test_repeated_pages_count_once_and_bad_ones_keep_their_body(spark):
    record = {"id": "7", "properties": {"name": "Made-up Ltd", "unused": "x"}}
    good, bad = json.dumps({"total": 2, "results": [record, {"id": " ", "properties": {}}]}), "{broken"  # made up for the test
    pages = spark.createDataFrame([(1, 1, T1, good), (1, 1, T1, good), (2, 1, T1, bad), (2, 1, T1, bad), (3, 1, T1, None)],
                                  "page_seq bigint, batch_id bigint, landed_at timestamp, body string")
    records, bad_records, bad_pages = ingest_company_pages(pages)
    assert [(r["page_seq"], r["position"], r["id"], r["name"]) for r in records.collect()] == [(1, 0, "7", "Made-up Ltd")]
    assert [(r["position"], r["reasons"]) for r in bad_records.collect()] == [(1, ["blank id"])]
    assert sorted((r["page_seq"], r["body"]) for r in bad_pages.collect()) == [(2, bad), (3, None)]


def test_null_flag_views(spark):
    df = table(spark, [contact("1", deleted=None), contact("2", deleted=False), contact("3", deleted=True)])
    assert sorted(r["id"] for r in tb.active_rows(df).collect()) == ["1", "2"]
    assert sorted(r["id"] for r in tb.active_view(df).collect()) == ["2"]
    assert {r["id"]: r["status"] for r in tb.status_label(df).collect()} == {"1": "Active", "2": "Active", "3": "Deleted"}


def test_retention_keeps_the_edge_and_null_times(spark):
    edge = dt.datetime(2023, 4, 1)
    df = table(spark, [contact("1", deleted=True, deleted_at=edge), contact("2", deleted=True, deleted_at=dt.datetime(2023, 3, 31)),
                       contact("3", deleted=True, deleted_at=None)])
    assert sorted(r["id"] for r in tb.purge_tombstones(df, RUN).collect()) == ["1", "3"]
    assert [r["id"] for r in tb.expired_tombstones(df, RUN).collect()] == ["2"]


def test_retention_twice_moves_nothing_more(spark):
    from tablesync.plans.maintenance import tombstone_retention

    wh = warehouse(spark, [contact("1", deleted=True, deleted_at=dt.datetime(2022, 1, 1)), contact("2")], None)
    live, moved = tombstone_retention(wh, "contacts", RUN, "archive")
    assert moved.count() == 1 and live.count() == 1
    live2, moved2 = tombstone_retention(wh, "contacts", RUN, "archive")
    assert moved2.count() == 0 and live2.count() == 1 and wh.read("archive").count() == 1


def test_payloads_of_one_hundred(spark):
    rows = [contact(str(i), email=f"p{i}@a.test", first="P", phone=("" if i == 7 else "555")) for i in range(250)]
    df = table(spark, rows).coalesce(1)
    out = export_batches(compact_properties(df, CONTACTS), tempfile.mkdtemp(prefix="payloads-") + "/new")
    sizes = sorted((r["n_inputs"] for r in out.collect()), reverse=True)
    assert sizes == [100, 100, 50]
    bags = [i["properties"] for r in out.collect() for i in json.loads(r["payload"])["inputs"]]
    assert len(bags) == 250
    empty_phone = [b for b in bags if b["email"] == "p7@a.test"][0]
    assert "phone" not in empty_phone and set(empty_phone) >= {"email", "firstname", "lastname"}
    assert empty_phone["lastname"] is None


def test_domain_from_name(spark):
    df = spark.createDataFrame([("Oak-Hill, Inc.", 7)], "name string, i int")
    assert df.select(derive_domain(F.col("name"), F.col("i"))).first()[0] == "oak-hillinc7.com"


def test_epoch_micros_ignore_the_session_zone_in_a_daylight_saving_gap(spark):
    from tablesync.functions.timestamps import micros_since_epoch

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00.5",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
        assert df.select(micros_since_epoch(F.col("t"))).first()[0] == 1710037800500000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_delete_guard_stops_before_writing(spark):
    from tablesync.plans.sync import DeleteGuard

    wh = warehouse(spark, [contact("1"), contact("2")], [state(T1, runs=10, source=2, target=2)])
    versions = len(wh.history("contacts")), len(wh.history("sync_metadata"))
    with pytest.raises(DeleteGuard):
        sync_object(wh, Frames(spark, [], []), CONTACTS, SyncOptions(run_ts=RUN, max_delete_fraction=0.5), run_kind="reconcile")
    assert (len(wh.history("contacts")), len(wh.history("sync_metadata"))) == versions
