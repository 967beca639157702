"""The replay of all batches against one run after the other, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tablesync.plans.replay import replay
from tablesync.spec import CONTACTS, STATE_SCHEMA

T0 = dt.datetime(2024, 1, 1)
VALUES = [*CONTACTS.text_columns, "created_at", "modified_at"]


def _latest(rows, time, arrival):
    return max(rows, key=lambda r: (r[time] is not None, r[time] or T0, -r[arrival]))


def plain_replay(table, feed, listing, state, frequency):
    """table: dicts by column; feed: dicts with id, seq, batch, landed and values; listing: dicts with id, seq and values."""
    table, state = [dict(r) for r in table], dict(state)
    ids = {r["id"] for r in listing}
    listed = {i: _latest([r for r in listing if r["id"] == i], "modified_at", "seq") for i in ids}
    for batch in sorted({r["batch"] for r in feed}):
        own = [r for r in feed if r["batch"] == batch]
        now = max(r["landed"] for r in own)
        counts = state["source_count"], state["target_count"]
        reconciles = None in counts or counts[0] != counts[1] or state["runs_since_reconcile"] >= frequency
        changes = {i: _latest([r for r in own if r["id"] == i], "modified_at", "seq") for i in {r["id"] for r in own}}
        for i, r in changes.items():
            new = {c: r[c] for c in VALUES} | {"synced_at": now}
            old = [t for t in table if t["id"] == i]
            for t in old:
                t.update(new)
            if not old:
                table.append({"id": i, "is_deleted": False, "deleted_at": None} | new)
        newest = [r["modified_at"] for r in changes.values() if r["modified_at"]]
        synced = len(changes)
        if reconciles:
            active = {t["id"] for t in table if not t["is_deleted"]}
            held = {t["id"] for t in table}
            missing = ids - active
            synced += len(missing)
            newest += [listed[i]["modified_at"] for i in missing if listed[i]["modified_at"]]
            for t in table:
                if t["id"] in active - ids:
                    t.update(is_deleted=True, deleted_at=now)
            table += [{"id": i, "synced_at": now, "is_deleted": False, "deleted_at": None} | {c: listed[i][c] for c in VALUES} for i in missing - held]
        table = [{c: max((t[c] for t in table if t["id"] == i and t[c] is not None), default=None) for c in CONTACTS.columns} for i in {t["id"] for t in table}]
        state.update(watermark=max(newest, default=state["watermark"]), records_synced=synced, updated_at=now)
        if reconciles:
            left = sum(not t["is_deleted"] for t in table)
            state.update(source_count=len(ids), target_count=left, counts_match=left == len(ids), runs_since_reconcile=0, last_reconciled_at=now)
        else:
            state["runs_since_reconcile"] += 1
    return [tuple(t[c] for c in CONTACTS.columns) for t in table], state


@pytest.mark.parametrize("counter,reappeared,batches", [(0, False, 11), (0, True, 11), (2, False, 9), (2, True, 3), (None, False, 12), (0, False, 2), (0, False, 0)])
def test_replay_equals_one_run_after_the_other(spark, counter, reappeared, batches):
    rng = random.Random(str((counter, reappeared, batches)))

    def values():
        times = {"created_at": T0, "modified_at": rng.choice([None, *(T0 + dt.timedelta(minutes=m) for m in range(40))])}
        return {c: rng.choice([None, "", "a", "b", "c"]) for c in CONTACTS.text_columns} | times

    names = [f"i{n}" for n in range(40)]
    listing = [{"id": i, "seq": n, **values()} for n, i in enumerate(rng.choices(names[10:30], k=30))]
    ids = {r["id"] for r in listing}
    table = []
    for i in names[:25]:
        gone = rng.random() < 0.3 and (reappeared or i not in ids)
        table += [{"id": i, "synced_at": T0, "is_deleted": gone or rng.choice([None, False]), "deleted_at": T0 if gone else None, **values()} for _ in range(rng.choice([1, 1, 2]))]
    if reappeared or batches == 9:
        table[0:0] = [{"id": "i0", "synced_at": T0, "is_deleted": True, "deleted_at": T0, **values()}]
    feed = [{"id": rng.choice(names), "seq": n, "batch": n // 4 * 5, "landed": T0 + dt.timedelta(days=1, minutes=n), **values()} for n in range(4 * batches)]
    state = dict.fromkeys(STATE_SCHEMA.fieldNames()) | {"object_type": "contacts", "watermark": T0, "source_count": 7, "target_count": None if counter is None else 7, "runs_since_reconcile": counter or 0}

    text = ", ".join(f"{c} string" for c in CONTACTS.text_columns) + ", created_at timestamp_ntz, modified_at timestamp_ntz"
    stored = spark.createDataFrame([tuple(t[c] for c in CONTACTS.columns) for t in table], CONTACTS.entity_schema)
    rows = [(r["id"], r["seq"], r["batch"], r["landed"], *(r[c] for c in VALUES)) for r in feed]
    fed = spark.createDataFrame(rows, f"id string, ingest_seq long, batch_id long, landed_at timestamp, {text}")
    source = spark.createDataFrame([(r["id"], T0 + dt.timedelta(seconds=r["seq"]), *(r[c] for c in VALUES)) for r in listing], f"id string, listed_at timestamp, {text}")
    row = spark.createDataFrame([tuple(state[c] for c in STATE_SCHEMA.fieldNames())], STATE_SCHEMA).first()
    found, left = replay(stored, fed, source, row, CONTACTS, frequency=3)
    expected, expected_state = plain_replay(table, feed, listing, state, 3)
    if batches:  # without a run nothing collapses duplicates
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert left == expected_state
