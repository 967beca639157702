"""Command line: run the sync and its maintenance jobs against a persistent warehouse.

    python -m tablesync sync      --landed DIR --warehouse DIR [--run-time ISO] [--restore]
    python -m tablesync if-changed --landed DIR --warehouse DIR [--min-changes N]
    python -m tablesync precheck  --landed DIR --warehouse DIR
    python -m tablesync cleanup   --warehouse DIR
    python -m tablesync retention --warehouse DIR [--years N]
    python -m tablesync stream    --landed DIR --warehouse DIR --checkpoint DIR [--once]

``--landed`` holds the landed tables (``contact_feed``, ``company_pages``,
``contact_snapshot``, ``company_snapshot``) as ``<name>.parquet``.  The warehouse
folder holds the versioned entity and state tables; on first use, ``--seed DIR``
adopts existing ``contacts``, ``companies`` and ``sync_metadata`` Parquet tables from
DIR as their first versions.  Run it with ``python -m tablesync`` or submit the module with
``spark-submit``; the session picks up the cluster's settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from tablesync.plans import maintenance
from tablesync.plans.sync import CountMismatch, SyncOptions, sync_all
from tablesync.session import build_session
from tablesync.sources.landed import LandedSource
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import COMPANIES, CONTACTS, SPECS, STATE_SCHEMA


def _warehouse(spark, args) -> Warehouse:
    wh = Warehouse(spark, args.warehouse)
    if getattr(args, "seed", None):
        for name in ("contacts", "companies", "sync_metadata"):
            if not wh.exists(name):
                schema = STATE_SCHEMA if name == "sync_metadata" else SPECS[name].entity_schema
                wh.register(name, f"{args.seed.rstrip('/')}/{name}.parquet", schema, note="seeded")
    return wh


def _run_time(args) -> dt.datetime:
    if args.run_time:
        return dt.datetime.fromisoformat(args.run_time)
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _print(rows) -> None:
    for r in rows:
        print(json.dumps(r, default=str))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablesync")
    parser.add_argument("command", choices=["sync", "if-changed", "precheck", "cleanup", "retention", "stream"])
    parser.add_argument("--landed")
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--seed")
    parser.add_argument("--run-time")
    parser.add_argument("--restore", action="store_true")
    parser.add_argument("--frequency", type=int, default=10, help="runs between reconciliations")
    parser.add_argument("--always-reconcile", action="store_true", help="on every run, also when the stored counts match")
    parser.add_argument("--monotonic", action="store_true", help="never move a watermark back")
    parser.add_argument("--max-delete-fraction", type=float, help="stop before a run soft-deletes a larger share of active rows")
    parser.add_argument("--min-changes", type=int, default=1)
    parser.add_argument("--years", type=int, default=1)
    parser.add_argument("--checkpoint")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    wh = _warehouse(spark, args)
    run_ts = _run_time(args)
    opts = SyncOptions(
        run_ts=run_ts, restore=args.restore, frequency=args.frequency, skip_if_counts_match=not args.always_reconcile,
        monotonic=args.monotonic, max_delete_fraction=args.max_delete_fraction,
    )

    if args.command in ("sync", "if-changed", "precheck"):
        from tablesync.operators.state import change_precheck, count_changes
        from tablesync.plans.maintenance import read_state

        source = LandedSource(spark, args.landed)
        if args.command != "sync":
            parts = []
            for spec in (CONTACTS, COMPANIES):
                records = source.change_records(spec)
                parts.append(records.selectExpr(f"'{spec.object_type}' AS object_type", "id", "modified_at"))
            counts = count_changes(spark, parts[0].unionByName(parts[1]), read_state(wh))
            row = change_precheck(counts, run_ts).first().asDict()
            _print([row])
            changed = max(row["contacts_changed"], row["companies_changed"])
            if args.command == "precheck" or changed < args.min_changes:
                return 0
        try:
            _print(sync_all(wh, source, [CONTACTS, COMPANIES], opts))
        except CountMismatch as err:
            _print([err.result.report])
            print(str(err), file=sys.stderr)
            return 1
        return 0
    if args.command == "cleanup":
        _print(r.asDict() for r in maintenance.cleanup_duplicates(wh, ["contacts", "companies"]).collect())
        return 0
    if args.command == "retention":
        for name in ("contacts", "companies"):
            live, moved = maintenance.tombstone_retention(wh, name, run_ts, f"{name}_archive", args.years)
            _print([{"table_name": name, "archived": moved.count(), "live_rows": live.count()}])
        return 0
    from tablesync.streaming.contacts_stream import start_contacts_stream

    query = start_contacts_stream(
        spark, f"{args.landed.rstrip('/')}/contact_feed*.parquet", wh, args.checkpoint, available_now=args.once
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
