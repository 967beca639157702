"""Every landed batch as a sync run of its own, computed for all runs at once.

Run after run, a replay of n batches would take n passes over the table.  But what the last run leaves
can be told per id: its values come from the last batch that has it, and it is flagged as deleted by the
first reconciling run that finds it active but not listed.  Which runs reconcile depends only on
the cadence and on one number, the listed ids that the table holds as deleted: they never
become active again, so the counts differ after every run if there are any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.timestamps import to_utc_ntz
from tablesync.operators.dedup import collapse_duplicates, top_per_key
from tablesync.operators.joins import Measured
from tablesync.operators.reconcile import latest_listing
from tablesync.spec import STATE_SCHEMA, ObjectSpec


@dataclass(frozen=True)
class Cadence:
    """Which of the runs 1, 2, ... reconcile: the first one that does, then every one or one in so many."""

    first: int
    step: int

    def next(self, run: Column) -> Column:
        """The first reconciling run at or after a run."""
        later = F.ceil((run - self.first) / self.step) * self.step + self.first
        return F.when(run <= self.first, F.lit(self.first)).otherwise(later).cast("int")

    def last(self, runs: int) -> int | None:
        return None if runs < self.first else runs - (runs - self.first) % self.step


def first_reconciling(state, frequency: int) -> int:
    """The first run that reconciles, from the stored state row (or None)."""
    if state is None or None in (state["source_count"], state["target_count"]) or state["source_count"] != state["target_count"]:
        return 1
    return max(1, frequency - (state["runs_since_reconcile"] or 0) + 1)


def replay(table: DataFrame, feed: DataFrame, listing: DataFrame, state, spec: ObjectSpec, frequency: int = 10) -> tuple[DataFrame, dict]:
    """The entity table after the last run, and the values of its state row.

    ``feed`` has flattened change records with batch_id, landed_at and ingest_seq, ``listing`` the
    flattened listing that serves every reconciling run, and ``state`` the stored state row.
    """
    key, values = spec.key, list(spec.value_columns)
    runs = feed.groupBy("batch_id").agg(to_utc_ntz(F.max("landed_at")).alias("run_time"), F.max("modified_at").alias("newest"))
    # One row per run.
    runs = Measured(runs.withColumn("run", F.row_number().over(Window.orderBy("batch_id"))))
    first = first_reconciling(state, frequency)

    last = top_per_key(feed.select(key, *values, "batch_id", "ingest_seq"), key, [F.desc("batch_id"), F.desc_nulls_last("modified_at"), F.asc("ingest_seq")])
    began = feed.groupBy(key).agg(F.min("batch_id").alias("began"))
    numbers = runs.df.select("batch_id", "run", "run_time")
    fed = last.join(numbers.alias("l"), "batch_id").join(began, key).join(numbers.select(F.col("batch_id").alias("began"), F.col("run").alias("first_run")), "began")
    fed = fed.select(key, F.struct(*values, F.col("run_time").alias("synced_at")).alias("fed"), "first_run")

    active = F.max(~F.coalesce("is_deleted", F.lit(False)))
    flags = table.groupBy(key).agg(active.alias("any_active"))
    kept = collapse_duplicates(table.select(*spec.columns), key)
    kept = kept.join(flags, key).select(key, F.struct(*[c for c in spec.columns if c != key]).alias("old"), "any_active")
    listed = latest_listing(listing, key).select(key, F.struct(*values).alias("listed"))
    every = kept.join(fed, key, "full_outer").join(listed, key, "full_outer")
    old, gone = F.col("old").isNotNull(), F.coalesce(F.col("old.is_deleted"), F.lit(False))
    # The first run collapses duplicates, but not before it has looked for active rows.
    was_active = F.col("any_active") if first == 1 else ~gone
    every = Measured(every.withColumns({
        "stays_gone": old & gone & F.col("listed").isNotNull(),
        "missed": F.col("listed").isNotNull() & F.when(old, ~was_active).otherwise(F.coalesce(F.col("first_run") > first, F.lit(True))),
        "was_active": old & was_active,
    }))
    facts = every.df.agg(
        F.count("listed").alias("listed"), F.count_if("stays_gone").alias("gone"), F.max(F.when(F.col("stays_gone"), F.col("listed.modified_at"))).alias("gone_newest"),
        F.count_if("missed").alias("missed"), F.max(F.when(F.col("missed"), F.col("listed.modified_at"))).alias("missed_newest"),
    ).first()
    cadence = Cadence(first, 1 if facts["gone"] else frequency + 1)

    found_gone = F.when(F.col("was_active"), F.lit(first)).when(F.col("old").isNull(), cadence.next(F.col("first_run")))
    every_run = numbers.select(F.col("run").alias("flagged"), F.col("run_time").alias("flagged_at"))
    judged = every.df.withColumn("flagged", F.when(F.col("listed").isNull(), found_gone)).join(every_run, "flagged", "left")
    recovery = runs.df.where(F.col("run") == first).select("run_time").first()
    if recovery is None:
        judged = judged.where("fed IS NOT NULL OR old IS NOT NULL")
    recovered_at = F.lit(str(recovery[0]) if recovery else None).cast("timestamp_ntz")
    was_flagged = F.col("flagged_at").isNotNull()
    source = F.when(F.col("fed").isNotNull(), F.struct("fed.*")).when(old, F.struct(*(f"old.{c}" for c in [*values, "synced_at"])))
    source = source.otherwise(F.struct("listed.*", recovered_at.alias("synced_at"))).alias("now")
    result = judged.select(
        key, source, F.when(was_flagged, F.lit(True)).when(old, F.col("old.is_deleted")).otherwise(F.lit(False)).alias("is_deleted"),
        F.when(was_flagged, F.col("flagged_at")).otherwise(F.col("old.deleted_at")).alias("deleted_at"),
    ).select(key, "now.*", "is_deleted", "deleted_at").select(*spec.columns)
    return result, _state(runs, feed, facts, state, spec, cadence)


def _state(runs: Measured, feed: DataFrame, facts, state, spec: ObjectSpec, cadence: Cadence) -> dict:
    """The state row as the last run leaves it."""
    stored = state.asDict() if state else dict.fromkeys(STATE_SCHEMA.fieldNames()) | {"object_type": spec.object_type}
    if not runs.rows:
        return stored
    n, last = runs.rows, cadence.last(runs.rows)
    reconciles = cadence.next(F.col("run")) == F.col("run")
    recovered = F.when(F.col("run") == cadence.first, F.lit(facts["missed_newest"])).when(reconciles, F.lit(facts["gone_newest"]))
    newest = F.greatest("newest", recovered.cast("timestamp_ntz"))
    times = runs.df.agg(F.max_by(newest, F.when(newest.isNotNull(), F.col("run"))), F.max_by("run_time", "run"), F.max(F.when(F.col("run") == last, F.col("run_time"))), F.max("batch_id")).first()
    keys = feed.where(F.col("batch_id") == times[3]).select(spec.key).distinct().count()
    missed = 0 if last != n else facts["missed"] if n == cadence.first else facts["gone"]
    stored.update(watermark=times[0] or stored["watermark"], records_synced=keys + missed, updated_at=times[1])
    if last is None:
        return stored | {"runs_since_reconcile": (stored["runs_since_reconcile"] or 0) + n}
    active = facts["listed"] - facts["gone"]
    return stored | {"source_count": facts["listed"], "target_count": active, "counts_match": not facts["gone"], "runs_since_reconcile": n - last, "last_reconciled_at": times[2]}
