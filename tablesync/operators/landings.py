"""When changes arrived: outages of a feed, and what other sync schedules would have done.

Both reduce the arrivals to one row per slot of time before anything is put in order, so what one
task sorts grows with the calendar and not with the number of records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: In microseconds.
MINUTE, DAY = 60_000_000, 86_400_000_000


def landing_spells(landings: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Unbroken spells of landings per object, and the seconds of silence after each.

    ``landings`` holds object_type and landed_at, one row per landing.  A silence longer than the gap
    ends a spell.  Landings within one slot as long as the gap are never further apart than it, so
    slots take the place of single landings.
    """
    most = int(gap / dt.timedelta(microseconds=1))
    at = F.unix_micros("landed_at")
    slots = landings.groupBy("object_type", (at - F.pmod(at, F.lit(most))).alias("slot")).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("object_type").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > most, F.lit(True)).cast("int")
    spells = slots.withColumn("_opens", opens).withColumn("spell", F.sum("_opens").over(order))
    spells = spells.groupBy("object_type", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("landings"))
    following = F.lead("first").over(Window.partitionBy("object_type").orderBy("spell"))
    return spells.select(
        "object_type", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "landings",
        ((following - F.col("last")) / 1_000_000).alias("quiet_seconds"),
    )


SCHEDULE_COLUMNS = (
    "interval_minutes int, min_changes int, checks long, runs long, skipped long, synced long, left_over long, "
    "largest_run long, avg_wait_seconds double, max_wait_seconds double"
)


def _replay(slots: pd.DataFrame) -> pd.DataFrame:
    """One schedule's checks in order; a check without new records can only skip, so it has no row."""
    slots = slots.sort_values("check")
    minutes, least = int(slots["interval_minutes"].iloc[0]), int(slots["min_changes"].iloc[0])
    runs = synced = largest = waited = longest = 0
    waiting, wait, seen, oldest = 0, 0, 0, None
    for check, n, new_wait, first in slots[["check", "n", "wait", "first"]].itertuples(index=False):
        now = int(check) * minutes * MINUTE
        # Those left from earlier checks have waited on since the last one.
        wait, waiting, seen = wait + waiting * (now - seen) + int(new_wait), waiting + int(n), now
        oldest = int(first) if oldest is None else oldest
        if waiting >= least:
            runs, synced, largest = runs + 1, synced + waiting, max(largest, waiting)
            waited, longest = waited + wait, max(longest, now - oldest)
            waiting, wait, oldest = 0, 0, None
    checks = int(slots["check"].max())
    waits = (waited / synced / 1e6, longest / 1e6) if synced else (None, None)
    return pd.DataFrame([(minutes, least, checks, runs, checks - runs, synced, waiting, largest, *waits)], columns=[c.split()[0] for c in SCHEDULE_COLUMNS.split(", ")])


def replay_schedules(landings: DataFrame, intervals: Iterable[int] = (5, 15, 60), thresholds: Iterable[int] = (1, 100)) -> DataFrame:
    """How often each schedule would have synced the landed records, and how long they would have waited.

    ``landings`` holds landed_at, one row per record.  A schedule checks every so many minutes, from the
    midnight (UTC) before the first arrival to the first check that has seen all, and syncs what waits
    if that is at least its threshold.  Without records there is nothing to check, and no row.
    """
    at = F.unix_micros("landed_at")
    earliest = landings.agg(F.min(at)).first()[0] or 0
    since = at - F.lit(earliest - earliest % DAY)
    # One row per minute first, so that records are not multiplied by the schedules.
    minute = F.greatest(since + F.pmod(-since, F.lit(MINUTE)), F.lit(MINUTE))
    minutes = landings.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"), F.sum(minute - since).alias("wait"), F.min(since).alias("first"))
    plans = F.array(*(F.struct(F.lit(i).alias("interval_minutes"), F.lit(t).alias("min_changes")) for i in intervals for t in thresholds))
    each = minutes.select("*", F.inline(plans))
    length = F.col("interval_minutes").cast("long") * MINUTE
    each = each.withColumn("check", F.ceil(F.col("minute") / length)).withColumn("more", F.col("check") * length - F.col("minute"))
    slots = each.groupBy("interval_minutes", "min_changes", "check").agg(
        F.sum("n").alias("n"), F.sum(F.col("wait") + F.col("n") * F.col("more")).alias("wait"), F.min("first").alias("first")
    )
    return slots.groupBy("interval_minutes", "min_changes").applyInPandas(_replay, SCHEDULE_COLUMNS)
