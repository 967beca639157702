"""Distinct counts over any range of days, from one small stored summary per day.

Distinct counts of days cannot be added up, since a record may change on several days.  The
summaries (HyperLogLog sketches) can be merged instead, so the landed records are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.timestamps import to_utc_ntz
from tablesync.sources.warehouse import Warehouse

#: Two to this power registers: a standard error of 0.3% in at most 128 KB a day and object.
LOG_REGISTERS = 17

TABLE = "key_sketches"


def daily_sketches(records: DataFrame, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """One summary of the distinct ids per object and landing day (UTC); records without an id are left out."""
    day = to_utc_ntz(F.col("landed_at")).cast("date").alias("day")
    return records.where("id IS NOT NULL").groupBy("object_type", day).agg(F.hll_sketch_agg("id", log_registers).alias("sketch"))


def store_sketches(wh: Warehouse, records: DataFrame, until: dt.date | None = None, table: str = TABLE) -> DataFrame:
    """Add the summaries of days that ended before ``until`` and came after the last stored one.

    Days already stored keep their files.  A run that is repeated after a stop writes the same days
    again in place.  Only whole days may be stored, so ``until`` is today in regular use; without it
    all days are taken.
    """
    last = wh.read(table).agg(F.max("day")).first()[0] if wh.exists(table) else None
    day = to_utc_ntz(F.col("landed_at")).cast("date")
    if last is not None:
        records = records.where(day > F.lit(last))
    if until is not None:
        records = records.where(day < F.lit(until))
    return wh.append(table, daily_sketches(records), batch_key=f"after-{last or 'nothing'}")


def _estimate(sketch: Column) -> Column:
    # A sketch that was never merged estimates from the order of its rows; merged with itself, from its registers alone.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def distinct_over_ranges(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Distinct ids per object and day: of the day, of the ``days`` calendar days ending with it, and so far.

    The windows run over one row per day, however many records landed.
    """
    dated = sketches.withColumn("_n", F.unix_date("day"))
    order = Window.partitionBy("object_type").orderBy("_n")
    merged = F.hll_union_agg("sketch")
    ranges = dated.select(
        "object_type", "day", "sketch",
        merged.over(order.rangeBetween(1 - days, 0)).alias("_recent"), merged.over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_all"),
    )
    return ranges.select(
        "object_type", "day", _estimate(F.col("sketch")).alias("day_ids"), _estimate(F.col("_recent")).alias("week_ids"), _estimate(F.col("_all")).alias("total_ids")
    )
