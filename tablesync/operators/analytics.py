"""Monitoring and audit reports over landed changes and entity tables.

Inputs are record frames with ``object_type, id, modified_at`` (and ``landed_at``
where lag matters), so contacts and companies share one plan per report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.text import norm
from tablesync.functions.timestamps import epoch_ntz, micros_since_epoch, ntz_literal

SECONDS = 1_000_000.0


def landing_lag(records: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per object and landing day: records, unparsable times, late records and lag."""
    lag = (F.unix_micros("landed_at") - micros_since_epoch(F.col("modified_at"))) / SECONDS
    day = F.to_date(F.timestamp_add("MICROSECOND", F.unix_micros("landed_at"), epoch_ntz()))
    return (
        records.select("object_type", day.alias("landing_day"), lag.alias("lag"), "modified_at")
        .groupBy("object_type", "landing_day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("modified_at").isNull()).alias("unparsable"),
            F.count_if(F.col("lag") > late_seconds).alias("late_records"),
            F.avg("lag").alias("avg_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def versions(records: DataFrame) -> DataFrame:
    """Distinct (object, id, time) versions with a parsable time."""
    return records.where(F.col("modified_at").isNotNull()).select("object_type", "id", "modified_at").distinct()


def change_volume_by_day(records: DataFrame) -> DataFrame:
    """Per object and UTC day: distinct versions and distinct ids modified."""
    v = versions(records).withColumn("day", F.to_date("modified_at"))
    return v.groupBy("object_type", "day").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("id").alias("changed_ids")
    )


def most_changed_records(records: DataFrame, top: int = 10) -> DataFrame:
    """Per object, the ``top`` ids with the most distinct versions (ties by id).

    Versions are counted per id first, so the ranking window sees one row per id;
    ``row_number() <= top`` plans as a group limit applied before the shuffle.
    """
    per_id = versions(records).groupBy("object_type", "id").agg(F.count(F.lit(1)).alias("versions"))
    w = Window.partitionBy("object_type").orderBy(F.col("versions").desc(), F.col("id").asc())
    ranked = per_id.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("object_type", F.col("rank").cast("int").alias("rank"), "id", "versions")


def missed_updates(target: DataFrame, source: DataFrame, columns: tuple[str, ...], key: str = "id") -> DataFrame:
    """Keys on both sides whose stored values differ from the source's latest record.

    ``target`` and ``source`` hold one row per key.  Two nulls are equal.
    """
    t = target.select(key, *[F.col(c).alias(f"t_{c}") for c in columns + ("modified_at",)])
    s = source.select(key, *[F.col(c).alias(f"s_{c}") for c in columns + ("modified_at",)])
    j = t.join(s, key, "inner")
    names = [F.when(~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in columns + ("modified_at",)]
    diff = F.filter(F.array(*names), lambda x: x.isNotNull())
    return (
        j.select(
            key,
            F.col("t_modified_at").alias("target_modified_at"),
            F.col("s_modified_at").alias("source_modified_at"),
            diff.alias("differing"),
        ).where(F.size("differing") > 0)
    )


def duplicate_emails(contacts: DataFrame, key: str = "id") -> DataFrame:
    """Normalised emails held by two or more distinct ids, with the sorted ids."""
    e = contacts.select(key, norm(F.col("email")).alias("email_norm")).where(F.col("email_norm").isNotNull()).distinct()
    g = e.groupBy("email_norm").agg(F.count(F.lit(1)).alias("id_count"))
    shared = g.where(F.col("id_count") > 1)
    return (
        e.join(shared, "email_norm", "left_semi")
        .groupBy("email_norm")
        .agg(F.sort_array(F.collect_list(key)).alias("ids"), F.count(F.lit(1)).alias("id_count"))
    )


def contact_company_match(contacts: DataFrame, companies: DataFrame, key: str = "id") -> DataFrame:
    """Link each contact to a company by email domain and by company name."""
    domain = F.when(
        F.col("email").contains("@"), norm(F.substring_index(F.col("email"), "@", -1))
    )
    c = contacts.select(key, domain.alias("email_domain"), norm(F.col("company")).alias("_name"))
    by_domain = companies.select(norm(F.col("domain")).alias("email_domain"), F.col(key).alias("_cid")).where(
        F.col("email_domain").isNotNull()
    ).groupBy("email_domain").agg(F.min("_cid").alias("by_domain"))
    by_name = companies.select(norm(F.col("name")).alias("_name"), F.col(key).alias("_cid")).where(
        F.col("_name").isNotNull()
    ).groupBy("_name").agg(F.min("_cid").alias("by_name"))
    j = c.join(by_domain, "email_domain", "left").join(by_name, "_name", "left")
    return j.select(
        key,
        "email_domain",
        "by_domain",
        "by_name",
        (F.col("by_domain").isNotNull() | F.col("by_name").isNotNull()).alias("linked"),
        F.coalesce(F.col("by_domain") == F.col("by_name"), F.lit(False)).alias("agree"),
    )


def sync_lag(changes: DataFrame, state: DataFrame, upper: Column) -> DataFrame:
    """Per object: how far the watermark trails the newest landed change.

    Objects that were never synced have no watermark, and all their changes are pending.

    ``changes`` holds ``object_type, id, modified_at``.  Counts records and distinct
    ids pending at or after the watermark and before ``upper``; the lag is the time
    from the watermark to the newest such change, in seconds (null when none).
    """
    wm = state.select("object_type", "watermark")
    pending = changes.join(F.broadcast(wm), "object_type", "left").where(
        (F.col("modified_at") < upper) & (F.col("watermark").isNull() | (F.col("modified_at") >= F.col("watermark")))
    )
    per = pending.groupBy("object_type").agg(
        F.count(F.lit(1)).alias("pending_records"),
        F.count_distinct("id").alias("pending_ids"),
        F.max("modified_at").alias("newest_change"),
    )
    lag = (micros_since_epoch(F.col("newest_change")) - micros_since_epoch(F.col("watermark"))) / SECONDS
    return wm.join(per, "object_type", "full").select(
        "object_type",
        "watermark",
        "newest_change",
        F.coalesce("pending_records", F.lit(0)).alias("pending_records"),
        F.coalesce("pending_ids", F.lit(0)).alias("pending_ids"),
        lag.alias("lag_seconds"),
    )


def approx_time_quantiles(
    records: DataFrame, quantiles: tuple[float, ...], accuracy: int = 10_000
) -> DataFrame:
    """Per object, approximate quantiles of ``modified_at`` (one row per object and q)."""
    micros = micros_since_epoch(F.col("modified_at"))
    q = records.groupBy("object_type").agg(
        F.percentile_approx(micros, list(quantiles), accuracy).alias("_qs")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("q"), F.col("_qs").alias("v"))
    return q.select("object_type", F.explode(pairs).alias("p")).select(
        "object_type",
        F.col("p.q").cast("double").alias("q"),
        F.timestamp_add("MICROSECOND", F.col("p.v"), epoch_ntz()).alias("value"),
    )


def time_slices(
    records: DataFrame,
    lower: dt.datetime,
    upper: dt.datetime,
    cap: int = 10_000,
    top_ms: int = 6 * 3600 * 1000,
    min_ms: int = 1000,
) -> DataFrame:
    """Cover ``[lower, upper)`` with adjacent windows of under ``cap`` rows each.

    Top windows are ``top_ms`` long; a window with ``cap`` or more rows that is
    longer than ``min_ms`` splits at ``a + max(min_ms, floor((b - a) / 2))``.  Each
    row's descent through the split tree is computed with column arithmetic, so one
    aggregation counts every tree node that holds rows; the final windows are the
    children of crowded nodes (and the top windows) that are not crowded themselves.
    Empty windows are kept; windows still crowded at the smallest size overflow.
    """
    # In whole milliseconds, rounded up; the last window is cut at ``upper`` itself.
    span = -((lower - upper) // dt.timedelta(milliseconds=1))
    top_count = max(1, -(-span // top_ms))
    depth, length = 0, top_ms
    while length > min_ms:
        length = length - max(min_ms, length // 2)
        depth += 1
    offset = micros_since_epoch(F.col("modified_at")) - micros_since_epoch(ntz_literal(lower))
    with_m = records.select(F.floor(offset / 1000).alias("m"))
    m = F.col("m")
    a0 = F.floor(m / top_ms) * top_ms
    b0 = F.least(a0 + top_ms, F.lit(span))

    def node(a: Column, b: Column) -> Column:
        return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))

    def step(acc: Column) -> Column:
        a, b = acc["a"], acc["b"]
        split = a + F.greatest(F.lit(min_ms), F.floor((b - a) / 2))
        can = (b - a) > min_ms
        na = F.when(can & (m >= split), split).otherwise(a)
        nb = F.when(can & (m < split), split).otherwise(b)
        return node(na, nb)

    # Rows are counted in the smallest windows first; only those counts go up the tree.
    levels = F.sequence(F.lit(1), F.lit(max(depth, 1)))
    smallest = with_m.groupBy(F.aggregate(levels, node(a0, b0), lambda acc, _: step(acc))["a"].alias("m")).agg(F.count(F.lit(1)).alias("n_rows"))
    path = F.aggregate(levels, F.array(node(a0, b0)), lambda acc, _: F.array_append(acc, step(F.element_at(acc, -1))))
    counted = (
        smallest.select("n_rows", F.explode(F.array_distinct(path)).alias("n"))
        .groupBy(F.col("n.a").alias("a"), F.col("n.b").alias("b"))
        .agg(F.sum("n_rows").alias("rows"))
    )
    crowded = counted.where((F.col("rows") >= cap) & ((F.col("b") - F.col("a")) > min_ms))
    split = F.col("a") + F.greatest(F.lit(min_ms), F.floor((F.col("b") - F.col("a")) / 2))
    children = crowded.select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), split.alias("b")), F.struct(split.alias("a"), F.col("b").alias("b"))
    )).alias("c")).select("c.a", "c.b")
    spark = records.sparkSession
    tops = spark.range(top_count).select(
        (F.col("id") * top_ms).alias("a"), F.least((F.col("id") + 1) * top_ms, F.lit(span)).alias("b")
    )
    candidates = tops.unionByName(children)
    final = candidates.join(crowded.select("a", "b"), ["a", "b"], "left_anti").join(
        counted, ["a", "b"], "left"
    )
    base = ntz_literal(lower)
    return final.select(
        F.timestamp_add("MILLISECOND", F.col("a"), base).alias("window_start"),
        F.least(F.timestamp_add("MILLISECOND", F.col("b"), base), ntz_literal(upper)).alias("window_end"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("rows", F.lit(0)) >= cap).alias("overflow"),
    )
