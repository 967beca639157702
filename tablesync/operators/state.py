"""Sync state: watermarks, the reconcile cadence, change counts and state upserts.

The state table has one row per object type (``STATE_SCHEMA``), so it is tiny and
bounded by the number of object types; it is the one table that is safe to
broadcast or read on the driver.  The watermark is an extraction bookmark: the newest
modified time seen so far and the next scan's inclusive lower bound.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.timestamps import ntz_literal, watermark_millis, watermark_text
from tablesync.spec import STATE_SCHEMA

DEFAULT_OBJECTS = ("contacts", "companies")


def object_list(spark: SparkSession, state: DataFrame, objects: Sequence[str] = DEFAULT_OBJECTS) -> DataFrame:
    """The given object types plus any other present in the state table."""
    given = spark.createDataFrame([(o,) for o in objects], "object_type string")
    return given.unionByName(state.select("object_type")).distinct()


def read_sync_state(spark: SparkSession, state: DataFrame, objects: Sequence[str] = DEFAULT_OBJECTS) -> DataFrame:
    """Per object: stored watermark (null when never synced) and the cadence counter."""
    s = state.select("object_type", "watermark", "runs_since_reconcile")
    return object_list(spark, state, objects).join(F.broadcast(s), "object_type", "left").select(
        "object_type",
        "watermark",
        F.col("watermark").isNull().alias("never_synced"),
        F.coalesce("runs_since_reconcile", F.lit(0)).cast("bigint").alias("runs_since_reconcile"),
    )


def reconcile_decision(
    spark: SparkSession,
    state: DataFrame,
    objects: Sequence[str] = DEFAULT_OBJECTS,
    frequency: int = 10,
    skip_if_counts_match: bool = True,
) -> DataFrame:
    """Per object, whether this run reconciles and why; the first rule that holds decides.

    The counter is tested before it is raised, so frequency N reconciles every N + 1 runs.
    """
    s = state.withColumn("_has_state", F.lit(True))
    j = object_list(spark, state, objects).join(F.broadcast(s), "object_type", "left")
    counter = F.coalesce("runs_since_reconcile", F.lit(0))
    reason = (
        F.when(F.col("_has_state").isNull(), F.lit("first_sync"))
        .when(F.col("source_count").isNull() | F.col("target_count").isNull(), F.lit("unknown_counts"))
        .when(F.col("source_count") != F.col("target_count"), F.lit("count_mismatch"))
        .when(counter >= frequency, F.lit("periodic"))
        .when(F.lit(not skip_if_counts_match), F.lit("always"))
        .otherwise(F.lit("counts_match"))
    )
    return j.select("object_type", (reason != "counts_match").alias("run"), reason.alias("reason"))


def advance_counter(state: DataFrame, decisions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """After a run: reset and stamp the counter when reconciling, otherwise add one.

    Rows without a watermark (first runs) are unchanged; so are all other columns.
    """
    j = state.join(F.broadcast(decisions.select("object_type", "run")), "object_type", "left")
    synced = F.col("watermark").isNotNull() & F.col("run").isNotNull()
    cols = []
    for c in STATE_SCHEMA.fieldNames():
        if c == "runs_since_reconcile":
            bumped = F.when(F.col("run"), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0)) + 1)
            cols.append(F.when(synced, bumped).otherwise(F.col(c)).cast("bigint").alias(c))
        elif c == "last_reconciled_at":
            cols.append(F.when(synced & F.col("run"), ntz_literal(run_ts)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("object_type", T.StringType(), False),
        T.StructField("new_watermark", T.TimestampNTZType()),
        T.StructField("records_synced", T.LongType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("target_count", T.LongType()),
        T.StructField("counts_match", T.BooleanType()),
        T.StructField("validated", T.BooleanType()),
    ]
)


def merge_sync_state(state: DataFrame, outcome: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert each object's state row after a run, in three forms.

    * validated, new watermark: watermark and the four values from the outcome;
    * validated, no new watermark: watermark kept, the four values from the outcome;
    * not validated: watermark = new one when non-null, else kept; records_synced from
      the outcome; stored counts kept.

    Objects only in the state are unchanged; objects in the outcome get
    ``updated_at`` = run time and keep their cadence columns (0 and null when new).
    """
    s = state.withColumn("_old", F.lit(True))
    o = outcome.select(
        "object_type",
        F.lit(True).alias("_new"),
        *[F.col(c).alias(f"o_{c}") for c in OUTCOME_SCHEMA.fieldNames() if c != "object_type"],
    )
    j = s.join(o, "object_type", "full_outer")
    in_o = F.col("_new").isNotNull()
    validated = in_o & F.col("o_validated").eqNullSafe(True)
    wm = F.coalesce("o_new_watermark", "watermark")

    def pick(c: str):
        from_outcome = F.when(validated, F.col(f"o_{c}")).otherwise(F.col(c))
        return F.when(in_o, from_outcome).otherwise(F.col(c)).alias(c)

    return j.select(
        "object_type",
        F.when(in_o, wm).otherwise(F.col("watermark")).alias("watermark"),
        F.when(in_o, F.col("o_records_synced")).otherwise(F.col("records_synced")).alias("records_synced"),
        pick("source_count"),
        pick("target_count"),
        pick("counts_match"),
        F.when(F.col("_old").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("runs_since_reconcile")).alias(
            "runs_since_reconcile"
        ),
        F.col("last_reconciled_at"),
        F.when(in_o, ntz_literal(run_ts)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def count_changes(
    spark: SparkSession,
    changes: DataFrame,
    state: DataFrame,
    objects: Sequence[str] = DEFAULT_OBJECTS,
    strict: bool = False,
) -> DataFrame:
    """Per object: distinct ids changed at or after the stored watermark (no upper bound).

    ``changes`` holds ``object_type, id, modified_at``.  A null or missing watermark
    gives 1 (unknown: sync); objects without changes give 0.  With ``strict`` the
    bound is exclusive, so the record at the watermark stops counting.
    """
    wm = state.select("object_type", "watermark")
    c = changes.join(F.broadcast(wm), "object_type", "inner")
    bound = (F.col("modified_at") > F.col("watermark")) if strict else (F.col("modified_at") >= F.col("watermark"))
    counted = c.where(bound).groupBy("object_type").agg(F.count_distinct("id").alias("_n"))
    j = object_list(spark, state, objects).join(F.broadcast(wm), "object_type", "left").join(
        counted, "object_type", "left"
    )
    return j.select(
        "object_type",
        "watermark",
        F.when(F.col("watermark").isNull(), F.lit(1)).otherwise(F.coalesce("_n", F.lit(0))).cast("bigint").alias("changed"),
    )


def change_precheck(counts: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row from ``count_changes``: whether a sync is needed, with both counts."""

    def changed(object_type: str):
        value = F.max(F.when(F.col("object_type") == object_type, F.col("changed")))
        return F.coalesce(value, F.lit(1)).cast("bigint").alias(f"{object_type}_changed")

    row = counts.agg(changed("contacts"), changed("companies"))
    return row.select(
        ((F.col("contacts_changed") > 0) | (F.col("companies_changed") > 0)).alias("has_changes"),
        "contacts_changed",
        "companies_changed",
        ntz_literal(run_ts).alias("checked_at"),
    )


def format_watermark(state: DataFrame) -> DataFrame:
    """Each watermark as ISO text ending in Z and as epoch milliseconds."""
    return state.select(
        "object_type",
        watermark_text(F.col("watermark")).alias("watermark_text"),
        watermark_millis(F.col("watermark")).alias("watermark_ms"),
    )
