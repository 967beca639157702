"""A store of landed change records with parsed times, split by object and modified day.

Raw landings are read and parsed once.  Every sync then reads only the days at and after its
watermark, since the day is part of the files' path.  A run writes the records that landed since
the one before into a folder of its own and then commits how far it came; what a stopped run left
is not read, and the next run writes it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.sources.landed import LandedSource, parse_pages
from tablesync.functions.timestamps import parse_time
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import CONTACTS, ObjectSpec

MARKS = "landing_marks"
MARKS_SCHEMA = "object_type string, run bigint, landed_until timestamp"
NO_DAY = "none"


def landed_records(source: LandedSource, spec: ObjectSpec, landed: Column) -> DataFrame:
    """Landed records in the store's columns; landed is a condition on landed_at."""
    if spec.object_type == CONTACTS.object_type:
        rows = source.contact_feed().where(landed)
        rows = rows.select(F.col("ingest_seq").alias("landing_seq"), F.lit(0).alias("position"), "landed_at", F.col(spec.source_key).alias(spec.key), "properties")
    else:
        pages = parse_pages(source.company_pages().where(landed), spec)
        rows = pages.select(F.col("page_seq").alias("landing_seq"), "landed_at", F.posexplode("results").alias("position", "record"))
        rows = rows.select("landing_seq", "position", "landed_at", F.col("record.id").alias(spec.key), F.col("record.properties").alias("properties"))
    created, modified = (F.col(f"properties.{p}") for p in (spec.created_property, spec.modified_property))
    return rows.select(
        "landing_seq", "position", "landed_at", spec.key, *(f"properties.{c}" for c in spec.text_columns),
        created.alias("created_text"), modified.alias("modified_text"), parse_time(created).alias("created_at"), parse_time(modified).alias("modified_at"),
    )


def _schema(spec: ObjectSpec) -> T.StructType:
    text = "".join(f", {c} string" for c in (spec.key, *spec.text_columns, "created_text", "modified_text"))
    return T.StructType.fromDDL(f"landing_seq bigint, position int, landed_at timestamp{text}, created_at timestamp_ntz, modified_at timestamp_ntz, run bigint, modified_day string")


class LandingStore:
    """Landed records of all objects under one warehouse folder."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def _path(self, spec: ObjectSpec) -> str:
        return f"{self.wh.root}/landing/{spec.object_type}"

    def _mark(self, spec: ObjectSpec) -> tuple[int, dt.datetime | None]:
        if not self.wh.exists(MARKS):
            return 0, None
        row = self.wh.read(MARKS).where(F.col("object_type") == spec.object_type).select("run", F.col("landed_until").cast("string")).first()
        return (row[0], row[1]) if row else (0, None)

    def land(self, source: LandedSource, spec: ObjectSpec, until: str | None = None) -> int:
        """Add what landed since the last run, up to a time (ISO text with its zone); returns the run's number.

        Records that the store has are told by their landing numbers, and only those that landed at
        the very end of the last run can come up again.
        """
        run, since = self._mark(spec)
        run += 1
        landed = F.lit(True)
        if since is not None:
            landed &= F.col("landed_at") >= F.lit(since).cast("timestamp")
        if until is not None:
            landed &= F.col("landed_at") < F.lit(until).cast("timestamp")
        new = landed_records(source, spec, landed).dropDuplicates(["landing_seq", "position"])
        if since is not None:
            edge = self.records(spec).where(F.col("landed_at") >= F.lit(since).cast("timestamp")).select("landing_seq", "position")
            new = new.join(edge, ["landing_seq", "position"], "left_anti")
        seen = Observation()
        day = F.coalesce(F.date_format("modified_at", "yyyy-MM-dd"), F.lit(NO_DAY))
        new = new.withColumn("modified_day", day).observe(seen, F.max("landed_at").cast("string").alias("last"))
        # Rows of one day come together, and a day with very many is spread over several files.
        new.hint("rebalance", "modified_day").write.mode("overwrite").partitionBy("modified_day").parquet(f"{self._path(spec)}/run={run}")
        reached = until or seen.get["last"] or since
        mark = self.wh.spark.createDataFrame([(spec.object_type, run, reached)], "object_type string, run bigint, landed_until string")
        mark = mark.withColumn("landed_until", F.col("landed_until").cast("timestamp"))
        if self.wh.exists(MARKS):
            mark = mark.unionByName(self.wh.read(MARKS).where(F.col("object_type") != spec.object_type))
        self.wh.write(MARKS, mark, note=f"{spec.object_type} run {run}")
        return run

    def records(self, spec: ObjectSpec) -> DataFrame:
        """All stored records, with the run that added each and its modified day."""
        run, _ = self._mark(spec)
        if not run:
            return self.wh.spark.createDataFrame([], _schema(spec))
        return self.wh.spark.read.schema(_schema(spec)).parquet(self._path(spec)).where(F.col("run") <= run)


class StoredSource(LandedSource):
    """Changes from a landing store; listings as they landed."""

    def __init__(self, store: LandingStore, folder: str):
        super().__init__(store.wh.spark, folder)
        self.store = store

    def change_records(self, spec: ObjectSpec) -> DataFrame:
        return self.store.records(spec)

    def arrival_columns(self, spec: ObjectSpec) -> list[str]:
        return ["landing_seq", "position"]
