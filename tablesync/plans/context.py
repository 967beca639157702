"""What every job needs: the run time, readers for a folder of tables, and a warehouse.

Jobs take a ``folder`` holding the landed source tables and the current warehouse
tables as ``<name>.parquet``.  Jobs that write get their own warehouse under the
shared work folder; it adopts the folder's entity and state tables as their first
versions without copying them, so the inputs are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tablesync.session import new_work_folder
from tablesync.sources.landed import LandedSource, read_parquet
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import COLUMN_DEFAULTS, COMPANIES, CONTACTS, SPECS, STATE_SCHEMA, ObjectSpec

# Run time used when none is given: the scheduled time of the next sync of the landed
# data (2024-04-01 00:00:00 UTC).  Production runs pass their real run time, or set
# ``spark.tablesync.runTime`` to ISO text.
DEFAULT_RUN_TIME = dt.datetime(2024, 4, 1, 0, 0, 0)
RUN_TIME_CONF = "spark.tablesync.runTime"

STATE_TABLE = "sync_metadata"


def run_time(spark: SparkSession, run_ts: dt.datetime | None = None) -> dt.datetime:
    if run_ts is not None:
        return run_ts
    text = spark.conf.get(RUN_TIME_CONF, None)
    return dt.datetime.fromisoformat(text) if text else DEFAULT_RUN_TIME


def source(spark: SparkSession, folder: str) -> LandedSource:
    return LandedSource(spark, folder)


def entity_table(spark: SparkSession, folder: str, spec: ObjectSpec = CONTACTS) -> DataFrame:
    """An entity table as stored, read with its declared schema."""
    return read_parquet(spark, f"{folder.rstrip('/')}/{spec.object_type}.parquet", spec.entity_schema)


def contacts(spark: SparkSession, folder: str) -> DataFrame:
    return entity_table(spark, folder, CONTACTS)


def companies(spark: SparkSession, folder: str) -> DataFrame:
    return entity_table(spark, folder, COMPANIES)


def state_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, f"{folder.rstrip('/')}/{STATE_TABLE}.parquet", STATE_SCHEMA)


def warehouse(spark: SparkSession, folder: str, tables: tuple[str, ...] = ("contacts", "companies", STATE_TABLE)) -> Warehouse:
    """A fresh warehouse under the shared work folder, adopting the folder's tables.

    Columns that a stored table lacks read their defaults.
    """
    wh = Warehouse(spark, new_work_folder(spark, "warehouse"))
    base = folder.rstrip("/")
    for name in tables:
        schema = STATE_SCHEMA if name == STATE_TABLE else SPECS[name].entity_schema
        path = f"{base}/{name}.parquet"
        have = set(spark.read.parquet(path).columns)
        wh.adopt(name, path, schema, {c: COLUMN_DEFAULTS.get(c) for c in schema.fieldNames() if c not in have})
    return wh
