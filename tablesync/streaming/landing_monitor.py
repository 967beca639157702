"""Streaming landing monitor: records, ids, late and unparsable records per landing batch.

Both feeds are read as streams.  Each micro-batch writes its records, reduced to the
few columns the metrics need and keyed by their landing identity, into an
append-only table under a directory named by the stream and micro-batch id, so a
replayed micro-batch overwrites its own output instead of adding to it.  The metrics
are then an aggregation over that table that counts each landed record once, so the
result does not depend on micro-batch sizes or on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.timestamps import micros_since_epoch
from tablesync.sources.landed import PAGES_SCHEMA, feed_schema, flatten_feed, page_records
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import COMPANIES, CONTACTS

RECORDS_TABLE = "landed_records"
LATE_SECONDS = 3600


def records_table(object_type: str) -> str:
    """Each stream appends to its own table, so the streams never share a writer."""
    return f"{RECORDS_TABLE}_{object_type}"


def _facts(records: DataFrame, object_type: str, record_key) -> DataFrame:
    lag = (F.unix_micros("landed_at") - micros_since_epoch(F.col("modified_at"))) / 1_000_000.0
    return records.select(
        F.lit(object_type).alias("object_type"),
        record_key.alias("record_key"),
        "batch_id",
        "id",
        "landed_at",
        (F.col("modified_at").isNotNull() & (lag > LATE_SECONDS)).alias("late"),
        F.col("modified_at").isNull().alias("unparsable"),
    )


def feed_facts(batch: DataFrame) -> DataFrame:
    return _facts(flatten_feed(batch, CONTACTS), "contacts", F.col("ingest_seq").cast("string"))


def page_facts(batch: DataFrame) -> DataFrame:
    key = F.concat_ws(":", F.col("page_seq").cast("string"), F.col("position").cast("string"))
    return _facts(page_records(batch, COMPANIES), "companies", key)


def start_landing_monitor(
    spark: SparkSession, feed_landing: str, pages_landing: str, wh: Warehouse, checkpoint: str,
    available_now: bool = True, processing_time: str = "1 minute",
) -> list[StreamingQuery]:
    """Start one stream per feed; each appends its micro-batch facts idempotently."""
    queries = []
    for name, schema, path, facts in (
        ("contacts", feed_schema(CONTACTS), feed_landing, feed_facts),
        ("companies", PAGES_SCHEMA, pages_landing, page_facts),
    ):
        def apply(batch: DataFrame, batch_id: int, name=name, facts=facts) -> None:
            wh.append(records_table(name), facts(batch), batch_key=str(batch_id))

        writer = (
            spark.readStream.schema(schema).parquet(path).writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def landed_facts(wh: Warehouse) -> DataFrame:
    """Facts written so far by both streams."""
    parts = [wh.read(records_table(o)) for o in ("contacts", "companies") if wh.exists(records_table(o))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_metrics(facts: DataFrame) -> DataFrame:
    """Per object and landing batch, each landed record counted once."""
    once = facts.dropDuplicates(["object_type", "record_key"])
    return once.groupBy("object_type", "batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if("late").alias("late_records"),
        F.count_if("unparsable").alias("unparsable"),
        F.min("landed_at").alias("first_landed_at"),
    )
