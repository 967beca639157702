"""Streaming jobs over a folder of landed tables, run until everything landed is consumed.

A file stream source needs a directory or a glob pattern, so the landed tables are
given as ``<folder>/<name>*.parquet``; a production landing area would use a pattern
such as ``<landing>/contact_feed/*.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.plans import context
from tablesync.session import new_work_folder
from tablesync.spec import CONTACTS
from tablesync.streaming.contacts_stream import PROGRESS_TABLE, start_contacts_stream
from tablesync.streaming.landing_monitor import batch_metrics, landed_facts, start_landing_monitor


def landing_pattern(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}*.parquet"


def contacts_stream_sync(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Apply the landed contact feed to the contacts table as a checkpointed stream."""
    wh = context.warehouse(spark, folder, ("contacts",))
    checkpoint = new_work_folder(spark, "contacts-stream-checkpoint")
    query = start_contacts_stream(
        spark, landing_pattern(folder, "contact_feed"), wh, checkpoint, run_ts=context.run_time(spark, run_ts)
    )
    query.awaitTermination()
    return wh.read("contacts")


def stream_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per object and landing batch: records, ids, late and unparsable records."""
    wh = context.warehouse(spark, folder, ())
    checkpoint = new_work_folder(spark, "landing-monitor-checkpoint")
    feed, pages = landing_pattern(folder, "contact_feed"), landing_pattern(folder, "company_pages")
    for q in start_landing_monitor(spark, feed, pages, wh, checkpoint):
        q.awaitTermination()
    return batch_metrics(landed_facts(wh))


def contacts_stream_restart(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None, parts: int = 4, before_stop: int = 2) -> DataFrame:
    """Apply the contact feed in several micro-batches, with a stop and a restart between them.

    The feed lands in ``parts`` equal ranges of its landing numbers, each in one step and as one
    micro-batch.  The stream ends after the first ``before_stop`` of them, and a second start goes on
    from its saved position.  Returns the final table's rows and a progress row per micro-batch.
    """
    wh, feed = context.warehouse(spark, folder, ("contacts",)), context.source(spark, folder).contact_feed()
    checkpoint, staged, landing = (new_work_folder(spark, f"restart-{p}") for p in ("checkpoint", "staged", "landing"))
    first, last = feed.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    number = F.expr(f"CAST({parts} * (ingest_seq - {first or 0}) DIV {(last or 0) - (first or 0) + 1} AS INT)")
    feed.withColumn("number", number).write.partitionBy("number").parquet(staged)
    numbers = [r[0] for r in feed.select(number.alias("n")).distinct().orderBy("n").collect()]

    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(landing).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(landing))
    for own in ([n for n in numbers if n < before_stop], [n for n in numbers if n >= before_stop]):
        query = None
        for n in own:
            # A renamed folder appears with all its files at once.
            files.rename(path(f"{staged}/number={n}"), path(f"{landing}/part-{n}"))
            query = query or start_contacts_stream(
                spark, f"{landing}/*/*.parquet", wh, checkpoint, run_ts=context.run_time(spark, run_ts), available_now=False, processing_time="0 seconds"
            )
            query.processAllAvailable()
        if query:
            query.stop()

    table = wh.read("contacts").select(F.lit("contacts").alias("part"), *CONTACTS.columns)
    if not numbers:
        return table.selectExpr("*", "CAST(NULL AS INT) start_no", *(f"CAST(NULL AS BIGINT) {c}" for c in ("rows_read", "inserted", "updated")))
    named = F.element_at(F.array(*map(F.lit, numbers)), F.col("batch_id").cast("int") + 1).cast("string")
    progress = wh.read(PROGRESS_TABLE).select(F.lit("progress").alias("part"), named.alias("id"), "start_no", F.col("records").alias("rows_read"), "inserted", "updated")
    return table.unionByName(progress, allowMissingColumns=True)
