"""Keep the contacts table in step as change files land, with Structured Streaming.

The stream reads the landing folder with the declared feed schema.  Each
micro-batch is applied by ``foreachBatch`` as a newer-only upsert (files can land
out of order, so an older change must never overwrite a newer stored one), then
duplicate ids are collapsed, the table and its state row are written, and finally a progress row with
the micro-batch id is appended (one small idempotent directory per micro-batch, so
progress never rewrites earlier rows).  The checkpoint makes a restart resume after the last
committed micro-batch; a micro-batch that is replayed after a stop between the two
writes is recognised by its id and changes nothing.

State lives in the warehouse table, not in a state store, and no event-time
watermark is used: late rows must still be applied, however late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.timestamps import ntz_literal
from tablesync.operators.dedup import collapse_duplicates, duplicate_counts, latest_per_key
from tablesync.operators.joins import Measured
from tablesync.operators.merge import upsert
from tablesync.operators.state import OUTCOME_SCHEMA, merge_sync_state
from tablesync.plans.maintenance import STATE_TABLE, read_state
from tablesync.sources.landed import feed_schema, flatten_feed
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import CONTACTS, ObjectSpec

PROGRESS_TABLE = "stream_progress"
PROGRESS_SCHEMA = "stream string, batch_id bigint, records bigint, keys bigint, inserted bigint, updated bigint, start_no int, applied_at timestamp_ntz"


def last_applied(wh: Warehouse, stream: str) -> int:
    """Id of the last micro-batch whose table write was committed, or -1."""
    if not wh.exists(PROGRESS_TABLE):
        return -1
    row = wh.read(PROGRESS_TABLE).where(F.col("stream") == stream).agg(F.max("batch_id")).collect()[0][0]
    return -1 if row is None else row


def next_start(wh: Warehouse, stream: str) -> int:
    """The number of the stream's next start: one more than that of the last start that applied anything."""
    if not wh.exists(PROGRESS_TABLE):
        return 1
    return (wh.read(PROGRESS_TABLE).where(F.col("stream") == stream).agg(F.max("start_no")).first()[0] or 0) + 1


def _effect(changes: Measured, table: DataFrame, spec: ObjectSpec) -> tuple[int, int]:
    """How many keys a newer-only upsert will insert, and of how many it will replace the stored rows."""
    keys = changes.df.select(spec.key)
    held = table.join(F.broadcast(keys) if changes.small() else keys, spec.key, "left_semi").groupBy(spec.key)
    both = changes.df.select(spec.key, "modified_at").join(held.agg(F.lit(True).alias("held"), F.max("modified_at").alias("stored")), spec.key, "left")
    newer = F.col("held") & F.col("modified_at").isNotNull() & (F.col("stored").isNull() | (F.col("stored") < F.col("modified_at")))
    return tuple(both.agg(F.count_if(F.col("held").isNull()), F.count_if(newer)).first())


def apply_micro_batch(
    wh: Warehouse, batch: DataFrame, batch_id: int, spec: ObjectSpec, run_ts: dt.datetime, stream: str, start_no: int = 1
) -> bool:
    """Apply one micro-batch of landed records; returns False for a replay."""
    wh.refresh()
    if batch_id <= last_applied(wh, stream):
        return False
    flat = flatten_feed(batch, spec).select(spec.key, *spec.value_columns, "ingest_seq")
    landed = Observation()
    latest = latest_per_key(flat.observe(landed, F.count(F.lit(1)).alias("rows")), spec.key, "modified_at", ("ingest_seq",))
    changes = Measured(latest.drop("ingest_seq"))
    counts = landed.get["rows"]
    table = wh.read(spec.object_type).select(*spec.columns)
    inserted, updated = _effect(changes, table, spec)
    merged = upsert(table, changes.df, spec, run_ts, only_if_newer=True, measured_batch=changes)
    duplicates = Measured(duplicate_counts(merged, spec.key).select(spec.key))
    wh.write(spec.object_type, collapse_duplicates(merged, spec.key, duplicates).select(*spec.columns), note=f"{stream} {batch_id}")
    upper = F.timestamp_add("MILLISECOND", F.lit(1), ntz_literal(run_ts))
    newest = changes.df.where(F.col("modified_at") < upper).agg(F.max("modified_at")).first()[0]
    stored = read_state(wh).where(F.col("object_type") == spec.object_type).agg(F.max("watermark")).first()[0]
    watermark = max((t for t in (newest, stored) if t), default=None)
    outcome = wh.spark.createDataFrame([(spec.object_type, watermark, int(counts), None, None, None, False)], OUTCOME_SCHEMA)
    wh.write(STATE_TABLE, merge_sync_state(read_state(wh), outcome, run_ts), note=f"{stream} {batch_id}")
    progress = wh.spark.createDataFrame(
        [(stream, batch_id, int(counts), changes.rows, inserted, updated, start_no, run_ts)], PROGRESS_SCHEMA
    )
    wh.append(PROGRESS_TABLE, progress, batch_key=f"{stream}-{batch_id}")
    changes.release()
    duplicates.release()
    return True


def start_contacts_stream(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    spec: ObjectSpec = CONTACTS,
    run_ts: dt.datetime | None = None,
    available_now: bool = True,
    processing_time: str = "5 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over a landing folder of feed files.

    ``available_now`` processes what has landed and stops; otherwise a micro-batch
    runs every ``processing_time``.  ``run_ts`` fixes ``synced_at`` (default: the
    wall-clock time of each micro-batch).
    """
    reader = spark.readStream.schema(feed_schema(spec))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream_name = f"{spec.object_type}_stream"
    start_no = next_start(wh, stream_name)

    def apply(batch: DataFrame, batch_id: int) -> None:
        ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        apply_micro_batch(wh, batch, batch_id, spec, ts, stream_name, start_no)

    writer = reader.parquet(landing).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
