"""Table maintenance jobs: schema set-up and evolution, whole-table replacement,
duplicate repair, tombstone retention and chunked backfills.

All rewrites go through ``Warehouse.write``: the new contents are written first and
become current only when their version record is committed, so a job that stops
part-way leaves the old contents readable and whole.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.dedup import collapse_duplicates, duplicate_counts, latest_per_key
from tablesync.operators.joins import Measured
from tablesync.operators.merge import stamp_audit_columns
from tablesync.operators.state import OUTCOME_SCHEMA, merge_sync_state
from tablesync.operators.tombstones import expired_tombstones, is_active, purge_tombstones
from tablesync.sources.landed import LandedSource
from tablesync.sources.warehouse import Warehouse
from tablesync.spec import COLUMN_DEFAULTS, SOFT_DELETE_COLUMNS, STATE_SCHEMA, ObjectSpec

STATE_TABLE = "sync_metadata"


def read_state(wh: Warehouse) -> DataFrame:
    """The state table, or an empty one when it does not exist yet."""
    if wh.exists(STATE_TABLE):
        return wh.read(STATE_TABLE)
    return wh.spark.createDataFrame([], STATE_SCHEMA)


LISTING_SCHEMA = "table_name string, position int, column_name string, data_type string"


def column_listing(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """One row per table and column: 1-based position, name and SQL type name."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString().upper())
        for name, schema in tables.items()
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def add_soft_delete_columns(wh: Warehouse, name: str) -> T.StructType:
    """Add ``is_deleted`` (default false) and ``deleted_at`` where missing.

    A metadata-only change: stored rows read the defaults, no data is rewritten, and
    running it twice equals running it once.
    """
    fields = [T.StructField("is_deleted", T.BooleanType()), T.StructField("deleted_at", T.TimestampNTZType())]
    wh.add_columns(name, [f for f in fields if f.name in SOFT_DELETE_COLUMNS], COLUMN_DEFAULTS)
    return wh.schema(name)


def ensure_tables(wh: Warehouse, specs: list[ObjectSpec]) -> DataFrame:
    """Create the entity tables and the state table when absent; add missing
    soft-delete and cadence columns to existing ones.  Lists the resulting columns."""
    schemas = {}
    for spec in specs:
        if not wh.exists(spec.object_type):
            wh.create(spec.object_type, spec.entity_schema)
        else:
            add_soft_delete_columns(wh, spec.object_type)
        schemas[spec.object_type] = wh.schema(spec.object_type)
    if not wh.exists(STATE_TABLE):
        wh.create(STATE_TABLE, STATE_SCHEMA)
    else:
        have = set(wh.schema(STATE_TABLE).fieldNames())
        extra = [f for f in STATE_SCHEMA.fields if f.name not in have]
        if extra:
            wh.add_columns(STATE_TABLE, extra, COLUMN_DEFAULTS)
    schemas[STATE_TABLE] = wh.schema(STATE_TABLE)
    return column_listing(wh.spark, schemas)


def replace_table(wh: Warehouse, name: str, contents: DataFrame) -> DataFrame:
    """Replace a table's whole contents with a query result in one step.

    The result is written to a new directory before the version log names it
    current; readers see the old or the new contents, never a mix.
    """
    return wh.write(name, contents, note="replace")


def tombstone_retention(
    wh: Warehouse, name: str, run_ts: dt.datetime, archive: str, years: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Archive tombstones deleted more than ``years`` before the run, then drop them
    from the live table.  Returns ``(live table, rows archived by this run)``.

    The archive is written first.  If a run stops before the second write, the next one
    archives only what the archive lacks, whatever was committed in between.
    """
    batch = archive_tombstones(wh, name, run_ts, archive, years)
    kept = wh.write(name, purge_tombstones(wh.read(name), run_ts, years), note="retention")
    return kept, batch


def archive_tombstones(wh: Warehouse, name: str, run_ts: dt.datetime, archive: str, years: int = 1) -> DataFrame:
    """Append expired tombstones that are not archived yet, unchanged; returns what the archive gained."""
    moved, keys = expired_tombstones(wh.read(name), run_ts, years), None
    if wh.exists(archive):
        # Only archived rows of these ids are compared, so the work does not grow with the archive.
        keys = Measured(moved.select("id").distinct())
        moved = moved.exceptAll(wh.read(archive).select(*moved.columns).join(keys.side(), "id", "left_semi").select(*moved.columns))
    key = f"{name}-v{wh.current(name).version}-{uuid.uuid4().hex[:8]}"
    wh.append(archive, moved, batch_key=key)
    if keys:
        keys.release()
    return wh.spark.read.schema(moved.schema).parquet(f"{wh.root}/{archive}/batch={key}")


CLEANUP_SCHEMA = (
    "table_name string, rows_before bigint, keys_before bigint, duplicate_keys bigint, surplus_rows bigint, "
    "rows_after bigint, keys_after bigint, is_unique boolean"
)


def cleanup_duplicates(wh: Warehouse, names: list[str], key: str = "id") -> DataFrame:
    """Audit, collapse and rewrite each table with duplicate keys; verify uniqueness.

    Duplicates are found by a shuffle of the key column; only their rows are
    aggregated.  A table without duplicates is not rewritten.
    """
    rows = []
    for name in names:
        table = wh.read(name)
        dup = Measured(duplicate_counts(table, key))
        before = table.agg(F.count(F.lit(1)).alias("r"), F.count_distinct(key).alias("k")).collect()[0]
        surplus = dup.df.agg(F.sum(F.col("row_count") - 1)).collect()[0][0] or 0
        if dup.rows:
            table = wh.write(
                name, collapse_duplicates(table, key, Measured(dup.df.select(key), dup.rows)), note="cleanup"
            )
        after = table.agg(F.count(F.lit(1)).alias("r"), F.count_distinct(key).alias("k")).collect()[0]
        rows.append((name, before["r"], before["k"], dup.rows, int(surplus), after["r"], after["k"], after["r"] == after["k"]))
        dup.release()
    return wh.spark.createDataFrame(rows, CLEANUP_SCHEMA)


def chunk_count(ids: int, target: int = 35_000) -> int:
    """Number of hash chunks giving about 20,000 to 50,000 ids each (at least one)."""
    return max(1, math.floor(ids / target + 0.5))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at a path, or None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


#: Chunks that one Spark job of a backfill writes: what a failure can cost, about 35 million ids.
CHUNKS_PER_JOB = 1_000


def load_chunks(
    source: LandedSource, spec: ObjectSpec, run_ts: dt.datetime, staging: str, chunks: int | None = None, only: list[int] | None = None,
    per_job: int = CHUNKS_PER_JOB,
) -> tuple[str, list[int]]:
    """Stage a listing once and load those of its key chunks that are not loaded yet.

    ``only`` names the chunks to load in this call.  They are written in groups of ``per_job``, each
    by a Spark job that reads its own chunks alone; groups that were finished before a stop stay.
    Returns the folder of loaded chunks and the numbers of those still missing.  Calling it
    again after a stop, on the same staging folder, goes on with what is missing.
    """
    spark, listing, loaded = source.spark, f"{staging}/listing", f"{staging}/table"
    staged = _stored(spark, listing)
    if staged is None:
        snap = source.snapshot_records(spec)
        if chunks is None:
            chunks = chunk_count(snap.select(spec.key).distinct().count())
        chunk = F.pmod(F.xxhash64(spec.key), F.lit(chunks))
        snap.withColumns({"chunk": chunk, "chunks": F.lit(chunks)}).repartition("chunk").write.partitionBy("chunk").parquet(listing)
        staged = spark.read.parquet(listing)
    have = _stored(spark, loaded)
    done = set() if have is None else {r[0] for r in have.select("chunk").distinct().collect()}
    left = sorted({r[0] for r in staged.select("chunk").distinct().collect()} - done)
    now = [c for c in left if only is None or c in only]
    chunks = staged.first()["chunks"] if now else None
    for group in (now[i : i + per_job] for i in range(0, len(now), per_job)):
        rows = latest_per_key(staged.where(F.col("chunk").isin(group)).drop("chunk", "chunks"), spec.key, "modified_at", ("listed_at",))
        rows = stamp_audit_columns(rows, spec, run_ts).withColumn("chunk", F.pmod(F.xxhash64(spec.key), F.lit(chunks)))
        rows.repartition("chunk").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("chunk").parquet(loaded)
    return loaded, [c for c in left if c not in now]


def backfill_in_chunks(
    wh: Warehouse,
    source: LandedSource,
    spec: ObjectSpec,
    run_ts: dt.datetime,
    staging: str,
    chunks: int | None = None,
) -> DataFrame:
    """Load a large listing into an empty table in separately retryable key chunks.

    All rows of an id share a chunk (``load_chunks``).  When all chunks are in, the table
    version and the state row are committed; a rerun after that changes no file.  The result
    equals one full first load whatever the number or order of chunks.
    """
    table_path, _ = load_chunks(source, spec, run_ts, staging, chunks)
    current = wh.current(spec.object_type)
    if current and current.path == table_path:
        return wh.read(spec.object_type)
    table_schema = spec.entity_schema
    stored = _stored(wh.spark, table_path)
    if stored is None:
        wh.write(spec.object_type, wh.spark.createDataFrame([], table_schema), note="backfill of an empty listing")
    else:
        wh.register(spec.object_type, table_path, table_schema, note="backfill in chunks")
    table = wh.read(spec.object_type).select(*spec.columns)
    stats = table.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_active()).alias("active"), F.max("modified_at").alias("wm")
    ).collect()[0]
    outcome = wh.spark.createDataFrame(
        [(spec.object_type, stats["wm"], stats["rows"], stats["rows"], stats["active"], stats["rows"] == stats["active"], True)],
        OUTCOME_SCHEMA,
    )
    wh.write(STATE_TABLE, merge_sync_state(read_state(wh), outcome, run_ts), note="backfill")
    return wh.read(spec.object_type)
