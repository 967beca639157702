"""A folder of versioned Parquet tables for the sync's targets and state.

Plain Parquet has no row-level ``MERGE``, ``UPDATE`` or ``DELETE``, and a table cannot
be overwritten while it is being read.  Every change therefore computes the next
contents with DataFrame operations, writes them to a new directory, and only then
appends one record to a small version log naming that directory as current.  A job
that stops before the log record is written leaves the previous version current and
whole, so readers see the old or the new contents, never a mix, and a rerun is safe.

Layout under ``root``::

    _versions/<table>-<n>.json  append-only log: one file per committed version, created
                          only if absent, so one of two concurrent commits fails
    <table>/v000001-<id>/ contents of one version
    <archive>/batch=<k>/  append-only tables: one idempotent directory per batch

The log is tiny (one row per committed write) and is the only thing read on the
driver.  A version can also point at an existing path (``register``), so input
tables are adopted without copying.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("defaults_json", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("note", T.StringType()),
        T.StructField("committed_at", T.StringType(), False),
    ]
)


@dataclass(frozen=True)
class Version:
    table_name: str
    version: int
    path: str
    schema: T.StructType
    defaults: dict
    kind: str
    note: str | None


def _row_to_version(row) -> Version:
    return Version(
        row["table_name"],
        row["version"],
        row["path"],
        T.StructType.fromJson(json.loads(row["schema_json"])),
        json.loads(row["defaults_json"]),
        row["kind"],
        row["note"],
    )


class ConcurrentWrite(RuntimeError):
    """Another writer committed a version first."""


class Warehouse:
    """Versioned Parquet tables under one root folder.

    Several threads may share one object.  Of two writers that start from the same version of a
    table, the second to commit gets ``ConcurrentWrite`` and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[Version] | None = None
        self._adopted: list[Version] = []
        self._taken: set[str] = set()
        self._lock = threading.RLock()

    # -- version log -------------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def _versions(self) -> list[Version]:
        with self._lock:
            if self._log is None:
                try:
                    read = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
                    rows = read.select("*", F.col("_metadata.file_name").alias("file")).collect()
                except AnalysisException as err:
                    if err.getCondition() != "PATH_NOT_FOUND":
                        raise
                    rows = []
                # A writer that stopped while it wrote its record leaves one without a table; its number stays used.
                self._taken = {r["file"] for r in rows}
                self._log = sorted((_row_to_version(r) for r in rows if r["table_name"]), key=lambda v: (v.table_name, v.version))
            return [*self._adopted, *self._log]

    def _next(self, name: str) -> int:
        current = self.current(name)
        number = (current.version + 1) if current else 1
        while f"{name}-{number:06d}.json" in self._taken:
            number += 1
        return number

    def _commit(self, name: str, path: str, schema: T.StructType, defaults: dict, kind: str, note: str | None, number: int | None = None) -> Version:
        """Add the next version's record, which fails if another writer has added it meanwhile."""
        with self._lock:
            version = Version(name, number or self._next(name), path, schema, defaults, kind, note)
            record = {
                "table_name": name, "version": version.version, "path": path, "schema_json": json.dumps(schema.jsonValue()),
                "defaults_json": json.dumps(defaults), "kind": kind, "note": note,
                "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            }
            file = f"{name}-{version.version:06d}.json"
            jvm, sc = self.spark._jvm, self.spark.sparkContext
            target = jvm.org.apache.hadoop.fs.Path(f"{self.log_path}/{file}")
            try:
                out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target, False)
            except Exception as err:
                if "AlreadyExists" in str(err):
                    raise ConcurrentWrite(f"version {version.version} of {name} was committed by another writer; refresh and run again") from err
                raise
            out.write(bytearray(json.dumps(record).encode("utf-8")))
            out.close()
            self._versions()
            self._log.append(version)
            self._taken.add(file)
            return version

    def current(self, name: str) -> Version | None:
        found = [v for v in self._versions() if v.table_name == name]
        return found[-1] if found else None

    def history(self, name: str) -> list[Version]:
        return [v for v in self._versions() if v.table_name == name]

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def refresh(self) -> None:
        """See what other writers have committed; a run calls this before it reads its tables."""
        with self._lock:
            self._log = None

    # -- reading -----------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        v = self.current(name)
        if v is None:
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return self._read_version(v)

    def _read_version(self, v: Version) -> DataFrame:
        stored = T.StructType([f for f in v.schema.fields if f.name not in v.defaults])
        df = self.spark.read.schema(stored).parquet(v.path)
        if v.kind == "append":
            df = df.select(*[f.name for f in stored.fields])
        cols = []
        for f in v.schema.fields:
            if f.name in v.defaults:
                cols.append(F.lit(v.defaults[f.name]).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.col(f.name))
        return df.select(*cols)

    def schema(self, name: str) -> T.StructType:
        v = self.current(name)
        if v is None:
            raise KeyError(name)
        return v.schema

    # -- writing -----------------------------------------------------------------
    def adopt(self, name: str, path: str, schema: T.StructType, defaults: dict | None = None) -> Version:
        """Use existing Parquet data at ``path`` as version 0 of ``name`` for this
        warehouse object only: nothing is written, and the next write becomes version 1.

        For jobs whose inputs are given paths: the inputs stay untouched and a rerun
        adopts them again.  ``defaults`` has the values of columns that the data lacks.
        """
        v = Version(name, 0, path, schema, defaults or {}, "table", "adopted")
        self._adopted.append(v)
        return v

    def register(self, name: str, path: str, schema: T.StructType, note: str | None = "registered") -> Version:
        """Adopt existing Parquet data at ``path`` as the current version, without copying."""
        return self._commit(name, path, schema, {}, "table", note)

    def write(self, name: str, df: DataFrame, note: str | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        nxt = self._next(name)
        path = f"{self.root}/{name}/v{nxt:06d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        v = self._commit(name, path, df.schema, {}, "table", note, nxt)
        return self._read_version(v)

    def create(self, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty table when absent; an existing table is left untouched."""
        if self.exists(name):
            return self.read(name)
        return self.write(name, self.spark.createDataFrame([], schema), note="created")

    def add_columns(self, name: str, fields: list[T.StructField], defaults: dict) -> Version:
        """Add columns as a metadata-only change: rows already stored read the default.

        The data directory is not rewritten; later writes store the columns for real.
        Columns that already exist are skipped, so running twice equals running once.
        """
        v = self.current(name)
        if v is None:
            raise KeyError(name)
        have = set(v.schema.fieldNames())
        new = [f for f in fields if f.name not in have]
        if not new:
            return v
        schema = T.StructType(v.schema.fields + new)
        merged = dict(v.defaults)
        merged.update({f.name: defaults.get(f.name) for f in new})
        return self._commit(name, v.path, schema, merged, v.kind, "add columns")

    def append(self, name: str, df: DataFrame, batch_key: str) -> DataFrame:
        """Append ``df`` to an append-only table under an idempotent batch directory.

        Writing the same ``batch_key`` again replaces that batch instead of adding it
        twice, so a retried job never duplicates rows.
        """
        base = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(f"{base}/batch={batch_key}")
        if not self.exists(name):
            self._commit(name, base, df.schema, {}, "append", "created")
        return self.read(name)
