"""Join helpers that broadcast only a side whose size has been measured.

A key set or change batch is usually tiny next to an entity table, and broadcasting
it lets the large side stream through without a shuffle.  But these sets grow with
the data (a first reconciliation can find millions of missing ids), so a side is
broadcast only after its rows are counted on a persisted copy and its estimated
size (rows times an upper estimate of the row width from the schema) fits the
budget.  Beyond the budget the join is left to Spark's shuffle joins.

The budget is ``spark.tablesync.broadcastBytes`` (default 64 MiB).  Callers may
instead pass an explicit row limit, which tests use to force either plan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_BYTES_CONF = "spark.tablesync.broadcastBytes"

# Bytes budgeted per value when estimating a broadcast side (with hash-table overhead).
_FIXED = {T.BooleanType: 8, T.IntegerType: 8, T.LongType: 8, T.DoubleType: 8, T.DateType: 8,
          T.TimestampType: 8, T.TimestampNTZType: 8}
_TEXT_BYTES = 256  # text columns hold at most 255 characters
_ROW_OVERHEAD = 48


def row_bytes(schema: T.StructType) -> int:
    """Upper estimate of one row's size in a broadcast hash relation."""
    return _ROW_OVERHEAD + sum(_FIXED.get(type(f.dataType), _TEXT_BYTES) for f in schema.fields)


def broadcast_budget(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_BYTES_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def fits(df: DataFrame, rows: int, max_rows: int | None = None) -> bool:
    """Whether ``rows`` rows of ``df`` may be broadcast."""
    if max_rows is not None:
        return rows <= max_rows
    return rows * row_bytes(df.schema) <= broadcast_budget(df)


class Measured:
    """A persisted DataFrame with its row count, measured once."""

    def __init__(self, df: DataFrame, rows: int | None = None):
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK) if rows is None else df
        self.rows = self.df.count() if rows is None else rows

    def small(self, max_rows: int | None = None) -> bool:
        return fits(self.df, self.rows, max_rows)

    def side(self, max_rows: int | None = None) -> DataFrame:
        """The DataFrame, marked for broadcast when its measured size allows."""
        return F.broadcast(self.df) if self.small(max_rows) else self.df

    def release(self) -> None:
        self.df.unpersist()
