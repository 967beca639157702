"""Intermediate tables and binary files in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.operators.joins import Measured
from tablesync.session import new_work_folder, written

#: Rows go to Python tasks in batches of about this size, or one by one if longer.
BATCH_BYTES = 4 << 20


def release_memory() -> None:
    """Give free memory of this process back to the machine.

    Python processes stay for later tasks, and the C library keeps what arrays have freed unless asked.
    """
    import ctypes

    from pyarrow import default_memory_pool

    default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU library
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable, columns: str | StructType) -> DataFrame:
    """df.mapInArrow for long texts: rows are handed over by a few MB, not by the number of rows.

    The limit is a setting of the session, so it holds for other Arrow exchanges in it too.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def each(batches: Iterator) -> Iterator:
        release_memory()
        yield from function(batches)
        release_memory()

    return df.mapInArrow(each, columns)


def row_key(key: str, text: str, *more: str) -> Column:
    """A hash that rows of documents share only if their key, text and further columns are equal."""
    return F.xxhash64(F.col(key), F.xxhash64(F.coalesce(F.col(text), F.lit(""))), *more)


def unused(name: str, columns: list[str]) -> str:
    """The name, made longer until none of the columns has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """docs without the rows whose key is in rejected, a table with one column.

    The texts stay where they are if the rejected keys, once counted, fit in a broadcast.
    """
    name = unused("rejected", docs.columns)
    keys = written(rejected.toDF(name).distinct(), "rejected")
    return docs.join(Measured(keys, keys.count()).side(), key == F.col(name), "left_anti")


def file_folder(spark: SparkSession, purpose: str) -> str:
    """A new shared folder, as an address that Python tasks can write files to."""
    path = new_work_folder(spark, purpose)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def open_folder(uri: str):
    """The file system of a folder's address and the path in it."""
    from pyarrow import fs

    uri = uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri
    return fs.FileSystem.from_uri(uri)


def new_file(uri: str, suffix: str):
    """A file with a name of its own in the folder, open for writing, and its name.

    A repeated task writes a further file; readers use only the names that completed tasks report.
    """
    system, path = open_folder(uri)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return system.open_output_stream(f"{path}/{name}"), name
