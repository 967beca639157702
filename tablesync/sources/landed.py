"""Readers for landed source data: the contact change feed, raw company search pages
and the full listings (snapshots) of live source records.

Every reader uses a declared schema; nothing is inferred.  The flatteners turn
source records into the target's columns (id, text properties, two parsed times)
while keeping the columns that give arrival order, because deduplication needs a
total order and a DataFrame has none of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.timestamps import parse_time
from tablesync.spec import COMPANIES, CONTACTS, ObjectSpec


def feed_schema(spec: ObjectSpec) -> T.StructType:
    """Landed change feed: one row per landed record."""
    return T.StructType(
        [
            T.StructField(spec.source_key, T.StringType(), False),
            T.StructField("ingest_seq", T.LongType(), False),
            T.StructField("batch_id", T.LongType(), False),
            T.StructField("landed_at", T.TimestampType(), False),
            T.StructField("properties", spec.property_schema, False),
        ]
    )


def snapshot_schema(spec: ObjectSpec) -> T.StructType:
    """Full listing of live source records."""
    return T.StructType(
        [
            T.StructField(spec.source_key, T.StringType(), False),
            T.StructField("listed_at", T.TimestampType(), False),
            T.StructField("properties", spec.property_schema, False),
        ]
    )


PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_seq", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)


def page_body_schema(spec: ObjectSpec) -> T.StructType:
    """JSON body of one search response page."""
    record = T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("properties", spec.property_schema)]
    )
    paging = T.StructType(
        [T.StructField("next", T.StructType([T.StructField("after", T.StringType())]))]
    )
    return T.StructType(
        [
            T.StructField("total", T.LongType()),
            T.StructField("results", T.ArrayType(record)),
            T.StructField("paging", paging),
        ]
    )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _values(spec: ObjectSpec, props: str = "properties") -> list[Column]:
    cols = [F.col(f"{props}.{c}").alias(c) for c in spec.text_columns]
    cols.append(parse_time(F.col(f"{props}.{spec.created_property}")).alias("created_at"))
    cols.append(parse_time(F.col(f"{props}.{spec.modified_property}")).alias("modified_at"))
    return cols


def flatten_feed(feed: DataFrame, spec: ObjectSpec = CONTACTS, keep_raw: bool = False) -> DataFrame:
    """Feed rows as target columns: ingest_seq, batch_id, landed_at, id, values.

    Text keeps case, blanks and Unicode exactly; times go through ``parse_time``.
    With ``keep_raw`` the landed modified-time text is kept as ``raw_modified``.
    """
    cols = [
        F.col("ingest_seq"),
        F.col("batch_id"),
        F.col("landed_at"),
        F.col(spec.source_key).alias(spec.key),
        *_values(spec),
    ]
    if keep_raw:
        cols.append(F.col(f"properties.{spec.modified_property}").alias("raw_modified"))
    return feed.select(*cols)


def flatten_snapshot(snapshot: DataFrame, spec: ObjectSpec) -> DataFrame:
    """Snapshot rows as target columns: listed_at, id, values."""
    return snapshot.select(
        F.col(spec.source_key).alias(spec.key), F.col("listed_at"), *_values(spec)
    )


def parse_pages(pages: DataFrame, spec: ObjectSpec = COMPANIES, keep_bad: bool = False) -> DataFrame:
    """Parse raw page bodies with the declared page schema.

    One row per page: page_seq, batch_id, landed_at, page_total, has_next (whether another page of
    its search follows), results (null when the body is not a JSON object with a results array).  With ``keep_bad`` such pages
    keep their raw ``body``, which is null for all others.
    """
    page = F.from_json(F.col("body"), page_body_schema(spec))
    raw = [F.when(F.col("page.results").isNull(), F.col("body")).alias("body")] if keep_bad else []
    return pages.select(
        "page_seq", "batch_id", "landed_at", page.alias("page"), *(["body"] if keep_bad else [])
    ).select(
        "page_seq",
        "batch_id",
        "landed_at",
        F.col("page.total").alias("page_total"),
        F.col("page.paging.next").isNotNull().alias("has_next"),
        F.col("page.results").alias("results"),
        *raw,
    )


def explode_pages(parsed: DataFrame, spec: ObjectSpec = COMPANIES, keep_raw: bool = False) -> DataFrame:
    """One row per element of results[] in every valid page, with its 0-based position."""
    rec = parsed.where(F.col("results").isNotNull()).select(
        "page_seq",
        "batch_id",
        "landed_at",
        "page_total",
        F.posexplode("results").alias("position", "record"),
    )
    cols = [
        "page_seq",
        "position",
        "batch_id",
        "landed_at",
        "page_total",
        F.col("record.id").alias(spec.key),
        *_values(spec, "record.properties"),
    ]
    if keep_raw:
        cols.append(F.col(f"record.properties.{spec.modified_property}").alias("raw_modified"))
    return rec.select(*cols)


def page_records(pages: DataFrame, spec: ObjectSpec = COMPANIES, keep_raw: bool = False) -> DataFrame:
    """Records inside raw pages, flattened to target columns; invalid bodies give none."""
    return explode_pages(parse_pages(pages, spec), spec, keep_raw)


def read_page_files(spark: SparkSession, path: str, spec: ObjectSpec = COMPANIES) -> DataFrame:
    """Search response pages landed as JSON files, one page per file.

    Read with the declared page schema; a file that is not a JSON object with a
    results array gives a page whose ``results`` is null.  Arrival order is the
    file's modification time, then its path.  Columns: ``page_file``, ``landed_at``,
    ``page_total``, ``results``.
    """
    schema = page_body_schema(spec)
    pages = spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)
    return pages.select(
        F.col("_metadata.file_path").alias("page_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("total").alias("page_total"),
        "results",
    )


def file_page_records(pages: DataFrame, spec: ObjectSpec = COMPANIES) -> DataFrame:
    """One row per element of results[] in JSON page files, with its 0-based position."""
    rec = pages.where(F.col("results").isNotNull()).select(
        "page_file", "landed_at", "page_total", F.posexplode("results").alias("position", "record")
    )
    return rec.select(
        "landed_at", "page_file", "position", "page_total", F.col("record.id").alias(spec.key),
        *_values(spec, "record.properties"),
    )


class PageFileSource:
    """Changes of one object landed as JSON page files, with a listing table beside them."""

    def __init__(self, spark: SparkSession, pages_path: str, listing: "LandedSource", spec: ObjectSpec = COMPANIES):
        self.spark = spark
        self.pages_path = pages_path
        self.listing = listing
        self.spec = spec

    def change_records(self, spec: ObjectSpec) -> DataFrame:
        return file_page_records(read_page_files(self.spark, self.pages_path, spec), spec)

    def snapshot_records(self, spec: ObjectSpec) -> DataFrame:
        return self.listing.snapshot_records(spec)

    def arrival_columns(self, spec: ObjectSpec) -> list[str]:
        return ["landed_at", "page_file", "position"]


class LandedSource:
    """The landed tables of one source, located under a folder as ``<name>.parquet``.

    Readers apply the declared schemas; the folder layout is the only assumption.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def contact_feed(self) -> DataFrame:
        return read_parquet(self.spark, self.path("contact_feed"), feed_schema(CONTACTS))

    def company_pages(self) -> DataFrame:
        return read_parquet(self.spark, self.path("company_pages"), PAGES_SCHEMA)

    def contact_snapshot(self) -> DataFrame:
        return read_parquet(self.spark, self.path("contact_snapshot"), snapshot_schema(CONTACTS))

    def company_snapshot(self) -> DataFrame:
        return read_parquet(self.spark, self.path("company_snapshot"), snapshot_schema(COMPANIES))

    def snapshot(self, spec: ObjectSpec) -> DataFrame:
        return read_parquet(self.spark, self.path(f"{spec.source_key.split('_')[0]}_snapshot"), snapshot_schema(spec))

    def snapshot_records(self, spec: ObjectSpec) -> DataFrame:
        return flatten_snapshot(self.snapshot(spec), spec)

    def arrival_columns(self, spec: ObjectSpec) -> list[str]:
        return arrival_columns(spec)

    def change_records(self, spec: ObjectSpec) -> DataFrame:
        """Flattened change records with their arrival-order columns."""
        if spec.object_type == CONTACTS.object_type:
            return flatten_feed(self.contact_feed(), spec)
        return page_records(self.company_pages(), spec)


def arrival_columns(spec: ObjectSpec) -> list[str]:
    """Columns giving landing order of change records (smaller arrived first)."""
    return ["ingest_seq"] if spec.object_type == CONTACTS.object_type else ["page_seq", "position"]
