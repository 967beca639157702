"""Ingestion of landed data with quarantine.

Records the target cannot hold (blank or over-long ids, text over its declared
width) and pages that are not valid JSON are set aside with a reason instead of
failing the load or being silently truncated.  Exact re-landings of one landed
record (same ``ingest_seq``) or page (same ``page_seq``) count once; re-landed
versions under a new sequence number stay separate records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.merge import over_width
from tablesync.sources.landed import explode_pages, flatten_feed, parse_pages
from tablesync.spec import COMPANIES, CONTACTS, ObjectSpec


def _record_problems(spec: ObjectSpec) -> Column:
    """Reasons a flattened record cannot be stored (empty array when it can)."""
    key = F.trim(F.col(spec.key))
    blank = F.when(F.col(spec.key).isNull() | (F.char_length(key) == 0), F.lit("blank id"))
    long_key = F.when(F.char_length(key) > spec.key_width, F.lit("id over width"))
    widths = F.transform(
        F.filter(over_width(spec), lambda c: c != spec.key), lambda c: F.concat(c, F.lit(" over width"))
    )
    return F.concat(F.filter(F.array(blank, long_key), lambda x: x.isNotNull()), widths)


def ingest_contact_feed(feed: DataFrame, spec: ObjectSpec = CONTACTS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flatten and check landed contact records.

    Returns ``(good, quarantine, null_times)``: good records in target columns with
    their landing columns; quarantined records with ``reasons``; and per landing batch
    the number of records whose modified time is null or unparsable.
    """
    flat = flatten_feed(feed, spec).dropDuplicates(["ingest_seq"]).withColumn("reasons", _record_problems(spec))
    cols = ["ingest_seq", spec.key, "batch_id", "landed_at", *spec.value_columns]
    good = flat.where(F.size("reasons") == 0).select(*cols)
    bad = flat.where(F.size("reasons") > 0).select(*cols, "reasons")
    null_times = flat.groupBy("batch_id").agg(F.count_if(F.col("modified_at").isNull()).alias("null_times"))
    return good, bad, null_times


def ingest_company_pages(pages: DataFrame, spec: ObjectSpec = COMPANIES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse raw pages with the declared schema into one row per record.

    Returns ``(good, bad_records, bad_pages)``; bad pages keep their raw body and a
    reason, bad records their values and reasons.
    """
    parsed = parse_pages(pages, spec, keep_bad=True).dropDuplicates(["page_seq"])
    bad_pages = parsed.where(F.col("results").isNull()).select(
        "page_seq", "batch_id", "landed_at", "body", F.lit("not a JSON object with a results array").alias("reason")
    )
    records = explode_pages(parsed, spec).withColumn("reasons", _record_problems(spec))
    cols = ["page_seq", "position", "batch_id", "landed_at", "page_total", spec.key, *spec.value_columns]
    good = records.where(F.size("reasons") == 0).select(*cols)
    bad = records.where(F.size("reasons") > 0).select(*cols, "reasons")
    return good, bad, bad_pages
