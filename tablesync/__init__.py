"""tablesync: keep analytic tables in step with a changing source, on Spark.

Incremental loads from a watermark, deduplication, upserts, key reconciliation that
recovers missed rows, soft deletes with audit and retention jobs, count validation,
change pre-checks, additive schema evolution, streaming application of landed
changes, and linked sample-data generation, for any keyed table described by an
``ObjectSpec``.  Contacts and companies are ready-made presets.
"""

from tablesync.spec import COMPANIES, CONTACTS, ObjectSpec

__all__ = ["COMPANIES", "CONTACTS", "ObjectSpec"]
