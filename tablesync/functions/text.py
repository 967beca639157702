"""Text column functions: normalisation for matching, and derived sample values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, including Unicode separators such as no-break space.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def norm(x: Column) -> Column:
    """Text for matching: surrounding white space removed, lower-cased; empty is null."""
    t = F.lower(F.regexp_replace(x, _EDGE_SPACE, ""))
    return F.when(t != "", t)


def derive_domain(name: Column, index: Column) -> Column:
    """Domain from a company name: lower case without spaces, commas and dots, then the
    index and '.com'.  Hyphens and other characters stay."""
    return F.concat(F.translate(F.lower(name), " ,.", ""), index.cast("string"), F.lit(".com"))


def derive_email(first: Column, last: Column, index: Column, domain: Column) -> Column:
    """``first.last.index@domain`` with the names lower-cased."""
    return F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("."), index.cast("string"), F.lit("@"), domain)


# DuckDB text of ``norm``; ``{x}`` is the text column.
NORM_DUCKDB = "NULLIF(lower(regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), '')"
