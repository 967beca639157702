"""Column functions for the source's text times and for stored watermarks.

All results are zone-less UTC (``TIMESTAMP_NTZ``) and never depend on the session
time zone.  The parser is a chain of guarded branches of built-in expressions, so it
stays inside whole-stage code generation:

* null or empty text gives null;
* text made only of ASCII digits is milliseconds since 1970-01-01 UTC;
* an ISO 8601 date, optionally followed by ``T`` or a space and a time of day, with
  ``Z`` or a ``+hh:mm``, ``+hhmm`` or ``+hh`` offset, is converted to UTC;
* the same without a zone is taken as UTC; a date alone is midnight;
* anything else (junk, surrounding blanks, partial dates, impossible dates) is null,
  and so are times outside the years 1 to 9999.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?"
_TIME = rf"(?:[T ]{_CLOCK})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

# \z, unlike $, does not match before a final newline.
ISO_WITH_ZONE = rf"^{_DATE}[T ]{_CLOCK}{_ZONE}\z"
ISO_DATE_WITH_ZONE = rf"^({_DATE})({_ZONE})\z"
ISO_SHORT_ZONE = rf"^({_DATE}[T ][0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\.[0-9]{{1,9}})?)?[+-][0-9]{{2}})([0-9]{{2}})?\z"
ISO_WITHOUT_ZONE = rf"^{_DATE}{_TIME}\z"
EPOCH_MILLIS = r"^[0-9]+\z"
LAST_MILLIS = 253_402_300_799_999


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_ntz() -> Column:
    return ntz_literal("1970-01-01 00:00:00")


def to_utc_ntz(instant: Column) -> Column:
    """Instant (``TIMESTAMP``) to zone-less UTC; null stays null."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())


def parse_time(text: Column | str) -> Column:
    """Parse source time text into zone-less UTC, or null when unparsable."""
    x = F.col(text) if isinstance(text, str) else text
    millis = x.try_cast("bigint")
    # Spark only casts a zone that stands after seconds.
    zoned = F.regexp_replace(x, r"([T ][0-9]{2}:[0-9]{2})([Z+-])", "$1:00$2")
    full_zone = F.concat(F.regexp_extract(x, ISO_SHORT_ZONE, 1), F.lit(":"), F.rpad(F.regexp_extract(x, ISO_SHORT_ZONE, 2), 2, "0"))
    parsed = (
        F.when(x.rlike(EPOCH_MILLIS), F.when(millis <= LAST_MILLIS, F.timestamp_add("MILLISECOND", millis, epoch_ntz())))
        .when(x.rlike(ISO_WITH_ZONE), to_utc_ntz(zoned.try_cast("timestamp")))
        .when(x.rlike(ISO_WITHOUT_ZONE), x.try_cast("timestamp_ntz"))
        .when(x.rlike(ISO_SHORT_ZONE), to_utc_ntz(F.regexp_replace(full_zone, r"([T ][0-9]{2}:[0-9]{2})([+-])", "$1:00$2").try_cast("timestamp")))
        .when(x.rlike(ISO_DATE_WITH_ZONE), to_utc_ntz(F.regexp_replace(x, ISO_DATE_WITH_ZONE, "$1T00:00:00$2").try_cast("timestamp")))
    )
    return F.when(parsed.between(ntz_literal("0001-01-01 00:00:00"), ntz_literal("9999-12-31 23:59:59.999999")), parsed)


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds between 1970-01-01 and a zone-less timestamp.

    Built from the date and clock fields, which need no time zone.  (A timestamp
    difference on zone-less values goes through the session zone and is an hour off
    for clock times that fall in that zone's daylight-saving gap.)
    """
    days = F.unix_date(ts.cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * 86_400_000_000
        + F.hour(ts).cast("bigint") * 3_600_000_000
        + F.minute(ts).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )


def watermark_millis(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, truncated toward zero."""
    micros = micros_since_epoch(ts)
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(F.ceil(micros / 1000)).cast("bigint")


def watermark_text(ts: Column) -> Column:
    """ISO text ending in ``Z``: six fraction digits unless the fraction is zero."""
    whole = F.regexp_replace(F.substring(ts.cast("string"), 1, 19), " ", "T")
    fraction = F.pmod(micros_since_epoch(ts), F.lit(1_000_000))
    suffix = F.when(fraction == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    )
    return F.when(ts.isNotNull(), F.concat(whole, suffix, F.lit("Z")))


# DuckDB text of the same parser, for independent checks; ``{x}`` is the text column.
_DUCKDB_CLOCK = "[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?"
PARSE_TIME_DUCKDB = (
    "(CASE WHEN regexp_full_match({x}, '[0-9]+') "
    "THEN CASE WHEN TRY_CAST({x} AS BIGINT) <= 253402300799999 THEN TIMESTAMP '1970-01-01' + to_milliseconds(TRY_CAST({x} AS BIGINT)) END "
    f"WHEN regexp_full_match({{x}}, '[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}({_DUCKDB_CLOCK})?(Z|[+-][0-9]{{{{2}}}}:[0-9]{{{{2}}}})') "
    "THEN CAST(timezone('UTC', TRY_CAST({x} AS TIMESTAMPTZ)) AS TIMESTAMP) "
    f"WHEN regexp_full_match({{x}}, '[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}({_DUCKDB_CLOCK})?') "
    "THEN TRY_CAST({x} AS TIMESTAMP) "
    f"WHEN regexp_full_match({{x}}, '[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}{_DUCKDB_CLOCK}[+-][0-9]{{{{2}}}}([0-9]{{{{2}}}})?') "
    "THEN CAST(timezone('UTC', TRY_CAST(regexp_replace(regexp_replace({x}, '([+-][0-9]{{2}})$', '\\1:00'), '([+-][0-9]{{2}})([0-9]{{2}})$', '\\1:\\2') AS TIMESTAMPTZ)) AS TIMESTAMP) END)"
)


def parse_time_duckdb(expr: str) -> str:
    return PARSE_TIME_DUCKDB.format(x=expr)
