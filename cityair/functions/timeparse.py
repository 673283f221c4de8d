"""Reading-time parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"
ALL_DIGITS = r"^\d+$"
#: The last millisecond of the year 9999; larger numbers are no reading times.
LAST_MILLIS = 253_402_300_799_999


def parse_instant(text: Column, fallback: Column) -> Column:
    """An ISO-8601 instant with Z or an offset; else epoch milliseconds up to the year 9999 if all digits; else fallback.

    A bare date or a local time without zone is not an instant.
    """
    with_seconds = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    iso = F.when(text.rlike(ISO_INSTANT), with_seconds.try_cast("timestamp"))
    number = text.try_cast("bigint")
    millis = F.when(text.rlike(ALL_DIGITS) & (number <= LAST_MILLIS), F.timestamp_millis(number))
    return F.coalesce(iso, millis, fallback)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(iso_text: str) -> Column:
    """A literal instant written as ISO-8601 text with zone, for example 2026-03-23T00:00:00Z."""
    return F.lit(iso_text).cast("timestamp")


def iso_text(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds for a timestamp."""
    return F.concat(
        F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")),
                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        F.lit("Z"),
    )
