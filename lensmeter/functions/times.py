"""Epoch-millisecond time arithmetic that does not depend on the session time zone.

Event times arrive as epoch milliseconds.  Buckets, hours and days are
computed with integer arithmetic on those milliseconds, so they are UTC and
epoch-aligned whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
NS_PER_MS = 1_000_000
# Start of year 1 and end of year 9999.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_calendar(ms: Column | str) -> Column:
    return _col(ms).between(FIRST_MS, LAST_MS)


def floor_ms(ms: Column | str, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ms`` (closed at the start)."""
    m = _col(ms).cast("bigint")
    return F.try_subtract(m, F.pmod(m, F.lit(int(width_ms))))


def timestamp_of(ms: Column | str) -> Column:
    """Timestamp of epoch milliseconds; NULL outside the years 1 to 9999."""
    return F.when(_in_calendar(ms), F.timestamp_millis(_col(ms)))


def bucket_start(ms: Column | str, width_ms: int) -> Column:
    """Timestamp of the start of the bucket holding epoch milliseconds ``ms``; NULL outside the years 1 to 9999."""
    return timestamp_of(floor_ms(ms, width_ms))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds; NULL outside the years 1 to 9999."""
    day = (floor_ms(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int")
    return F.when(_in_calendar(ms), F.date_from_unix_date(day))


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of day, 0 to 23, of epoch milliseconds."""
    return (F.pmod(_col(ms).cast("bigint"), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_month(ms: Column | str) -> Column:
    """First day of the UTC month of epoch milliseconds."""
    return F.trunc(utc_day(ms), "month")


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp; sub-millisecond digits are truncated."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def epoch_ns(ms: Column | str) -> Column:
    """Exact epoch nanoseconds of epoch milliseconds, as a decimal integer."""
    return _col(ms).cast("decimal(38,0)") * F.lit(NS_PER_MS).cast("decimal(38,0)")


def iso_millis(text: Column | str) -> Column:
    """Epoch milliseconds of UTC text like ``2026-01-05T11:00:47.562Z``; NULL for any other text."""
    exact = _col(text).rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    return F.when(exact, F.unix_millis(F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))))
