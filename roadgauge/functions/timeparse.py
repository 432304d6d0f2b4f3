"""Time parsing, formatting and calendar fields.

Calendar fields are computed from epoch microseconds, so they do not depend
on the session time zone: UTC hour and date, and the cameras' local (UTC+7)
hour and date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgauge.constants import LOCAL_OFFSET_HOURS

# ISO-8601 date-time text the devices send: seconds required, a fraction of
# up to six digits and a 'Z' or +HH:MM / -HH:MM offset optional.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text) -> Column:
    """ISO text to a timestamp; text with no offset is UTC; anything else is null."""
    t = _col(text)
    with_zone = F.when(t.rlike(_OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))


def _micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) in UTC."""
    return F.pmod(F.floor(_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def weekday(ts, offset_hours: int = 0) -> Column:
    """Day of week, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    shifted = _micros(ts) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.pmod(F.floor(shifted / F.lit(_MICROS_PER_DAY)) + F.lit(3), F.lit(7)).cast("int")


def local_hour(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Hour of day at the cameras (UTC plus the local offset)."""
    shifted = _micros(ts) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.pmod(F.floor(shifted / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def local_date(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date at the cameras."""
    shifted = _micros(ts) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def format_utc_micros(ts) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff' in UTC, always six fraction digits."""
    us = _micros(ts)
    secs = F.floor(us / F.lit(1_000_000))
    frac = us - secs * F.lit(1_000_000)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    sod = secs - F.floor(secs / F.lit(86_400)) * F.lit(86_400)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        F.date_format(day, "yyyy-MM-dd"),
        F.floor(sod / 3600).cast("int"),
        F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
        frac.cast("long"),
    )
