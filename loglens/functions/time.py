"""Instants: bucket flooring, ISO text parsing and rendering."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted instant text: date, 'T', time, optional 1 to 3 fraction
# digits, then 'Z' or an offset from -23:59 to +23:59. The whole text must match;
# \z (not $) so that a final newline is refused.
ISO_INSTANT_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,3})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)
_ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
_PY_ISO_INSTANT = re.compile(ISO_INSTANT_REGEX.replace(r"\z", r"\Z"))

MINUTE_MS = 60_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def floor_to_width(ts: Column, width_ms: int) -> Column:
    """Largest multiple of ``width_ms`` since the Unix epoch not after ``ts``.

    Pure integer arithmetic on epoch microseconds, so neither the session
    time zone nor daylight saving can shift a bucket.
    """
    width_us = F.lit(int(width_ms) * 1000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, width_us))


def floor_minute(ts: Column) -> Column:
    return floor_to_width(ts, MINUTE_MS)


def parse_instant(text: Column) -> Column:
    """UTC instant of an accepted ISO text, else null.

    Calendar-impossible values (Feb 30, hour 24) parse to null. The local
    part is read as UTC and the offset subtracted, because Spark's own parser
    refuses offsets beyond 18 hours.
    """
    local = F.concat(F.regexp_extract(text, r"^(.{19}(\.[0-9]+)?)", 1), F.lit("Z"))
    part = lambda start, length: F.substring(text, start, length).try_cast("int")
    minutes = F.when(text.endswith("Z"), 0).otherwise(
        F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1) * (part(-5, 2) * 60 + part(-2, 2)))
    micros = F.unix_micros(F.try_to_timestamp(local, F.lit(_ISO_INSTANT_FORMAT)))
    return F.when(text.rlike(ISO_INSTANT_REGEX), F.timestamp_micros(micros - minutes.cast("long") * 60_000_000))


def iso_millis_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.sssZ' in UTC (the session zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def to_instant(value) -> dt.datetime:
    """Parse an instant argument given as text or datetime, in UTC.

    Text must be an accepted ISO form. A naive datetime is read as local
    time of this process, which is how PySpark returns collected timestamps.
    """
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc)
    if not isinstance(value, str) or not _PY_ISO_INSTANT.match(value):
        raise ValueError(f"not an ISO instant: {value!r}")
    return dt.datetime.fromisoformat(value.replace("Z", "+00:00"))


def epoch_micros(value: dt.datetime) -> int:
    delta = value.astimezone(dt.timezone.utc) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_epoch_micros(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


def ceil_minute(value: dt.datetime) -> dt.datetime:
    """``value`` rounded up to a whole UTC minute."""
    step = MINUTE_MS * 1000
    return from_epoch_micros(-((-epoch_micros(value)) // step) * step)


def floor_minute_value(value: dt.datetime) -> dt.datetime:
    """``value`` rounded down to a whole UTC minute."""
    step = MINUTE_MS * 1000
    return from_epoch_micros((epoch_micros(value) // step) * step)
