"""Search filters: service, level, half-open time range, attribute
equality and literal case-insensitive message search, ANDed.

Service, level and time predicates are plain column comparisons against
literals, so Parquet receives them as pushed filters and skips row groups by
their statistics. Attribute and message predicates run right after the scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import schema
from loglens.functions.time import to_instant


def check_service(service: str) -> str:
    if not isinstance(service, str) or not service:
        raise ValueError(schema.INVALID_SERVICE)
    return service


def check_level(level: str) -> str:
    if level not in schema.LEVELS:
        raise ValueError(schema.INVALID_LEVEL)
    return level


def check_range(since, until) -> tuple[dt.datetime | None, dt.datetime | None]:
    lo = None
    hi = None
    if since is not None:
        try:
            lo = to_instant(since)
        except ValueError:
            raise ValueError(schema.INVALID_SINCE) from None
    if until is not None:
        try:
            hi = to_instant(until)
        except ValueError:
            raise ValueError(schema.INVALID_UNTIL) from None
    if lo is not None and hi is not None and hi < lo:
        raise ValueError(schema.REVERSED_RANGE)
    return lo, hi


def check_attributes(attributes: Mapping[str, object] | None) -> dict[str, str]:
    out: dict[str, str] = {}
    for key, value in (attributes or {}).items():
        if not isinstance(key, str) or not key:
            raise ValueError(schema.INVALID_ATTRIBUTE)
        if isinstance(value, bool):
            out[key] = "true" if value else "false"
        elif isinstance(value, (int, float, str)):
            out[key] = str(value)
        else:
            raise ValueError("Invalid attribute type")
    return out


def check_limit(limit) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= schema.MAX_LIMIT:
        raise ValueError(schema.INVALID_LIMIT)
    return limit


def service_is(service: str) -> Column:
    return F.col("service") == F.lit(check_service(service))


def level_is(level: str) -> Column:
    return F.col("level") == F.lit(check_level(level))


def time_in(since=None, until=None, column: str = "timestamp") -> Column:
    lo, hi = check_range(since, until)
    conds = []
    if lo is not None:
        conds.append(F.col(column) >= F.lit(lo))
    if hi is not None:
        conds.append(F.col(column) < F.lit(hi))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def attributes_match(attributes: Mapping[str, object]) -> Column:
    """Every key present with exactly the given text; a dotted key is one key."""
    conds = [
        F.coalesce(F.try_element_at(F.col("attributes"), F.lit(k)) == F.lit(v), F.lit(False))
        for k, v in check_attributes(attributes).items()
    ]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def message_contains(q: str) -> Column:
    """Literal substring after lower-casing both sides; no wildcards."""
    if not isinstance(q, str):
        raise ValueError("Invalid q")
    if q == "":
        return F.lit(True)
    return F.contains(F.lower(F.col("message")), F.lower(F.lit(q)))


def log_predicate(*, service=None, level=None, since=None, until=None,
                  attributes=None, q=None) -> Column:
    """The AND of every given filter; with none, always true.

    An empty attribute map counts as absent; an empty ``q`` is given but
    keeps every row.
    """
    conds: list[Column] = []
    if service is not None:
        conds.append(service_is(service))
    if level is not None:
        conds.append(level_is(level))
    if since is not None or until is not None:
        conds.append(time_in(since, until))
    if attributes:
        conds.append(attributes_match(attributes))
    if q is not None:
        conds.append(message_contains(q))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def filter_logs(logs: DataFrame, **filters) -> DataFrame:
    return logs.where(log_predicate(**filters))


def after_key(t: dt.datetime, i: int) -> Column:
    """Rows strictly after the anchor (t, i) in newest-first order.

    Written as ``ts <= t AND (ts < t OR id < i)`` so the leading conjunct
    reaches the Parquet scan as a pushed filter.
    """
    ts = F.col("timestamp")
    return (ts <= F.lit(t)) & ((ts < F.lit(t)) | (F.col("id") < F.lit(int(i))))
