"""Retention: which rows leave, and in which round.

Rows leave in oldest-first (timestamp, id) order, so every retention step
-- a cutoff, one capped batch, or a sequence of rounds -- removes a prefix of
that order. Each step is therefore one key, the last removed (timestamp,
id), and the store applies it as a horizon instead of rewriting rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens import schema
from loglens.functions.time import to_instant
from loglens.operators.ranking import global_rank
from loglens.operators.search import oldest_first, oldest_expired_logs


def check_days(days) -> int:
    if isinstance(days, bool) or not isinstance(days, int) or days < 1:
        raise ValueError(schema.INVALID_RETENTION_DAYS)
    return days


def retention_cutoff(now, days=schema.DEFAULT_RETENTION_DAYS) -> dt.datetime:
    return to_instant(now) - dt.timedelta(milliseconds=check_days(days) * 86_400_000)


def expire_logs(logs: DataFrame, now, days=schema.DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Rows that survive: timestamp >= now - days."""
    return logs.where(F.col("timestamp") >= F.lit(retention_cutoff(now, days)))


def batch_boundary(logs: DataFrame, cutoff, limit: int):
    """Last (timestamp, id) of the oldest-``limit`` batch before ``cutoff``,
    and the batch's size; None when nothing is expired."""
    rows = oldest_expired_logs(logs, cutoff, limit).orderBy(F.col("position").desc()).limit(1).collect()
    if not rows:
        return None
    return rows[0]["timestamp"], rows[0]["id"], rows[0]["position"]


def expiry_rounds(logs: DataFrame, cutoff, batch_size: int = schema.RETENTION_BATCH_SIZE) -> DataFrame:
    """id, timestamp and round of every row before ``cutoff``: the row of
    oldest-first rank r leaves in round ceil(r / batch_size)."""
    expired = logs.where(F.col("timestamp") < F.lit(to_instant(cutoff))).select("id", "timestamp")
    ranked = global_rank(expired, oldest_first(), "_rank")
    return ranked.select("id", "timestamp",
                         F.ceil(F.col("_rank") / F.lit(batch_size)).cast("int").alias("round"),
                         "_rank")
