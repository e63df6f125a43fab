"""The per-minute rollup and exact histograms that read it.

minute_counts keeps one row per (batch, minute, service, level); a key's
true count is the sum over batches, so late rows only add new rows and no
stored row is ever rewritten. Whole minutes of a histogram are answered from
it, and only the partial minutes at both ends of the range from raw logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens import schema
from loglens.functions.time import ceil_minute, floor_minute, floor_minute_value, floor_to_width
from loglens.operators.buckets import count_by_bucket, group_column
from loglens.operators.filters import check_level, check_range, check_service

KEY = ["bucket_start", "service", "level"]


def build_minute_rollup(logs: DataFrame) -> DataFrame:
    """Rows per (minute, service, level) -- the rollup's shape."""
    return logs.groupBy(floor_minute(F.col("timestamp")).alias("bucket_start"), "service", "level") \
        .agg(F.count(F.lit(1)).alias("count"))


def merge_minute_rollup(counts: DataFrame) -> DataFrame:
    """One total per (minute, service, level) over every batch."""
    return counts.groupBy(*KEY).agg(F.sum("count").cast("long").alias("count"))


def repair_minute_rollup(logs: DataFrame, counts: DataFrame, complete_from) -> DataFrame:
    """One count per key: the stored counts of minutes before
    ``complete_from``, whose logs may have expired, and a fresh count of the
    logs from then on. ``complete_from`` is rounded up to a whole minute."""
    start = F.lit(ceil_minute(complete_from))
    return merge_minute_rollup(counts.where(F.col("bucket_start") < start)).unionByName(
        build_minute_rollup(logs.where(F.col("timestamp") >= start)))


def _key_filters(service=None, level=None):
    cond = F.lit(True)
    if service is not None:
        cond = cond & (F.col("service") == F.lit(check_service(service)))
    if level is not None:
        cond = cond & (F.col("level") == F.lit(check_level(level)))
    return cond


def scan_minute_rollup(counts: DataFrame, lo, hi, service=None, level=None) -> DataFrame:
    """Merged counts for minutes in ``[lo, hi)``, optionally one service/level.

    The range and key predicates are applied before the merge, so they reach
    the Parquet scan.
    """
    lo_t, hi_t = check_range(lo, hi)
    rows = counts.where(
        (F.col("bucket_start") >= F.lit(lo_t)) & (F.col("bucket_start") < F.lit(hi_t))
        & _key_filters(service, level))
    return merge_minute_rollup(rows)


def rebucket_rollup(rollup: DataFrame, bucket: str = "1h", group_by: str | None = None) -> DataFrame:
    """Sum minute counts into ``bucket``-wide buckets, optionally grouped."""
    width = schema.bucket_width_ms(bucket)
    return (
        rollup.groupBy(floor_to_width(F.col("bucket_start"), width).alias("start"), group_column(group_by))
        .agg(F.sum("count").cast("long").alias("count"))
        .where(F.col("count") > 0)
    )


def minute_bounds(since, until):
    """(since, until, lo, hi): lo is since rounded up, hi until rounded down."""
    lo_t, hi_t = check_range(since, until)
    if lo_t is None:
        raise ValueError(schema.SINCE_REQUIRED)
    if hi_t is None:
        raise ValueError(schema.UNTIL_REQUIRED)
    return lo_t, hi_t, ceil_minute(lo_t), floor_minute_value(hi_t)


def union_rollup_and_edges(logs: DataFrame, counts: DataFrame, since, until,
                           service=None, level=None) -> DataFrame:
    """Whole-minute rollup rows (weight = count) plus raw rows of the two
    partial edge minutes (weight 1), as one bag. Raw rows inside the whole
    minutes are never read: the time predicates reach the scan."""
    since_t, until_t, lo, hi = minute_bounds(since, until)
    keys = _key_filters(service, level)
    whole = counts.where(
        (F.col("bucket_start") >= F.lit(lo)) & (F.col("bucket_start") < F.lit(hi)) & keys
    ).select(F.col("bucket_start").alias("at"), "service", "level", F.col("count").cast("long").alias("weight"))
    ts = F.col("timestamp")
    edges = logs.where(
        (((ts >= F.lit(since_t)) & (ts < F.lit(lo))) | ((ts >= F.lit(hi)) & (ts < F.lit(until_t)))) & keys
    ).select(ts.alias("at"), "service", "level", F.lit(1).cast("long").alias("weight"))
    return whole.unionByName(edges)


def count_exact_range(logs: DataFrame, counts: DataFrame, since, until, bucket: str = "5m",
                      group_by: str | None = None, service=None, level=None) -> DataFrame:
    """Exact counts per bucket: whole minutes from the rollup, the partial
    minutes at both ends from raw logs; raw counts when no whole minute fits."""
    width = schema.bucket_width_ms(bucket)
    since_t, until_t, lo, hi = minute_bounds(since, until)
    if lo >= hi:
        return count_by_bucket(logs, since_t, until_t, bucket, group_by, service=service, level=level)
    bag = union_rollup_and_edges(logs, counts, since_t, until_t, service, level)
    return (
        bag.groupBy(floor_to_width(F.col("at"), width).alias("start"), group_column(group_by))
        .agg(F.sum("weight").cast("long").alias("count"))
        .where(F.col("count") > 0)
    )


def aggregate_logs(logs: DataFrame, counts: DataFrame, since, until, bucket: str = "5m",
                   group_by: str | None = None, service=None, level=None,
                   attributes=None, q=None) -> DataFrame:
    """The public histogram.

    A message search (even an empty one) or an attribute filter can only be
    answered from raw logs; otherwise the rollup answers the whole minutes.
    Over a range whose raw rows expired the two paths differ on purpose: the
    rollup keeps the history.
    """
    if q is not None or attributes:
        return count_by_bucket(logs, since, until, bucket, group_by, service=service,
                               level=level, attributes=attributes, q=q)
    return count_exact_range(logs, counts, since, until, bucket, group_by, service, level)


def reconcile_rollup_with_raw(logs: DataFrame, counts: DataFrame) -> DataFrame:
    """Keys whose merged rollup count differs from a raw count (missing = 0).

    Both sides are pre-aggregated to one row per key before the full outer
    join, so the join moves keys, not logs.
    """
    rollup = merge_minute_rollup(counts).withColumnRenamed("count", "rollup_count")
    raw = build_minute_rollup(logs).withColumnRenamed("count", "raw_count")
    joined = rollup.join(raw, KEY, "full_outer")
    return joined.select(
        *KEY,
        F.coalesce("rollup_count", F.lit(0)).cast("long").alias("rollup_count"),
        F.coalesce("raw_count", F.lit(0)).cast("long").alias("raw_count"),
    ).where(F.col("rollup_count") != F.col("raw_count"))
