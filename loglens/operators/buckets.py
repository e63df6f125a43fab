"""Histogram counts over raw logs.

Counting is a plain groupBy on (bucket start[, group]): Spark aggregates
partially inside each scan task, so only one row per bucket and group per
task crosses the shuffle, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import schema
from loglens.functions.time import floor_to_width
from loglens.operators.filters import check_range, filter_logs


def check_group_by(group_by: str | None) -> str | None:
    if group_by is not None and group_by not in schema.GROUP_BY_COLUMNS:
        raise ValueError(schema.INVALID_GROUP_BY)
    return group_by


def group_column(group_by: str | None) -> Column:
    if check_group_by(group_by) is None:
        return F.lit(None).cast("string").alias("group")
    return F.col(group_by).alias("group")


def bucket_timestamps(logs: DataFrame, bucket: str = "1h") -> DataFrame:
    """Each log's id and its bucket start, floored from the Unix epoch."""
    width = schema.bucket_width_ms(bucket)
    return logs.select("id", floor_to_width(F.col("timestamp"), width).alias("bucket_start"))


def count_by_bucket(logs: DataFrame, since, until, bucket: str = "5m",
                    group_by: str | None = None, **filters) -> DataFrame:
    """Rows per bucket (and group) for ``since <= timestamp < until`` after
    the optional service, level, attribute and message filters."""
    width = schema.bucket_width_ms(bucket)
    lo, hi = check_range(since, until)
    if lo is None:
        raise ValueError(schema.SINCE_REQUIRED)
    if hi is None:
        raise ValueError(schema.UNTIL_REQUIRED)
    rows = filter_logs(logs, since=lo, until=hi, **filters)
    return (
        rows.groupBy(floor_to_width(F.col("timestamp"), width).alias("start"), group_column(group_by))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def order_buckets(buckets: DataFrame) -> DataFrame:
    """Response order: start ascending, then group by code point, null first.

    A histogram grows with the range over the bucket width times the number
    of services, so positions come from a distributed rank (range
    partitioning on the unique (start, group) key), not a one-task window.
    """
    from loglens.operators.ranking import global_rank

    order = [F.col("start").asc(), F.col("group").asc_nulls_first()]
    ranked = global_rank(buckets.select("start", "group", "count"), order, "_rank")
    return ranked.select(F.col("_rank").cast("int").alias("position"), "start", "group", "count")
