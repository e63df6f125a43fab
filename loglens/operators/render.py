"""JSON rendering of stored logs and response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.time import iso_millis_text

_KEEP_NULLS = {"ignoreNullFields": "false"}


def log_object(prefix: str = "") -> Column:
    """A log row as a struct that renders to the public JSON object."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.struct(
        c("id").alias("id"),
        iso_millis_text(c("timestamp")).alias("timestamp"),
        c("level").alias("level"),
        c("service").alias("service"),
        c("message").alias("message"),
        c("attributes").alias("attributes"),
    )


def export_logs_json(logs: DataFrame) -> DataFrame:
    """id and the row's JSON object text (attributes as an object)."""
    return logs.select("id", F.to_json(log_object()).alias("json"))


def search_response_json(page: DataFrame) -> DataFrame:
    """One row: {"logs": [...page rows in position order...], "next_cursor": ...}.

    A page holds at most 1000 rows, so folding it into one value is bounded.
    """
    by_position = lambda a, b: F.signum(a.getField("position") - b.getField("position")).cast("int")
    folded = page.agg(
        F.array_sort(F.collect_list(F.struct("position", log_object().alias("log"))),
                     by_position).alias("rows"),
        F.max("next_cursor").alias("next_cursor"),
    )
    body = F.struct(
        F.transform(F.col("rows"), lambda r: r.getField("log")).alias("logs"),
        F.col("next_cursor").alias("next_cursor"),
    )
    return folded.select(F.to_json(body, _KEEP_NULLS).alias("response"))


def aggregate_response_json(buckets: DataFrame) -> DataFrame:
    """One row: {"buckets": [{start, group, count}, ...]} in response order
    (start, then group with null first). The histogram has one row per
    bucket and group, bounded by the range, not by the logs."""
    key = F.struct(
        F.col("start").alias("s"),
        F.col("group").isNotNull().alias("g0"),
        F.coalesce(F.col("group"), F.lit("")).alias("g"),
    )
    item = F.struct(
        iso_millis_text(F.col("start")).alias("start"),
        F.col("group").alias("group"),
        F.col("count").alias("count"),
    )
    folded = buckets.agg(F.sort_array(F.collect_list(F.struct(key.alias("k"), item.alias("b")))).alias("rows"))
    body = F.struct(F.coalesce(F.transform(F.col("rows"), lambda r: r.getField("b")),
                               F.array()).alias("buckets"))
    return folded.select(F.to_json(body, _KEEP_NULLS).alias("response"))
