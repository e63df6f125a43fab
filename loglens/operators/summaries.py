"""Small summaries that are stored once and answer questions about any period.

Sketches have a bounded size, however many logs they stand for, and merge:
those of hours give a day, those of days a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.time import floor_to_width
from loglens.operators.analysis import PLAIN_DECIMAL, utc_day
from loglens.schema import bucket_width_ms

#: Distinct counts are within 2 percent, ranks within half a percentage point, almost always.
_DISTINCT_BITS, _RANK_SIZE = 15, 1000

USERS = "day date, users binary"
DURATIONS = "hour timestamp, service string, logs long, min double, max double, sketch binary"


def summarize_users(logs: DataFrame, key: str = "user_id") -> DataFrame:
    """One sketch of the different values of attribute ``key`` per UTC day with logs."""
    value = F.concat(F.lit("="), F.try_element_at("attributes", F.lit(key)))  # a sketch leaves out empty texts
    return logs.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(F.hll_sketch_agg(value, _DISTINCT_BITS).alias("users"))


def active_users(daily: DataFrame) -> DataFrame:
    """Different users of each day, and of the 7 and 30 days up to it, from daily sketches."""
    back = daily.select("users", F.posexplode(F.sequence("day", F.date_add("day", 29))).alias("ago", "day"))

    def within(days: int) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("users")))), F.lit(0))

    return back.groupBy("day").agg(within(1).alias("users"), within(7).alias("users_7d"), within(30).alias("users_30d")).join(
        daily.select("day"), "day", "left_semi")


def summarize_durations(logs: DataFrame, key: str = "duration_ms") -> DataFrame:
    """Per UTC hour and service: number, extremes and a quantile sketch of attribute ``key``.

    Only values that are plain decimal numbers count.
    """
    text = F.try_element_at("attributes", F.lit(key))
    values = logs.where(text.rlike(PLAIN_DECIMAL)).select("timestamp", "service", text.cast("double").alias("value"))
    return values.groupBy(floor_to_width(F.col("timestamp"), bucket_width_ms("1h")).alias("hour"), "service").agg(
        F.count(F.lit(1)).alias("logs"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", _RANK_SIZE).alias("sketch"))


def duration_percentiles(hourly: DataFrame) -> DataFrame:
    """Number, extremes, median, 95th and 99th percentile per service, from hourly summaries."""
    merged = hourly.groupBy("service").agg(
        F.sum("logs").alias("logs"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", _RANK_SIZE).alias("sketch"))
    return merged.select("service", "logs", "min", "max", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in (50, 95, 99)))
