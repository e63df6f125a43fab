"""Histogram and rollup jobs over the stored logs and minute counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import floor_to_width
from loglens.operators import buckets, render, rollup
from loglens.plans.logs import DEFAULT_SINCE, DEFAULT_UNTIL
from loglens.schema import bucket_width_ms
from loglens.sources.tables import logs_table, minute_counts_table

DEFAULT_LO = "2024-01-05T00:14:00Z"
DEFAULT_HI = "2024-01-20T01:53:00Z"


def count_by_bucket(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE, until=DEFAULT_UNTIL,
                    bucket: str = "5m") -> DataFrame:
    return buckets.count_by_bucket(logs_table(spark, tables_dir), since, until, bucket)


def count_by_bucket_service(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE,
                            until=DEFAULT_UNTIL, bucket: str = "5m") -> DataFrame:
    return buckets.count_by_bucket(logs_table(spark, tables_dir), since, until, bucket, "service")


def count_by_bucket_level(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE,
                          until=DEFAULT_UNTIL, bucket: str = "5m") -> DataFrame:
    return buckets.count_by_bucket(logs_table(spark, tables_dir), since, until, bucket, "level")


_FILTER_DEFAULTS = dict(service="order-gateway", level="error", attributes={"region": "eu"}, q="declined")


def count_by_bucket_filtered(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE,
                             until=DEFAULT_UNTIL, bucket: str = "5m", group_by=None,
                             **flt) -> DataFrame:
    flt = flt or dict(_FILTER_DEFAULTS)
    return buckets.count_by_bucket(logs_table(spark, tables_dir), since, until, bucket, group_by, **flt)


def order_buckets(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE, until=DEFAULT_UNTIL,
                  bucket: str = "5m") -> DataFrame:
    hist = buckets.count_by_bucket(logs_table(spark, tables_dir), since, until, bucket, "level")
    return buckets.order_buckets(hist)


def error_counts_by_service_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per UTC hour and exact service over the whole log table."""
    logs = logs_table(spark, tables_dir).where(F.col("level") == "error")
    return logs.groupBy(floor_to_width(F.col("timestamp"), bucket_width_ms("1h")).alias("start"),
                        "service").agg(F.count(F.lit(1)).alias("count"))


def error_rate_by_service_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and exact service: all logs, errors, and the error share.

    One groupBy with conditional counts, aggregated partially in each task.
    """
    logs = logs_table(spark, tables_dir)
    per = logs.groupBy(floor_to_width(F.col("timestamp"), bucket_width_ms("1d")).alias("day"), "service").agg(
        F.count(F.lit(1)).alias("logs"), F.count_if(F.col("level") == "error").alias("errors"))
    return per.withColumn("error_rate", F.col("errors") / F.col("logs"))


def aggregate_logs(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE, until=DEFAULT_UNTIL,
                   bucket: str = "5m", group_by="service", **flt) -> DataFrame:
    return rollup.aggregate_logs(logs_table(spark, tables_dir), minute_counts_table(spark, tables_dir),
                                 since, until, bucket, group_by, **flt)


def aggregate_response_json(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE,
                            until=DEFAULT_UNTIL, bucket: str = "5m", group_by="service",
                            **flt) -> DataFrame:
    hist = rollup.aggregate_logs(logs_table(spark, tables_dir), minute_counts_table(spark, tables_dir),
                                 since, until, bucket, group_by, **flt)
    return render.aggregate_response_json(hist)


def merge_minute_rollup(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fold every batch's counts into one total per key and store the result
    as the rollup's new state in a log store that starts from the stored
    tables; returns the stored state. Merging again adds nothing twice."""
    from loglens.sources.store import attached_store

    store = attached_store(spark, tables_dir, store_dir)
    store.merge_rollup()
    return store.minute_counts().select("bucket_start", "service", "level", "count")


def build_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.build_minute_rollup(logs_table(spark, tables_dir))


def scan_minute_rollup(spark: SparkSession, tables_dir: str, lo=DEFAULT_LO, hi=DEFAULT_HI,
                       service=None, level=None) -> DataFrame:
    return rollup.scan_minute_rollup(minute_counts_table(spark, tables_dir), lo, hi, service, level)


def rebucket_rollup(spark: SparkSession, tables_dir: str, lo=DEFAULT_LO, hi=DEFAULT_HI,
                    bucket: str = "1h", group_by=None, service=None, level=None) -> DataFrame:
    minutes = rollup.scan_minute_rollup(minute_counts_table(spark, tables_dir), lo, hi, service, level)
    return rollup.rebucket_rollup(minutes, bucket, group_by)


def union_rollup_and_edges(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE,
                           until=DEFAULT_UNTIL, service=None, level=None) -> DataFrame:
    return rollup.union_rollup_and_edges(logs_table(spark, tables_dir),
                                         minute_counts_table(spark, tables_dir),
                                         since, until, service, level)


def count_exact_range(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE, until=DEFAULT_UNTIL,
                      bucket: str = "5m", group_by=None, service=None, level=None) -> DataFrame:
    return rollup.count_exact_range(logs_table(spark, tables_dir), minute_counts_table(spark, tables_dir),
                                    since, until, bucket, group_by, service, level)


def reconcile_rollup_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.reconcile_rollup_with_raw(logs_table(spark, tables_dir),
                                            minute_counts_table(spark, tables_dir))


# DuckDB statements that state the results of the jobs above with their
# default parameters, over the tables registered as views by name.
# Buckets are floored on epoch microseconds, as the jobs do.
def _bucket_sql(col: str, width_ms: int) -> str:
    us = f"epoch_us({col})"
    return f"timezone('UTC', make_timestamp({us} - ({us} % {width_ms * 1000})))"


_RANGE = ("timestamp >= TIMESTAMPTZ '2024-01-05 00:13:30+00' "
          "AND timestamp < TIMESTAMPTZ '2024-01-20 01:53:30+00'")

ERROR_COUNTS_BY_SERVICE_HOURLY_SQL = f"""
SELECT {_bucket_sql('timestamp', 3_600_000)} AS start, service, CAST(count(*) AS BIGINT) AS count
FROM log_records WHERE level = 'error' GROUP BY ALL
"""

COUNT_BY_BUCKET_SQL = f"""
SELECT {_bucket_sql('timestamp', 300_000)} AS start, CAST(NULL AS VARCHAR) AS "group",
       CAST(count(*) AS BIGINT) AS count
FROM log_records WHERE {_RANGE} GROUP BY ALL
"""

COUNT_BY_BUCKET_SERVICE_SQL = f"""
SELECT {_bucket_sql('timestamp', 300_000)} AS start, service AS "group", CAST(count(*) AS BIGINT) AS count
FROM log_records WHERE {_RANGE} GROUP BY ALL
"""

COUNT_BY_BUCKET_LEVEL_SQL = f"""
SELECT {_bucket_sql('timestamp', 300_000)} AS start, level AS "group", CAST(count(*) AS BIGINT) AS count
FROM log_records WHERE {_RANGE} GROUP BY ALL
"""

COUNT_BY_BUCKET_FILTERED_SQL = f"""
SELECT {_bucket_sql('timestamp', 300_000)} AS start, CAST(NULL AS VARCHAR) AS "group",
       CAST(count(*) AS BIGINT) AS count
FROM log_records
WHERE {_RANGE} AND service = 'order-gateway' AND level = 'error'
  AND coalesce(list_extract(map_extract(attributes, 'region'), 1) = 'eu', false)
  AND contains(lower(message), 'declined')
GROUP BY ALL
"""

ORDER_BUCKETS_SQL = f"""
WITH b AS (
  SELECT {_bucket_sql('timestamp', 300_000)} AS start, level AS "group", CAST(count(*) AS BIGINT) AS count
  FROM log_records WHERE {_RANGE} GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY start, "group" COLLATE "binary" NULLS FIRST) AS INTEGER)
         AS position, start, "group", count
FROM b
"""

BUILD_MINUTE_ROLLUP_SQL = f"""
SELECT {_bucket_sql('timestamp', 60_000)} AS bucket_start, service, level, CAST(count(*) AS BIGINT) AS count
FROM log_records GROUP BY ALL
"""

MERGE_MINUTE_ROLLUP_SQL = """
SELECT bucket_start, service, level, CAST(sum(count) AS BIGINT) AS count
FROM minute_counts GROUP BY ALL
"""

SCAN_MINUTE_ROLLUP_SQL = """
SELECT bucket_start, service, level, CAST(sum(count) AS BIGINT) AS count
FROM minute_counts
WHERE bucket_start >= TIMESTAMPTZ '2024-01-05 00:14:00+00'
  AND bucket_start <  TIMESTAMPTZ '2024-01-20 01:53:00+00'
GROUP BY ALL
"""

REBUCKET_ROLLUP_SQL = f"""
SELECT {_bucket_sql('bucket_start', 3_600_000)} AS start, CAST(NULL AS VARCHAR) AS "group",
       CAST(sum(count) AS BIGINT) AS count
FROM minute_counts
WHERE bucket_start >= TIMESTAMPTZ '2024-01-05 00:14:00+00'
  AND bucket_start <  TIMESTAMPTZ '2024-01-20 01:53:00+00'
GROUP BY ALL
"""


def _exact_range_sql(group: str) -> str:
    return f"""
WITH bag AS (
  SELECT bucket_start AS "at", service, level, count AS weight FROM minute_counts
  WHERE bucket_start >= TIMESTAMPTZ '2024-01-05 00:14:00+00'
    AND bucket_start <  TIMESTAMPTZ '2024-01-20 01:53:00+00'
  UNION ALL
  SELECT timestamp AS "at", service, level, 1 AS weight FROM log_records
  WHERE ((timestamp >= TIMESTAMPTZ '2024-01-05 00:13:30+00'
          AND timestamp < TIMESTAMPTZ '2024-01-05 00:14:00+00')
      OR (timestamp >= TIMESTAMPTZ '2024-01-20 01:53:00+00'
          AND timestamp < TIMESTAMPTZ '2024-01-20 01:53:30+00')))
SELECT {_bucket_sql('"at"', 300_000)} AS start, {group} AS "group", CAST(sum(weight) AS BIGINT) AS count
FROM bag GROUP BY ALL HAVING sum(weight) > 0
"""


COUNT_EXACT_RANGE_SQL = _exact_range_sql("CAST(NULL AS VARCHAR)")

AGGREGATE_LOGS_SQL = _exact_range_sql("service")

RECONCILE_ROLLUP_WITH_RAW_SQL = f"""
WITH r AS (SELECT bucket_start, service, level, sum(count) AS c FROM minute_counts GROUP BY ALL),
     w AS (SELECT {_bucket_sql('timestamp', 60_000)} AS bucket_start, service, level, count(*) AS c
           FROM log_records GROUP BY ALL)
SELECT coalesce(r.bucket_start, w.bucket_start) AS bucket_start,
       coalesce(r.service, w.service) AS service, coalesce(r.level, w.level) AS level,
       CAST(coalesce(r.c, 0) AS BIGINT) AS rollup_count, CAST(coalesce(w.c, 0) AS BIGINT) AS raw_count
FROM r FULL OUTER JOIN w
  ON r.bucket_start = w.bucket_start AND r.service = w.service AND r.level = w.level
WHERE coalesce(r.c, 0) <> coalesce(w.c, 0)
"""

UNION_ROLLUP_AND_EDGES_SQL = """
SELECT bucket_start AS "at", service, level, count AS weight FROM minute_counts
WHERE bucket_start >= TIMESTAMPTZ '2024-01-05 00:14:00+00'
  AND bucket_start <  TIMESTAMPTZ '2024-01-20 01:53:00+00'
UNION ALL
SELECT timestamp AS "at", service, level, CAST(1 AS BIGINT) AS weight FROM log_records
WHERE (timestamp >= TIMESTAMPTZ '2024-01-05 00:13:30+00' AND timestamp < TIMESTAMPTZ '2024-01-05 00:14:00+00')
   OR (timestamp >= TIMESTAMPTZ '2024-01-20 01:53:00+00' AND timestamp < TIMESTAMPTZ '2024-01-20 01:53:30+00')
"""

ERROR_RATE_BY_SERVICE_DAILY_SQL = f"""
SELECT {_bucket_sql('timestamp', 86_400_000)} AS day, service, CAST(count(*) AS BIGINT) AS logs,
       CAST(count(*) FILTER (WHERE level = 'error') AS BIGINT) AS errors,
       count(*) FILTER (WHERE level = 'error') / count(*) AS error_rate
FROM log_records GROUP BY ALL
"""
