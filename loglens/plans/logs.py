"""Jobs that read the stored log table: scans, filters, search and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import filters, render, search
from loglens.operators.buckets import bucket_timestamps as _bucket_timestamps
from loglens.sources.tables import logs_table
from loglens.session import new_work_dir

DEFAULT_SINCE = "2024-01-05T00:13:30Z"
DEFAULT_UNTIL = "2024-01-20T01:53:30Z"


def scan_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six public columns of every stored log, unchanged."""
    return logs_table(spark, tables_dir)


def bucket_timestamps(spark: SparkSession, tables_dir: str, bucket: str = "1h") -> DataFrame:
    return _bucket_timestamps(logs_table(spark, tables_dir), bucket)


def filter_service(spark: SparkSession, tables_dir: str, service: str = "order-gateway") -> DataFrame:
    return filters.filter_logs(logs_table(spark, tables_dir), service=service)


def filter_level(spark: SparkSession, tables_dir: str, level: str = "error") -> DataFrame:
    return filters.filter_logs(logs_table(spark, tables_dir), level=level)


def filter_time_range(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE,
                      until=DEFAULT_UNTIL) -> DataFrame:
    return filters.filter_logs(logs_table(spark, tables_dir), since=since, until=until)


def filter_attributes(spark: SparkSession, tables_dir: str, attributes=None) -> DataFrame:
    attrs = {"user_id": "100017"} if attributes is None else attributes
    return filters.filter_logs(logs_table(spark, tables_dir), attributes=attrs)


def search_message(spark: SparkSession, tables_dir: str, q: str = "declined") -> DataFrame:
    return filters.filter_logs(logs_table(spark, tables_dir), q=q)


def filter_combined(spark: SparkSession, tables_dir: str, **flt) -> DataFrame:
    """Any subset of service, level, since, until, attributes and q; with
    none of them, every row."""
    return filters.filter_logs(logs_table(spark, tables_dir), **flt)


def filter_after_key(spark: SparkSession, tables_dir: str,
                     t="2024-01-15T00:00:00Z", i: int = 8000) -> DataFrame:
    """Rows after the anchor (t, i) in newest-first order."""
    from loglens.functions.time import to_instant

    logs = logs_table(spark, tables_dir)
    return logs.where(filters.after_key(to_instant(t), i))


def resume_from_cursor(spark: SparkSession, tables_dir: str, cursor: int = 8000, **flt) -> DataFrame:
    return search.resume_from_cursor(logs_table(spark, tables_dir), cursor, **flt)


def latest_logs(spark: SparkSession, tables_dir: str, limit: int = 100, **flt) -> DataFrame:
    return search.latest_logs(logs_table(spark, tables_dir), limit, **flt)


def paginate_logs(spark: SparkSession, tables_dir: str, limit: int = 100, cursor=None, **flt) -> DataFrame:
    return search.paginate_logs(logs_table(spark, tables_dir), limit, cursor, **flt)


def walk_all_pages(spark: SparkSession, tables_dir: str, limit: int = 100, **flt) -> DataFrame:
    return search.walk_all_pages(logs_table(spark, tables_dir), limit, **flt)


def latest_logs_per_service(spark: SparkSession, tables_dir: str, limit: int = 100, **flt) -> DataFrame:
    return search.latest_logs_per_service(logs_table(spark, tables_dir), limit, **flt)


def search_response_json(spark: SparkSession, tables_dir: str, limit: int = 100, cursor=None,
                         **flt) -> DataFrame:
    page = search.paginate_logs(logs_table(spark, tables_dir), limit, cursor, **flt)
    return render.search_response_json(page)


def export_logs_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every log as a JSON-lines object and return (id, json).

    The files go to ``out_dir`` (default: a fresh folder under the
    checkpoint root); the returned frame reads them back.
    """
    out = out_dir or new_work_dir(spark, "export")
    rendered = render.export_logs_json(logs_table(spark, tables_dir))
    rendered.select("json").write.text(out)
    from pyspark.sql import functions as F

    back = spark.read.text(out)
    return back.select(F.get_json_object("value", "$.id").cast("long").alias("id"),
                       F.col("value").alias("json"))


# DuckDB statements that state the results of the jobs above with their
# default parameters, over the tables registered as views by name.
_LOG_COLS = "id, timestamp, level, service, message, attributes"

FILTER_SERVICE_SQL = f"SELECT {_LOG_COLS} FROM log_records WHERE service = 'order-gateway'"

FILTER_LEVEL_SQL = f"SELECT {_LOG_COLS} FROM log_records WHERE level = 'error'"

FILTER_TIME_RANGE_SQL = f"""
SELECT {_LOG_COLS} FROM log_records
WHERE timestamp >= TIMESTAMPTZ '2024-01-05 00:13:30+00'
  AND timestamp <  TIMESTAMPTZ '2024-01-20 01:53:30+00'
"""

FILTER_ATTRIBUTES_SQL = f"""
SELECT {_LOG_COLS} FROM log_records
WHERE coalesce(list_extract(map_extract(attributes, 'user_id'), 1) = '100017', false)
"""

SEARCH_MESSAGE_SQL = f"""
SELECT {_LOG_COLS} FROM log_records WHERE contains(lower(message), 'declined')
"""

FILTER_COMBINED_SQL = f"SELECT {_LOG_COLS} FROM log_records"

LATEST_LOGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS position, {_LOG_COLS}
FROM log_records
QUALIFY position <= 100
"""

LATEST_LOGS_PER_SERVICE_SQL = """
SELECT service,
       CAST(row_number() OVER (PARTITION BY service ORDER BY timestamp DESC, id DESC) AS INTEGER)
         AS position,
       id, timestamp, level, message, attributes
FROM log_records
QUALIFY position <= 100
"""

SCAN_LOGS_SQL = f"SELECT {_LOG_COLS} FROM log_records"

BUCKET_TIMESTAMPS_SQL = """
SELECT id, timezone('UTC', make_timestamp(epoch_us(timestamp) - (epoch_us(timestamp) % 3600000000)))
         AS bucket_start
FROM log_records
"""

FILTER_AFTER_KEY_SQL = f"""
SELECT {_LOG_COLS} FROM log_records
WHERE timestamp < TIMESTAMPTZ '2024-01-15 00:00:00+00'
   OR (timestamp = TIMESTAMPTZ '2024-01-15 00:00:00+00' AND id < 8000)
"""

RESUME_FROM_CURSOR_SQL = f"""
WITH anchor AS (SELECT timestamp AS t, id AS i FROM log_records WHERE id = 8000)
SELECT {', '.join('l.' + c for c in _LOG_COLS.split(', '))}
FROM log_records l JOIN anchor a ON l.timestamp < a.t OR (l.timestamp = a.t AND l.id < a.i)
"""

PAGINATE_LOGS_SQL = f"""
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY timestamp DESC, id DESC) AS r, count(*) OVER () AS n, {_LOG_COLS}
  FROM log_records),
cursor AS (
  SELECT rtrim(replace(replace(to_base64(encode(CAST(id AS VARCHAR))), '+', '-'), '/', '_'), '=') AS c
  FROM ranked WHERE r = 100 AND n > 100)
SELECT CAST(r AS INTEGER) AS position, {_LOG_COLS}, (SELECT c FROM cursor) AS next_cursor
FROM ranked WHERE r <= 100
"""

WALK_ALL_PAGES_SQL = """
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY timestamp DESC, id DESC) AS r, id, timestamp, level, service, message
  FROM log_records)
SELECT CAST((r - 1) // 100 + 1 AS INTEGER) AS page, CAST((r - 1) % 100 + 1 AS INTEGER) AS position,
       id, timestamp, level, service, message
FROM ranked
"""
