"""Analysis jobs over the whole stored log table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import analysis, sequences, summaries
from loglens.plans.retention import DEFAULT_NOW
from loglens.session import new_work_dir
from loglens.sources.tables import logs_table, search_requests_table


def duration_percentiles_daily(spark: SparkSession, tables_dir: str, key: str = "duration_ms") -> DataFrame:
    """How slow each service was each day."""
    return analysis.duration_percentiles_daily(logs_table(spark, tables_dir), key)


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a service logged far more errors than the day before."""
    return analysis.error_bursts(logs_table(spark, tables_dir))


def find_resent_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that clients sent, and the table stores, more than once."""
    return analysis.find_resent_logs(logs_table(spark, tables_dir))


def message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of message fill the log."""
    return analysis.message_patterns(logs_table(spark, tables_dir))


def services_failing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services whose errors fall in the same minutes."""
    return analysis.services_failing_together(logs_table(spark, tables_dir))


def build_message_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write an index of message text by day and return it as stored.

    Files are sorted by gram, so a search for a term
    (``operators.analysis.days_that_may_hold``) reads few row groups.
    """
    path = out_dir or new_work_dir(spark, "message-index")
    index = analysis.build_message_index(logs_table(spark, tables_dir))
    index.repartitionByRange("gram", "day").sortWithinPartitions("gram", "day").write.parquet(path)
    return spark.read.schema("day date, gram string, logs bigint").parquet(path)


def message_templates(spark: SparkSession, tables_dir: str, different: int = 5) -> DataFrame:
    """The templates behind the log's messages."""
    return analysis.message_templates(logs_table(spark, tables_dir), different)


def search_message_by_index(spark: SparkSession, tables_dir: str, q: str = "declined", index_dir: str | None = None) -> DataFrame:
    """The logs whose message holds ``q``, read only from days that a stored index names.

    ``index_dir`` is what ``build_message_index`` wrote; without it an index is built first.
    """
    index = spark.read.parquet(index_dir) if index_dir else build_message_index(spark, tables_dir)
    return analysis.search_indexed(logs_table(spark, tables_dir), index, q)


def check_searched_texts(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Which of the texts that users search for occur in the log, how often and since when."""
    index = spark.read.parquet(index_dir) if index_dir else build_message_index(spark, tables_dir)
    return analysis.check_searched_texts(search_requests_table(spark, tables_dir), logs_table(spark, tables_dir), index)


def logs_before_errors(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """What led up to each error."""
    return sequences.logs_before_errors(logs_table(spark, tables_dir), n)


def error_incidents(spark: SparkSession, tables_dir: str, quiet: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """When trouble at a service began and ended, how large it was, and how many users it reached."""
    return sequences.error_incidents(logs_table(spark, tables_dir), quiet)


def silent_services(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Which services have stopped logging."""
    return sequences.silent_services(logs_table(spark, tables_dir), now)


def service_handoffs(spark: SparkSession, tables_dir: str, key: str = "user_id", limit: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Which service follows which in the entries of one user or request."""
    return sequences.service_handoffs(logs_table(spark, tables_dir), key, limit)


def error_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when each service fails more, or less, than it used to."""
    return sequences.error_rate_shifts(logs_table(spark, tables_dir))


def active_users(spark: SparkSession, tables_dir: str, key: str = "user_id", out_dir: str | None = None) -> DataFrame:
    """Different users per day, week and month, from stored daily sketches."""
    path = out_dir or new_work_dir(spark, "daily-users")
    summaries.summarize_users(logs_table(spark, tables_dir), key).write.parquet(path)
    return summaries.active_users(spark.read.schema(summaries.USERS).parquet(path))


def keep_duration_history(spark: SparkSession, tables_dir: str, key: str = "duration_ms", since: dt.datetime | None = None,
                          until: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Store hourly summaries of durations and answer from them alone how slow each service was.

    ``since`` and ``until`` are whole UTC hours. The stored table outlives the logs.
    """
    if any(bound and (bound.minute or bound.second or bound.microsecond) for bound in (since, until)):
        raise ValueError("since and until must be whole hours")
    path = out_dir or new_work_dir(spark, "duration-history")
    summaries.summarize_durations(logs_table(spark, tables_dir), key).write.parquet(path)
    hourly = spark.read.schema(summaries.DURATIONS).parquet(path)
    if since:
        hourly = hourly.where(F.col("hour") >= F.lit(since))
    if until:
        hourly = hourly.where(F.col("hour") < F.lit(until))
    return summaries.duration_percentiles(hourly)


# DuckDB statements that state the results of the jobs above with their
# default parameters, over the tables registered as views by name.
DURATION_PERCENTILES_DAILY_SQL = r"""
WITH v AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, service,
         CAST(list_extract(map_extract(attributes, 'duration_ms'), 1) AS DOUBLE) AS value
  FROM log_records
  WHERE regexp_full_match(list_extract(map_extract(attributes, 'duration_ms'), 1), '[0-9]+(\.[0-9]+)?')),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day, service ORDER BY value) AS i,
         count(*) OVER (PARTITION BY day, service) AS n FROM v)
SELECT day, service, count(*) AS logs,
       min(value) FILTER (WHERE i * 100 >= n * 50) AS p50, min(value) FILTER (WHERE i * 100 >= n * 95) AS p95,
       min(value) FILTER (WHERE i * 100 >= n * 99) AS p99, max(value) AS max
FROM r GROUP BY ALL
"""

ERROR_BURSTS_SQL = """
WITH e AS (
  SELECT service, epoch_us(timestamp) // 3600000000 AS h, count(*) AS errors
  FROM log_records WHERE level = 'error' GROUP BY ALL),
p AS (
  SELECT a.service, a.h, a.errors, CAST(coalesce(sum(b.errors), 0) AS BIGINT) AS previous
  FROM e a LEFT JOIN e b ON a.service = b.service AND b.h >= a.h - 24 AND b.h < a.h GROUP BY ALL),
o AS (SELECT min(epoch_us(timestamp)) // 3600000000 AS first FROM log_records)
SELECT service, timezone('UTC', make_timestamp(h * 3600000000)) AS start, errors,
       CASE WHEN h >= first + 24 THEN previous END AS previous,
       h >= first + 24 AND errors >= 5 AND errors >= 3 * previous / 24 AS burst
FROM p, o
"""

FIND_RESENT_LOGS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, list(id ORDER BY id) AS ids, timestamp, level, service
FROM log_records
GROUP BY timestamp, level, service, message, list_sort(map_entries(attributes))
HAVING count(*) > 1
"""

MESSAGE_PATTERNS_SQL = r"""
SELECT level, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS count, count(DISTINCT service) AS services,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM log_records GROUP BY ALL
"""

SERVICES_FAILING_TOGETHER_SQL = """
WITH f AS (SELECT DISTINCT epoch_us(timestamp) // 60000000 AS m, service FROM log_records WHERE level = 'error'),
c AS (SELECT service, count(*) AS minutes FROM f GROUP BY ALL),
n AS (SELECT count(DISTINCT epoch_us(timestamp) // 60000000) AS n FROM log_records),
t AS (SELECT a.service AS service_a, b.service AS service_b, count(*) AS together
      FROM f a JOIN f b ON a.m = b.m AND a.service < b.service GROUP BY ALL)
SELECT service_a, service_b, together, a.minutes AS minutes_a, b.minutes AS minutes_b,
       CAST(together AS DOUBLE) * n / (a.minutes * b.minutes) AS lift
FROM t JOIN c a ON a.service = service_a JOIN c b ON b.service = service_b, n
"""

MESSAGE_TEMPLATES_SQL = r"""
WITH p AS (
  SELECT level, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern, count(*) AS c
  FROM log_records GROUP BY ALL),
w AS (SELECT *, string_split(pattern, ' ') AS words FROM p),
x AS (SELECT level, pattern, words, unnest(range(1, len(words) + 1)) AS i FROM w WHERE len(words) > 1),
o AS (SELECT level, pattern, i, list_slice(words, 1, i - 1) || [chr(1)] || list_slice(words, i + 1, len(words)) AS others FROM x),
v AS (SELECT level, others FROM o GROUP BY ALL HAVING count(*) >= 5),
s AS (SELECT level, pattern, list(i) AS places FROM o JOIN v USING (level, others) GROUP BY ALL)
SELECT level, array_to_string(list_transform(range(1, len(words) + 1), lambda i:
         CASE WHEN list_contains(coalesce(places, []), i) THEN '*' ELSE words[i] END), ' ') AS template,
       CAST(sum(c) AS BIGINT) AS count, count(*) AS patterns
FROM w LEFT JOIN s USING (level, pattern) GROUP BY ALL
"""

SEARCH_MESSAGE_BY_INDEX_SQL = "SELECT * FROM log_records WHERE contains(lower(message), 'declined')"

CHECK_SEARCHED_TEXTS_SQL = """
WITH q AS (
  SELECT list_extract(map_extract(params, 'q'), 1) AS text, count(*) AS requests
  FROM search_requests WHERE len(map_extract(params, 'q')) > 0 GROUP BY ALL)
SELECT text, requests, count(l.id) AS logs, min(l.timestamp) AS first_seen, max(l.timestamp) AS last_seen
FROM q LEFT JOIN log_records l ON contains(lower(l.message), lower(text)) GROUP BY ALL
"""

LOGS_BEFORE_ERRORS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY service ORDER BY timestamp, id) AS n FROM log_records)
SELECT e.id AS error_id, CAST(e.n - p.n AS INTEGER) AS position, p.id, p.timestamp, p.level, p.message
FROM r e JOIN r p ON p.service = e.service AND p.n BETWEEN e.n - 5 AND e.n - 1 WHERE e.level = 'error'
"""

ERROR_INCIDENTS_SQL = """
WITH e AS (
  SELECT service, timestamp, id, list_extract(map_extract(attributes, 'user_id'), 1) AS user_id,
         lag(timestamp) OVER (PARTITION BY service ORDER BY timestamp, id) AS previous
  FROM log_records WHERE level = 'error'),
i AS (
  SELECT *, sum(CASE WHEN timestamp - previous < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY service ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS incident FROM e)
SELECT service, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS errors, count(DISTINCT user_id) AS users
FROM i GROUP BY service, incident
"""

SILENT_SERVICES_SQL = """
WITH t AS (SELECT DISTINCT service, epoch_us(timestamp) AS t FROM log_records WHERE timestamp <= TIMESTAMPTZ '2024-01-31 12:00:00+00'),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY service ORDER BY t) AS gap FROM t),
s AS (SELECT service, max(t) AS last, max(gap) AS gap, 1706702400000000 - max(t) AS quiet FROM g GROUP BY service)
SELECT service, timezone('UTC', make_timestamp(last)) AS last_seen, quiet // 1000 AS quiet_ms, gap // 1000 AS longest_gap_ms,
       quiet > gap AS silent FROM s
"""

SERVICE_HANDOFFS_SQL = """
WITH t AS (
  SELECT *, list_extract(map_extract(attributes, 'user_id'), 1) AS trail FROM log_records WHERE len(map_extract(attributes, 'user_id')) > 0),
p AS (
  SELECT trail, service, timestamp, lag(service) OVER w AS before, lag(timestamp) OVER w AS since
  FROM t WINDOW w AS (PARTITION BY trail ORDER BY timestamp, id))
SELECT before AS from_service, service AS to_service, count(*) AS handoffs, count(DISTINCT trail) AS trails
FROM p WHERE before <> service AND timestamp - since <= INTERVAL 30 MINUTE GROUP BY ALL
"""

ERROR_RATE_SHIFTS_SQL = """
WITH h AS (
  SELECT service, epoch_us(timestamp) // 3600000000 AS h, count(*) AS c, count(*) FILTER (WHERE level = 'error') AS x
  FROM log_records GROUP BY ALL),
s AS (
  SELECT service, h, sum(c) OVER (PARTITION BY service) AS n, sum(x) OVER (PARTITION BY service) AS m,
         sum(c) OVER w AS k, sum(x) OVER w AS e
  FROM h WINDOW w AS (PARTITION BY service ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY service ORDER BY abs(n * e - k * m) DESC, h) AS place
  FROM s WHERE k IS NOT NULL AND m > 0 AND m < n)
SELECT service, timezone('UTC', make_timestamp(h * 3600000000)) AS shift_at, CAST(k AS BIGINT) AS logs_before,
       CAST(e AS BIGINT) AS errors_before, CAST(n - k AS BIGINT) AS logs_after, CAST(m - e AS BIGINT) AS errors_after,
       CAST(abs(n * e - k * m) AS DOUBLE) / sqrt(CAST(n * m * (n - m) AS DOUBLE)) AS strength
FROM r WHERE place = 1
"""
