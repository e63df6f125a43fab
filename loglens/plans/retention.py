"""Retention jobs on a log store that starts from the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schema
from loglens.functions.time import from_epoch_micros
from loglens.operators import retention, search
from loglens.operators.analysis import utc_day
from loglens.session import new_work_dir
from loglens.sources.store import LogStore, attached_store
from loglens.sources.tables import logs_table

DEFAULT_NOW = "2024-01-31T12:00:00Z"
DEFAULT_CUTOFF = "2024-01-01T12:00:00Z"


def expire_logs(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                days=schema.DEFAULT_RETENTION_DAYS, store_dir: str | None = None) -> DataFrame:
    """Remove logs older than ``days`` before ``now`` and rewrite the table
    without them; the minute counts stay. A bad ``days`` deletes nothing."""
    cutoff = retention.retention_cutoff(now, days)
    store = attached_store(spark, tables_dir, store_dir)
    store.expire_before(cutoff)
    store.compact()
    return store.logs()


def archive_before(store: LogStore, archive: LogStore, cutoff: dt.datetime) -> None:
    """Copy logs older than ``cutoff`` to ``archive``, then remove them from ``store``.

    What the archive already holds is not copied again, so the job can be
    stopped and run again at any point. Logs are removed only if none were
    stored after those that were copied; else the new ones are copied too.
    One such job runs on an archive at a time.
    """
    while True:
        seen = store.state()
        held = archive.logs(until=cutoff).select("id")
        missing = store.logs(seen, until=cutoff).join(held, "id", "left_anti")
        if not missing.isEmpty():
            archive.import_tables(missing)
        if store.expire_before(cutoff, seen) is not None:
            store.compact()
            return


def archive_expired_logs(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, days=schema.DEFAULT_RETENTION_DAYS,
                         store_dir: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Move logs past the retention age to an archive and list what it holds for each day."""
    cutoff = retention.retention_cutoff(now, days)
    archive = LogStore(spark, archive_dir or new_work_dir(spark, "archive"))
    archive_before(attached_store(spark, tables_dir, store_dir), archive, cutoff)
    return archive.logs().groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("logs"), F.count_distinct("service").alias("services"), F.min("id").alias("first_id"),
        F.max("id").alias("last_id"), F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest"))


def erase_user_logs(spark: SparkSession, tables_dir: str, key: str = "user_id", values: tuple[str, ...] = ("100017",),
                    store_dir: str | None = None) -> DataFrame:
    """Erase all logs whose attribute ``key`` is one of ``values`` from the store's files; returns what is left."""
    store = attached_store(spark, tables_dir, store_dir)
    store.erase(F.try_element_at("attributes", F.lit(key)).isin(list(values)))
    return store.logs()


def repair_minute_rollup(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                         days=schema.DEFAULT_RETENTION_DAYS, store_dir: str | None = None) -> DataFrame:
    """Correct the minute counts from the logs where retention has not
    removed any, and store the result as the rollup's new state."""
    store = attached_store(spark, tables_dir, store_dir)
    store.repair_rollup(retention.retention_cutoff(now, days))
    return store.minute_counts().select("bucket_start", "service", "level", "count")


def oldest_expired_logs(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF,
                        limit: int = schema.RETENTION_BATCH_SIZE) -> DataFrame:
    return search.oldest_expired_logs(logs_table(spark, tables_dir), cutoff, limit)


def remove_expired_batch(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF,
                         limit: int = schema.RETENTION_BATCH_SIZE,
                         store_dir: str | None = None) -> DataFrame:
    """Delete the oldest ``limit`` rows before ``cutoff`` and rewrite."""
    store = attached_store(spark, tables_dir, store_dir)
    boundary = retention.batch_boundary(store.logs(), cutoff, limit)
    if boundary is not None:
        store.advance_horizon(boundary[0], boundary[1])
        store.compact()
    return store.logs()


def expire_in_batches(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                      days=schema.DEFAULT_RETENTION_DAYS,
                      batch_size: int = schema.RETENTION_BATCH_SIZE,
                      store_dir: str | None = None) -> DataFrame:
    """Retention in capped oldest-first rounds with one fixed cutoff.

    Ranks are computed once, distributed, and tell each row its round. The
    rounds end at one key, which is committed as a single horizon, so the
    number of commits does not grow with the expired rows. The table is
    compacted once at the end. Returns id,
    timestamp and round of every removed row.
    """
    cutoff = retention.retention_cutoff(now, days)
    store = attached_store(spark, tables_dir, store_dir)
    rounds = retention.expiry_rounds(store.logs(), cutoff, batch_size)
    last = rounds.agg(F.max(F.struct(F.unix_micros("timestamp").alias("micros"), "id"))).first()[0]
    if last is not None:
        store.advance_horizon(from_epoch_micros(last["micros"]), last["id"])
    store.compact()
    return rounds.select("id", "timestamp", "round")


# DuckDB statements that state the results of the jobs above with their
# default parameters, over the tables registered as views by name.
EXPIRE_LOGS_SQL = """
SELECT id, timestamp, level, service, message, attributes FROM log_records
WHERE timestamp >= TIMESTAMPTZ '2024-01-01 12:00:00+00'
"""

REPAIR_MINUTE_ROLLUP_SQL = """
SELECT bucket_start, service, level, CAST(sum(count) AS BIGINT) AS count FROM minute_counts
WHERE bucket_start < TIMESTAMPTZ '2024-01-01 12:00:00+00' GROUP BY ALL
UNION ALL
SELECT date_trunc('minute', timestamp) AS bucket_start, service, level, count(*) AS count FROM log_records
WHERE timestamp >= TIMESTAMPTZ '2024-01-01 12:00:00+00' GROUP BY ALL
"""

OLDEST_EXPIRED_LOGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp, id) AS INTEGER) AS position, id, timestamp
FROM log_records WHERE timestamp < TIMESTAMPTZ '2024-01-01 12:00:00+00'
QUALIFY position <= 5000
"""

REMOVE_EXPIRED_BATCH_SQL = """
WITH chosen AS (
  SELECT id FROM log_records WHERE timestamp < TIMESTAMPTZ '2024-01-01 12:00:00+00'
  ORDER BY timestamp, id LIMIT 5000)
SELECT id, timestamp, level, service, message, attributes FROM log_records
WHERE id NOT IN (SELECT id FROM chosen)
"""

EXPIRE_IN_BATCHES_SQL = """
SELECT id, timestamp,
       CAST(ceil(row_number() OVER (ORDER BY timestamp, id) / 5000.0) AS INTEGER) AS round
FROM log_records WHERE timestamp < TIMESTAMPTZ '2024-01-01 12:00:00+00'
"""

ARCHIVE_EXPIRED_LOGS_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS logs, count(DISTINCT service) AS services,
       min(id) AS first_id, max(id) AS last_id, min(timestamp) AS oldest, max(timestamp) AS newest
FROM log_records WHERE timestamp < TIMESTAMPTZ '2024-01-01 12:00:00+00' GROUP BY ALL
"""

ERASE_USER_LOGS_SQL = """
SELECT * FROM log_records WHERE coalesce(list_extract(map_extract(attributes, 'user_id'), 1) <> '100017', true)
"""
