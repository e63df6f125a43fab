"""Read the stored tables and raw inputs with declared schemas.

Schemas are never inferred: a declared schema keeps the plan stable as data
grows and lets Parquet skip the footer-merging pass over many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens import schema
from loglens.session import prepare_session


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """The stored log table: id, timestamp, level, service, message, attributes."""
    prepare_session(spark)
    return spark.read.schema(schema.LOGS).parquet(path).select(*schema.LOG_COLUMNS)


def read_minute_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per-batch minute counts: batch_id, bucket_start, service, level, count."""
    prepare_session(spark)
    return spark.read.schema(schema.MINUTE_COUNTS).parquet(path)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Raw request bodies: request_id, received_at, body."""
    prepare_session(spark)
    return spark.read.schema(schema.ENVELOPES).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Stored query-string parameters: request_id, requested_at, params."""
    prepare_session(spark)
    return spark.read.schema(schema.REQUESTS).parquet(path)


def logs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_logs(spark, _table_path(tables_dir, "log_records"))


def minute_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_minute_counts(spark, _table_path(tables_dir, "minute_counts"))


def envelopes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, _table_path(tables_dir, "log_envelopes"))


def search_requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, _table_path(tables_dir, "search_requests"))


def aggregate_requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, _table_path(tables_dir, "aggregate_requests"))
