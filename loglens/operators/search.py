"""Newest-first search: top-k, keyset pages with cursors, full walks and
per-service tails.

Order is always timestamp descending, then id descending, which is unique
because ids are. A top-k is planned as TakeOrderedAndProject: each partition
keeps its own k best rows and only those are merged, so no full sort or
shuffle of the table happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens import schema
from loglens.functions.cursor import encode_cursor
from loglens.operators.filters import after_key, check_limit, filter_logs
from loglens.operators.ranking import global_rank

def newest_first() -> list:
    return [F.col("timestamp").desc(), F.col("id").desc()]


def oldest_first() -> list:
    return [F.col("timestamp").asc(), F.col("id").asc()]


def _positioned(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already-limited frame 1 upward.

    The window has no partition key, but it only ever sees the at most
    ``limit`` rows left by the top-k above it.
    """
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def latest_logs(logs: DataFrame, limit: int = schema.DEFAULT_LIMIT, **filters) -> DataFrame:
    """The newest ``limit`` matching rows with position 1 upward."""
    n = check_limit(limit)
    top = filter_logs(logs, **filters).orderBy(*newest_first()).limit(n)
    return _positioned(top, newest_first()).select("position", *schema.LOG_COLUMNS)


def find_anchor(logs: DataFrame, cursor_id: int):
    """(timestamp, id) of the row with ``cursor_id`` in the unfiltered table,
    or None. Ids are unique, so this is a one-row lookup that Parquet
    answers from row-group statistics on id."""
    rows = logs.where(F.col("id") == F.lit(int(cursor_id))).select("timestamp", "id").limit(1).collect()
    return (rows[0]["timestamp"], rows[0]["id"]) if rows else None


def resume_from_cursor(logs: DataFrame, cursor_id: int, **filters) -> DataFrame:
    """Matches that sort after the cursor's anchor row; empty when the anchor
    is gone. The anchor is looked up without the filters, so it need not
    match them itself."""
    anchor = find_anchor(logs, cursor_id)
    if anchor is None:
        return filter_logs(logs, **filters).where(F.lit(False))
    return filter_logs(logs, **filters).where(after_key(*anchor))


def paginate_logs(logs: DataFrame, limit: int = schema.DEFAULT_LIMIT,
                  cursor: int | None = None, **filters) -> DataFrame:
    """One page: up to ``limit`` rows with position, and ``next_cursor`` --
    the encoded id of the page's last row when more rows follow, else null."""
    n = check_limit(limit)
    candidates = (resume_from_cursor(logs, cursor, **filters) if cursor is not None
                  else filter_logs(logs, **filters))
    top = candidates.orderBy(*newest_first()).limit(n + 1)
    ranked = _positioned(top, newest_first())
    whole = Window.partitionBy()
    ranked = ranked.withColumn("_rows", F.count(F.lit(1)).over(whole)).withColumn(
        "_last", F.max(F.when(F.col("position") == n, F.col("id"))).over(whole))
    return ranked.where(F.col("position") <= n).select(
        "position", *schema.LOG_COLUMNS,
        F.when(F.col("_rows") > n, encode_cursor(F.col("_last"))).alias("next_cursor"),
    )


def walk_all_pages(logs: DataFrame, limit: int = schema.DEFAULT_LIMIT, **filters) -> DataFrame:
    """Every matching row with the page and position a cursor walk gives it.

    Over an unchanging table the walk visits rows in rank order, so page and
    position follow from each row's global newest-first rank; the rank is
    computed with range partitioning instead of one page query per page.
    """
    n = check_limit(limit)
    ranked = global_rank(filter_logs(logs, **filters), newest_first(), "_rank")
    return ranked.select(
        (F.floor((F.col("_rank") - 1) / n) + 1).cast("int").alias("page"),
        (F.pmod(F.col("_rank") - 1, F.lit(n)) + 1).cast("int").alias("position"),
        "id", "timestamp", "level", "service", "message",
    )


def latest_logs_per_service(logs: DataFrame, limit: int = schema.DEFAULT_LIMIT,
                            salt_buckets: int = 64, **filters) -> DataFrame:
    """The newest ``limit`` rows of every service.

    One service may hold a large share of all rows, so the cut runs in two
    steps: first per (service, salt) with the salt a hash of the id, then per
    service over at most ``salt_buckets * limit`` survivors. The service's
    true top rows are always among the survivors, so the result is exact.
    """
    n = check_limit(limit)
    rows = filter_logs(logs, **filters).withColumn(
        "_salt", F.pmod(F.xxhash64("id"), F.lit(salt_buckets)))
    first = rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy("service", "_salt").orderBy(*newest_first()))
    ).where(F.col("_r") <= n)
    final = first.withColumn(
        "position", F.row_number().over(Window.partitionBy("service").orderBy(*newest_first()))
    ).where(F.col("position") <= n)
    return final.select("service", "position", "id", "timestamp", "level", "message", "attributes")


def oldest_expired_logs(logs: DataFrame, cutoff, limit: int = 5000) -> DataFrame:
    """The oldest ``limit`` rows strictly before ``cutoff``, oldest first."""
    from loglens.functions.time import to_instant

    top = logs.where(F.col("timestamp") < F.lit(to_instant(cutoff))).orderBy(*oldest_first()).limit(int(limit))
    return _positioned(top, oldest_first()).select("position", "id", "timestamp")
