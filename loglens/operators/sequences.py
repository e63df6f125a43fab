"""Questions about what came before: entries of one service or user read in order.

One service may hold a third of all logs, so no task orders a whole service.
Rows are ordered within one hour; what the hour needs from earlier ones is
carried over from small summaries, one for each group and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import floor_to_width, to_instant
from loglens.schema import bucket_width_ms


def _hour(ts: Column) -> Column:
    return floor_to_width(ts, bucket_width_ms("1h"))


def with_previous(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the last non-null ``value`` among the earlier rows of the same group.

    ``order`` starts with ``timestamp`` and is unique within a group.
    """
    known = F.col(value).isNotNull()
    hourly = rows.groupBy(F.col(group), _hour(F.col("timestamp")).alias("hour")).agg(
        F.max_by(value, F.when(known, F.struct(*order))).alias("newest"))
    earlier = Window.partitionBy(group).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select(group, "hour", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy(group, "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("hour", _hour(F.col("timestamp"))).join(carried, [group, "hour"])
    return placed.withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(inside), "carried")).drop("hour", "carried")


def logs_before_errors(logs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` entries of the same service just before each error, the nearest at position 1."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive integer")
    entry = F.struct("timestamp", "id", "level", "message").alias("entry")
    own = logs.select("service", _hour(F.col("timestamp")).alias("hour"), entry, F.lit(True).alias("own"))
    newest_first = Window.partitionBy("service", "hour").orderBy(F.desc("entry.timestamp"), F.desc("entry.id"))
    ends = own.withColumn("place", F.row_number().over(newest_first)).where(F.col("place") <= n).groupBy(
        "service", "hour").agg(F.sort_array(F.collect_list("entry")).alias("ends"))
    # An hour with rows has at least one, so the n hours with rows before it hold all that it may need.
    hours_before = Window.partitionBy("service").orderBy("hour").rowsBetween(-n, -1)
    held = ends.select("service", "hour", F.flatten(F.collect_list("ends").over(hours_before)).alias("held"))
    carried = held.select("service", "hour", F.explode(F.expr(f"slice(held, greatest(size(held) - {n - 1}, 1), {n})")).alias("entry"),
                          F.lit(False).alias("own"))
    before = Window.partitionBy("service", "hour").orderBy("entry.timestamp", "entry.id").rowsBetween(-n, -1)
    errors = own.unionByName(carried).withColumn("before", F.collect_list("entry").over(before)).where("own and entry.level = 'error'")
    return errors.select(F.col("entry.id").alias("error_id"), F.posexplode(F.reverse("before")).alias("position", "found")).select(
        "error_id", (F.col("position") + 1).alias("position"), *(F.col(f"found.{c}") for c in ("id", "timestamp", "level", "message")))


def error_incidents(logs: DataFrame, quiet: dt.timedelta = dt.timedelta(minutes=30), user_key: str = "user_id") -> DataFrame:
    """Errors of a service that follow one another in less than ``quiet``, as one incident each."""
    user = F.try_element_at("attributes", F.lit(user_key))
    errors = logs.where(F.col("level") == "error").select("service", "timestamp", user.alias("user"))
    instants = with_previous(errors.select("service", "timestamp").distinct(), "service", ["timestamp"], "timestamp", "previous")
    begins = F.col("previous").isNull() | (F.col("timestamp") - F.col("previous") >= F.lit(quiet))
    instants = instants.select("service", "timestamp", F.when(begins, F.col("timestamp")).alias("begin"))
    incidents = with_previous(instants, "service", ["timestamp"], "begin", "started").select(
        "service", "timestamp", F.coalesce("begin", "started").alias("started"))
    per_user = errors.join(incidents, ["service", "timestamp"]).groupBy("service", "started", "user").agg(
        F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("errors"))
    return per_user.groupBy("service", "started").agg(
        F.max("ended").alias("ended"), F.sum("errors").alias("errors"), F.count("user").alias("users"))


def silent_services(logs: DataFrame, now) -> DataFrame:
    """Services whose silence up to ``now`` is longer than any before."""
    now = F.lit(to_instant(now) if isinstance(now, str) else now)
    instants = logs.where(F.col("timestamp") <= now).select("service", "timestamp").distinct()
    gap = F.unix_micros("timestamp") - F.unix_micros("previous")
    found = with_previous(instants, "service", ["timestamp"], "timestamp", "previous").groupBy("service").agg(
        F.max("timestamp").alias("last_seen"), F.max(gap).alias("gap"))
    quiet = F.unix_micros(now) - F.unix_micros("last_seen")
    return found.select("service", "last_seen", F.floor(quiet / 1000).cast("long").alias("quiet_ms"),
                        F.floor(F.col("gap") / 1000).cast("long").alias("longest_gap_ms"), (quiet > F.col("gap")).alias("silent"))


def service_handoffs(logs: DataFrame, key: str = "user_id", limit: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """How often an entry of one service is followed by another service's, among entries that share attribute ``key``."""
    trails = logs.select(F.try_element_at("attributes", F.lit(key)).alias("trail"), "timestamp", "id", "service",
                         F.struct("timestamp", "service").alias("entry")).where("trail is not null")
    pairs = with_previous(trails, "trail", ["timestamp", "id"], "entry", "previous").where(
        (F.col("previous.service") != F.col("service")) & (F.col("timestamp") - F.col("previous.timestamp") <= F.lit(limit)))
    per_trail = pairs.groupBy(F.col("previous.service").alias("from_service"), F.col("service").alias("to_service"), "trail").agg(
        F.count(F.lit(1)).alias("handoffs"))
    return per_trail.groupBy("from_service", "to_service").agg(
        F.sum("handoffs").alias("handoffs"), F.count(F.lit(1)).alias("trails"))


def error_rate_shifts(logs: DataFrame) -> DataFrame:
    """The hour at which each service's share of errors changed most.

    The running sum of errors less those expected by the overall share is
    farthest from zero there. Logs are counted by hour first, so a service
    has one row for each of its hours.
    """
    hourly = logs.groupBy("service", _hour(F.col("timestamp")).alias("shift_at")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("level") == "error").alias("errors"))
    whole, earlier = Window.partitionBy("service"), Window.partitionBy("service").orderBy("shift_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = hourly.select("service", "shift_at", F.sum("rows").over(whole).alias("n"), F.sum("errors").over(whole).alias("m"),
                         F.sum("rows").over(earlier).alias("logs_before"), F.sum("errors").over(earlier).alias("errors_before"))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    sums = sums.where("logs_before is not null and m > 0 and m < n").withColumn(
        "apart", F.abs(exact("n", "errors_before") - exact("logs_before", "m")))
    # The latest of the hours by distance and then by how early they are.
    best = sums.groupBy("service").agg(F.max_by(F.struct(*sums.columns), F.struct("apart", -F.unix_micros("shift_at"))).alias("best")).select("best.*")
    spread = F.sqrt(F.col("n").cast("double") * F.col("m") * (F.col("n") - F.col("m")))
    return best.select("service", "shift_at", "logs_before", "errors_before", (F.col("n") - F.col("logs_before")).alias("logs_after"),
                       (F.col("m") - F.col("errors_before")).alias("errors_after"), (F.col("apart").cast("double") / spread).alias("strength"))
