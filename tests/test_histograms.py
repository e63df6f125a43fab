"""Histogram counts, the rollup path and the exact-range split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens import schema
from loglens.operators import buckets, rollup
from loglens.plans import logs as log_jobs
from loglens.sources.tables import minute_counts_table

START = dt.datetime(2023, 3, 26, 1, 0, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture
def turbines(spark):
    """Six entries over three minutes of made-up turbine logs."""
    entries = [(0, "pitch", "warn", "gust 21 m/s"), (59, "pitch", "warn", "gust 24 m/s"), (60, "yaw", "debug", "turned 3 degrees"),
               (61, "pitch", "error", "blade stalled"), (119, "yaw", "warn", "GUST from the west"), (120, "yaw", "debug", "idle")]
    return spark.createDataFrame(
        [(90 - i, START + dt.timedelta(seconds=at), level, service, text, {"tower": str(i % 2)})
         for i, (at, service, level, text) in enumerate(entries)], schema.LOGS)


def rows(df):
    return sorted((r["start"].astimezone(dt.timezone.utc), r["group"], r["count"]) for r in df.collect())


def empty_counts(spark):
    return spark.createDataFrame([], schema.MINUTE_COUNTS)


def test_counts_per_bucket_and_group(turbines):
    end = START + 3 * MINUTE
    assert rows(buckets.count_by_bucket(turbines, START, end, "1m")) == [
        (START, None, 2), (START + MINUTE, None, 3), (START + 2 * MINUTE, None, 1)]
    assert rows(buckets.count_by_bucket(turbines, START, end, "5m", "level")) == [
        (START, "debug", 2), (START, "error", 1), (START, "warn", 3)]
    assert rows(buckets.count_by_bucket(turbines, START, START + 2 * MINUTE, "1h", "service")) == [(START, "pitch", 3), (START, "yaw", 2)]
    assert rows(buckets.count_by_bucket(turbines, START, end, "1m", level="warn", attributes={"tower": "0"}, q="gust")) == [
        (START, None, 1), (START + MINUTE, None, 1)]


def test_rollup_path_equals_raw_counts(spark, turbines):
    counts = rollup.build_minute_rollup(turbines).withColumn("batch_id", F.lit(0).cast("long"))
    lo, hi = START - dt.timedelta(seconds=20), START + dt.timedelta(seconds=100)
    for width in schema.BUCKET_WIDTHS_MS:
        for group in (None, "service", "level"):
            fast = rollup.aggregate_logs(turbines, counts, lo, hi, width, group)
            assert rows(fast) == rows(buckets.count_by_bucket(turbines, lo, hi, width, group))


def test_exact_range_on_real_tables(spark, sf):
    logs = log_jobs.scan_logs(spark, sf)
    counts = rollup.build_minute_rollup(logs).withColumn("batch_id", F.lit(0).cast("long"))
    since, until = "2024-01-05T00:13:30Z", "2024-01-20T01:53:30Z"
    for width in ("1m", "1h"):
        for group in (None, "level"):
            assert rows(rollup.count_exact_range(logs, counts, since, until, width, group)) == \
                rows(buckets.count_by_bucket(logs, since, until, width, group))


def test_text_filter_forces_raw_path(spark, sf):
    logs = log_jobs.scan_logs(spark, sf)
    counts = minute_counts_table(spark, sf)
    a = rollup.aggregate_logs(logs, counts, "2024-01-05T00:00:00Z", "2024-01-06T00:00:00Z", "1h", q="")
    assert rows(a) == rows(buckets.count_by_bucket(logs, "2024-01-05T00:00:00Z", "2024-01-06T00:00:00Z", "1h"))


@pytest.mark.parametrize("kw,err", [
    (dict(since=None), "since is required"), (dict(until=None), "until is required"),
    (dict(bucket="2m"), "Invalid bucket"), (dict(group_by="message"), "Invalid group_by")])
def test_bad_histogram_arguments(spark, turbines, kw, err):
    args = dict(since=START, until=START + 5 * MINUTE, bucket="1m", group_by=None)
    args.update(kw)
    with pytest.raises(ValueError, match=err):
        buckets.count_by_bucket(turbines, args["since"], args["until"], args["bucket"], args["group_by"])


def test_merge_is_independent_of_batches(spark, sf):
    logs = log_jobs.scan_logs(spark, sf)
    whole = rollup.build_minute_rollup(logs)
    parts = [rollup.build_minute_rollup(logs.where(F.pmod("id", F.lit(3)) == k)).withColumn(
        "batch_id", F.lit(k).cast("long")) for k in range(3)]
    merged = rollup.merge_minute_rollup(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
