"""Search filters, paging and cursors on small made-up rows."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens import schema
from loglens.operators import filters, search
from loglens.plans import logs as log_jobs

EARLY, NOON, LATE = (dt.datetime(2023, 7, 9, hour, 30, tzinfo=dt.timezone.utc) for hour in (4, 12, 21))


@pytest.fixture
def parcels(spark):
    rows = [
        (11, LATE, "debug", "sorter", "belt 7 jammed, parcel rerouted", {"belt": "7", "hub": "Oslo"}),
        (5, NOON, "warn", "depot", "scale reads 50%_off, parcel held", {"belt": "2", "hub": "Oslo"}),
        (8, LATE, "warn", "depot", "Parcel HELD at customs", {"belt": "2", "hub": "Turku"}),
        (3, EARLY, "debug", "depot", "shift begins", {"hub": "Oslo"}),
    ]
    return spark.createDataFrame(rows, schema.LOGS)


def ids(df):
    return [r["id"] for r in df.collect()]


def test_newest_first(parcels):
    assert ids(search.latest_logs(parcels, service="depot")) == [8, 5, 3]


def test_combined_filters(parcels):
    got = search.latest_logs(parcels, service="depot", level="warn", since=EARLY, until=LATE,
                             attributes={"hub": "Oslo", "belt": 2}, q="parcel HELD")
    assert ids(got) == [5]


def test_half_open_range_and_literal_wildcards(parcels):
    assert ids(search.latest_logs(parcels, since=NOON, until=LATE)) == [5]
    assert ids(search.latest_logs(parcels, q="%_OFF")) == [5]
    assert ids(search.latest_logs(parcels, q="")) == [11, 8, 5, 3]


def test_ties_split_by_id_and_missing_anchor(parcels):
    assert ids(search.paginate_logs(parcels, 1)) == [11]
    assert ids(search.paginate_logs(parcels, 9, cursor=11)) == [8, 5, 3]
    assert ids(search.paginate_logs(parcels, 9, cursor=4)) == []
    assert ids(search.paginate_logs(parcels, 9, cursor=11, level="debug")) == [3]


def test_no_filter_keeps_every_row(spark, sf):
    assert log_jobs.filter_combined(spark, sf).count() == log_jobs.scan_logs(spark, sf).count()


def test_exact_page_has_no_cursor(parcels):
    rows = search.paginate_logs(parcels, 4).collect()
    assert len(rows) == 4 and all(r["next_cursor"] is None for r in rows)


@pytest.mark.parametrize("kw,err", [
    ({"level": "fatal"}, "Invalid level"), ({"since": "invalid"}, "Invalid since"),
    ({"since": "2024-01-02T00:00:00Z", "until": "2024-01-01T00:00:00Z"},
     "until cannot be earlier than since"), ({"service": ""}, "Invalid service")])
def test_bad_arguments(parcels, kw, err):
    with pytest.raises(ValueError, match=err):
        search.latest_logs(parcels, **kw)


@pytest.mark.parametrize("limit", [0, 1001, "abc"])
def test_bad_limits(parcels, limit):
    with pytest.raises(ValueError, match="Invalid limit"):
        search.latest_logs(parcels, limit)


def test_walk_matches_one_sorted_pass(spark, sf):
    logs = log_jobs.scan_logs(spark, sf).withColumn(
        "timestamp", F.date_trunc("hour", "timestamp"))  # many ties
    walked = search.walk_all_pages(logs, 37).orderBy("page", "position").collect()
    expected = logs.orderBy(F.col("timestamp").desc(), F.col("id").desc()).select("id").collect()
    assert [r["id"] for r in walked] == [r["id"] for r in expected]
    assert walked[36]["page"] == 1 and walked[37]["page"] == 2 and walked[37]["position"] == 1


def test_walk_equals_following_cursors(spark, sf):
    logs = log_jobs.scan_logs(spark, sf)
    flt = dict(service="order-gateway")
    walked = [r["id"] for r in search.walk_all_pages(logs, 100, **flt).orderBy("page", "position").collect()]
    followed, cursor = [], None
    while True:
        page = search.paginate_logs(logs, 100, cursor, **flt).collect()
        followed += [r["id"] for r in page]
        if not page or page[0]["next_cursor"] is None:
            break
        cursor = int(base64.urlsafe_b64decode(page[0]["next_cursor"] + "=="))
    assert walked == followed


def test_filters_reach_parquet(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = filters.filter_logs(log_jobs.scan_logs(spark, sf), service="a", level="error",
                             since="2024-01-05T00:00:00Z")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(service,a)" in plan
    assert "GreaterThanOrEqual(timestamp" in plan


def test_latest_is_a_top_k(spark, sf):
    plan = search.latest_logs(log_jobs.scan_logs(spark, sf), 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
