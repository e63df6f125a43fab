import collections
import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["log_records", "minute_counts", "log_envelopes", "search_requests", "aggregate_requests"]
NOW = dt.datetime(2024, 1, 31, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="loglens-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from loglens import prepare_session

    prepare_session(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="loglens-case-")


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    return v


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def same_rows(df, tables_dir, sql):
    cols, expected = duck(tables_dir, sql)
    got = df.select(*cols).collect()
    a = collections.Counter(tuple(norm(x) for x in r) for r in got)
    b = collections.Counter(tuple(norm(x) for x in r) for r in expected)
    return a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3], len(got), len(expected))
