"""Commits, replays, retention and the streaming ingest on a log store."""

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens import schema
from loglens.operators import retention
from loglens.plans import retention as retention_jobs
from loglens.plans.ingest import ingest_into_store
from loglens.plans import ingest_jobs
from loglens.sources.store import LogStore
from loglens.sources.tables import envelopes_table
from loglens.streaming.jobs import run_ingest_stream
from tests.conftest import NOW


def stored(spark, *days_ago):
    """Made-up rows, one for each age in days, with that age as id."""
    return spark.createDataFrame(
        [(d, NOW - dt.timedelta(days=d), "warn", "greenhouse", f"vent opened on day {d}", {"bay": "N"}) for d in days_ago], schema.LOGS)


def ids(store):
    return sorted(r["id"] for r in store.logs().collect())


def test_retention_removes_what_is_too_old(spark, scratch):
    store = LogStore(spark, scratch)
    store.import_tables(stored(spark, 3, 12, 44, 45))
    store.expire_before(retention.retention_cutoff(NOW, 12))
    assert ids(store) == [3, 12]
    store.compact()
    assert ids(store) == [3, 12]


def test_late_rows_stay_until_the_next_retention(spark, scratch):
    store = LogStore(spark, scratch)
    store.import_tables(stored(spark, 1, 40))
    store.expire_before(NOW - dt.timedelta(days=30))
    store.import_tables(stored(spark, 2, 50))
    assert ids(store) == [1, 2, 50]
    store.compact()
    assert ids(store) == [1, 2, 50]
    store.expire_before(NOW - dt.timedelta(days=45))
    assert ids(store) == [1, 2]


def envelope(spark, name, *messages):
    """One made-up request body."""
    logs = [{"timestamp": "2024-01-31T11:00:00Z", "level": "info", "service": "greenhouse", "message": m} for m in messages]
    return spark.createDataFrame([(name, NOW, json.dumps({"logs": logs}))], "request_id string, received_at timestamp, body string")


@pytest.mark.parametrize("between", ["expire_before", "merge_rollup"])
def test_stream_loses_nothing_beside_other_commits(spark, scratch, between):
    from loglens.streaming.jobs import start_ingest_stream

    store, landing = LogStore(spark, f"{scratch}/store"), f"{scratch}/landing"
    for i in range(2):
        envelope(spark, f"r{i}", f"a{i}", f"b{i}").write.mode("append").parquet(landing)
        start_ingest_stream(spark, landing, store, f"{scratch}/elsewhere").awaitTermination()
        store.expire_before(NOW - dt.timedelta(days=9)) if between == "expire_before" else store.merge_rollup()
    assert sorted(r["message"] for r in store.logs().collect()) == ["a0", "a1", "b0", "b1"] and ids(store) == [1, 2, 3, 4]
    assert store.minute_counts().agg(F.sum("count")).first()[0] == 4


def test_batch_stopped_before_its_commit_is_redone(spark, scratch, monkeypatch):
    store, mark = LogStore(spark, scratch), LogStore._mark

    def stop(self, **info):
        raise RuntimeError("stopped between the data and its marker")

    monkeypatch.setattr(LogStore, "_mark", stop)
    with pytest.raises(RuntimeError):
        ingest_into_store(store, envelope(spark, "first", "x", "y", "z"), batch="first")
    monkeypatch.setattr(LogStore, "_mark", mark)
    ingest_into_store(store, envelope(spark, "second", "w"), batch="second")
    store.expire_before(NOW - dt.timedelta(days=9))
    assert [r["message"] for r in store.logs().collect()] == ["w"]
    assert store.minute_counts().agg(F.sum("count")).first()[0] == 1
    ingest_into_store(store, envelope(spark, "first", "x", "y", "z"), batch="first")
    assert ingest_into_store(store, envelope(spark, "first", "x", "y", "z"), batch="first") is None
    assert ids(store) == [1, 2, 3, 4] and store.minute_counts().agg(F.sum("count")).first()[0] == 4


def test_cutoff_row_stays(spark, scratch):
    cutoff = retention.retention_cutoff(NOW, 20)
    rows = [(1, cutoff, "info", "s", "at", {}), (2, cutoff - dt.timedelta(milliseconds=1), "info", "s", "before", {})]
    store = LogStore(spark, scratch)
    store.import_tables(spark.createDataFrame(rows, schema.LOGS))
    store.expire_before(cutoff)
    store.compact()
    assert [r["id"] for r in store.logs().collect()] == [1]


def test_bad_days_refused():
    for bad in (0, -1, 1.5, "30", True):
        try:
            retention.retention_cutoff(NOW, bad)
        except ValueError as e:
            assert str(e) == "RETENTION_DAYS must be a positive integer"
        else:
            raise AssertionError(bad)


def test_rounds_cover_expire(spark, sf, scratch):
    removed = retention_jobs.expire_in_batches(spark, sf, days=20, batch_size=1000, store_dir=scratch)
    kept = retention_jobs.expire_logs(spark, sf, days=20, store_dir=scratch + "-b")
    assert removed.count() + kept.count() == spark.read.parquet(f"{sf}/log_records.parquet").count()
    by_round = {r["round"]: r["n"] for r in removed.groupBy("round").agg(F.count("*").alias("n")).collect()}
    assert all(n == 1000 for k, n in by_round.items() if k < max(by_round))
    assert LogStore(spark, scratch).logs().count() == kept.count()


def test_replayed_batch_changes_nothing(spark, sf, scratch):
    first = ingest_jobs.append_logs(spark, sf, store_dir=scratch).count()
    again = ingest_jobs.ingest_log_batches(spark, sf, store_dir=scratch).count()
    assert ingest_jobs.append_logs(spark, sf, store_dir=scratch).count() == first
    assert first == spark.read.parquet(f"{sf}/log_records.parquet").count() + again


def test_half_written_batch_is_invisible(spark, sf, scratch):
    store = LogStore(spark, scratch)
    env = envelopes_table(spark, sf)
    from loglens.plans.ingest import ingest_batch

    result = ingest_batch(env, 0, 0)
    # Crash after the log rows, before the counts and the marker.
    store._write(result.accepted.select(*schema.LOG_COLUMNS), "logs", 7, by_day=True)
    assert store.logs().count() == 0
    ingest_into_store(store, env)
    assert store.logs().count() == result.accepted_count
    assert store.minute_counts().agg(F.sum("count")).first()[0] == result.accepted_count


def test_stream_equals_batch(spark, sf, scratch):
    store = run_ingest_stream(spark, f"{sf}/log_envelopes.parquet*", scratch)
    run_ingest_stream(spark, f"{sf}/log_envelopes.parquet*", scratch)  # restart: nothing new
    batch = ingest_jobs.normalize_logs(spark, sf)
    streamed = store.accepted()
    key = ["request_id", "index", "timestamp", "level", "service", "message"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))
    assert store.minute_counts().agg(F.sum("count")).first()[0] == batch.count()


def test_accepted_equals_visible(spark, data_root):
    row = ingest_jobs.reconcile_accepted_visible(spark, f"{data_root}/odd").first()
    assert row["accepted"] == row["visible"] == row["counted"]
    assert row["accepted"] + row["rejected"] == row["entries"]
    json.dumps(row.asDict())


def test_stream_in_several_batches_with_restart(spark, sf, scratch):
    from loglens.streaming.jobs import start_ingest_stream

    landing = scratch + "/landing"
    env = envelopes_table(spark, sf)
    edges = list(env.selectExpr("percentile_approx(received_at, array(0.25, 0.5, 0.75))").first()[0])
    bounds = [None, *edges, None]
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("received_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("received_at") < F.lit(bounds[i + 1]))
        parts.append(env.where(cond))
    store = LogStore(spark, scratch + "/store")
    checkpoint = scratch + "/store/_stream_checkpoint"
    for i in range(2):
        parts[i].coalesce(1).write.mode("append").parquet(landing)
    start_ingest_stream(spark, landing, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert store.state().commits == 2
    for i in range(2, 4):
        parts[i].coalesce(1).write.mode("append").parquet(landing)
    start_ingest_stream(spark, landing, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert store.state().commits == 4
    rows = store.accepted().collect()
    batch = ingest_jobs.normalize_logs(spark, sf)
    key = ["request_id", "index", "timestamp", "level", "service", "message"]
    assert sorted(tuple(r[k] for k in key) for r in rows) == sorted(map(tuple, batch.select(*key).collect()))
    ordered = sorted(rows, key=lambda r: (r["received_at"], r["request_id"], r["index"]))
    assert [r["id"] for r in ordered] == list(range(1, len(rows) + 1))


def test_merged_rollup_is_the_new_state(spark, sf, scratch):
    from loglens.operators.rollup import merge_minute_rollup
    from loglens.sources.store import attached_store

    store = attached_store(spark, sf, scratch)
    before = sorted(map(tuple, merge_minute_rollup(store.minute_counts()).collect()))
    store.merge_rollup()
    once = sorted(map(tuple, store.minute_counts().select("bucket_start", "service", "level", "count").collect()))
    store.merge_rollup()
    twice = sorted(map(tuple, store.minute_counts().select("bucket_start", "service", "level", "count").collect()))
    assert before == once == twice
    result = ingest_into_store(store, envelopes_table(spark, sf))
    total = store.minute_counts().agg(F.sum("count")).first()[0]
    assert total == sum(r[3] for r in before) + result.accepted_count


def test_state_survives_snapshots(spark, scratch, monkeypatch):
    from loglens.sources import store as store_module

    monkeypatch.setattr(store_module, "SNAPSHOT_EVERY", 3)
    store = LogStore(spark, scratch)
    store.import_tables(stored(spark, 2, 31))
    for k in range(8):
        store.advance_horizon(NOW - dt.timedelta(days=40 - 2 * k), 0)
    st = store.state()
    assert (st.latest, st.commits, st.max_id) == (8, 9, 31)
    assert store.files.list_names("_snapshots") and ids(store) == [2]


def test_store_reads_prune_days(spark, scratch):
    store = LogStore(spark, scratch)
    rows = [(i, NOW - dt.timedelta(days=i), "info", "s", f"m{i}", {}) for i in range(1, 6)]
    store.import_tables(spark.createDataFrame(rows, schema.LOGS))
    since, until = NOW - dt.timedelta(days=3, hours=1), NOW - dt.timedelta(days=1, hours=1)
    df = store.logs(since=since, until=until)
    assert sorted(r["id"] for r in df.collect()) == [2, 3]
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_stream_crash_before_marker_then_restart(spark, sf, scratch, monkeypatch):
    from loglens.streaming.jobs import start_ingest_stream

    store = LogStore(spark, scratch + "/store")
    checkpoint = scratch + "/store/_stream_checkpoint"
    real_mark = LogStore._mark
    calls = {"n": 0}

    def crash_on_ingest(self, **info):
        if info.get("kind") == "ingest" and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("stopped between the data and its marker")
        return real_mark(self, **info)

    monkeypatch.setattr(LogStore, "_mark", crash_on_ingest)
    query = start_ingest_stream(spark, f"{sf}/log_envelopes.parquet*", store, checkpoint)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert store.logs().count() == 0  # written rows without a marker stay invisible
    monkeypatch.setattr(LogStore, "_mark", real_mark)
    start_ingest_stream(spark, f"{sf}/log_envelopes.parquet*", store, checkpoint).awaitTermination()
    expected = ingest_jobs.normalize_logs(spark, sf).count()
    assert store.logs().count() == expected
    assert store.minute_counts().agg(F.sum("count")).first()[0] == expected
    assert store.report("receipts", schema.T.StructType([
        schema.T.StructField("request_id", schema.T.StringType())])).count() == \
        envelopes_table(spark, sf).count()


def files_per_day(store):
    """Data files that readers open, by day."""
    found = {}
    for name in store.logs().inputFiles():
        day = name.split("day=")[1][:10]
        found[day] = found.get(day, 0) + 1
    return found


def test_merging_small_files_changes_no_row(spark, scratch):
    store = LogStore(spark, scratch)
    for k in range(4):
        store.import_tables(stored(spark, 1, 2, 20).withColumn("id", F.col("id") + 100 * k))
    before = sorted(map(str, store.logs().collect()))
    store.merge_small_files()
    commits = store.state().commits
    assert sorted(map(str, store.logs().collect())) == before and len(before) == 12
    store.merge_small_files()
    assert store.state().commits == commits
    assert store.compact() == [] and set(files_per_day(store).values()) == {1}
    assert sorted(map(str, store.logs().collect())) == before


@pytest.mark.parametrize("meanwhile", ["expire", "append", "merge"])
def test_commits_during_a_merge_hold(spark, scratch, monkeypatch, meanwhile):
    store, other = LogStore(spark, scratch), LogStore(spark, scratch)
    store.import_tables(stored(spark, 1, 20))
    store.import_tables(stored(spark, 2, 21))
    write = LogStore._write

    def write_then_interfere(self, *args, **kwargs):
        write(self, *args, **kwargs)
        monkeypatch.setattr(LogStore, "_write", write)
        {"expire": lambda: other.expire_before(NOW - dt.timedelta(days=9)),
         "append": lambda: other.import_tables(stored(spark, 3)),
         "merge": other.merge_small_files}[meanwhile]()

    store.import_tables(stored(spark, 1).withColumn("id", F.lit(50)))
    monkeypatch.setattr(LogStore, "_write", write_then_interfere)
    store.merge_small_files()
    expected = {"expire": [1, 2, 50], "append": [1, 2, 3, 20, 21, 50], "merge": [1, 2, 20, 21, 50]}[meanwhile]
    assert ids(store) == expected
    store.compact()
    assert ids(store) == expected


def test_folders_of_other_runs_are_listed_not_deleted(spark, scratch):
    LogStore(spark, scratch).import_tables(stored(spark, 1, 40))
    store = LogStore(spark, scratch)
    store.expire_before(NOW - dt.timedelta(days=9))
    left = store.compact()
    assert len(left) == 1 and "day=2023-12-22" in left[0] and spark.read.parquet(left[0]).count() == 1
    assert ids(store) == [1]


def test_service_loses_nothing_beside_retention(spark, scratch):
    from loglens.streaming.jobs import ingest_beside_retention

    store, landing = LogStore(spark, f"{scratch}/store"), f"{scratch}/landing"
    store.import_tables(stored(spark, 1, 8, 40))
    for i in range(3):
        envelope(spark, f"r{i}", f"a{i}").coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):  # the second run finds nothing new
        ingest_beside_retention(spark, landing, store, f"{scratch}/stream", NOW, 30, every_seconds=1, max_files_per_trigger=1)
        assert ids(store) == [1, 8, 41, 42, 43]
        assert store.minute_counts().agg(F.sum("count")).first()[0] == 3


@pytest.mark.parametrize("name, stored_messages", [("second", ["a", "b", "c"]), ("first", ["a", "b"])])
def test_batches_that_commit_at_once(spark, scratch, monkeypatch, name, stored_messages):
    """The other batch commits between this one's writes and its marker."""
    store, other, write = LogStore(spark, scratch), LogStore(spark, scratch), LogStore._write
    bodies = {"first": ["a", "b"], "second": ["c"]}

    def write_then_interfere(self, df, rel, *args, **kwargs):
        write(self, df, rel, *args, **kwargs)
        if rel == "logs":
            monkeypatch.setattr(LogStore, "_write", write)
            ingest_into_store(other, envelope(spark, name, *bodies[name]), batch=name)

    monkeypatch.setattr(LogStore, "_write", write_then_interfere)
    result = ingest_into_store(store, envelope(spark, "first", *bodies["first"]), batch="first")
    assert (result is None) == (name == "first")
    assert sorted(r["message"] for r in store.logs().collect()) == stored_messages
    assert ids(store) == list(range(1, len(stored_messages) + 1))
    assert store.minute_counts().agg(F.sum("count")).first()[0] == len(stored_messages)
    assert sorted(r["message"] for r in store.accepted("first").collect()) == ["a", "b"]


def test_a_marker_is_created_once(spark, scratch):
    files = LogStore(spark, scratch).files
    assert files.create_text("_commits/1.json", "one") and not files.create_text("_commits/1.json", "two")
    assert files.read_text("_commits/1.json") == "one" and files.list_names("_commits") == ["1.json"]


def test_counts_merged_by_two_at_once_still_add_up(spark, scratch, monkeypatch):
    store, other, write = LogStore(spark, scratch), LogStore(spark, scratch), LogStore._write
    for name in ("x", "y"):
        ingest_into_store(store, envelope(spark, name, name))

    def write_then_interfere(self, *args, **kwargs):
        write(self, *args, **kwargs)
        monkeypatch.setattr(LogStore, "_write", write)
        other.merge_rollup()

    monkeypatch.setattr(LogStore, "_write", write_then_interfere)
    store.repair_rollup(NOW - dt.timedelta(days=1))
    assert [r["count"] for r in store.minute_counts().collect()] == [2]


def test_retention_reaches_the_only_copy(spark, scratch):
    store = LogStore(spark, scratch)
    ingest_into_store(store, envelope(spark, "r", "to be forgotten"), batch="r")
    store.expire_before(NOW + dt.timedelta(days=1))
    store.compact()
    assert store.accepted().count() == 0
    assert not [f for f in Path(scratch).rglob("part-*.parquet") if "message" in pq.read_schema(f).names]


def test_past_writes_cost_a_read_nothing(spark, scratch):
    store = LogStore(spark, scratch)
    for day in range(1, 7):
        store.import_tables(stored(spark, day, day + 20))
    store.expire_before(NOW - dt.timedelta(days=9))
    for day in (1, 1):
        store.import_tables(stored(spark, day))
    assert len(store.logs().inputFiles()) == 8  # the six recent rows and the two written later
    store.merge_small_files()
    files = store.logs().inputFiles()
    assert len(files) == 6 and len({f.split("day=")[1].split("/")[0] for f in files}) == 6
    assert "commit" not in store.logs()._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
    assert ids(store) == [1, 1, 1, 2, 3, 4, 5, 6]
