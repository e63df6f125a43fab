"""Entries in order, stored summaries, indexed search, archive, erasure and alarms, on rows made up here."""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens import schema
from loglens.operators import analysis, sequences, summaries
from loglens.plans import analysis as jobs
from loglens.plans import retention as retention_jobs
from loglens.sources.store import LogStore
from loglens.sources.tables import logs_table
from loglens.streaming import alarms
from tests.conftest import NOW

minutes = lambda n: dt.timedelta(minutes=n)


def frame(spark, rows):
    """Rows of (minutes before now, level, service, message, attributes), numbered from 1."""
    return spark.createDataFrame([(i + 1, NOW - minutes(m), *rest) for i, (m, *rest) in enumerate(rows)], schema.LOGS)


def test_entries_before_an_error_reach_over_hours_and_ties(spark):
    rows = [(300, "info", "pump", "a", {}), (200, "warn", "pump", "b", {}), (200, "error", "pump", "c", {}), (200, "info", "pump", "d", {}),
            (10, "error", "pump", "e", {}), (11, "error", "valve", "f", {})]
    found = sequences.logs_before_errors(frame(spark, rows), 3).collect()
    assert sorted((r.error_id, r.position, r.message) for r in found) == [(3, 1, "b"), (3, 2, "a"), (5, 1, "d"), (5, 2, "c"), (5, 3, "b")]
    for bad in (0, True, 1.5):
        with pytest.raises(ValueError):
            sequences.logs_before_errors(frame(spark, rows), bad)


def test_an_incident_ends_after_exactly_the_quiet_time(spark):
    rows = [(m, "error", "pump", "x", {"user_id": u}) for m, u in [(200, "1"), (171, "1"), (171, "2"), (141, "1"), (112, "")]]
    found = sequences.error_incidents(frame(spark, rows + [(150, "info", "pump", "x", {})])).collect()
    assert sorted((r.started, r.ended, r.errors, r.users) for r in found) == [
        (x.replace(tzinfo=None), y.replace(tzinfo=None), n, u) for x, y, n, u in [
            (NOW - minutes(200), NOW - minutes(171), 3, 2), (NOW - minutes(141), NOW - minutes(112), 2, 2)]]


def test_a_silence_as_long_as_the_longest_is_no_alarm(spark):
    rows = [(60, "info", "equal", "x", {}), (30, "info", "equal", "x", {}), (50, "info", "dead", "x", {}), (40, "info", "dead", "x", {}),
            (5, "info", "new", "x", {}), (5, "info", "new", "x", {}), (-5, "info", "dead", "later", {})]
    found = {r.service: (r.quiet_ms, r.longest_gap_ms, r.silent) for r in sequences.silent_services(frame(spark, rows), NOW).collect()}
    assert found == {"equal": (1_800_000, 1_800_000, False), "dead": (2_400_000, 600_000, True), "new": (300_000, None, None)}


def test_user_sketches_are_close_and_count_empty_values(spark, sf):
    seen = {}
    for row in logs_table(spark, sf).select(F.unix_seconds("timestamp").alias("t"), "attributes").collect():
        seen.setdefault(dt.date(1970, 1, 1) + dt.timedelta(days=row.t // 86_400), set()).add(row.attributes.get("user_id"))
    found = jobs.active_users(spark, sf).collect()
    assert {r.day for r in found} == set(seen)
    for row in found:
        for days, users in ((1, row.users), (7, row.users_7d), (30, row.users_30d)):
            exact = len(set().union(*(seen.get(row.day - dt.timedelta(days=i), set()) for i in range(days))) - {None})
            assert abs(users - exact) <= max(2, exact / 20)
    few = frame(spark, [(0, "info", "a", "x", {"user_id": ""}), (0, "info", "a", "x", {"user_id": "1"}), (9999, "info", "a", "x", {})])
    assert sorted(r.users for r in summaries.active_users(summaries.summarize_users(few)).collect()) == [0, 2]


def test_duration_sketches_are_within_a_percentage_point(spark):
    rng = random.Random(4)
    values = {service: [round(rng.lognormvariate(3, 2), rng.choice([0, 2])) for _ in range(n)] for service, n in (("big", 30_000), ("one", 1))}
    rows = [(i, NOW - minutes(i % 3000), "info", s, "x", {"duration_ms": f"{v:.2f}"}) for s, vs in values.items() for i, v in enumerate(vs)]
    rows.append((1, NOW, "info", "none", "x", {"duration_ms": "1e3"}))
    found = {r.service: r for r in summaries.duration_percentiles(summaries.summarize_durations(spark.createDataFrame(rows, schema.LOGS))).collect()}
    assert set(found) == set(values)
    for service, row in found.items():
        all_, n = values[service], len(values[service])
        assert (row.logs, row.min, row.max) == (n, min(all_), max(all_)) and row.min <= row.p50 <= row.p95 <= row.p99 <= row.max
        for p in (50, 95, 99):
            value = row[f"p{p}"]
            assert sum(v <= value for v in all_) >= (p - 1) / 100 * n and sum(v < value for v in all_) <= (p + 1) / 100 * n


def test_duration_history_of_a_period_needs_whole_hours(spark, sf):
    since = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    whole = jobs.keep_duration_history(spark, sf).agg(F.sum("logs")).first()[0]
    parts = [jobs.keep_duration_history(spark, sf, **bound).agg(F.sum("logs")).first()[0] for bound in ({"since": since}, {"until": since})]
    assert sum(parts) == whole and min(parts) > 0
    with pytest.raises(ValueError):
        jobs.keep_duration_history(spark, sf, since=since + minutes(1))


def test_an_absent_text_reads_no_log(spark, sf):
    logs, index = logs_table(spark, sf), jobs.build_message_index(spark, sf)
    reads_files = lambda df: "FileScan" in df._jdf.queryExecution().executedPlan().toString()
    assert [reads_files(analysis.search_indexed(logs, index, q)) for q in ("zzqx absent", "DECLINED", "a")] == [False, True, True]
    requests = spark.createDataFrame([("r", NOW, {"q": "zzqx absent"}), ("s", NOW, {"level": "info"})], schema.REQUESTS)
    found = analysis.check_searched_texts(requests, logs, index)
    assert not reads_files(found) and list(map(tuple, found.collect())) == [("zzqx absent", 1, 0, None, None)]


def test_texts_are_searched_in_parts(spark, sf):
    logs, index = logs_table(spark, sf), jobs.build_message_index(spark, sf)
    texts = ["", "e", "er", "the", "THE", "declined", "\n", "%", "100"]
    requests = spark.createDataFrame([(str(i), NOW, {"q": text}) for i, text in enumerate(texts)], schema.REQUESTS)
    found = {r.text: r.logs for r in analysis.check_searched_texts(requests, logs, index, texts_at_once=2).collect()}
    messages = [r.message.lower() for r in logs.select("message").collect()]
    assert found == {text: sum(text.lower() in m for m in messages) for text in texts}


def test_archive_holds_each_log_once(spark, scratch, monkeypatch):
    store, archive = LogStore(spark, f"{scratch}/s"), LogStore(spark, f"{scratch}/a")
    rows = frame(spark, [(m * 1440, "info", "pump", str(m), {}) for m in (1, 40, 41)])
    store.import_tables(rows)
    expire, cutoff = LogStore.expire_before, NOW - dt.timedelta(days=30)

    def late_row_first(self, *args, **kwargs):
        monkeypatch.setattr(LogStore, "expire_before", expire)
        store.import_tables(rows.where("id = 2").withColumn("id", F.lit(9).cast("long")))
        return expire(self, *args, **kwargs)

    monkeypatch.setattr(LogStore, "expire_before", late_row_first)
    for _ in range(2):
        retention_jobs.archive_before(store, archive, cutoff)
        assert [r.id for r in store.logs().collect()] == [1] and sorted(r.id for r in archive.logs().collect()) == [2, 3, 9]


def test_erased_logs_leave_the_files(spark, scratch):
    store = LogStore(spark, scratch)
    store.import_tables(frame(spark, [(0, "info", "a", "x", {"user_id": "7"}), (0, "info", "a", "x", {"user_id": "7.0"}), (9999, "info", "a", "7", {})]))
    for _ in range(2):
        assert store.erase(F.try_element_at("attributes", F.lit("user_id")) == "7") == []
        assert sorted(r.id for r in store.logs().collect()) == [2, 3]
    ids = [i for f in Path(scratch, "logs").rglob("part-*.parquet") for i in pq.ParquetFile(f).read(["id"])["id"].to_pylist()]
    assert sorted(ids) == [2, 3]


def test_alarms_rise_at_five_errors_and_clear_after_an_hour():
    watch = alarms.BurstWatch(5, 10, 60)
    changes = [c for at, n in [(0, 2), (9, 1), (10, 2), (11, 2), (70, 1), (130, 5), (189, 1), (249, 1)] for c in watch.see(at, n)]
    assert changes == [(11, 5, None), (11, 5, 130), (130, 5, None), (130, 5, 249)]
    with pytest.raises(ValueError):
        alarms.BurstWatch(5, 10, 9)


def test_a_restart_repeats_no_alarm(spark, scratch):
    def arrive(minute, *services):
        """A made-up request body with one error for each service."""
        logs = [{"timestamp": "2024-01-30T11:00:00Z", "level": "error", "service": s, "message": "x"} for s in services]
        spark.createDataFrame([(str(minute), NOW + minutes(minute), json.dumps({"logs": logs}))], schema.ENVELOPES).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/in")
        alarms.start_burst_alarms(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state").awaitTermination()
        found = spark.read.schema(alarms.ALARMS).parquet(f"{scratch}/out").count(), alarms.read_alarms(spark, f"{scratch}/out").collect()
        return found[0], {(r.service, r.raised_at - NOW.replace(tzinfo=None), r.errors, r.cleared_at and r.cleared_at - NOW.replace(tzinfo=None)) for r in found[1]}

    assert arrive(0, *"aaab") == (0, set())
    assert arrive(5, *"aab") == (1, {("a", minutes(5), 5, None)})
    assert arrive(64, "b") == (1, {("a", minutes(5), 5, None)})
    assert arrive(65, "b") == (2, {("a", minutes(5), 5, minutes(65))})
