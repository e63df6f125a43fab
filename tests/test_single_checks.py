"""Each check of an entry by itself, late entries and the JSON export, against plain Python."""

import datetime as dt
import json
from collections import Counter

import pytest

from loglens.plans import ingest_jobs, logs
from loglens.sources.tables import envelopes_table, logs_table
from loglens.streaming import jobs as stream_jobs
from tests.test_ingest_bruteforce import LEVELS, instant, parse_body, reason

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def entries(spark, sf):
    """(request, index) of every entry, with its value and when it arrived."""
    return {(r.request_id, i): (value, r.received_at.astimezone(UTC)) for r in envelopes_table(spark, sf).collect()
            for i, value in enumerate(parse_body(r.body) or [])}


def attributes_reason(entry):
    found = entry.get("attributes", {})
    if not isinstance(found, dict):
        return "Invalid attributes"
    return "Invalid attribute" if any(v is None or isinstance(v, (dict, list)) for v in found.values()) else None


def filled(entry, name):
    return isinstance(entry.get(name), str) and entry[name] != ""


CHECKS = [
    (ingest_jobs.validate_timestamp, lambda e: (instant(e.get("timestamp")) is not None,)),
    (ingest_jobs.validate_level, lambda e: (isinstance(e.get("level"), str) and e["level"] in LEVELS,)),
    (ingest_jobs.validate_required_text, lambda e: (filled(e, "service"), filled(e, "message"))),
    (ingest_jobs.validate_attributes, lambda e: (attributes_reason(e),)),
]


@pytest.mark.parametrize("job, check", CHECKS, ids=[job.__name__ for job, _ in CHECKS])
def test_check_of_objects(spark, sf, entries, job, check):
    found = {tuple(r[:2]): tuple(r[2:]) for r in job(spark, sf).collect()}
    assert found == {key: check(value) for key, (value, _) in entries.items() if isinstance(value, dict)}
    assert len(set(found.values())) > 1


def test_check_of_shape(spark, sf, entries):
    found = {tuple(r[:2]): r.passes for r in ingest_jobs.validate_entry_shape(spark, sf).collect()}
    assert found == {key: isinstance(value, dict) for key, (value, _) in entries.items()}


def test_check_of_future_times(spark, sf, entries):
    found = {tuple(r[:2]): (r.ts.astimezone(UTC), r.passes) for r in ingest_jobs.reject_future_logs(spark, sf).collect()}
    times = {key: (instant(value.get("timestamp")), at) for key, (value, at) in entries.items() if isinstance(value, dict)}
    assert found == {key: (ts.astimezone(UTC), ts <= at + dt.timedelta(minutes=5)) for key, (ts, at) in times.items() if ts}


def test_late_entries_count_in_their_own_minute(spark, sf, entries):
    counts, late = Counter(), Counter()
    for value, at in entries.values():
        if reason(value, at) is None:
            ts = instant(value["timestamp"]).astimezone(UTC)
            key = ts.replace(second=0, microsecond=0), value["service"], value["level"]
            counts[key] += 1
            late[key] += at > key[0] + dt.timedelta(minutes=2)
    found = stream_jobs.stream_late_logs(spark, sf).collect()
    assert {(r.bucket_start.astimezone(UTC), r.service, r.level): (r["count"], r.late) for r in found} == {k: (n, late[k]) for k, n in counts.items()}


def test_exported_objects_hold_every_log(spark, sf):
    found = {r.id: json.loads(r.json) for r in logs.export_logs_json(spark, sf).collect()}
    rows = logs_table(spark, sf).collect()
    assert len(found) == len(rows)
    for r in rows:
        at = r.timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        assert found[r.id] == {"id": r.id, "timestamp": at, "level": r.level, "service": r.service, "message": r.message, "attributes": r.attributes}
