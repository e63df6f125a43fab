"""Ingest validation, receipts, ids and the dead-letter routes.

All request bodies here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from loglens.operators import ingest
from loglens.plans.ingest import ingest_batch
from tests.conftest import NOW

BASE = {"level": "debug", "attributes": {"lens": "f/2.8", "frames": 12.5, "flash": False}, "message": "shutter opened",
        "timestamp": "2024-01-30T08:15:42.007+02:00", "service": "darkroom"}


def envelopes(spark, bodies, now=NOW):
    rows = [(f"r{i}", now, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")


def reasons(spark, entries):
    env = envelopes(spark, [{"logs": entries}])
    return [r["reason"] for r in ingest.split_valid_rejected(env).orderBy("index").collect()]


def with_(**kw):
    e = dict(BASE)
    for k, v in kw.items():
        if v is ...:
            e.pop(k)
        else:
            e[k] = v
    return e


#: What to change in a valid entry, and the reason that then is given.
CASES = [
    ({"attributes": {"iso": [100]}}, "Invalid attribute"),
    ({"attributes": {"iso": {}}}, "Invalid attribute"),
    ({"attributes": {"iso": None}}, "Invalid attribute"),
    ({"attributes": "none"}, "Invalid attributes"),
    ({"attributes": None}, "Invalid attributes"),
    ({"attributes": {"": "no name", "x.y": 0}}, None),
    ({"attributes": ...}, None),
    ({"message": ...}, "Invalid message"),
    ({"message": "", "attributes": []}, "Invalid message"),
    ({"message": "\t"}, None),
    ({"service": ..., "message": ...}, "Invalid service"),
    ({"service": 12}, "Invalid service"),
    ({"level": "Debug", "service": ""}, "Invalid level"),
    ({"level": ...}, "Invalid level"),
    ({"level": "error"}, None),
    ({"timestamp": "2024-01-31T12:05:00+00:00"}, None),
    ({"timestamp": "2024-01-31T14:05:00.001+02:00", "level": "none"}, "Timestamp is too far in the future"),
    ({"timestamp": "31 January", "level": "none"}, "Invalid timestamp"),
    ({"timestamp": "2024-01-30T08:15:42"}, "Invalid timestamp"),
    ({"timestamp": "2024-01-30T08:15:42.00071Z"}, "Invalid timestamp"),
    ({"timestamp": ...}, "Invalid timestamp"),
]


def test_first_failure_is_the_reason(spark):
    entries = [with_(**change) for change, _ in CASES]
    assert reasons(spark, [*entries, "text", None, 0.5]) == [reason for _, reason in CASES] + ["Invalid log"] * 3


def test_bad_bodies_are_quarantined(spark):
    env = envelopes(spark, ["{}", '{"logs": "x"}', "{not json", "", '{"logs": []} trailing',
                            '{"logs": [1]}]', "[1]", '{"logs": []}', '  {"logs": [3]}  '])
    bad = sorted(r["request_id"] for r in ingest.quarantine_bad_batches(env).collect())
    assert bad == ["r0", "r1", "r2", "r3", "r4", "r5", "r6"]


def test_receipts(spark):
    env = envelopes(spark, [{"logs": [BASE, with_(level="loud")]},
                            {"logs": [with_(level="loud")]}, {"logs": []}, "{}"])
    got = {r["request_id"]: r for r in ingest.receipts_of(
        ingest.validated_entries(env, keep_empty=True)).collect()}
    assert (got["r0"]["ok"], got["r0"]["accepted"]) == (True, 1)
    assert [tuple(x) for x in got["r0"]["rejected"]] == [(1, "Invalid level")]
    assert (got["r1"]["ok"], got["r1"]["accepted"]) == (False, 0)
    assert (got["r2"]["ok"], got["r2"]["accepted"], got["r2"]["rejected"]) == (False, 0, [])
    assert (got["r3"]["ok"], got["r3"]["error"], got["r3"]["accepted"]) == (False, "Invalid request body", None)


def test_attribute_text_follows_javascript(spark):
    body = ('{"logs":[{"timestamp":"2024-01-31T12:00:00Z","level":"info","service":"s","message":"m",'
            '"attributes":{"a":1e3,"b":1e21,"c":-0.0,"d":12345678901234567890,"e":1.50,"g":2.5e-8,'
            '"h":3.0,"i":true,"j":"Z","k":1,"k":2}}]}')
    row = ingest.normalize_logs(envelopes(spark, [body])).first()
    assert row["attributes"] == {"a": "1000", "b": "1e+21", "c": "0", "d": "12345678901234567000",
                                 "e": "1.5", "g": "2.5e-8", "h": "3", "i": "true", "j": "Z", "k": "2"}


def test_offsets_become_utc_instants(spark):
    e = with_(timestamp="2024-01-31T13:00:00.5+01:00")
    row = ingest.normalize_logs(envelopes(spark, [{"logs": [e]}])).first()
    assert row["timestamp"].astimezone(dt.timezone.utc) == dt.datetime(
        2024, 1, 31, 12, 0, 0, 500000, tzinfo=dt.timezone.utc)


def test_ids_are_dense_ascending_and_stable(spark):
    bodies = []
    for i in range(30):
        entries = [with_(message=f"m{i}-{j}") for j in range(5)] + [with_(level="bad")]
        bodies.append({"logs": entries})
    rows = [(f"req-{i:03d}", NOW - dt.timedelta(seconds=i % 7), json.dumps(b)) for i, b in enumerate(bodies)]
    env = spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")
    first = ingest_batch(env, base_id=1000, partitions=4)
    got = first.accepted.select("request_id", "index", "id").collect()
    again = {(r["request_id"], r["index"]): r["id"] for r in
             ingest_batch(env, base_id=1000, partitions=3).accepted.collect()}
    arrival = {r[0]: r[1] for r in rows}
    ordered = sorted(got, key=lambda r: (arrival[r["request_id"]], r["request_id"], r["index"]))
    assert [r["id"] for r in ordered] == list(range(1001, 1001 + 150))
    assert first.max_id == 1150
    assert all(again[(r["request_id"], r["index"])] == r["id"] for r in got)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_accepted_plus_rejected_is_entries(spark, data_root, table):
    from loglens.sources.tables import envelopes_table

    env = envelopes_table(spark, f"{data_root}/{table}")
    v = ingest.validated_entries(env).groupBy(F.col("reason").isNull().alias("ok")).count().collect()
    total = ingest.explode_entries(ingest.parse_envelopes(env)).count()
    assert sum(r["count"] for r in v) == total
