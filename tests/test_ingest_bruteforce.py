"""Ingest checked against a plain-Python validator over the stored request
bodies: every body's fate, every entry's reason, and the stored shape of
every valid entry."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from loglens.operators import ingest
from loglens.plans import ingest_jobs
from loglens.sources.tables import envelopes_table

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})\Z", re.ASCII)
LEVELS = {"debug", "info", "warn", "error"}


def parse_body(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("logs"), list):
        return None
    return doc["logs"]


def instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def js_text(x):
    """JavaScript's String(number) for a finite double."""
    if x == 0:
        return "0"
    text = repr(abs(float(x)))  # shortest digits that read back exactly
    digits, _, exp = text.partition("e")
    exp = exp or "0"
    int_part, _, frac = digits.partition(".")
    raw = int_part + frac
    stripped = raw.lstrip("0")
    n = len(int_part) + int(exp) - (len(raw) - len(stripped))
    d = stripped.rstrip("0")
    k = len(d)
    sign = "-" if x < 0 else ""
    if k <= n <= 21:
        return sign + d + "0" * (n - k)
    if 0 < n <= 21:
        return sign + d[:n] + "." + d[n:]
    if -6 < n <= 0:
        return sign + "0." + "0" * (-n) + d
    e = n - 1
    mant = d if k == 1 else d[0] + "." + d[1:]
    return f"{sign}{mant}e{'+' if e >= 0 else '-'}{abs(e)}"


def attr_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)) and not (isinstance(v, float) and math.isinf(v)):
        return js_text(float(v))
    return None


def reason(e, received_at):
    if not isinstance(e, dict):
        return "Invalid log"
    ts = instant(e.get("timestamp"))
    if ts is None:
        return "Invalid timestamp"
    if ts > received_at + dt.timedelta(milliseconds=300_000):
        return "Timestamp is too far in the future"
    if not isinstance(e.get("level"), str) or e["level"] not in LEVELS:
        return "Invalid level"
    for name, why in (("service", "Invalid service"), ("message", "Invalid message")):
        if not isinstance(e.get(name), str) or not e[name]:
            return why
    if "attributes" in e:
        a = e["attributes"]
        if not isinstance(a, dict):
            return "Invalid attributes"
        if any(v is None or isinstance(v, (dict, list)) for v in a.values()):
            return "Invalid attribute"
    return None


@pytest.fixture(scope="module")
def expected(data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "log_envelopes.parquet")).to_pylist()
    bad, reasons, stored = set(), {}, {}
    for row in table:
        received = row["received_at"].replace(tzinfo=dt.timezone.utc) if row["received_at"].tzinfo is None \
            else row["received_at"]
        entries = parse_body(row["body"])
        if entries is None:
            bad.add(row["request_id"])
            continue
        for i, e in enumerate(entries):
            r = reason(e, received)
            reasons[(row["request_id"], i)] = r
            if r is None:
                stored[(row["request_id"], i)] = (
                    instant(e["timestamp"]), e["level"], e["service"], e["message"],
                    {k: attr_text(v) for k, v in (e.get("attributes") or {}).items()})
    return bad, reasons, stored


def test_quarantine_matches(spark, sf, expected):
    got = {r["request_id"] for r in ingest.quarantine_bad_batches(envelopes_table(spark, sf)).collect()}
    assert got == expected[0]


def test_reasons_match(spark, sf, expected):
    got = {(r["request_id"], r["index"]): r["reason"]
           for r in ingest_jobs.split_valid_rejected(spark, sf).collect()}
    assert got == expected[1]


def test_stored_shape_matches(spark, sf, expected):
    got = {(r["request_id"], r["index"]): (r["timestamp"], r["level"], r["service"], r["message"],
                                           dict(r["attributes"]))
           for r in ingest_jobs.normalize_logs(spark, sf).collect()}
    assert set(got) == set(expected[2])
    for key, want in expected[2].items():
        have = got[key]
        assert have[0].astimezone(dt.timezone.utc) == want[0].astimezone(dt.timezone.utc), key
        assert have[1:] == want[1:], key


def _typed(v):
    """A JSON value with its number kind kept: 3 and 3.0 differ."""
    if isinstance(v, dict):
        return ("object", tuple(sorted((k, _typed(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("array", tuple(_typed(x) for x in v))
    return (type(v).__name__, v)


def test_entry_text_matches(spark, sf, data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "log_envelopes.parquet")).to_pylist()
    want = {}
    for row in table:
        entries = parse_body(row["body"])
        for i, e in enumerate(entries or []):
            want[(row["request_id"], i)] = _typed(e)
    got = {(r["request_id"], r["index"]): _typed(json.loads(r["entry"]))
           for r in ingest_jobs.read_log_batches(spark, sf).collect()}
    assert got == want
