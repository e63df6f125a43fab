"""Table schemas and the fixed vocabularies of the log service."""

from __future__ import annotations

from pyspark.sql import types as T

# The four log levels, exactly as stored and accepted (case-sensitive).
LEVELS = ("debug", "info", "warn", "error")

# Histogram bucket names and their widths in milliseconds.
BUCKET_WIDTHS_MS = {"1m": 60_000, "5m": 300_000, "1h": 3_600_000, "1d": 86_400_000}

# Columns a histogram may be split by.
GROUP_BY_COLUMNS = ("service", "level")

# How far ahead of the request's arrival an entry may be stamped.
MAX_FUTURE_MS = 300_000

# Largest search page and the default page size.
MAX_LIMIT = 1000
DEFAULT_LIMIT = 100

# Largest cursor id (the largest integer a JSON number holds exactly).
MAX_CURSOR_ID = 2**53 - 1

# Default retention age in days and rows removed per retention round.
DEFAULT_RETENTION_DAYS = 30
RETENTION_BATCH_SIZE = 5000

# Rejection reasons for entries and bodies, in the order the checks run.
INVALID_BODY = "Invalid request body"
INVALID_LOG = "Invalid log"
INVALID_TIMESTAMP = "Invalid timestamp"
FUTURE_TIMESTAMP = "Timestamp is too far in the future"
INVALID_LEVEL = "Invalid level"
INVALID_SERVICE = "Invalid service"
INVALID_MESSAGE = "Invalid message"
INVALID_ATTRIBUTES = "Invalid attributes"
INVALID_ATTRIBUTE = "Invalid attribute"

# Argument errors of the search and histogram requests.
INVALID_SINCE = "Invalid since"
INVALID_UNTIL = "Invalid until"
REVERSED_RANGE = "until cannot be earlier than since"
INVALID_LIMIT = "Invalid limit"
INVALID_CURSOR = "Invalid cursor"
SINCE_REQUIRED = "since is required"
UNTIL_REQUIRED = "until is required"
INVALID_BUCKET = "Invalid bucket"
INVALID_GROUP_BY = "Invalid group_by"
NO_PAGING_IN_AGGREGATE = "limit and cursor are not supported for aggregation"
INVALID_RETENTION_DAYS = "RETENTION_DAYS must be a positive integer"

LOG_COLUMNS = ("id", "timestamp", "level", "service", "message", "attributes")

LOGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("level", T.StringType(), False),
    T.StructField("service", T.StringType(), False),
    T.StructField("message", T.StringType(), False),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType()), False),
])

MINUTE_COUNTS = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("bucket_start", T.TimestampType(), False),
    T.StructField("service", T.StringType(), False),
    T.StructField("level", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
])

ROLLUP = T.StructType([f for f in MINUTE_COUNTS.fields if f.name != "batch_id"])

ENVELOPES = T.StructType([
    T.StructField("request_id", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("params", T.MapType(T.StringType(), T.StringType()), False),
])

BUCKETS = T.StructType([
    T.StructField("start", T.TimestampType()),
    T.StructField("group", T.StringType()),
    T.StructField("count", T.LongType()),
])

REJECTION = T.StructType([
    T.StructField("index", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def bucket_width_ms(bucket: str) -> int:
    """Width of a named bucket, refusing anything but the four names."""
    if bucket not in BUCKET_WIDTHS_MS:
        raise ValueError(INVALID_BUCKET)
    return BUCKET_WIDTHS_MS[bucket]
