"""Ingest: request bodies -> entries -> first validation failure -> stored shape.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON types
apart (a string "5" from the number 5, null from an absent field), so every
check is a built-in expression and the whole path runs without Python.
Validation is one ``when`` chain: the checks run in a fixed order and the
first failure is the only reason reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import schema
from loglens.functions.json import as_object, field, is_json_string, js_number_text
from loglens.functions.time import floor_minute, parse_instant

# A JSON parser reads one value and ignores what follows it, but a body with
# anything but white space after its value is malformed. Each body is parsed
# as the array [body, END]; only a body that is exactly one value makes that
# a two-element array ending in END.
_END = "\\u0001end-of-body\\u0001"
_END_VALUE = "\u0001end-of-body\u0001"


def parse_body(body: Column) -> Column:
    """The body's JSON value as VARIANT, or null when it is not exactly one
    JSON value (white space around it allowed)."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"' + _END + '"]')))
    ok = (F.try_variant_get(wrapped, "$[2]", "variant").isNull()
          & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_VALUE)))
    return F.when(F.coalesce(ok, F.lit(False)), F.try_variant_get(wrapped, "$[0]", "variant"))


def logs_array(doc: Column) -> Column:
    """The 'logs' member when the document is an object holding an array."""
    return F.when(F.schema_of_variant(doc).startswith("OBJECT"),
                  F.try_variant_get(doc, "$.logs", "array<variant>"))


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``entries`` (array<variant>; null when the body is quarantined)."""
    return envelopes.withColumn("entries", logs_array(parse_body(F.col("body"))))


def quarantine_bad_batches(envelopes: DataFrame) -> DataFrame:
    """Bodies that are not a JSON object holding a logs array."""
    return parse_envelopes(envelopes).where(F.col("entries").isNull()).select(
        "request_id", "received_at", "body", F.lit(schema.INVALID_BODY).alias("reason"))


def explode_entries(parsed: DataFrame, keep_empty: bool = False, with_raw: bool = False) -> DataFrame:
    """One row per element of each logs array with its zero-based index.

    With ``keep_empty`` a body with no entries (quarantined or an empty
    array) keeps one row with null index, so per-request reports see it.
    With ``with_raw`` each row also gets ``raw``, the element's JSON text
    from a string-typed parse of the body, made once per body and zipped
    with the entries before exploding (see ``with_entry_text``).
    """
    gen = F.posexplode_outer if keep_empty else F.posexplode
    cols = [c for c in parsed.columns if c not in ("entries", "_raw")]
    if not with_raw:
        return parsed.select(*cols, gen("entries").alias("index", "entry")).withColumn(
            "index", F.col("index").cast("int"))
    raw = F.from_json(F.col("body"), "struct<logs: array<string>>").getField("logs")
    aligned = F.when(F.col("entries").isNotNull() & (F.size(raw) == F.size("entries")), raw) \
        .otherwise(F.array_repeat(F.lit(None).cast("string"), F.coalesce(F.size("entries"), F.lit(0))))
    staged = parsed.withColumn("_raw", aligned)
    zipped = F.when(F.col("entries").isNotNull(), F.arrays_zip(F.col("entries"), F.col("_raw")))
    out = staged.select(*cols, gen(zipped).alias("index", "_pair"))
    return out.select(*cols, F.col("index").cast("int").alias("index"),
                      F.col("_pair").getField("entries").alias("entry"),
                      F.col("_pair").getField("_raw").alias("raw"))


_SCALAR_TYPES = ("STRING", "BOOLEAN", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_scalar_type(t: Column) -> Column:
    return F.coalesce(t.isin(*_SCALAR_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def with_entry_columns(rows: DataFrame) -> DataFrame:
    """Add the entry's members and their checks as columns.

    Each value is computed once in its own projection (an object is cast to
    a map once, each member's JSON type is taken once), and later steps only
    read columns; Catalyst keeps the projections apart because the costly
    expressions are referenced more than once.

    Added: ``_obj`` (the entry as map<string,variant>, null when not an
    object), ``_ts`` (its instant or null), ``_level``, ``_service``,
    ``_message`` (member text when the member is a JSON string, else null),
    ``_attrs`` (map of key -> struct(t = JSON type, v = value) when
    ``attributes`` is an object) and ``_attrs_given`` (member present).
    """
    staged = rows.withColumn("_obj", as_object(F.col("entry")))
    members = ["timestamp", "level", "service", "message", "attributes"]
    staged = staged.select("*", *[field(F.col("_obj"), m).alias(f"_v_{m}") for m in members])
    texts = [F.when(is_json_string(F.col(f"_v_{m}")), F.try_variant_get(F.col(f"_v_{m}"), "$", "string"))
             .alias(f"_t_{m}") for m in members[:4]]
    attrs_obj = as_object(F.col("_v_attributes"))
    staged = staged.select(
        "*", *texts,
        F.col("_v_attributes").isNotNull().alias("_attrs_given"),
        F.transform_values(attrs_obj, lambda k, v: F.struct(F.schema_of_variant(v).alias("t"), v.alias("v")))
        .alias("_attrs"),
    )
    staged = staged.withColumn("_ts", parse_instant(F.col("_t_timestamp")))
    return staged.drop(*[f"_v_{m}" for m in members])


def is_object_check() -> Column:
    return F.col("_obj").isNotNull()


def timestamp_check() -> Column:
    return F.col("_ts").isNotNull()


def future_check(ts: Column, received_at: Column) -> Column:
    """True when ``ts`` is at most five minutes after ``received_at``."""
    return F.unix_micros(ts) <= F.unix_micros(received_at) + F.lit(schema.MAX_FUTURE_MS * 1000)


def level_check() -> Column:
    return F.coalesce(F.col("_t_level").isin(*schema.LEVELS), F.lit(False))


def non_empty_text_check(member: str) -> Column:
    return F.coalesce(F.length(F.col(f"_t_{member}")) > 0, F.lit(False))


def attributes_reason() -> Column:
    """Null, 'Invalid attributes' (present but not an object) or 'Invalid
    attribute' (some value is null, an object or an array)."""
    bad_value = F.exists(F.map_values(F.col("_attrs")), lambda s: ~_is_scalar_type(s.getField("t")))
    return (
        F.when(~F.col("_attrs_given"), F.lit(None).cast("string"))
        .when(F.col("_attrs").isNull(), F.lit(schema.INVALID_ATTRIBUTES))
        .when(bad_value, F.lit(schema.INVALID_ATTRIBUTE))
    )


def rejection_reason(received_at: Column) -> Column:
    """The first failing check of one entry, or null when it is valid
    (over the columns of ``with_entry_columns``)."""
    return (
        F.when(~is_object_check(), F.lit(schema.INVALID_LOG))
        .when(~timestamp_check(), F.lit(schema.INVALID_TIMESTAMP))
        .when(~future_check(F.col("_ts"), received_at), F.lit(schema.FUTURE_TIMESTAMP))
        .when(~level_check(), F.lit(schema.INVALID_LEVEL))
        .when(~non_empty_text_check("service"), F.lit(schema.INVALID_SERVICE))
        .when(~non_empty_text_check("message"), F.lit(schema.INVALID_MESSAGE))
        .otherwise(attributes_reason())
    )


def stored_attributes() -> Column:
    """The attribute object as a string map; empty when absent."""
    as_text = F.transform_values(F.col("_attrs"), lambda k, s: typed_attribute_text(s))
    return F.coalesce(as_text, F.create_map().cast("map<string,string>"))


def typed_attribute_text(s: Column) -> Column:
    """Stored text of an attribute value given as struct(t = type, v = value)."""
    t, v = s.getField("t"), s.getField("v")
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("true"))
              .otherwise(F.lit("false")))
        .when(_is_scalar_type(t), js_number_text(F.try_variant_get(v, "$", "double")))
    )


def validated_entries(envelopes: DataFrame, keep_empty: bool = False,
                      keep_body: bool = False, with_raw: bool = False) -> DataFrame:
    """Every entry with its ``reason`` and, when valid, its stored columns.

    Columns: request_id, received_at, index, quarantined, body (the body of
    quarantined requests, or every body with ``keep_body``), reason, entry,
    timestamp, level, service, message, attributes.
    """
    parsed = parse_envelopes(envelopes).withColumn("quarantined", F.col("entries").isNull())
    rows = with_entry_columns(explode_entries(parsed, keep_empty, with_raw))
    reason = F.when(F.col("entry").isNotNull(), rejection_reason(F.col("received_at")))
    rows = rows.withColumn("reason", reason)
    valid = F.col("reason").isNull() & F.col("index").isNotNull()
    return rows.select(
        "request_id", "received_at", "index", "quarantined",
        (F.col("body") if keep_body else F.when(F.col("quarantined"), F.col("body"))).alias("body"),
        "reason", "entry", *(["raw"] if with_raw else []),
        F.when(valid, F.col("_ts")).alias("timestamp"),
        F.when(valid, F.col("_t_level")).alias("level"),
        F.when(valid, F.col("_t_service")).alias("service"),
        F.when(valid, F.col("_t_message")).alias("message"),
        F.when(valid, stored_attributes()).alias("attributes"),
    )


def with_entry_text(entries: DataFrame) -> DataFrame:
    """Add ``entry_text``, the entry's JSON text, keeping number text.

    VARIANT normalises numbers (3.0 becomes 3), so numbers, booleans,
    objects and arrays take their text from a string-typed parse of the same
    body (``raw``, from ``explode_entries(..., with_raw=True)``); strings and
    null are rendered from the VARIANT.
    """
    e = F.col("entry")
    kind = F.schema_of_variant(e)
    text = (
        F.when(e.isNull(), F.lit(None).cast("string"))
        .when(kind == "STRING", F.to_json(e))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.col("raw"))
    )
    return entries.withColumn("entry_text", text).drop("raw")


def split_valid_rejected(envelopes: DataFrame) -> DataFrame:
    """request_id, index and the entry's first failure (null when valid)."""
    return validated_entries(envelopes).select("request_id", "index", "reason")


def normalize_logs(envelopes: DataFrame) -> DataFrame:
    """Valid entries in the stored shape, keyed by request_id and index."""
    return validated_entries(envelopes).where(F.col("reason").isNull()).select(
        "request_id", "index", "timestamp", "level", "service", "message", "attributes")


def minute_counts_of(rows: DataFrame) -> DataFrame:
    """(bucket_start, service, level, count) of a set of log rows."""
    return rows.groupBy(floor_minute(F.col("timestamp")).alias("bucket_start"), "service", "level") \
        .agg(F.count(F.lit(1)).alias("count"))


def receipts_of(entries: DataFrame) -> DataFrame:
    """One receipt per request from ``validated_entries(..., keep_empty=True)``.

    Rows of one request are adjacent in the input, so the partial aggregate
    in each task already folds a request to one row before the shuffle.
    """
    rejected = F.when(F.col("reason").isNotNull(),
                      F.struct(F.col("index").alias("index"), F.col("reason").alias("reason")))
    agg = entries.groupBy("request_id").agg(
        F.max(F.col("quarantined").cast("int")).alias("_q"),
        F.count_if(F.col("index").isNotNull() & F.col("reason").isNull()).alias("_accepted"),
        F.sort_array(F.collect_list(rejected)).alias("_rejected"),
    )
    quarantined = F.col("_q") == 1
    return agg.select(
        "request_id",
        F.when(quarantined, F.lit(False)).otherwise(F.col("_accepted") >= 1).alias("ok"),
        F.when(~quarantined, F.col("_accepted").cast("long")).alias("accepted"),
        F.when(~quarantined, F.col("_rejected")).cast(
            "array<struct<index:int,reason:string>>").alias("rejected"),
        F.when(quarantined, F.lit(schema.INVALID_BODY)).alias("error"),
    )
