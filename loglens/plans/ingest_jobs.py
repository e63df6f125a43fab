"""Jobs over raw request bodies: parsing, each validation check, the
normalised shape, ids, receipts and the full ingest into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schema
from loglens.operators import ingest
from loglens.plans.ingest import ingest_batch, ingest_into_store
from loglens.session import new_work_dir
from loglens.sources.store import LogStore, attached_store
from loglens.sources.tables import envelopes_table, logs_table


def _entries(spark: SparkSession, tables_dir: str, with_raw: bool = False) -> DataFrame:
    return ingest.explode_entries(ingest.parse_envelopes(envelopes_table(spark, tables_dir)),
                                  with_raw=with_raw)


def read_log_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logs-array element with its index and JSON text."""
    rows = ingest.with_entry_text(_entries(spark, tables_dir, with_raw=True))
    return rows.select("request_id", "received_at", "index", F.col("entry_text").alias("entry"))


def quarantine_bad_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bodies that are not an object with a logs array, written to a
    dead-letter table (``out_dir`` or a fresh folder) and read back."""
    bad = ingest.quarantine_bad_batches(envelopes_table(spark, tables_dir))
    out = out_dir or new_work_dir(spark, "quarantine")
    bad.write.parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


def split_valid_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.split_valid_rejected(envelopes_table(spark, tables_dir))


def normalize_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_logs(envelopes_table(spark, tables_dir))


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that are JSON objects, with their member columns."""
    return ingest.with_entry_columns(_entries(spark, tables_dir)).where(ingest.is_object_check())


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp texts of object entries and their UTC instants (or null)."""
    rows = _objects(spark, tables_dir).where(F.col("_t_timestamp").isNotNull())
    return rows.select("request_id", "index", F.col("_t_timestamp").alias("text"), F.col("_ts").alias("ts"))


def stringify_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attribute key of object entries with its stored text."""
    rows = _objects(spark, tables_dir).select("request_id", "index", F.explode("_attrs").alias("key", "s"))
    return rows.select("request_id", "index", "key", ingest.typed_attribute_text(F.col("s")).alias("value"))


def validate_entry_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.with_entry_columns(_entries(spark, tables_dir)).select(
        "request_id", "index", ingest.is_object_check().alias("passes"))


def validate_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _objects(spark, tables_dir).select("request_id", "index", ingest.timestamp_check().alias("passes"))


def reject_future_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _objects(spark, tables_dir).where(ingest.timestamp_check())
    return rows.select("request_id", "index", F.col("_ts").alias("ts"),
                       ingest.future_check(F.col("_ts"), F.col("received_at")).alias("passes"))


def validate_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _objects(spark, tables_dir).select("request_id", "index", ingest.level_check().alias("passes"))


def validate_required_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _objects(spark, tables_dir).select(
        "request_id", "index",
        ingest.non_empty_text_check("service").alias("service_ok"),
        ingest.non_empty_text_check("message").alias("message_ok"))


def validate_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _objects(spark, tables_dir).select("request_id", "index", ingest.attributes_reason().alias("reason"))


def ingest_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = ingest.validated_entries(envelopes_table(spark, tables_dir), keep_empty=True)
    return ingest.receipts_of(entries)


def rejection_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turned-away bodies and entries per reason text."""
    entries = ingest.validated_entries(envelopes_table(spark, tables_dir), keep_empty=True)
    reason = F.when(F.col("quarantined"), F.lit(schema.INVALID_BODY)).otherwise(F.col("reason"))
    return entries.where(reason.isNotNull()).groupBy(reason.alias("reason")) \
        .agg(F.count(F.lit(1)).alias("count"))


def assign_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for accepted entries above every stored id, in arrival order."""
    base = logs_table(spark, tables_dir).agg(F.max("id")).first()[0] or 0
    result = ingest_batch(envelopes_table(spark, tables_dir), base)
    return result.accepted.select("request_id", "index", "id")


def ingest_log_batches(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       batch_name: str | None = None) -> DataFrame:
    """Ingest every envelope into a store that starts from the stored
    tables; returns the accepted rows (request_id, index, id and the five
    stored columns).

    The batch is known by ``batch_name`` (default: the envelope table's
    path). Running it again on the same store, after a stop at any point,
    skips a finished batch and redoes an unfinished one, whose half-written
    rows are never read, so every table ends as after one run."""
    store = attached_store(spark, tables_dir, store_dir)
    name = batch_name or f"{tables_dir.rstrip('/')}/log_envelopes.parquet"
    result = ingest_into_store(store, envelopes_table(spark, tables_dir), batch=name)
    rows = result.accepted if result is not None else store.accepted(name)
    return rows.select(*ACCEPTED.names)


ACCEPTED = schema.T.StructType([
    schema.T.StructField("request_id", schema.T.StringType()),
    schema.T.StructField("index", schema.T.IntegerType()),
    *schema.LOGS.fields,
])


def append_logs(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored log table after appending the envelopes' accepted entries."""
    store = attached_store(spark, tables_dir, store_dir)
    ingest_log_batches(spark, tables_dir, store.root)
    return store.logs()


def append_logs_with_rollup(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The merged minute rollup after the batch's counts were committed."""
    from loglens.operators.rollup import merge_minute_rollup

    store = attached_store(spark, tables_dir, store_dir)
    ingest_log_batches(spark, tables_dir, store.root)
    return merge_minute_rollup(store.minute_counts())


def reconcile_accepted_visible(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest every envelope into an empty store and check the laws
    accepted = visible = counted and accepted + rejected = entries."""
    store = LogStore(spark, store_dir or new_work_dir(spark, "store"))
    envelopes = envelopes_table(spark, tables_dir)
    ingest_into_store(store, envelopes)
    receipts = store.report("receipts", schema.T.StructType([
        schema.T.StructField("request_id", schema.T.StringType()),
        schema.T.StructField("accepted", schema.T.LongType())]))
    rejections = store.report("rejections", schema.T.StructType([
        schema.T.StructField("request_id", schema.T.StringType())]))
    quarantine = store.report("quarantine", schema.T.StructType([
        schema.T.StructField("request_id", schema.T.StringType())]))
    entries = _entries(spark, tables_dir)
    # Seven scalar totals, each one small aggregate job.
    totals = {
        "envelopes": envelopes.count(),
        "quarantined": quarantine.count(),
        "entries": entries.count(),
        "accepted": receipts.agg(F.sum("accepted")).first()[0] or 0,
        "rejected": rejections.count(),
        "visible": store.logs().count(),
        "counted": store.minute_counts().agg(F.sum("count")).first()[0] or 0,
    }
    fields = ["envelopes", "quarantined", "entries", "accepted", "rejected", "visible", "counted"]
    return spark.createDataFrame([tuple(int(totals[f]) for f in fields)],
                                 ", ".join(f"{f} bigint" for f in fields))
