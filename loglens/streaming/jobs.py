"""Continuous ingest: request bodies arrive as a stream and each micro-batch
is validated and committed to a log store exactly like a batch ingest.

The stream's own checkpoint records which input each micro-batch read, and the
store knows a micro-batch by that checkpoint and its number. A restart replays
an unfinished micro-batch with the same input; if its commit is already in,
the replay does nothing: no batch is lost or counted twice.

The minute counts need no streaming state: each micro-batch writes its own
counts and readers add them up per key. That keeps every late entry, however
old, in its own minute -- a watermark would drop rows that arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import schema
from loglens.operators.retention import retention_cutoff
from loglens.operators.rollup import merge_minute_rollup
from loglens.plans.ingest import ingest_into_store
from loglens.plans.ingest_jobs import ACCEPTED
from loglens.session import new_work_dir, prepare_session
from loglens.sources.store import LogStore

RECEIPTS = schema.T.StructType([
    schema.T.StructField("request_id", schema.T.StringType()),
    schema.T.StructField("ok", schema.T.BooleanType()),
    schema.T.StructField("accepted", schema.T.LongType()),
    schema.T.StructField("rejected", schema.T.ArrayType(schema.REJECTION)),
    schema.T.StructField("error", schema.T.StringType()),
])
REJECTIONS = schema.T.StructType([
    schema.T.StructField("request_id", schema.T.StringType()),
    schema.T.StructField("index", schema.T.IntegerType()),
    schema.T.StructField("reason", schema.T.StringType()),
    schema.T.StructField("entry", schema.T.StringType()),
])
QUARANTINE = schema.T.StructType([
    schema.T.StructField("request_id", schema.T.StringType()),
    schema.T.StructField("received_at", schema.T.TimestampType()),
    schema.T.StructField("body", schema.T.StringType()),
    schema.T.StructField("reason", schema.T.StringType()),
])


def start_ingest_stream(spark: SparkSession, envelopes_path: str, store: LogStore,
                        checkpoint_dir: str, available_now: bool = True,
                        processing_time: str = "10 seconds", max_files_per_trigger: int | None = None):
    """Start the ingest stream from Parquet envelope files into ``store``."""
    prepare_session(spark)
    stream = checkpoint_dir.rstrip("/")

    def commit(batch: DataFrame, epoch_id: int) -> None:
        # The checkpoint and the micro-batch name the work, whatever else commits meanwhile.
        ingest_into_store(store, batch, batch=f"{stream}#{epoch_id}")

    reader = spark.readStream.schema(schema.ENVELOPES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(envelopes_path).writeStream.foreachBatch(commit)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def run_ingest_stream(spark: SparkSession, envelopes_path: str, store_dir: str | None = None,
                      attach_tables_dir: str | None = None) -> LogStore:
    """Process every envelope file available now and stop."""
    store = LogStore(spark, store_dir or new_work_dir(spark, "stream-store"))
    if attach_tables_dir and store.state().latest < 0:
        base = attach_tables_dir.rstrip("/")
        store.attach(f"{base}/log_records.parquet", f"{base}/minute_counts.parquet")
    query = start_ingest_stream(spark, envelopes_path, store, f"{store.root}/_stream_checkpoint")
    query.awaitTermination()
    return store


def ingest_beside_retention(spark: SparkSession, envelopes_path: str, store: LogStore, checkpoint_dir: str,
                            now, days: int = schema.DEFAULT_RETENTION_DAYS, every_seconds: int = 60,
                            max_files_per_trigger: int | None = None) -> None:
    """Ingest every envelope file available now while retention runs on the
    same store, then run retention once more.

    Retention hides rows stored by then, so an old entry that is accepted
    later stays until the next run. Either side may be stopped and started
    again: finished micro-batches are known, and retention can be repeated.
    """
    cutoff = retention_cutoff(now, days)
    query = start_ingest_stream(spark, envelopes_path, store, checkpoint_dir,
                                max_files_per_trigger=max_files_per_trigger)
    try:
        store.expire_before(cutoff)
        while not query.awaitTermination(every_seconds):
            store.expire_before(cutoff)
    finally:
        query.stop()
    store.expire_before(cutoff)


def _envelopes_path(tables_dir: str) -> str:
    # A file stream source watches a folder or a glob; the glob admits both
    # a single Parquet file and a folder of files under that name.
    return f"{tables_dir.rstrip('/')}/log_envelopes.parquet*"


def stream_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream every envelope into a store that starts from the stored tables;
    returns the accepted rows with their new ids."""
    store = run_ingest_stream(spark, _envelopes_path(tables_dir), store_dir, tables_dir)
    return store.accepted().select(*ACCEPTED.names)


def stream_minute_rollup(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Running minute counts of the stream: one total per key."""
    store = run_ingest_stream(spark, _envelopes_path(tables_dir), store_dir)
    return merge_minute_rollup(store.minute_counts())


def stream_late_logs(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Minute counts of the stream with how many of each key's entries
    arrived late (more than a minute after their own minute ended); late
    entries still count in their original minute."""
    store = run_ingest_stream(spark, _envelopes_path(tables_dir), store_dir)
    accepted = store.accepted()
    minute = F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(60_000_000)))
    late = F.unix_micros("received_at") > F.unix_micros(minute) + F.lit(120_000_000)
    per_key = accepted.groupBy(minute.alias("bucket_start"), "service", "level").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(late).alias("late"))
    return per_key


def stream_receipts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    store = run_ingest_stream(spark, _envelopes_path(tables_dir), store_dir)
    return store.report("receipts", RECEIPTS)


def stream_quarantine(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stream's dead letters: whole bad bodies and rejected entries."""
    store = run_ingest_stream(spark, _envelopes_path(tables_dir), store_dir)
    bodies = store.report("quarantine", QUARANTINE).select(
        "request_id", F.lit(None).cast("int").alias("index"), "reason", F.col("body").alias("entry"))
    entries = store.report("rejections", REJECTIONS).select("request_id", "index", "reason", "entry")
    return bodies.unionByName(entries)
