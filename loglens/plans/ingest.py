"""The ingest job: request bodies in, stored logs, counts and reports out.

Plan:

1. Range-partition the envelopes on (received_at, request_id) and sort each
   partition -- the only shuffle of the raw bodies. Partition i then holds
   requests that all arrive before those of partition i + 1.
2. Parse, explode, validate and normalise: narrow steps that keep that order.
3. Checkpoint the result. It is the batch's persisted input: every output
   below is derived from the same rows, and a replay sees the same rows.
4. Ids: count accepted entries per partition (one number per partition),
   and give each entry the previous maximum id + the entries before its
   partition + its position in the partition. Ids therefore ascend in
   (received_at, request_id, index) order, are dense, and are the same when
   the batch is replayed.
5. Commit logs and minute counts (plus receipts, rejections and quarantined
   bodies) to the store as one commit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens import schema
from loglens.operators.ingest import minute_counts_of, receipts_of, validated_entries, with_entry_text
from loglens.operators.ranking import partition_offsets, with_rank
from loglens.session import checkpoint_root

def arrival_order() -> list:
    return [F.col("received_at").asc(), F.col("request_id").asc()]


@dataclass
class IngestResult:
    accepted: DataFrame      # request_id, index, id, the five stored columns, received_at
    minute_counts: DataFrame  # bucket_start, service, level, count
    receipts: DataFrame
    rejections: DataFrame    # request_id, index, reason, entry
    quarantine: DataFrame    # request_id, received_at, body, reason
    accepted_count: int
    max_id: int


def prepare_batch(envelopes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Steps 1 to 3: validated entries in arrival order, checkpointed."""
    spark = envelopes.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = envelopes.select("request_id", "received_at", "body") \
        .repartitionByRange(n, *arrival_order()).sortWithinPartitions(*arrival_order())
    entries = validated_entries(ordered, keep_empty=True, keep_body=True, with_raw=True)
    entries = with_entry_text(entries).withColumn(
        "entry_text", F.when(F.col("reason").isNotNull(), F.col("entry_text"))
    ).withColumn("body", F.when(F.col("quarantined"), F.col("body"))).drop("entry")
    return entries.checkpoint(eager=True)


def ingest_batch(envelopes: DataFrame, base_id: int, batch_id: int = 0,
                 partitions: int | None = None) -> IngestResult:
    """Validate a batch of envelopes and give accepted entries ids above
    ``base_id``; nothing is written."""
    return number_entries(prepare_batch(envelopes, partitions), base_id, batch_id)


def number_entries(pinned: DataFrame, base_id: int, batch_id: int = 0) -> IngestResult:
    """Step 4, for entries that ``prepare_batch`` returned."""
    valid = pinned.where(~F.col("quarantined") & F.col("index").isNotNull() & F.col("reason").isNull())
    offsets = partition_offsets(valid)
    accepted_count = offsets[-1]
    ranked = with_rank(valid, offsets, "_rank")
    accepted = ranked.select(
        "request_id", "index", (F.lit(int(base_id)) + F.col("_rank")).alias("id"),
        "timestamp", "level", "service", "message", "attributes", "received_at")
    counts = minute_counts_of(valid).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    rejections = pinned.where(F.col("reason").isNotNull()).select(
        "request_id", "index", "reason", F.col("entry_text").alias("entry"))
    quarantine = pinned.where(F.col("quarantined")).select(
        "request_id", "received_at", "body", F.lit(schema.INVALID_BODY).alias("reason"))
    return IngestResult(
        accepted=accepted, minute_counts=counts, receipts=receipts_of(pinned),
        rejections=rejections, quarantine=quarantine,
        accepted_count=accepted_count, max_id=int(base_id) + accepted_count)


def ingest_into_store(store, envelopes: DataFrame, batch: str | None = None,
                      partitions: int | None = None) -> IngestResult | None:
    """Ingest ``envelopes`` as one store commit; None when the batch of this
    name is already in (a re-run of a finished batch changes nothing)."""
    if batch is not None and store.is_committed(batch):
        return None
    pinned = prepare_batch(envelopes, partitions)
    while True:
        st = store.state()
        if batch is not None and batch in st.batches:
            return None
        result = number_entries(pinned, st.max_id, st.latest + 1)
        reports = {"receipts": result.receipts, "rejections": result.rejections, "quarantine": result.quarantine}
        if store.commit_batch(batch, result.accepted, result.minute_counts, st.max_id, result.max_id, reports) is not None:
            return result
        # Another batch took these ids meanwhile: the checked entries get new ones.
