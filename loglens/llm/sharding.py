"""Cutting a corpus into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.ordering import null_safe_key, running_totals, seeded_position


def interleave_into_shards(documents: DataFrame, shards: int, seed: int = 17,
                           source: str = "source", key: str = "doc_id") -> DataFrame:
    """``documents`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ...).

    Rows are ranked in a seeded random order within their source and sorted by
    fractional rank, which interleaves the sources in proportion to their
    sizes. Equal cuts of that order give shards whose row counts differ by one
    at most and whose sources match the corpus. Null is a source of its own;
    repeated rows each get a place; an empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    documents = documents.select(*[F.col(f"`{c}`") for c in kept])
    within = running_totals(
        documents, null_safe_key(F.col(source)), seeded_position(seed, F.col(key)), [F.col(key)], F.lit(1))
    ranked = within.select("row", F.col("grp").alias("source_key"),
                           ((F.col("rank") + 0.5) / F.col("rows_in_group")).alias("fraction"))
    ordered = running_totals(ranked, F.lit(""), F.col("fraction"),
                             [seeded_position(seed + 1, F.col("source_key")), F.col("source_key")], F.lit(1))
    cut = ordered.select("row.row", "rank", F.col("rows_in_group").alias("total"),
                         F.expr(f"rank * {shards} div rows_in_group").alias("shard"))
    return cut.select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], F.col("shard").cast("int").alias("shard"),
        (F.col("rank") - F.expr(f"(shard * total + {shards} - 1) div {shards}")).alias("slot"))
