"""Mixing sources to target weights by drawing whole blocks of documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.ordering import null_safe_key, running_totals, seeded_position
from loglens.session import checkpoint_root

#: Blocks that each source is cut into; a quota is exact to half a block.
BLOCKS = 1024
#: Groups of sources whose blocks are dealt out to shards together; bounds what the driver holds.
STRATA = 4096
PLANNED = ("size", "source_size", "target", "draws")


def ranked_sources(documents: DataFrame, group: Column, size: Column) -> DataFrame:
    """``grp``, ``total`` size and ``place`` (from 0, in code point order, null last) of every source.

    Sources may be as many as documents: each task sorts a range of them, and
    only the ranges' counts are added up in one place.
    """
    checkpoint_root(documents.sparkSession)
    last = F.col("grp") == ""
    ordered = documents.select(group.alias("grp"), size.cast("long").alias("s")).groupBy("grp").agg(
        F.coalesce(F.sum("s"), F.lit(0)).alias("total")).repartitionByRange(last, "grp").sortWithinPartitions(last, "grp").select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "range", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return ordered.join(F.broadcast(starts), "range").select(
        "grp", "total", (F.col("place") - F.col("first") + F.col("start")).alias("place"))


def with_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources`` with ``target``: the sum of all ``total`` shared by ``weight``, at most ``most`` times a source's own.

    What a capped source cannot take goes to the others by weight, again and
    again until no source is above its cap. Each time raises the size that a
    weight of one is worth, and only that number leaves the table.
    """
    unit, capped = 0.0, -1
    while True:
        full = F.col("weight") * unit > most * F.col("total")
        now = sources.where("total > 0").agg(
            F.count_if(full).alias("n"), F.sum("total").alias("all"), F.sum(F.when(full, F.col("total"))).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        if now["n"] == capped or not now["free"]:
            return sources.withColumn("target", F.when(full, most * F.col("total")).when(
                F.col("total") > 0, F.col("weight") * unit).otherwise(0.0))
        unit, capped = (now["all"] - most * (now["full"] or 0)) / now["free"], now["n"]


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal block quotas out to shards: a row per shard, a column per source.

    A tree halves the shards; at each node a multivariate hypergeometric draw
    decides how many of each source's blocks go left. Columns therefore sum to
    the quotas exactly, and shards differ by few blocks.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def plan_mixture(documents: DataFrame, size: Column, shards: int = 16, weights: tuple[float, ...] = (1, 2, 3),
                 most: float = 3.0, seed: int = 29, source: str = "source", key: str = "doc_id") -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``draws``.

    ``draws`` lists the output shards that take the document, once per copy.
    Sources in code point order, null last, get ``weights`` in turn. A source
    is put in a seeded random order and cut into equal blocks; its quota of
    blocks is its target over its size, so some blocks are drawn again and a
    document is taken at most ``most`` times, rounded up. Sources without any
    size are not drawn. There may be any number of sources: they are hashed to
    ``STRATA`` strata, whose quotas are dealt out to the shards, and a source
    draws from its stratum's share from a place of its own on.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in PLANNED]
    group = null_safe_key(F.col(source))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    quota = lambda target, total: F.when(total > 0, F.round(BLOCKS * target / total)).otherwise(0).cast("int")
    sources = with_targets(ranked_sources(documents, group, size).withColumn("weight", weight), most).select(
        "grp", "total", "target", quota(F.col("target"), F.col("total")).alias("quota"),
        F.pmod(F.xxhash64(F.lit(seed), "grp"), F.lit(STRATA)).cast("int").alias("stratum"))
    strata = sources.groupBy("stratum").agg(
        F.greatest(quota(F.sum("target"), F.sum("total")), F.least(F.max("quota"), F.lit(1))).alias("quota")).orderBy("stratum").collect()
    quotas = np.array([r["quota"] for r in strata], np.int64)
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed)) if strata else np.zeros((shards, 0), int)
    plan = spark.createDataFrame(
        [(r["stratum"], r["quota"], np.cumsum(dealt[:, i]).tolist()) for i, r in enumerate(strata)],
        "stratum int, shared int, ends array<int>")
    middle = (F.col("before") + F.col("size") / 2) / F.greatest(F.col("size_of_group"), F.lit(1))
    placed = running_totals(
        documents.select(*[F.col(f"`{c}`") for c in documents.columns]), group,
        seeded_position(seed, F.col(key)), [F.col(key)], F.coalesce(size, F.lit(0)), sources.drop("total")
    ).withColumn("block", F.least(F.floor(middle * BLOCKS), F.lit(BLOCKS - 1)).cast("int"))
    drawn = F.when(F.col("block") < F.col("quota"),
                   F.sequence(F.col("block"), F.col("quota") - 1, F.lit(BLOCKS))).otherwise(F.array().cast("array<int>"))

    def shard_of(draw: Column) -> Column:
        """A shard draws the blocks from the end of the shard before it to its own end."""
        own = F.floor(draw.cast("long") * F.col("shared") / F.col("quota"))
        block = F.pmod(own + F.pmod(F.xxhash64(F.lit(seed + 2), "grp"), F.lit(1 << 30)), F.col("shared"))
        return F.least(F.size(F.filter(F.col("ends"), lambda end: end <= block)), F.lit(shards - 1))

    return placed.join(F.broadcast(plan), "stratum").select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], "size", F.col("size_of_group").alias("source_size"),
        "target", F.transform(drawn, shard_of).alias("draws"))


def mix_sources(documents: DataFrame, size: Column, seed: int = 29, **options) -> DataFrame:
    """The mixture itself: a row per copy taken, with its ``shard`` and ``place``.

    ``place`` is a seeded random number; sorting a shard by it shuffles the
    shard locally. Options are those of :func:`plan_mixture`.
    """
    planned = plan_mixture(documents, size, seed=seed, **options)
    columns = [c for c in planned.columns if c in documents.columns and c not in (*PLANNED, "shard", "place")]
    key = F.col(options.get("key", "doc_id"))
    copies = planned.select("*", F.posexplode("draws").alias("copy_drawn", "shard_drawn"))
    return copies.select(*[F.col(f"`{c}`") for c in columns], F.col("shard_drawn").alias("shard"),
                         seeded_position(seed + 1, key, F.col("copy_drawn")).alias("place"))
