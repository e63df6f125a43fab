"""Exact global ranks without a single-partition window.

A window ordered over the whole table runs in one task. Instead the rows are
range-partitioned on the ordering key and sorted within each partition; the
result is checkpointed so that partition contents are fixed, each partition's
row count is taken (one small number per partition), and a row's rank is its
partition's offset plus its position inside the partition. Only the
per-partition counts -- bounded by the partition count, not by the data --
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index in the upper 31
# bits and the row's position within the partition in the lower 33 bits.
_ROW_BITS = 33


def sorted_partitions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order``, then checkpoint it.

    Partition i holds only keys below those of partition i + 1, and every
    later use of the result sees the same partitions in the same order.
    """
    spark = df.sparkSession
    from loglens.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return ordered.checkpoint(eager=True)


def partition_offsets(df: DataFrame) -> list[int]:
    """Rows before each partition of ``df`` (a partition-pinned frame); the
    list ends with the total, so it has one more entry than partitions."""
    counts = dict(
        (r["pid"], r["n"])
        for r in df.groupBy(F.spark_partition_id().alias("pid"))
        .agg(F.count(F.lit(1)).alias("n")).collect()
    )
    total = 0
    offsets = []
    for pid in range(df.rdd.getNumPartitions()):
        offsets.append(total)
        total += counts.get(pid, 0)
    offsets.append(total)
    return offsets


def with_rank(df: DataFrame, offsets: list[int], name: str = "rank") -> DataFrame:
    """Add a 1-based rank in partition order to a partition-pinned frame.

    ``df`` must be the checkpointed frame (or narrow, order-keeping
    transformations of it) that ``offsets`` were counted on.
    """
    offsets_col = F.array(*[F.lit(int(o)) for o in offsets])
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)
    return df.withColumn(name, F.element_at(offsets_col, pid + 1) + local + 1)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with a dense 1-based rank by ``order`` (which must be unique)."""
    pinned = sorted_partitions(df, order, partitions)
    return with_rank(pinned, partition_offsets(pinned), name)
