"""Ranks and running sums in a seeded random order, without a one-task window.

A position in [0, 1) is cut into equal buckets. Counts and sums per bucket are
small and give each bucket's start; windows then run inside single buckets, so
a group that holds a third of all rows is spread over many tasks. Positions
depend on the rows alone, so a lost task is recomputed with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 8192


def seeded_position(seed: int, *columns: Column) -> Column:
    """A uniform number in [0, 1) that the seed and the columns decide."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def null_safe_key(column: Column) -> Column:
    """A text that differs for every value of ``column``; null has its own."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def running_totals(rows: DataFrame, group: Column, position: Column,
                   ties: list[Column], size: Column, about: DataFrame | None = None) -> DataFrame:
    """One row per input row: ``row`` (its columns), ``grp``, ``size``, the
    number and size of the group's rows before it (``rank``, ``before``), and
    the group's ``rows_in_group`` and ``size_of_group``.

    ``about`` may hold more columns for each ``grp``. They join the buckets'
    starts, so a large group does not meet them in one task."""
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), group.alias("grp"),
        position.alias("pos"), *[t.alias(f"tie{i}") for i, t in enumerate(ties)],
        size.cast("long").alias("size")).withColumn("bucket", F.floor(F.col("pos") * BUCKETS))
    earlier = Window.partitionBy("grp").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("grp")
    starts = placed.groupBy("grp", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("s")).select(
        "grp", "bucket",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rank_start"),
        F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("size_start"),
        F.sum("n").over(whole).alias("rows_in_group"),
        F.sum("s").over(whole).alias("size_of_group"))
    more = [c for c in about.columns if c != "grp"] if about is not None else []
    if about is not None:
        starts = starts.join(about, "grp")
    inside = Window.partitionBy("grp", "bucket").orderBy("pos", *[f"tie{i}" for i in range(len(ties))])
    numbered = placed.select(
        "row", "grp", "bucket", "size", (F.row_number().over(inside) - 1).alias("rank_inside"),
        (F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("size_inside"))
    return numbered.join(starts, ["grp", "bucket"]).select(
        "row", "grp", "size", (F.col("rank_start") + F.col("rank_inside")).alias("rank"),
        (F.col("size_start") + F.col("size_inside")).alias("before"), "rows_in_group", "size_of_group", *more)
