"""Joins of texts with few keys that leave most texts where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys are hashed into so many slots, whatever their number.
SLOTS = 1 << 19


def _slots_of(keys: DataFrame, key: str) -> DataFrame:
    """The slots that ``keys`` fall into: at most ``SLOTS`` integers, hence fit to broadcast.

    With very many keys all slots are taken, and every row passes.
    """
    return F.broadcast(keys.select(_slot(key).alias("taken_slot")).distinct())


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(SLOTS)).cast("int")


def only(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``keys``; rows that cannot match are not shuffled."""
    return rows.join(_slots_of(keys, key), _slot(key) == F.col("taken_slot"), "left_semi").join(keys, key)


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``keys``, nulls included; most are not shuffled."""
    slots, taken = _slots_of(keys, key), _slot(key) == F.col("taken_slot")
    suspects = rows.join(slots, taken, "left_semi").join(keys, key, "left_anti")
    return rows.join(slots, taken, "left_anti").union(suspects.select(rows.columns))
