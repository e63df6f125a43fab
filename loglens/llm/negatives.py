"""Hard negatives: rows of other labels that score almost as high as an anchor's own kind.

Rows and anchors are dealt into blocks, and every anchor meets every block of
rows once. Within a block, rows lie in buckets of similar vector length. An
anchor skips buckets too short for the score it still needs. In the others,
its largest coordinates each leave a feasible range of values; rows within all
ranges, found in lists sorted by coordinate, are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and anchors of one block at most; blocks are smaller where that keeps all tasks busy.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 14, 1 << 12
_LEAST_ROWS = 256
_BUCKET_ROWS = 2048
_SHORTEST = 0.8
_FOCUS = 4


class Bucket:
    """Rows of similar length, with a sorted list for each coordinate that was asked for."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.longest = rows, lengths[rows].max()
        self.directions = vectors[rows] / np.maximum(lengths[rows], 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.directions[:, coordinate])
            self.lists[coordinate] = order, self.directions[order, coordinate]
        return self.lists[coordinate]

    def feasible(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Rows whose angle with ``direction`` may have at least this cosine.

        Two directions within an angle differ by no more than it in their angle
        to any axis, which bounds the row's value of every coordinate.
        """
        if cosine <= 0:
            return self.rows
        focus = np.argsort(-np.abs(direction))[:_FOCUS]
        angle, widest = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(min(1.0, cosine)) + 1e-6
        low = np.cos(np.minimum(np.pi, angle + widest)) - 1e-9
        high = np.cos(np.maximum(0, angle - widest)) + 1e-9
        spans = [np.searchsorted(self._list(f)[1], [a, b + 1e-12]) for f, a, b in zip(focus.tolist(), low, high)]
        first = int(np.argmin([end - start for start, end in spans]))
        found = self._list(int(focus[first]))[0][slice(*spans[first])]
        for f, a, b in zip(focus, low, high):
            values = self.directions[found, f]
            found = found[(values >= a) & (values <= b)]
        return self.rows[found]


def length_buckets(vectors: np.ndarray) -> list[Bucket]:
    """Buckets of all rows, the longest vectors first."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order, start, buckets = np.argsort(-lengths, kind="stable"), 0, []
    while start < len(order):
        similar = np.searchsorted(-lengths[order], -_SHORTEST * lengths[order[start]], "right")
        end = min(max(int(similar), start + 1), start + _BUCKET_ROWS)
        buckets.append(Bucket(order[start:end], vectors, lengths))
        start = end
    return buckets


class BestInBand:
    """The ``count`` highest scores from ``low`` to ``high``; equal ones by smaller id."""

    def __init__(self, count: int, low: float, high: float):
        self.count, self.low, self.high = count, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def least(self) -> float:
        """The lowest score that can still enter."""
        if self.low > self.high:
            return np.inf
        return max(self.low, self.scores[-1]) if len(self.scores) == self.count else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enter = (scores >= self.least()) & (scores <= self.high)
        scores, ids = np.append(self.scores, scores[enter]), np.append(self.ids, ids[enter])
        if len(scores) > self.count:
            enough = np.partition(scores, -self.count)[-self.count]
            scores, ids = scores[scores >= enough], ids[scores >= enough]
        best = np.lexsort((ids, -scores))[:self.count]
        self.scores, self.ids = scores[best], ids[best]


def search(buckets: list[Bucket], vectors: np.ndarray, ids: np.ndarray, usable: np.ndarray,
           anchor: np.ndarray, bands: list[BestInBand]) -> None:
    """Fill ``bands`` with the usable rows that score highest with ``anchor``."""
    length = float(np.sqrt(anchor @ anchor))
    for bucket in buckets:
        least, most = min(band.least() for band in bands), length * bucket.longest
        if least > most * (1 + 1e-9):
            return  # later buckets are shorter still
        rows = bucket.feasible(anchor / length, least / most * (1 - 1e-9)) if most else bucket.rows
        rows = rows[usable[rows]]
        scores = vectors[rows] @ anchor
        for band in bands:
            band.offer(scores, ids[rows])


def _matrix(column: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """Whole-number coordinates; shorter vectors are filled up with zeros."""
    values = np.floor(scale * pc.list_flatten(column).to_numpy().astype(np.float64))
    lengths = pc.list_value_length(column).to_numpy()
    whole = np.zeros((len(lengths), width))
    whole[np.arange(width) < lengths[:, None]] = values
    return whole


def _once(rows: pa.Table) -> pa.Table:
    """Of rows that repeat a key, the one with the smallest label and vector."""
    if len(pc.unique(rows["key"])) == len(rows):
        return rows
    first: dict = {}
    for place, row in enumerate(zip(*(rows[c].to_pylist() for c in ("key", "label", "vector")))):
        first[row[0]] = min(first.get(row[0], (row, place)), (row, place))
    return rows.take(sorted(place for _, place in first.values()))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90, scale: float = 256.0, key: str = "vec_id",
                        label: str = "label", vector: str = "embedding") -> DataFrame:
    """The hardest negatives of each anchor and positive.

    A score is the inner product of two vectors whose coordinates are
    multiplied by ``scale`` and rounded down; it must stay below 2**46. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each, the result has up to ``negatives`` rows of other
    labels that score highest between ``lowest`` and ``highest`` percent of it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Equal scores are ordered by smaller key.

    Rows without key, label or vector, or with a coordinate that is null or not
    finite, take no part. Of rows that repeat a key one counts. Anchors without
    positives, and positives without negatives, have no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(finite).select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"),
        is_anchor.alias("is_anchor")).where("key is not null and label is not null")
    anchors = rows.where("is_anchor").drop("is_anchor")
    counts = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    width, tasks = counts[2] or 0, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(1, -(-counts[0] // BLOCK_ROWS), min(tasks, counts[0] // _LEAST_ROWS))
    anchor_blocks = max(1, -(-counts[1] // BLOCK_ANCHORS))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return side.withColumns({own: F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    def meet(asking: DataFrame, answer, schema: str) -> DataFrame:
        """``answer`` for each block of rows and each block of anchors."""
        asked = dealt(rows.drop("is_anchor"), "r", row_blocks, "a", anchor_blocks).groupBy("r", "a")
        asking = dealt(asking.toDF(*asking.columns), "a", anchor_blocks, "r", row_blocks).groupBy("r", "a")
        return asked.cogroup(asking).applyInArrow(answer, schema)

    def opened(block: pa.Table, asking: pa.Table) -> Iterator[tuple]:
        block, asking = _once(block), _once(asking)
        return block["key"].to_numpy(), np.array(block["label"].to_pylist(), object), _matrix(block["vector"], scale, width), \
            zip(asking["key"].to_pylist(), asking["label"].to_pylist(), _matrix(asking["vector"], scale, width)), asking

    def find_positives(block: pa.Table, asking: pa.Table) -> pa.Table:
        ids, labels, matrix, questions, _ = opened(block, asking)
        found = [(np.empty(0, np.int64),) * 3]
        of_label = {name: labels == name for name in set(labels)}
        buckets = {name: length_buckets(matrix[same]) for name, same in of_label.items()}
        for name, kind, anchor in questions:
            if kind in buckets:
                same, best = of_label[kind], BestInBand(positives, -np.inf, np.inf)
                search(buckets[kind], matrix[same], ids[same], ids[same] != name, anchor, [best])
                found.append((np.full(len(best.ids), name), best.ids, best.scores.astype(np.int64)))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(block: pa.Table, asking: pa.Table) -> pa.Table:
        ids, labels, matrix, questions, asking = opened(block, asking)
        found, buckets = [(np.empty(0, np.int64),) * 5], length_buckets(matrix)
        other = {name: labels != name for name in set(asking["label"].to_pylist())}
        for (name, kind, anchor), own in zip(questions, asking["own"].to_pylist()):
            # Whole scores: 100 * score >= lowest * own means score >= the next whole number.
            bands = [BestInBand(negatives, -(-lowest * p["positive_score"] // 100), highest * p["positive_score"] // 100) for p in own]
            search(buckets, matrix, ids, other[kind], anchor, bands)
            for p, band in zip(own, bands):
                found.append((*(np.full(len(band.ids), x) for x in (name, p["positive_id"], p["positive_score"])),
                              band.ids, band.scores.astype(np.int64)))
        return pa.table([np.concatenate(column) for column in zip(*found)],
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def first(found: DataFrame, group: list[str], side: str, count: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(f"{side}_score"), f"{side}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    found = meet(anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    own = first(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("key")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("own"))
    found = meet(anchors.join(own, "key"), find_negatives,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
