"""Repair of damaged conversations by the cheapest edits.

A conversation should have roles with the initials ``(s?(ua)+)?``: perhaps a
system turn, then user and assistant in turn. Each row can be kept, given
another role or deleted, and empty turns can be inserted. What an edit costs
depends only on the row's role and fault and on the role before it, so a row is
a small matrix of costs between states; equal neighbours are one matrix raised
to a power, and the best cost of a run takes as many steps as its length has
binary digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
_SPACE = " \t\n\x0b\x0c\r"
_FINE, _TRUNCATED, _BLANK, _DUPLICATE = range(4)

# States: nothing yet, after system, after user, after assistant.
_NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
_KEPT = {(0, "s"): 1} | {(state, name[0]): after for state, (name, after) in _NEXT.items()}
#: Cost of ending in each state: the turns still to be inserted.
_END = np.array([0, 2 * INSERT, INSERT, 0], np.int64)
_NEVER = 1 << 40

_BLOCK_CHARACTERS = 4 << 20
_BLOCK_ROWS = 1 << 16


@cache
def _power(initial: str, fault: int, exponent: int) -> np.ndarray:
    """Least costs from state to state over 2**exponent rows of this role and fault, insertions before each included."""
    if exponent:
        half = _power(initial, fault, exponent - 1)
        return (half[:, :, None] + half[None, :, :]).min(axis=1)
    costs = np.full((4, 4), _NEVER)
    for start in range(4):
        state, inserted = start, 0
        for _ in range(4):
            costs[start, state] = min(costs[start, state], inserted + DELETE)
            if fault in (_FINE, _TRUNCATED):
                extra = inserted + (UNFINISHED if fault == _TRUNCATED else 0)
                renamed, kept = _NEXT[state][1], _KEPT.get((state, initial))
                costs[start, renamed] = min(costs[start, renamed], extra + RENAME)
                if kept is not None:
                    costs[start, kept] = min(costs[start, kept], extra)
            state, inserted = _NEXT[state][1], inserted + INSERT
    return costs


def _before(after: np.ndarray, initial: str, fault: int, count: int) -> np.ndarray:
    """Costs to the end from each state before ``count`` equal rows, given those behind them."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = (_power(initial, fault, exponent) + after).min(axis=1)
    return after


def _unroll(state: int, initial: str, fault: int, count: int, after: np.ndarray, audit: list[str]) -> int:
    """Append the edits of a run to ``audit``, of equal costs the first by alphabet; returns the state behind it."""
    if count > 1:
        half = count // 2
        state = _unroll(state, initial, fault, half, _before(after, initial, fault, count - half), audit)
        return _unroll(state, initial, fault, count - half, after, audit)
    pending = _before(after, initial, fault, 1)
    extra = UNFINISHED if fault == _TRUNCATED else 0
    while True:
        following, kept = _NEXT[state][1], _KEPT.get((state, initial))
        if DELETE + after[state] == pending[state]:
            audit.append("D")
            return state
        if INSERT + pending[following] == pending[state]:
            audit.append("I")
            state = following
        elif kept is not None and fault in (_FINE, _TRUNCATED) and extra + after[kept] == pending[state]:
            audit.append("K")
            return kept
        else:
            audit.append("R")
            return following


def cheapest_edits(runs: list[tuple[str, int, int]]) -> tuple[int, list[str]]:
    """Cost and edits (Delete, Insert, Keep, Rename) for runs of (role initial, fault, rows).

    There is one text of edits for each run, and one for what is inserted at the end.
    """
    costs = [_END]
    for run in reversed(runs):
        costs.append(_before(costs[-1], *run))
    total, state, edits = int(costs.pop()[0]), 0, []
    for run in runs:
        audit: list[str] = []
        state = _unroll(state, *run, costs.pop(), audit)
        edits.append("".join(audit))
    return total, edits + ["I" * int(_END[state] // INSERT)]


@dataclass
class Report:
    """What is wrong with a conversation, gathered block by block."""
    turns: int = 0
    first: int | None = None
    last: int | None = None
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    initial: str | None = None
    runs: list[tuple[str, int, int]] = field(default_factory=list)

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        self.blank += fault == _BLANK
        self.duplicate += fault == _DUPLICATE
        self.truncated += fault == _TRUNCATED
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.extend((initial, fault, 1))

    def extend(self, run: tuple[str, int, int]) -> None:
        if self.runs and self.runs[-1][:2] == run[:2]:
            run = (*run[:2], run[2] + self.runs.pop()[2])
        self.runs.append(run)


_BLOCK = ("kind int, part int, piece int, turns array<bigint>, initials string, faults binary, "
          "roles array<string>, texts array<string>")
REPAIRED = ("block int, edits string, turns array<struct<role string, text string>>, "
            "gaps long, blank long, duplicate long, truncated long, illegal long, cost long")


def _in_blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sorted rows as blocks of one conversation each: what the search for edits needs, and the texts."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    for (key, part), found in groupby(rows(), lambda row: row[:2]):
        piece, size, block, previous = 0, 0, [], None
        for _, _, turn, role, text, fault, repeated in found:
            if fault != _BLANK and (repeated or (turn, role, text) == previous):
                fault = _DUPLICATE
            previous = turn, role, text
            block.append((turn, role[:1] or " ", fault, role, text))
            size += len(text)
            if size > _BLOCK_CHARACTERS or len(block) >= _BLOCK_ROWS:
                yield _as_rows(key, part, piece, block, schema)
                piece, size, block = piece + 1, 0, []
        if block:
            yield _as_rows(key, part, piece, block, schema)


def _as_rows(key, part: int, piece: int, block: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    turns, initials, faults, roles, texts = zip(*block)
    light = (key, 0, part, piece, turns, "".join(initials), bytes(faults), None, None)
    heavy = (key, 1, part, piece, None, None, None, roles, texts)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(light, heavy), schema)], schema=schema)


def _edit(edits: Iterator[str], roles: list[str], texts: list[str], state: int, last: bool) -> tuple[str, list[dict], int]:
    """Apply the edits of one block's rows; ``last`` also takes what is inserted behind them."""
    done, turns, rows = [], [], zip(roles, texts)
    left = len(roles)
    while left or last:
        edit = next(edits, None)
        if edit is None:
            break
        done.append(edit)
        role, text = ("", "") if edit == "I" else next(rows)
        left -= edit != "I"
        if edit != "D":
            state, role = (_KEPT[state, role[:1]], role) if edit == "K" else (_NEXT[state][1], _NEXT[state][0])
            turns.append({"role": role, "text": text})
    return "".join(done), turns, state


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Blocks of whole conversations in order, with their edits applied."""
    def rows() -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.slice(i, 1).to_pylist()[0]

    ready: list[tuple] = []
    for key, found in groupby(rows(), lambda row: row["key"]):
        report, blocks = Report(), 0
        for row in found:
            if row["kind"] == 0:
                blocks += 1
                for item in zip(row["turns"], row["initials"], row["faults"]):
                    report.add(*item)
                continue
            if report.runs:  # the first texts: all rows' faults are known
                cost, texts = cheapest_edits(report.runs)
                gaps = 0 if report.first is None else report.last - report.first + 1 - report.turns
                facts = (gaps, report.blank, report.duplicate, report.truncated, report.illegal, cost)
                edits, state, block, report.runs = iter(c for text in texts for c in text), 0, 0, []
            done, turns, state = _edit(edits, row["roles"], row["texts"], state, block == blocks - 1)
            ready.append((key, block, done, turns, *(facts if block == 0 else [None] * 6)))
            block += 1
            if len(ready) >= 500 or sum(map(len, row["texts"])) > _BLOCK_CHARACTERS // 4:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)
                ready = []
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repaired conversations in blocks of turns.

    Rows of a conversation are taken by turn, null first, then by role and
    text. A row is blank (no text but white space), else a duplicate (role and
    text came before), else truncated (its text does not end in ``.``, ``!`` or
    ``?``), else fine. Blank and duplicate rows must be deleted.

    The result has the key, ``block`` (0, 1, ...), its ``edits`` and its
    repaired ``turns``; block 0 also has how many turn numbers are missing, how
    many rows have each fault, how many neighbours have roles out of order, and
    the cost. Most conversations are one block. Blocks of a conversation lie in
    one partition, in order. Null roles and texts count as one space; a null
    key is a conversation of its own; no rows give no conversation.
    """
    space = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" "))
    trimmed = F.rtrim("text", F.lit(_SPACE))
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), space(role).alias("role"), space(text).alias("text"))
    rows = rows.withColumns({
        "fault": F.when(trimmed == "", _BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), _FINE).otherwise(_TRUNCATED),
        "content": F.sha2(F.concat("role", F.lit("\0"), "text"), 256), "at": F.coalesce("turn", F.lit(-2**63))})
    # A text that fills a long conversation is one row here, and Spark can split its rows in the join.
    first = rows.groupBy(F.col("key").alias("of"), F.col("content").alias("same")).agg(F.min("at").alias("first_at"))
    rows = rows.join(first, F.col("key").eqNullSafe(F.col("of")) & (F.col("content") == F.col("same")))
    # A long conversation is spread over partitions by turn.
    rows = rows.withColumn("begin", F.left("text", F.lit(32))).repartitionByRange("key", "at", "role", "begin").sortWithinPartitions(
        "key", "at", "role", "text").select("key", F.spark_partition_id(), "turn", "role", "text", "fault", F.col("at") > F.col("first_at"))
    kind = turns.schema[key].dataType
    blocks, repaired = (StructType().add("key", kind) for _ in range(2))
    blocks = StructType(blocks.fields + StructType.fromDDL(_BLOCK).fields)
    repaired = StructType(repaired.fields + StructType.fromDDL(REPAIRED).fields)
    packed = rows.mapInArrow(lambda batches: _in_blocks(batches, to_arrow_schema(blocks)), blocks)
    return packed.repartition("key").sortWithinPartitions("key", "kind", "part", "piece").mapInArrow(
        lambda batches: _repaired(batches, to_arrow_schema(repaired)), repaired).withColumnRenamed("key", key)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, cost, ``audit`` (all edits) and ``repaired_sha256``.

    The digest is of the repaired turns as lines ``role:text``. ``repaired`` is
    what ``repair_conversations`` returns, with its blocks in order.
    """
    key = repaired.schema.fields[0]
    facts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType([key] + StructType.fromDDL(", ".join(f"{f} long" for f in facts) + ", audit string, repaired_sha256 string").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, current, ready = to_arrow_schema(schema), None, []

        def close() -> None:
            if current:
                ready.append((*current[0], "".join(current[1]), current[2].hexdigest()))

        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] == 0:
                    close()
                    current = [row[key.name], *(row[f] for f in facts)], [], hashlib.sha256()
                    joint = ""
                current[1].append(row["edits"])
                for turn in row["turns"]:
                    current[2].update(f"{joint}{turn['role']}:{turn['text']}".encode())
                    joint = "\n"
            if ready:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), names)], schema=names)
                ready = []
        close()
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), names)], schema=names)

    return repaired.mapInArrow(run, schema)
