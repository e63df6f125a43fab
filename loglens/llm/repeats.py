"""Removing passages that stand elsewhere in a corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import with_computed
from loglens.llm.hashing import mix

_GRAM = 32
_PIECE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``_GRAM`` bytes at each position, by doubling."""
    hashes, size = _OF_BYTE[data], 1
    while size < _GRAM:
        hashes = hashes[:-size] * (_ODD + np.uint64(2 * size)) + hashes[size:]
        size *= 2
    return (hashes ^ (hashes >> np.uint64(31))) * _ODD


def _in_pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts as (number, offset, bytes), long ones in overlapping parts, about a megabyte at a time."""
    batch, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, _PIECE):
            batch.append((number, offset, text[offset:offset + _PIECE + length - 1]))
            size += len(batch[-1][2])
            if size >= _PIECE:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def anchored_segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut the starts of all ``length``-byte strings of each text into segments.

    The strings that start in a segment have the same anchor: the short gram
    with the smallest hash in them. Equal strings have equal anchors wherever
    they stand. Yields text numbers, anchors, hashes of the segments' bytes,
    starts and counts.
    """
    span, low = length - _GRAM + 1, np.uint64(4 * _PIECE - 1)
    for batch in _in_pieces(texts, length):
        numbers, offsets, parts = zip(*batch)
        sizes = np.array([len(p) for p in parts])
        begins, grams = np.cumsum(sizes) - sizes, _gram_hashes(np.frombuffer(b"".join(parts), np.uint8))
        # Smallest hash, then smallest position, in each run of ``span`` grams.
        keys = np.full(len(grams) + -len(grams) % span, np.uint64(2**64 - 1))
        keys[:len(grams)] = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        rows = keys.reshape(-1, span)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(grams) - span + 1
        place = (np.minimum(behind[:count], ahead[span - 1:span - 1 + count]) & low).astype(np.int64)
        # A segment ends where the anchor changes or no whole string of the text is left.
        breaks = np.zeros(count + 1, bool)
        breaks[1:-1] = place[1:] != place[:-1]
        breaks[begins] = breaks[begins + sizes - length + 1] = breaks[-1] = True
        edges = np.flatnonzero(breaks)
        starts, counts = edges[:-1], np.diff(edges)
        part = np.searchsorted(begins, starts, side="right") - 1
        whole = starts < (begins + sizes - length + 1)[part]
        starts, counts, part = starts[whole], counts[whole], part[whole]
        yield (np.array(numbers)[part], grams[place[starts]], _range_hashes(grams, starts, counts + length - 1),
               starts - begins[part] + np.array(offsets)[part], counts)


def _range_hashes(grams: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges that do not depend on where these are.

    A range is covered by the grams at every ``_GRAM`` bytes and its last gram.
    """
    total = mix(grams[starts + lengths - _GRAM] + lengths.astype(np.uint64))
    for step in range(0, int(lengths.max()) - _GRAM + 1, _GRAM):
        within = lengths >= step + _GRAM
        total = np.where(within, mix(total * _ODD + grams[np.where(within, starts + step, 0)]), total)
    return total


def longest_factor_reaches(pieces: list[bytes], length: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Where strings of ``length`` bytes also start earlier, or later, in ``pieces``.

    Sorts the suffixes of all pieces by their first ``length`` bytes, equal
    ones by position. The previous smaller position in that order is where the
    longest earlier match starts; it reaches ``length`` if it stands among the
    equal ones. The next larger position gives the later match alike. Returns
    two flags for each start of a whole string, piece by piece.
    """
    text = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8).astype(np.int64)
    # The first seven bytes as one number, then twice as many bytes each time.
    key = sum(text[i:len(text) - 8 + i] << (8 * (6 - i)) for i in range(7))
    rank, open_, depth = np.zeros(len(key), np.int64), np.arange(len(key)), 7
    while True:
        # A rank is the number of suffixes that sort before; suffixes with a rank of their own are done.
        order = np.argsort(key if depth == 7 else rank[open_] * (len(rank) + 1) + key)
        places, before, key = np.arange(len(order)), rank[open_][order], key[order]
        old = np.diff(before, prepend=-1) != 0
        new = old | (np.diff(key, prepend=-1) != 0)
        first = np.maximum.accumulate(np.where(new, places, 0))
        rank[open_[order]] = before + first - np.maximum.accumulate(np.where(old, places, 0))
        shared = ~(new & np.append(new[1:], True))
        open_ = np.sort(open_[order[shared]])
        if depth >= length or not len(open_):
            break
        step = min(depth, length - depth)
        key = np.where(open_ + step < len(rank), rank[np.minimum(open_ + step, len(rank) - 1)] + 1, 0)
        depth += step
    counts = np.array([len(p) - length + 1 for p in pieces])
    begins = np.cumsum([0] + [len(p) for p in pieces[:-1]])
    place = np.full(len(rank), -1)  # of whole strings among the flags
    place[np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())] = np.arange(counts.sum())
    starts = open_[place[open_] >= 0]
    order = starts[np.argsort(rank[starts] * len(rank) + starts)]
    equal = rank[order][1:] == rank[order][:-1]
    earlier, later = np.zeros(counts.sum(), bool), np.zeros(counts.sum(), bool)
    earlier[place[order[1:][equal]]] = True
    later[place[order[:-1][equal]]] = True
    cuts = np.cumsum(counts)[:-1]
    return np.split(earlier, cuts), np.split(later, cuts)


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the merged byte ranges of strings that begin at ``starts``, in order."""
    breaks = np.flatnonzero(np.diff(starts) > length) + 1
    return np.append(starts[:1], starts[breaks]), np.append(starts[breaks - 1], starts[-1:]) + length


def find_repeats(documents: DataFrame, length: int = 200, keep_first: bool = True, text: str = "text",
                 key: str = "doc_id", group_bytes: int = 6_000_000) -> DataFrame:
    """``node`` and ``spans`` [start, end): bytes of texts that stand elsewhere too.

    A byte counts if a string of ``length`` bytes that covers it also starts
    at another place of the same or another text. With ``keep_first`` the first
    of equal strings, by key and position, is not counted. ``node`` is the key,
    or a hash of the text where that is null; rows that share a key must share
    their text. Null, empty and short texts have no spans and no row.

    Segments of texts meet by their anchors. Those whose bytes are all equal
    need no comparison. The distinct ones of an anchor are compared in one task
    if they have at most ``group_bytes``; beyond that, each string is hashed
    and the hashes are counted.
    """
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.xxhash64(text)).alias("node"), F.col(text).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                nodes = part.column(0).to_numpy()
                values = [value or b"" for value in part.column(1).to_pylist()]
                for numbers, anchors, contents, starts, counts in anchored_segments(values, length):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(nodes[numbers]),
                        pa.array(starts), pa.array(counts.astype(np.int32))], names=["anchor", "content", "node", "start", "n"])

    segments = texts.mapInArrow(cut, "anchor long, content long, node long, start long, n int")
    met = segments.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = segments.join(met, "anchor").checkpoint()
    kinds = shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("node", "start", "n")).alias("first"))
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    equal = shared.join(kinds.where("copies > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if keep_first:
        equal = equal.where((F.col("node") != F.col("first.node")) | (F.col("start") != F.col("first.start")))
    equal = equal.select("node", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))
    wanted = kinds.join(several, "anchor").select(
        "first.*", "anchor", (F.col("kinds") * 3 * length > 2 * group_bytes).alias("large")).groupBy("node").agg(
        F.collect_list(F.struct("start", "n", "anchor", "large")).alias("parts"))
    pieces = with_computed(
        texts.join(wanted, "node").select("node", "text", "parts"), F.col("text"), "cuts array<binary>",
        lambda data, parts: ([data[p["start"]:p["start"] + p["n"] + length - 1] for p in parts],), F.col("parts")
    ).select("node", F.explode(F.arrays_zip("parts", "cuts")).alias("cut")).select(
        "node", "cut.parts.*", F.col("cut.cuts").alias("bytes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("anchor", "node", "start", "bytes"))) for b in batches)
        waiting, size = [], 0
        for group in chain((list(g) for _, g in groupby(rows, key=lambda row: row[0])), [None]):
            if waiting and (group is None or size > 150_000):
                found = []
                for (_, node, start, _), earlier, later in zip(waiting, *longest_factor_reaches([r[3] for r in waiting], length)):
                    hits = np.flatnonzero(earlier if keep_first else earlier | later)
                    found += [(node, start + int(a), start + int(b)) for a, b in zip(*_spans(hits, length))]
                waiting, size = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["node", "start", "end"])
            waiting += group or []
            size += sum(len(row[3]) for row in group or [])

    pieces = pieces.checkpoint()
    compared = pieces.where("not large").repartition("anchor").sortWithinPartitions("anchor", "node", "start").mapInArrow(
        compare, "node long, start long, end long")
    strings = with_computed(pieces.where("large"), F.col("bytes"), "hashes array<long>", lambda data: (_string_hashes(data, length),))
    strings = strings.select("node", "start", F.posexplode("hashes").alias("i", "hash")).select("node", F.col("start") + F.col("i"), "hash").toDF("node", "start", "hash")
    repeated = strings.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("node", "start")).alias("first")).where("n > 1")
    counted = strings.join(repeated, "hash")
    if keep_first:
        counted = counted.where(F.struct("node", "start") != F.col("first"))
    spans = equal.union(compared).union(counted.select("node", "start", F.col("start") + length))
    return spans.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _string_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes at each start of a whole string."""
    starts = np.arange(len(data) - length + 1)
    return _range_hashes(_gram_hashes(np.frombuffer(data, np.uint8)), starts, np.full(len(starts), length)).view(np.int64)


def remove_repeats(documents: DataFrame, length: int = 200, keep_first: bool = True, text: str = "text",
                   key: str = "doc_id", **options) -> DataFrame:
    """``documents`` with ``kept`` (the bytes left), ``n_bytes`` and ``removed`` spans.

    Removes what :func:`find_repeats` finds. Overlapping and touching spans are
    one. Null texts count as empty; other columns stay as they are.
    """
    kept = [c for c in documents.columns if c not in ("kept", "n_bytes", "removed")]
    rows = documents.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(key).cast("long"), F.xxhash64(text)).alias("__node"))
    found = find_repeats(documents, length, keep_first, text, key, **options).toDF("__node", "__spans")

    def cut(data: bytes | None, spans: list | None) -> tuple:
        merged: list[list[int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in spans or []):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        data, edges = data or b"", [0, *chain.from_iterable(merged)]
        left = b"".join(data[a:b] for a, b in zip(edges[::2], [*edges[1::2], len(data)]))
        return left, len(data), [{"start": a, "end": b} for a, b in merged]

    return with_computed(rows.join(found, "__node", "left"), F.col(text), "kept binary, n_bytes long, removed array<struct<start:long,end:long>>",
                         cut, F.col("__spans")).drop("__node", "__spans")
