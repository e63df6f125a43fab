"""Groups of similar documents by an exact Jaccard join on word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import chain, groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.columns import with_computed
from loglens.llm.filtering import only
from loglens.llm.graph import connected_components
from loglens.llm.hashing import mix, window_hashes, word_hashes

#: Sets are compared with sets of their size class; classes grow by this ratio.
_CLASS_RATIO = 1.5
#: Ways to deal a set into parts that are tried while too many parts stay empty.
_DEALS = 6
#: Outlines of sets have at most so many bits.
_OUTLINE_BITS = 1 << 13


def shingles_of(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes((text or b"").lower())
    return np.unique(window_hashes(words, min(size, len(words)))) if words.size else words


def frequent_shingles(documents: DataFrame, text: str, shingle: int, most: int = 500_000) -> np.ndarray:
    """Hashes of shingles that stand in many documents, sorted; at most ``most``.

    Signatures leave them out, so that documents which share a common passage
    are not taken for similar. That decides how fast groups are found, not
    which, so it is enough to count within chunks of a partition and to send
    on what is common there.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = chain.from_iterable(batch.column(0) for batch in batches)
        waiting, size = [], 0
        for value in chain(texts, [None]):
            if value is not None:
                waiting.append(shingles_of(value.as_py(), shingle))
                size += len(waiting[-1])
            if waiting and (value is None or size > 4_000_000):
                found, counts = np.unique(np.concatenate(waiting), return_counts=True)
                common = counts >= 8
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[common].view(np.int64)), pa.array(counts[common])], names=["shingle", "n"])
                waiting, size = [], 0

    counted = documents.select(F.col(text).cast("binary")).mapInArrow(count, "shingle long, n long")
    rows = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(most).select("shingle")
    return np.sort(rows.toArrow()["shingle"].to_numpy().view(np.uint64))


def _part_signatures(shingles: np.ndarray, parts: int, deal: int) -> tuple[np.ndarray, int]:
    """A hash for each part that is not empty, and their number; ``deal`` chooses how parts are made."""
    part = (mix(shingles + np.uint64(deal)) % np.uint64(parts)).astype(np.int64)
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, part, mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    names = np.arange(parts, dtype=np.uint64) + np.uint64(deal << 32)
    found = mix(sums + mix(names))[np.bincount(part, minlength=parts) > 0]
    return found, len(found)


def _fine_signatures(shingles: np.ndarray, parts: int, deal: int) -> tuple[np.ndarray, int]:
    """Up to four hashes for each part, and the number of parts with all four.

    A part is dealt into quarters, and each hash leaves out one of them, unless
    nothing else is in the part. A part with all four has one in common with
    any that differs from it in one shingle, even if that has fewer.
    """
    place = (mix(shingles + np.uint64(deal)) % np.uint64(4 * parts)).astype(np.int64)
    sums, filled = np.zeros(4 * parts, np.uint64), np.bincount(place, minlength=4 * parts).reshape(parts, 4)
    np.add.at(sums, place, mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    names = np.arange(4 * parts, dtype=np.uint64).reshape(parts, 4) + np.uint64(deal << 32)
    sums = sums.reshape(parts, 4)
    others = (filled > 0).sum(axis=1, keepdims=True) - (filled > 0)
    return mix(sums.sum(axis=1, keepdims=True) - sums + mix(names))[others > 0], int((others > 0).all(axis=1).sum())


def signatures_of(shingles: np.ndarray, similarity: Fraction, frequent: np.ndarray, fine: bool = False) -> np.ndarray:
    """Hashes of which any two similar, unequal sets have at least one in common.

    Similar sets differ in at most d shingles. Dealt by hash into more than
    d + e parts, they have more than e equal parts; each part is one signature.
    If no more than e parts are empty, an equal one has shingles, hence the
    pair has a signature in common. Otherwise both sets are dealt again. The
    first deal leaves out ``frequent`` shingles, by which sets differ no more.

    ``fine`` signatures are twice as many and cover twice as many shingles
    each: of more than d / 2 + e parts, more than e differ in one shingle or
    none. Sets that only share a passage hardly ever have one in common.
    """
    size, found = len(shingles), []
    rare = shingles[~_is_in(shingles, frequent)]
    for level in {int(log(n) / log(_CLASS_RATIO)) for n in (size, int(size / similarity)) if size}:
        largest = int(_CLASS_RATIO ** (level + 1)) + 1
        differing = int(2 * largest * (1 - similarity) / (1 + similarity))
        if not differing:
            continue  # equal sets only, and those are grouped beforehand
        spoilt, deals = (differing // 2, _fine_signatures) if fine else (differing, _part_signatures)
        for deal in range(_DEALS):
            signatures, filled = deals(shingles if deal else rare, spoilt + 3 + differing // 8, level * _DEALS + deal)
            found.append(signatures)
            if filled > spoilt:
                break
        else:
            found.append(mix(np.array([level], np.uint64)))
    return np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)


def _is_in(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


def outline_of(shingles: np.ndarray) -> bytes:
    """About a bit for each shingle: whether an odd number of them falls into that place.

    Two outlines never differ in more bits than their sets do in shingles. A
    longer outline is shortened by adding its second half to the first.
    """
    bits = min(1 << max(6, (len(shingles) - 1).bit_length()), _OUTLINE_BITS)
    place = mix(shingles ^ np.uint64(0xD1342543DE82EF95)) & np.uint64(bits - 1)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def possible_links(outlines: list[bytes], sizes: np.ndarray, similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect all sets which may be similar, judged by outlines and sizes alone."""
    words = min(map(len, outlines)) // 8
    bits = np.array([np.bitwise_xor.reduce(np.frombuffer(o, np.uint64).reshape(-1, words)) for o in outlines])
    alike, unlike = similarity.denominator + similarity.numerator, similarity.denominator - similarity.numerator

    def search(query: int, wanted: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(wanted)
        differing = np.bitwise_count(bits[others] ^ bits[query]).sum(axis=1, dtype=np.int64)
        differing = np.maximum(differing, np.abs(sizes[others] - sizes[query]))
        return others[differing * alike <= (sizes[others] + sizes[query]) * unlike]

    return _span(np.ones(len(sizes), bool), search)


class InvertedIndex:
    """Which sets hold each shingle, for searches by number of common shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        self.shingles, rank, self.lengths = np.unique(shingles, return_inverse=True, return_counts=True)
        # The inverted lists one after another: sorted by shingle, then by set.
        self.lists = np.sort(rank * len(sets) + np.repeat(np.arange(len(sets)), self.sizes))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def search(self, query: np.ndarray, similarity: Fraction, wanted: np.ndarray) -> np.ndarray:
        """Sets of ``wanted`` (a flag per set) that are similar to ``query``.

        A similar set has at least T of the query's shingles. It therefore
        occurs in one of all but the T - 1 longest lists: those short lists
        are merged, and the long ones are only probed, by binary search, for
        the sets found.
        """
        place = np.searchsorted(self.shingles, query)
        place = place[place < len(self.shingles)]
        known = place[np.isin(self.shingles[place], query)]
        least, count = ceil(similarity * len(query)), len(self.sizes)
        if len(known) < least:
            return np.empty(0, np.int64)
        known = known[np.argsort(self.lengths[known], kind="stable")]
        short, long = known[:len(known) - least + 1], known[len(known) - least + 1:]
        merged = [self.lists[s:s + n] - r * count for r, s, n in zip(short, self.starts[short], self.lengths[short])]
        found, common = np.unique(np.concatenate(merged), return_counts=True)
        fits = wanted[found] & (self.sizes[found] >= least) & (self.sizes[found] * similarity.numerator <= len(query) * similarity.denominator)
        found, common = found[fits], common[fits]
        step = max(1, 1_000_000 // max(1, len(long)))
        for start in range(0, len(found), step):
            probes = long[:, None] * count + found[None, start:start + step]
            at = np.minimum(np.searchsorted(self.lists, probes), len(self.lists) - 1)
            common[start:start + step] += (self.lists[at] == probes).sum(axis=0)
        union = len(query) + self.sizes[found] - common
        return found[common * similarity.denominator >= union * similarity.numerator]


def spanning_links(sets: list[np.ndarray], queries: np.ndarray, similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links of the queries do.

    Sets that are already connected are not compared again. A link between two
    groups has an end outside the largest group. If all sets are queries, those
    that have joined it therefore need no search of their own; otherwise that
    end may be no query, and every query is searched.
    """
    index = InvertedIndex(sets)
    return _span(queries, lambda query, wanted: index.search(sets[query], similarity, wanted))


def _span(queries: np.ndarray, search: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links between places of ``queries``; ``search`` finds those of the flagged places that one is linked with."""
    group, links = np.arange(len(queries)), []
    waiting, all_ask = queries.copy(), queries.all()
    while waiting.any():
        largest = np.bincount(group).argmax() if all_ask else -1
        outside = np.flatnonzero(waiting & (group != largest))
        if not outside.size:
            break
        query = outside[0]
        waiting[query] = False
        found = search(query, group != group[query])
        if found.size:
            joined, first = np.unique(group[found], return_index=True)
            links += [(query, other) for other in found[first]]
            group[np.isin(group, joined)] = group[query]
    return links


def _search_blocks(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Links within each ``block`` of ``members`` (block, node, asks, shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("block", "node", "asks", "shingles"))) for b in batches)
        for _, block in groupby(rows, key=lambda row: row[0]):
            _, nodes, asks, sets = zip(*block)
            links = spanning_links([np.frombuffer(s, np.uint64) for s in sets], np.array(asks, bool), similarity)
            if links:
                ends = np.array(nodes)[np.array(links)]
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return members.repartition("block").sortWithinPartitions("block", "node").mapInArrow(run, "a long, b long")


def group_similar(documents: DataFrame, similarity: Fraction = Fraction(8, 10), shingle: int = 5, text: str = "text",
                  key: str = "doc_id", block_rows: int = 4_000) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``shingle``-word shingles have at
    least the Jaccard ``similarity``; ``component_id`` is the smallest key that
    links reach, its own included. No link is missed. Documents without words,
    and null texts, are linked with nothing. Rows that share a key count as one
    document; rows without a key get no component.

    Sets that have a signature in common, and outlines that do not rule out a
    link, form clusters, which hold all links. Equal sets are reduced to one,
    and each cluster is searched in a task. A
    cluster of more than ``block_rows`` sets is searched in blocks that share
    some sets; only sets that then stand outside its largest group are
    compared with all blocks.
    """
    texts = documents.select(F.col(key).cast("long").alias("node"), text)
    sets = with_computed(texts, F.col(text), "n_shingles long, digest binary, outline binary", lambda data: _describe(data, shingle)).drop(text).checkpoint()
    distinct = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("node"))
    outlines = sets.join(distinct, "node", "left_semi").select("node", "n_shingles", "outline")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, text, shingle))
    clusters = _clusters(texts, outlines, text, shingle, similarity, frequent, fine=False)
    large = clusters.groupBy("cluster").count().where(F.col("count") > block_rows).select("cluster")
    if not large.isEmpty():
        # Passages in common can string many sets together; finer signatures part them.
        inside = clusters.join(large, "cluster").select("node").checkpoint()
        parted = _clusters(only(texts, inside, "node"), outlines, text, shingle, similarity, frequent, fine=True)
        clusters = clusters.join(large, "cluster", "left_anti").select("node", "cluster").union(parted)
    clusters = clusters.join(distinct, "node")
    links = _links_of_clusters(texts, clusters.select("node", "cluster"), text, shingle, similarity, block_rows)
    components = connected_components(links)
    return sets.join(distinct.select("digest", F.col("node").alias("first")), "digest", "left").join(
        components.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("node").alias(key), "n_shingles", F.coalesce("component", "first", "node").alias("component_id"))


def _describe(data: bytes | None, shingle: int) -> tuple[int, bytes, bytes]:
    shingles = shingles_of(data, shingle)
    return len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(), outline_of(shingles)


def _clusters(texts: DataFrame, outlines: DataFrame, text: str, shingle: int, similarity: Fraction, frequent: Broadcast,
              fine: bool) -> DataFrame:
    """``node`` and ``cluster`` of texts that may be similar to others.

    A passage in common can give very different texts a signature in common.
    Their outlines tell them apart, so such passages string no clusters together.
    """
    # Near copies have many signatures in common; the same group of texts is compared once.
    same = Window.partitionBy("signature")
    groups = _signatures(texts, text, shingle, similarity, frequent, fine).select(
        "node", F.bit_xor(F.xxhash64("node")).over(same).alias("group"), F.count(F.lit(1)).over(same).alias("n")
    ).where("n > 1").select("group", "node").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        found = set()
        for _, group in groupby(rows, key=lambda row: row[0]):
            _, nodes, sizes, drawn = zip(*group)
            if len(nodes) > 1:
                found.update((nodes[a], nodes[b]) for a, b in possible_links(drawn, np.array(sizes), similarity))
            if len(found) > 100_000:
                yield _pairs(found)
                found.clear()
        if found:
            yield _pairs(found)

    found = connected_components(groups.join(outlines, "node").select("group", "node", "n_shingles", "outline").repartition(
        "group").sortWithinPartitions("group", "node").mapInArrow(run, "a long, b long"))
    return found.union(found.select("component", "component").distinct()).toDF("node", "cluster")


def _pairs(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*pairs)], names=["a", "b"])


def _signatures(texts: DataFrame, text: str, shingle: int, similarity: Fraction, frequent: Broadcast, fine: bool) -> DataFrame:
    """``signature`` and ``node``: a row for each signature of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [signatures_of(shingles_of(value.as_py(), shingle), similarity, frequent.value, fine) for value in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), pa.array(np.repeat(part.column(0).to_numpy(), [len(f) for f in found]))],
                    names=["signature", "node"])

    return texts.where("node is not null").select("node", F.col(text).cast("binary")).mapInArrow(run, "signature long, node long")


def _links_of_clusters(texts: DataFrame, clusters: DataFrame, text: str, shingle: int, similarity: Fraction,
                       block_rows: int) -> DataFrame:
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).checkpoint()
    shingles = lambda rows: with_computed(rows, F.col(text), "shingles binary", lambda data: (shingles_of(data, shingle).tobytes(),)).drop(text)
    # The smallest node of a cluster stands in all its blocks and connects their groups.
    everywhere = F.when(F.col("node") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    members = shingles(only(texts, placed, "node")).withColumn("part", F.explode(everywhere))
    found = _search_blocks(members.select(F.struct("cluster", "part", F.lit(0).alias("other")).alias("block"), "node",
                                          F.lit(True).alias("asks"), "shingles"), similarity).checkpoint()
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return found
    groups = large.join(connected_components(found), "node", "left").withColumn("group", F.coalesce("component", "node"))
    sizes = groups.groupBy("cluster", "group").count().groupBy("cluster").agg(F.max(F.struct("count", "group"))["group"].alias("main"))
    groups = groups.join(sizes, "cluster").withColumn("outside", F.col("group") != F.col("main"))
    asking = groups.where("outside").groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("askers"))
    compared = shingles(only(texts, groups.join(asking, "cluster").select("cluster", "node", "own", "blocks", "outside", "askers").checkpoint(), "node"))
    asker = F.pmod(F.xxhash64("node", F.lit(1)), "askers").cast("int")
    questions = compared.where("outside").withColumn("at", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(i.alias("part"), asker.alias("other"))))).withColumn("asks", F.lit(True))
    answers = compared.withColumn("at", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("askers") - 1), lambda i: F.struct(F.col("own").alias("part"), i.alias("other"))))).withColumn("asks", F.lit(False))
    both = questions.union(answers).select(F.struct("cluster", "at.part", "at.other").alias("block"), "node", "asks", "shingles")
    return found.union(_search_blocks(both, similarity))
