"""Finding benchmark passages in documents by multi-pattern search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import with_computed

# Maps A-Z to a-z and every ASCII byte that is no letter or digit to a space.
_FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split() if text else []


class PassageMatcher:
    """Wu-Manber search, on words, for passages of one length.

    The two words at the end of the current position are looked up in a shift
    table, which tells how far the next possible match is; most word pairs
    stand in no passage, so most positions are skipped. Where the shift is
    zero, passages with that ending and the same first word are compared.
    """

    def __init__(self, passages: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.by_ending: dict[tuple, list] = defaultdict(list)
        for words, items in passages.items():
            for end in range(self.block, length + 1):
                pair = words[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, length), length - end)
            self.by_ending[words[-self.block:], words[0]].append((words, sorted(items)))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start and items of every occurrence of a passage in ``words``."""
        end, furthest = self.length, self.length - self.block + 1
        while end <= len(words):
            ending = tuple(words[end - self.block:end])
            step = self.shift.get(ending, furthest)
            if step == 0:
                start = end - self.length
                for passage, items in self.by_ending.get((ending, words[start]), ()):
                    if tuple(words[start:end]) == passage:
                        yield start, items
            end += step or 1


def _matchers(items: list[tuple[str, bytes]], window: int) -> list[PassageMatcher]:
    passages: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            passages[length][tuple(words[start:start + length])].add(item)
    return [PassageMatcher(found, length) for length, found in sorted(passages.items())]


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of about ``limit`` bytes of text."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        if row[1] is None:
            continue
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                            text: str = "text", item: str = "item_id", item_text: str = "text",
                            block_bytes: int = 4_000_000) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` are the merged word ranges [start, end) in which ``window``
    consecutive words of a benchmark item occur; items with fewer words count
    as a whole. ``hit_items`` are the ids of those items, in text order. Null
    and empty texts have no words and no hits; items without an id hit spans
    but are not listed. Documents stay where they are: the benchmark is sent to
    the tasks in blocks of about ``block_bytes``, one pass over the documents
    each, so a benchmark of any size fits.
    """
    spark = documents.sparkSession
    schema = "n_words long, hit_spans array<struct<start:long,end:long>>, hit_items array<string>"
    found, blocks = documents, _blocks(benchmark, item, item_text, block_bytes)
    block, first = next(blocks, []), True
    while block is not None:
        matchers, following = spark.sparkContext.broadcast(_matchers(block, window)), next(blocks, None)

        def search(data: bytes | None, matchers=matchers) -> tuple:
            words, spans, items = words_of(data), [], set()
            for matcher in matchers.value:
                for start, names in matcher.occurrences(words):
                    spans.append((start, start + matcher.length))
                    items.update(n for n in names if n is not None)
            return len(words), merge_spans(spans), sorted(items)

        if first:
            found = with_computed(found, F.col(text), schema, search)
        else:
            earlier = found.withColumnsRenamed({"hit_spans": "__spans", "hit_items": "__items"})
            found = with_computed(earlier, F.col(text), schema, search).withColumns({
                "hit_spans": _union_of_spans(F.concat("__spans", "hit_spans")),
                "hit_items": F.array_sort(F.array_union("__items", "hit_items")),
            }).drop("__spans", "__items")
        if following is not None:
            found = found.checkpoint()  # else the matchers of all blocks would be in memory at once
        block, first = following, False
    return found


def _union_of_spans(spans: Column) -> Column:
    """Merged ranges of an array of ranges, as an expression."""
    return F.aggregate(
        F.array_sort(spans), F.array().cast("array<struct<start:long,end:long>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(span))))


def merge_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching ranges as one, in order."""
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged
