"""Token ids of a corpus in compact binary files that keep the order of the documents.

Ids are ranked by how often the corpus has them, so frequent ones take one
byte. Files lie in ``blocks``, the id of each rank in ``ranking``. A block is::

    header       magic, partition, tokens before it in the partition, tokens, bytes of documents and of data
    documents    an Arrow stream of keys and token counts
    control      two bits a token: how many bytes it takes, less one; four tokens a byte
    data         the bytes of each rank, lowest first
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import new_work_dir

_HEADER = struct.Struct("<4sIQQQQ")
_MAGIC = b"TOKB"
BLOCK_TOKENS = 1 << 20
_BLOCKS_A_FILE = 16

_CODES = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
#: For each control byte, which bytes of its four tokens the data hold.
_PRESENT = (np.arange(4) <= _CODES[:, :, None]).reshape(256, 16)

_TEXT_BYTES_AT_ONCE = 12 << 20
_PIECES_REMEMBERED = 1 << 20


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit numbers."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    codes = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_PRESENT[control]].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack_ranks`` packed: one table lookup places all bytes."""
    present = _PRESENT[np.frombuffer(control, np.uint8)]
    whole = np.zeros(present.shape, np.uint8)
    whole[present] = np.frombuffer(data, np.uint8)
    return whole.reshape(-1).view("<u4")[:count]


class TextEncoder:
    """Token ids of texts by a byte-level tokenizer.

    Such a tokenizer starts a new token wherever white space follows another
    character, or a full stop or comma a letter or digit. Texts are cut there,
    and each different piece is encoded once and remembered, up to a bound.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)  # one character stands for one byte
        self.width = np.dtype("<u2" if len(self.token_bytes) <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.width)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces; those that can stand in one text are encoded together."""
        inner = [p for p in pieces if p and p[0] in " \t\n\r" and not p[-1].isspace()]
        ids = self._encode("".join(inner))
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(p.encode()) for p in inner]), "right")
        start, raw = 0, ids.tobytes()
        for piece, end in zip(inner, (ends * self.width.itemsize).tolist()):
            self.known[piece], start = raw[start:end], end
        for piece in set(pieces).difference(inner):
            self.known[piece] = self._encode(piece).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if pc.any(pc.match_substring(texts, "\0")).as_py():  # the mark used below
            found = [self._encode(text) for text in texts.to_pylist()]
            return np.concatenate(found), np.array([len(ids) for ids in found])
        marked = pc.replace_substring_regex(texts, r"([\pL\pN])([.,])", "\\1\0\\2")
        marked = pc.replace_substring_regex(marked, r"([^\s\pZ\v\x{85}\x{0}])([ \t\n\r])", "\\1\0\\2")
        pieces = pc.split_pattern(marked, "\0")
        different = pieces.flatten().dictionary_encode()
        names = different.dictionary.to_pylist()
        if len(self.known) > _PIECES_REMEMBERED:
            self.known.clear()
        if new := [name for name in names if name not in self.known]:
            self._learn(new)
        ids = [self.known[name] for name in names]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // self.width.itemsize
        starts, order = np.cumsum(lengths) - lengths, different.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[order])])
        places = np.arange(ends[-1]) + np.repeat(starts[order] - ends[:-1], lengths[order])
        offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        return np.frombuffer(b"".join(ids), self.width)[places], np.diff(ends[offsets])


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Starts and lengths of runs of texts that hold a few megabytes each."""
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + _TEXT_BYTES_AT_ONCE, "right")))
        yield start, end - start
        start = end


def _binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value of ``counts[i]`` numbers each, cut from ``values``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())])


def tokenize(documents: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (16- or 32-bit numbers, lowest byte first) of each whole text, ``end_id`` last."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _worker_encoder(shared.value)
            for start, count in _slices(batch.column(1)):
                part = batch.slice(start, count)
                ids, counts = encoder.encode(part.column(1))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                yield pa.RecordBatch.from_arrays([part.column(0), _binaries(ids, counts + 1)], names=["key", "ids"])

    source = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(run, "key long, ids binary")


_ENCODERS: dict[int, TextEncoder] = {}


def _worker_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps what it has learned from task to task."""
    name = hash(definition)
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = TextEncoder(definition)
    return _ENCODERS[name]


def rank_ids(tokens: DataFrame, width: np.dtype, ids: int) -> np.ndarray:
    """Every id of the vocabulary, the most frequent first, equal ones by id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ids, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), width), minlength=ids)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    counted = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(ids, np.int64)
    total[counted["id"].to_numpy()] = counted["n"].to_numpy()
    return np.argsort(-total, kind="stable").astype("<u4")


def _block(partition: int, before: int, keys: list, ids: list[np.ndarray], rank_of: np.ndarray) -> bytes:
    documents = pa.record_batch([pa.array(keys, pa.int64()), pa.array([len(x) for x in ids], pa.int64())], names=["key", "n_tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as stream:
        stream.write_batch(documents)
    listed, values = sink.getvalue().to_pybytes(), np.concatenate(ids)
    control, data = pack_ranks(rank_of[values])
    return _HEADER.pack(_MAGIC, partition, before, len(values), len(listed), len(data)) + listed + control + data


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> None:
    """Tokenize whole texts and write their ids under ``path`` in ascending order of ``key``.

    ``definition`` is the JSON text of a byte-level tokenizer. Each document
    ends with ``end_id``; null and empty texts hold only that. Null keys come
    first, rows that repeat a key stay, and an empty table gives no blocks.
    """
    spark, encoder = documents.sparkSession, TextEncoder(definition)
    width, work = encoder.width, new_work_dir(spark, "token-ids")
    tokenize(documents, definition, end_id, key, text).write.option("compression", "zstd").parquet(work)
    tokens = spark.read.schema("key long, ids binary").parquet(work)
    ranking = rank_ids(tokens, width, len(encoder.token_bytes))
    spark.createDataFrame(pa.table({"rank": np.arange(len(ranking)), "id": ranking.astype(np.int64)})).coalesce(1).write.parquet(f"{path}/ranking")
    shared = spark.sparkContext.broadcast(np.argsort(ranking).astype("<u4"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, before, size, keys, ids = 0, 0, 0, [], []

        def block() -> pa.RecordBatch:
            return pa.record_batch([pa.array([_block(partition, before, keys, ids, shared.value)], pa.binary())], names=["value"])

        for batch in batches:
            for where, name, value in zip(*batch.columns):
                partition = where.as_py()
                keys.append(name.as_py())
                ids.append(np.frombuffer(value.as_py(), width))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, size, keys, ids = before + size, 0, [], []
        if keys:
            yield block()

    ordered = tokens.repartitionByRange("key").sortWithinPartitions("key", "ids").select(F.spark_partition_id(), "key", "ids")
    # Spark's text files hold the bytes of their rows as they are.
    ordered.mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", _BLOCKS_A_FILE).text(f"{path}/blocks")


def _blocks_of(content: memoryview) -> Iterator[tuple[int, int, int, memoryview, memoryview, memoryview]]:
    """Partition, tokens before, tokens, documents, control and data of each block of a file."""
    place = 0
    while place < len(content):
        magic, partition, before, count, listed, data = _HEADER.unpack_from(content, place)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        first = place + _HEADER.size
        second = first + listed
        third = second + -(-count // 4)
        place = third + data
        yield partition, before, count, content[first:second], content[second:third], content[third:place]
        place += 1  # the line end after each row


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each document under ``path``.

    ``start`` counts the tokens of all documents before it. ``ids`` are 32-bit
    numbers, lowest byte first, as ``numpy.frombuffer`` takes them.
    """
    files = spark.read.format("binaryFile").load(f"{path}/blocks").select("content")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found = [(p, before + count) for p, before, count, *_ in _blocks_of(memoryview(content.as_buffer()))]
                yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 2, names=["p", "n"])

    # One number for each partition that was written.
    totals = dict(files.mapInArrow(measure, "p long, n long").groupBy("p").agg(F.max("n")).collect())
    starts, total = {}, 0
    for partition in sorted(totals):
        starts[partition], total = total, total + totals[partition]
    ranking = spark.read.schema("rank long, id long").parquet(f"{path}/ranking").orderBy("rank").toArrow()["id"].to_numpy().astype("<u4")
    shared = spark.sparkContext.broadcast((starts, ranking))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for partition, before, count, listed, control, data in _blocks_of(memoryview(content.as_buffer())):
                    documents = pa.ipc.open_stream(listed).read_next_batch()
                    lengths = documents.column(1).to_numpy()
                    first = shared.value[0][partition] + before + np.cumsum(lengths) - lengths
                    ids = shared.value[1][unpack_ranks(control, data, count)]
                    yield pa.record_batch([documents.column(0), pa.array(first), documents.column(1), _binaries(ids, lengths)],
                                          names=["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
