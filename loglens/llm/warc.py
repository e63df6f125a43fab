"""Writing captures as WARC archives and assembling them again when read."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CRLF, _BLANK_LINE = "\r\n", "\r\n\r\n"
_RECORD = ("archive string, type string, record_id string, concurrent_to string, refers_to string, "
           "target_uri string, captured_at string, http_length long, payload_digest string, content binary")


def _record(kind: str, record_id: Column, captured_at: str, mime: str, content: Column,
            headers: dict[str, Column]) -> Column:
    """One WARC record without its closing blank lines; null headers are left out."""
    lines = [F.lit(f"WARC/1.1{_CRLF}WARC-Type: {kind}{_CRLF}WARC-Date: {captured_at}{_CRLF}WARC-Record-ID: <"),
             record_id, F.lit(f">{_CRLF}Content-Type: {mime}{_CRLF}")]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)), F.lit("")) for name, value in headers.items()]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit(_BLANK_LINE), content)


def write_captures(captures: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 1000) -> None:
    """Write a request, a response and a metadata record per row, as ``.gz`` archives.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest key holds the payload; the others become revisit records that
    refer to it. A null payload is written as an empty one, a null url without
    a target. Rows that repeat the largest key all hold the payload. A row with
    a null key is named by its content.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = captures.select(
        F.coalesce(F.col(key).cast("string"), F.concat(F.lit("unnamed-"), F.md5(F.concat_ws(" ", url, payload)))).alias("name"),
        F.col(key).alias("key"), F.regexp_replace(F.col(url), r"[\r\n]+", "%0A").alias("url"),
        body.alias("body"), F.sha1(body.cast("binary")).alias("digest"))
    large = F.octet_length("body") >= min_revisit_bytes
    copies = rows.where(large).groupBy("digest").agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(copies, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("key"))
    name = lambda part, of="name": F.concat(F.lit(f"urn:{part}:"), F.col(of).cast("string"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
                    F.octet_length("body").cast("string"), F.lit(_BLANK_LINE))
    shared = {"WARC-Target-URI": F.col("url")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    joined = {"WARC-Concurrent-To": F.concat(F.lit("<"), name("capture"), F.lit(">"))}
    response = F.when(revisit, _record(
        "revisit", name("capture"), captured_at, "application/http;msgtype=response", http, shared | digest | {
            "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.concat(F.lit("<"), name("capture", "original"), F.lit(">"))})
    ).otherwise(_record("response", name("capture"), captured_at, "application/http;msgtype=response",
                        F.concat(http, "body"), shared | digest))
    request = _record("request", name("request"), captured_at, "application/http;msgtype=request", F.concat(
        F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{_BLANK_LINE}")), shared | joined)
    metadata = _record("metadata", name("metadata"), captured_at, "application/warc-fields",
                       F.concat(F.lit("key: "), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(_CRLF)), shared | joined)
    # The line separator is what closes a WARC record, so a text file of records is an archive.
    rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write.option(
        "lineSep", _BLANK_LINE).option("compression", "gzip").text(path)


def _take_record(stream: bytearray) -> tuple[dict[str, str], bytes] | None:
    """Cut the first record off ``stream`` if it is all there."""
    end = stream.find(b"\r\n\r\n")
    if end < 0:
        return None
    headers = {}
    for line in stream[:end].decode("utf-8", "replace").split(_CRLF)[1:]:
        name, _, value = line.partition(":")
        headers[name.lower()] = value.strip()
    start = end + 4
    stop = start + int(headers.get("content-length", 0))
    if len(stream) < stop + 4:
        return None
    content = bytes(stream[start:stop])
    del stream[:stop + 4]
    return headers, content


def _fields(archive: str, headers: dict[str, str], content: bytes) -> tuple:
    """A row of ``_RECORD``; a response's HTTP headers are cut off its payload."""
    identifier = lambda name: headers[name].strip("<>") if name in headers else None
    length, digest = None, headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    if headers.get("warc-type") in ("response", "revisit") and headers.get("content-type", "").startswith("application/http"):
        head, _, content = content.partition(b"\r\n\r\n")
        for line in head.lower().split(b"\r\n"):
            if line.startswith(b"content-length:"):
                length = int(line.partition(b":")[2])
    if headers.get("warc-type") == "response":
        length, digest = len(content), hashlib.sha1(content).hexdigest()
    return (archive, headers.get("warc-type"), identifier("warc-record-id"), identifier("warc-concurrent-to"),
            identifier("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-date"), length, digest, content)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives under ``path``.

    Spark streams an archive into one task in pieces that end at blank lines;
    records are put together again by their declared lengths, so payloads may
    hold anything, and memory is bounded by the largest record. A record that
    is cut off at the end of an archive is not returned.
    """
    pieces = spark.read.option("lineSep", _BLANK_LINE).text(path).select(
        F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, current, found, size = bytearray(), None, [], 0
        for batch in batches:
            for archive, piece in zip(batch.column(0), batch.column(1)):
                if archive.as_py() != current:
                    stream, current = bytearray(), archive.as_py()
                stream += piece.as_py() + b"\r\n\r\n"
                while record := _take_record(stream):
                    found.append(_fields(current, *record))
                    size += len(record[1])
                if size > 4_000_000:
                    yield _batch(found)
                    found, size = [], 0
        if found:
            yield _batch(found)

    return pieces.mapInArrow(parse, _RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _RECORD.split(", ")]
    kinds = [pa.string()] * 7 + [pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit record, with what is concurrent to it.

    ``request`` and ``metadata`` hold the content of the records whose
    concurrent-to identifier names the capture; null if there is none. Where a
    capture has several, the one with the smallest record id is taken. Copies
    of a response record stay separate rows.
    """
    def concurrent(kind: str) -> DataFrame:
        return records.where(F.col("type") == kind).where("concurrent_to is not null").groupBy(
            F.col("concurrent_to").alias("record_id")).agg(F.min(F.struct("record_id", "content")).alias(kind))

    return (records.where(F.col("type").isin("response", "revisit")).drop("concurrent_to")
            .join(concurrent("request"), "record_id", "left").join(concurrent("metadata"), "record_id", "left"))
