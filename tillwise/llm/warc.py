"""Write pages to Zstandard-compressed WARC archives and read such archives back.

An archive starts with a skippable frame that holds the dictionary; then every
record is a frame of its own, so a reader can decode one record at a time.
Archives are written and read through Spark's text and binary file sources, so
they can lie in any store that Spark reaches, and a failed task leaves none of
its output behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME, DICTIONARY_FRAME, EMPTY_FRAME = 0xFD2FB528, 0x184D2A5D, 0x184D2A50
_VERSION = b"WARC/1.1"
# What most records share: the dictionary where there are too few pages to train one.
_COMMON = b"""WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:0>\r\nWARC-Date: 1970-01-01T00:00:00Z\r
WARC-Target-URI: https://www.\r\nWARC-Payload-Digest: sha1:\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: \r\n\r
HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: \r\n\r\n<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>"""
_STEP = 1 << 16


def _dictionary(pages: DataFrame, sample: int) -> bytes:
    """A dictionary of up to 64 KB from the first 64 KB of at most ``sample`` pages; it only affects the archives' size."""
    rows = pages.where("length(html) > 0").select(F.substring("html", 1, 1 << 16).alias("html")).limit(sample).collect()
    try:
        return zstandard.train_dictionary(1 << 16, [r.html.encode() for r in rows], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return _COMMON


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    name = f"urn:page:{'' if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else name}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return b"\r\n".join([_VERSION, *(x.encode() for x in head), b"", block, b"", b""])


def _archives(dictionary: bytes, date: str, limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole archives, each closed by the record that brings it to ``limit`` bytes; one is held at a time."""
    pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
    start = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
    frames, size = [start], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for row in batch.slice(at, 256).to_pylist():
                frames.append(pack(_record(row["page_id"], row["url"], row["html"].encode(), row["_first"], row["_revisit"], date)))
                size += len(frames[-1])
                if size >= limit:
                    yield pa.record_batch({"archive": pa.array([b"".join(frames)], pa.binary())})
                    frames, size = [start], 0
    if size:
        yield pa.record_batch({"archive": pa.array([b"".join(frames)], pa.binary())})


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", dictionary_sample: int = 500, archive_bytes: int = 1 << 26) -> None:
    """Write a record for every row of ``pages`` (integer page_id, url, html) to new archives in ``folder``.

    Of rows with equal payloads (the html in UTF-8, null = empty), the one with
    the largest page_id becomes a response, and the others revisits of it without
    a payload of their own.  Rows without a page_id revisit those that have one.
    A new archive begins once one has ``archive_bytes`` of compressed records, so
    that a task can read any of them whole.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("_digest", F.sha1(F.col("html").cast("binary")))
    repeated = pages.groupBy("_digest").agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1 and _first is not null")
    # Joined to the narrow rows first: a payload that very many pages share would put all their texts in one task.
    revisits = pages.select("page_id", "_digest").join(repeated, "_digest").where(~F.col("page_id").eqNullSafe(F.col("_first"))).distinct()
    revisits = revisits.select(F.col("page_id").alias("_page"), F.col("_digest").alias("_same"), "_first")
    told = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("_digest") == F.col("_same")), "left")
    rows = told.select("page_id", "url", "html", "_first", F.col("_first").isNotNull().alias("_revisit"))
    archives = rows.mapInArrow(partial(_archives, _dictionary(pages, dictionary_sample), date, archive_bytes), "archive binary")
    # The source puts a separator after each row: an empty skippable frame, which readers pass over.
    separator = struct.pack("<II", EMPTY_FRAME, 0).decode()
    archives.select(F.col("archive").cast("string")).write.option("lineSep", separator).option("maxRecordsPerFile", 1).text(folder)


def _decoded(content: bytes, path: str) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    view, at, unpack = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"{path}: {len(view) - at} stray bytes at {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & ~0xF == EMPTY_FRAME:
            if at + 8 + size > len(view):
                raise ValueError(f"{path}: the frame at {at} is cut off")
            if magic == DICTIONARY_FRAME and not at:
                own = bytes(view[8 : 8 + size])
                if own[:4] == struct.pack("<I", FRAME):
                    own = zstandard.ZstdDecompressor().decompress(own, max_output_size=1 << 27)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(own))
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"{path}: no frame begins at {at}")
        frame, start, parts = unpack.decompressobj(), at, []
        while not frame.eof:
            if at >= len(view):
                raise ValueError(f"{path}: the frame at {start} is cut off")
            parts.append(frame.decompress(view[at : at + _STEP]))
            at = min(at + _STEP, len(view))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _header(lines: list[bytes]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in lines)}


def parse_record(record: bytes, path: str = "") -> dict:
    """One record's fields; ValueError if a header is missing or a length or digest is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _header(lines)
    kind = fields.get("warc-type")
    if not gap or not version.startswith(b"WARC/1.") or missing(fields):
        raise ValueError(f"{path}: not a record: {head[:80]!r}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{path}: {fields['warc-record-id']} has {len(rest) - 4} bytes, not {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_header(http.split(b"\r\n")[1:]).get("content-length", len(payload)))
    told = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or told != digest(payload)):
        raise ValueError(f"{path}: the payload of {fields['warc-record-id']} isn't what its headers say")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": told,
        "payload_bytes": length,
        "payload": payload,
    }


def missing(fields: dict[str, str]) -> list[str]:
    """Mandatory headers that a record lacks or, for its length, doesn't state as a number."""
    gone = [k for k in ("warc-type", "warc-record-id", "warc-date") if not fields.get(k)]
    return gone + ["content-length"] * (not re.fullmatch("[0-9]+", fields.get("content-length", "")))


def _read(columns: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(c, pa.string())) for c in columns])
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            held, size = [], 0
            for record in _decoded(content.as_buffer(), path):
                held.append({k: v for k, v in parse_record(record, path).items() if k in columns})
                size += len(record)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """A row for every record of the archives in ``folder``; a damaged archive fails the read.

    Columns: record_id, record_type, target_uri, refers_to (a record_id, for
    revisits), payload_digest (SHA-1 in base32), payload_bytes (of the full
    payload, also for revisits) and, unless ``payload`` is false, payload.
    """
    types = {"record_id": "string", "record_type": "string", "target_uri": "string", "refers_to": "string", "payload_digest": "string", "payload_bytes": "bigint"}
    types |= {"payload": "binary"} if payload else {}
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(partial(_read, list(types)), ", ".join(f"{k} {v}" for k, v in types.items()))
