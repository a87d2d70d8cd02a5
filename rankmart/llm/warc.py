"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames of about ``FRAME_BYTES``; each frame is
compressed on its own. A bundle ends with the seek table of the Zstandard
seekable format, a frame that plain decoders skip, so a bundle is also an
ordinary ``.warc.zst`` file. The index maps every record to its frame and its
place in there: one record is read by decompressing one frame.

Of pages with equal payloads only the one with the largest page_id is stored
as a response; the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.llm import files
from rankmart.llm.graph import stored
from rankmart.session import scratch_folder

FRAME_BYTES = 1 << 20       # records of a frame before compression
BUNDLE_BYTES = 1 << 28      # compressed frames of a bundle
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"   # the pages carry no time of capture
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of ``refers_to`` that leaves the payload out.

    Both keep the payload's digest, and its length in the HTTP header.
    """
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # A line break in an address would end the header.
    target = "".join((url or "").split())
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {CAPTURED}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            *([f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def read_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and block of the record at ``at``, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError("no WARC record starts here")
    head = dict(line.split(": ", 1) for line in lines[1:])
    start = end + 4
    stop = start + int(head["Content-Length"])
    return head, data[start:stop], stop + 4


class _Bundle:
    """An open bundle that takes whole frames."""

    def __init__(self, folder: str):
        self.name, self.out = files.create(folder, ".warc.zst")
        self.frames: list[tuple[int, int]] = []
        self.size = 0

    def add(self, data: bytes) -> None:
        packed = zstandard.compress(data, 3)
        self.out.write(packed)
        self.frames.append((len(packed), len(data)))
        self.size += len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE))
        self.out.close()


def seek_table(source: BinaryIO) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of a bundle."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    source.seek(size - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", source.read(8 * count))]
    return [(end - packed, packed) for end, packed in zip(accumulate(sizes), sizes)]


def read_frame(source: BinaryIO, place: tuple[int, int]) -> bytes:
    source.seek(place[0])
    return zstandard.ZstdDecompressor().decompressobj().decompress(source.read(place[1]))


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``(page_id, url, html, refers_to)`` rows; returns the index, one row per record.

    The index must be stored: it alone tells which bundles are complete.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, frame, size, rows, done = None, [], 0, [], []

        def flush() -> None:
            nonlocal frame, size, rows
            bundle.add(b"".join(frame))
            done.extend({"bundle": bundle.name, "frame": len(bundle.frames) - 1, **row} for row in rows)
            frame, size, rows = [], 0, []

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                bundle = bundle or _Bundle(folder)
                data = record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py())
                rows.append({"record_id": record_id(page_id.as_py()), "offset": size, "length": len(data)})
                frame.append(data)
                size += len(data)
                if size >= FRAME_BYTES:
                    flush()
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if bundle:
            if frame:
                flush()
            bundle.close()
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)

    schema = pa.schema([("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()),
                        ("offset", pa.int64()), ("length", pa.int64())])
    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(
        run, "record_id STRING, bundle STRING, frame INT, offset BIGINT, length BIGINT")


def fetch(index: DataFrame) -> DataFrame:
    """The records of these index rows: ``(record_id, record)``. Each opens one frame."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_file(row["bundle"]) as source:
                    data = read_frame(source, seek_table(source)[row["frame"]])
                found = data[row["offset"]:row["offset"] + row["length"]]
                yield pa.RecordBatch.from_arrays([pa.array([row["record_id"]]), pa.array([found])], ["record_id", "record"])

    return index.select("record_id", "bundle", "frame", "offset", "length").mapInArrow(
        run, "record_id STRING, record BINARY")


def read_bundles(bundles: DataFrame) -> DataFrame:
    """What the records of whole bundles say: one row per record, payloads checked by their digests."""
    def number(text: str) -> int | None:
        return int(text[10:-1]) if text[10:-1] else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_file(name) as source:
                    for place in seek_table(source):
                        data, at, rows = read_frame(source, place), 0, []
                        while at < len(data):
                            head, block, at = read_record(data, at)
                            http, _, payload = block.partition(b"\r\n\r\n")
                            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                            kind = head["WARC-Type"]
                            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                                raise ValueError(f"{name}: {head['WARC-Record-ID']} is damaged")
                            refers_to = head.get("WARC-Refers-To")
                            rows.append({"page_id": number(head["WARC-Record-ID"]), "payload_digest": digest,
                                         "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                                         "record_type": kind, "refers_to": refers_to and number(refers_to)})
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    return bundles.select("bundle").mapInArrow(
        run, "page_id BIGINT, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT")


def archive(spark: SparkSession, pages: DataFrame, least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write all pages to bundles in ``folder`` and read every record back.

    Payloads under ``least_bytes`` are never shared. A null html is an empty
    payload. A page without page_id is stored, and is a revisit only if another
    page with its payload has one. The index is kept in ``<folder>/index``.
    """
    folder = folder or scratch_folder(spark, "warc")
    source = pages.selectExpr("CAST(page_id AS BIGINT) AS page_id", "url", "html",
                              "sha1(CAST(coalesce(html, '') AS BINARY)) AS digest")
    firsts = stored(source.groupBy("digest").agg(F.max("page_id").alias("first")), "warc")
    roles = source.join(firsts, "digest").withColumn("refers_to", F.expr(
        f"IF(coalesce(octet_length(html), 0) >= {least_bytes} AND NOT page_id <=> first, first, NULL)"))
    write_bundles(roles, folder).write.parquet(f"{folder}/index")
    bundles = stored(spark.read.parquet(f"{folder}/index").select("bundle").distinct(), "warc")
    return read_bundles(bundles.repartition(max(1, bundles.count())))
