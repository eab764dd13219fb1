"""Web archives written and read as chunks, never as whole records.

Pages become WARC records: the page with the smallest id among those of equal
payload is a response, the others are revisits that name it. Reading gives a table of
chunks keyed by record and chunk number, each with the payload digest up to there,
so a record of any size passes through in pieces.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.files import open_input, open_output
from salescast.llm.parts import numbered, with_facts
from salescast.llm.staging import broadcast_if_small, map_batches, spread_rows, staged
from salescast.sources.sinks import fresh_run_dir

CHUNK_BYTES = 1 << 20
#: Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 0
#: An archive file is closed once it holds this much.
FILE_BYTES = 256 << 20
_DATE = "2024-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CHUNK_DDL = "archive string, record long, page_id long, record_type string, refers_to long, declared_bytes long, declared_digest string, chunk int, bytes long, digest string, last boolean"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with the payload's size and SHA-1, and the page it repeats, if any.

    A null payload is empty. Repeated rows come out each; rows without ``page_id``
    repeat nothing. Pages are stored once and stay there: only digests are compared.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = [F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("sha1")]
    rows = numbered(pages.select("page_id", "url", "html", *digests), "pages", compression="zstd")
    known = rows.where(F.col("page_id").isNotNull() & (F.col("size") >= min_bytes)).select("row", "page_id", "sha1")
    first = known.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    repeats = known.join(broadcast_if_small(staged(first, "repeated-payloads")), "sha1").where("refers_to != page_id")
    return with_facts(rows, repeats.select("row", "refers_to")).drop("row")


def _header(page_id: int, url: str | None, kind: str, digest: str, size: int, refers_to: int | None, block: int) -> bytes:
    record = f"urn:page:{'' if page_id is None else page_id}"
    target = "".join(c for c in url or record if c > " ")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record}>", f"WARC-Date: {_DATE}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {size}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join([*lines, f"Content-Length: {block}"]) + "\r\n\r\n").encode()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one record per row into archives under ``folder``; returns their paths (path, records).

    ``pages`` are those of :func:`with_revisits`. A retried task writes files under
    new names, and only files of the returned table count. No pages give no files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records, done = None, "", 0, []
        for batch in batches:
            html = batch.column(2)
            for i, (page_id, url, size, sha1, refers_to) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1, 3, 4, 5)))):
                if out is None:
                    path, records = f"{folder}/{uuid.uuid4().hex}.warc", 0
                    out = open_output(path)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                payload = html[i].as_buffer() if refers_to is None and html[i].is_valid else b""
                kind = "response" if refers_to is None else "revisit"
                out.write(_header(page_id, url, kind, digest, size, refers_to, len(_HTTP) + len(payload)) + _HTTP)
                view = memoryview(payload)
                for at in range(0, len(view), CHUNK_BYTES):
                    out.write(view[at : at + CHUNK_BYTES])
                out.write(b"\r\n\r\n")
                records += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    done.append((path, records))
        if out is not None:
            out.close()
            done.append((path, records))
        if done:
            yield pa.record_batch([pa.array([p for p, _ in done]), pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    return map_batches(pages.select("page_id", "url", "html", "size", "sha1", "refers_to"), run, "path string, records long")


def _page(value: str) -> int | None:
    number = value.strip("<>").rpartition(":")[2]
    return int(number) if number else None


class _Buffered:
    """Reads small pieces of a stream from one held block."""

    def __init__(self, file: BinaryIO):
        self._file, self._held, self._at = file, b"", 0

    def _fill(self) -> None:
        if self._at == len(self._held):
            self._held, self._at = self._file.read(CHUNK_BYTES), 0

    def read(self, n: int) -> bytes:
        self._fill()
        part = self._held[self._at : self._at + n]
        self._at += len(part)
        return part

    def until(self, end: bytes) -> bytes:
        """Everything before ``end``, which is passed over; what is left if it never comes."""
        found = b""
        while not found.endswith(end):
            self._fill()
            at = self._held.find(end[-1:], self._at)
            part = self.read(at + 1 - self._at if at >= 0 else CHUNK_BYTES)
            if not part:
                return found
            found += part
        return found.removesuffix(end)


def record_chunks(path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, dict[str, str], int, bytes, str, bool]]:
    """(record number, header, chunk number, data, digest of the payload so far, whether it is the last) of each record in an archive.

    An empty payload has one empty chunk.
    """
    with open_input(path) as raw:
        file, record = _Buffered(raw), 0
        while head := file.until(b"\r\n\r\n"):
            header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            left = int(header["Content-Length"]) - len(file.until(b"\r\n\r\n")) - 4
            digest, chunk = hashlib.sha1(), 0
            while True:
                data = bytearray()
                while len(data) < min(chunk_bytes, left) and (part := file.read(min(chunk_bytes, left) - len(data))):
                    data += part
                digest.update(data)
                left -= len(data)
                if left and not data:
                    raise ValueError(f"{path} ends within record {header['WARC-Record-ID']}")
                yield record, header, chunk, bytes(data), base64.b32encode(digest.digest()).decode(), not left
                chunk += 1
                if not left:
                    break
            file.until(b"\r\n\r\n")
            record += 1


def read_archives(paths: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives named in ``paths`` (path).

    One row per record and chunk, with the record's declared payload size and digest,
    the chunk's size, the digest of the payload up to its end, and its ``data`` if wanted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, held = [], 0
            for record, header, chunk, data, digest, last in record_chunks(path, chunk_bytes):
                rows.append(
                    (
                        path, record, _page(header["WARC-Record-ID"]), header["WARC-Type"], _page(header.get("WARC-Refers-To", "")), int(header["X-Payload-Length"]),
                        header["WARC-Payload-Digest"].removeprefix("sha1:"), chunk, len(data), digest, last, *([data] if with_data else []),
                    )
                )
                held += len(data) if with_data else 0
                if held >= 4 * chunk_bytes or len(rows) == 5000:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    schema = _CHUNK_DDL + (", data binary" if with_data else "")
    return map_batches(spread_rows(paths.select("path")), run, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def archive_report(chunks: DataFrame) -> DataFrame:
    """One row per record: page, payload size and digest, kind, and the page that a revisit refers to.

    Size and digest of a response are those of the bytes read; a revisit declares them.
    """
    own = F.col("record_type") == "response"
    end = F.max(F.when(F.col("last"), F.col("digest")))
    return (
        chunks.groupBy("archive", "record", "page_id", "record_type", "refers_to", "declared_bytes", "declared_digest")
        .agg(F.sum("bytes").alias("bytes"), end.alias("digest"))
        .select(
            "page_id",
            F.when(own, F.col("bytes")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
            F.when(own, F.col("digest")).otherwise(F.col("declared_digest")).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives in the shared folder and reports what they hold, read back."""
    pages = with_revisits(spark.read.parquet(f"{data_dir}/pages.parquet"))
    paths = staged(write_archives(pages, fresh_run_dir(spark, "archives")), "archive-paths")
    return archive_report(read_archives(paths, with_data=False))
