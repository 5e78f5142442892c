"""Web pages in WARC files inside ZIP archives.

Each archive holds a WARC file of gzipped records and an index of them, both
stored without ZIP compression. A reader looks both up in the archive's
directory and reads blocks of records in place, so archives are never extracted
and one large archive is read by many tasks. Files are opened through
``pyarrow.fs`` by URI, so the folder can be on any storage that it knows.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.llm.common import slices
from tenantpulse.llm.zip_ranges import data_range, members
from tenantpulse.plans.common import materialize
from tenantpulse.session import new_run_dir, ship_package
from tenantpulse.sources.tables import read_table

WARC_MEMBER = "archive/pages.warc.gz"
INDEX_MEMBER = "indexes/blocks.txt"
BLOCK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
TASK_BYTES = 1 << 23
RECORD_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """One gzipped record: the page as a response, or, with ``refers_to``, a
    revisit that has only the headers."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_ID}{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or RECORD_ID, safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", "WARC-Profile: "
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def _write(folder: str, date: str):
    """Write a partition's pages to archives of about ``ARCHIVE_BYTES``. Names
    are unique to the attempt, and only finished tasks report theirs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in slices(batches, "html") for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.zip"
            with store.open_output_stream(f"{root}/{name}") as sink, \
                    zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as archive:
                blocks, start, at = [], 0, 0
                with archive.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                    while row is not None and at < ARCHIVE_BYTES:
                        record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode(),
                                             row["refers_to"], date)
                        warc.write(record)
                        at += len(record)
                        if at - start >= BLOCK_BYTES:
                            blocks.append(f"{start} {at - start}")
                            start = at
                        row = next(rows, None)
                if at > start:
                    blocks.append(f"{start} {at - start}")
                archive.writestr(INDEX_MEMBER, "\n".join(blocks))
            yield pa.record_batch({"archive": pa.array([f"{folder}/{name}"])})

    return run


def _open(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def _find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The record blocks of each archive as byte ranges of the archive."""
    for batch in batches:
        for uri in batch.column("archive").to_pylist():
            with _open(uri) as file:
                found = {member.name: member for member in members(file, file.size())}
                start, _ = data_range(file, found[WARC_MEMBER])
                index_at, index_size = data_range(file, found[INDEX_MEMBER])
                file.seek(index_at)
                blocks = [tuple(map(int, line.split()))
                          for line in file.read(index_size).decode().splitlines()]
            yield pa.record_batch({"archive": pa.array([uri] * len(blocks), pa.string()),
                                   "offset": pa.array([start + at for at, _ in blocks], pa.int64()),
                                   "size": pa.array([size for _, size in blocks], pa.int64())})


def parse_records(block: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each gzipped record."""
    while block:
        unpack = zlib.decompressobj(31)
        record = io.BytesIO(unpack.decompress(block) + unpack.flush())
        block = unpack.unused_data
        head = _headers(record)
        body = io.BytesIO(record.read(int(head["content-length"])))
        yield head, _headers(body), body.read()


def _headers(source: io.BytesIO) -> dict[str, str]:
    """The fields up to the first empty line; names in lower case."""
    lines = iter(source.readline, b"\r\n")
    next(lines)
    return {name.lower(): value.strip() for name, _, value in
            (line.decode().partition(":") for line in lines)}


def _page(record_id: str | None) -> int | None:
    name = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(name) if name else None


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["archive"]) as file:
                file.seek(row["offset"])
                block = file.read(row["size"])
            pages = []
            for head, http, payload in parse_records(block):
                new = head["warc-type"] == "response"
                pages.append({
                    "page_id": _page(head["warc-record-id"]),
                    "url": head["warc-target-uri"],
                    "payload_bytes": len(payload) if new else int(http["content-length"]),
                    "payload_digest": payload_digest(payload) if new
                    else head["warc-payload-digest"].removeprefix("sha1:"),
                    "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")),
                    "payload": payload if new else None})
            yield pa.RecordBatch.from_pylist(pages, schema=_PAGE_SCHEMA)


_PAGE_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("record_type", pa.string()),
                          ("refers_to", pa.int64()), ("payload", pa.binary())])


def write_archives(spark: SparkSession, pages: DataFrame, folder: str,
                   date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to archives in ``folder`` and
    return their URIs in a column ``archive``.

    Of pages with equal html the one with the smallest ``page_id`` is a
    response and the others revisit it. Null html is an empty payload. A page
    without an id is always a response. Other columns are ignored.
    """
    ship_package(spark)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn(
                            "digest", F.unhex(F.sha1("html")))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = materialize(spark, first.where("copies > 1").select("digest", "first"),
                           folder + "/repeated-payloads")
    told = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first"))
        .alias("refers_to"))
    return materialize(spark, told.mapInArrow(_write(folder + "/archives", date), "archive string"),
                       folder + "/written")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in a column ``archive``: ``page_id``,
    ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits)."""
    blocks = archives.mapInArrow(_find_blocks, "archive string, offset long, size long")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return blocks.repartition(size // TASK_BYTES + 1, "archive", "offset").mapInArrow(
        _read_blocks, "page_id long, url string, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages and report every record as read back."""
    folder = os.path.join(new_run_dir(spark, "web-archives"))
    archives = write_archives(spark, read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives).drop("payload", "url")
