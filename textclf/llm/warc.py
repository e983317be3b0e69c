"""Web archives: WARC files with one gzip member for each record.

Written and read through ``pyarrow.fs``, so a folder can be local (and shared) or in any
store that pyarrow reaches. Tasks write whole archives and list them in a manifest table;
an archive that no manifest lists (from a task that failed) is not part of the result.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.llm.tables import BROADCAST_ROWS, stored

ARCHIVE_BYTES = 1 << 28
CHUNK = 1 << 16
PAGE = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"  # pages carry no crawl time
MANIFEST = "path string, records long"


def _record(page: dict) -> bytes:
    """One record: a response with its payload, or a revisit with the response's HTTP head."""
    payload, first = page["payload"], page["refers_to"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if first is not None else head + payload
    own = f"{PAGE}{page['page_id']}" if page["page_id"] is not None else uuid.uuid4().urn
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{own}>", "WARC-Date": DATE,
              "WARC-Target-URI": quote(page["url"], safe="/:?#[]@!$&'()*+,;=%~") if page["url"] else own,
              "WARC-Payload-Digest": f"sha256:{page['digest']}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    if first is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE}{first}>", "WARC-Profile": REVISIT}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _compressed(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row (page_id, url, payload, digest, refers_to) to archives in
    ``folder``; returns their manifest. Evaluate it once, by storing it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if re.match(r"\w+:", folder) else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        out, name, count = None, "", 0
        found = []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, count = store.open_output_stream(f"{root}/{name}", compression=None), 0
                out.write(_compressed(_record({k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()})))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    found.append((name, count))
                    out = None
        if out is not None:
            out.close()
            found.append((name, count))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in found], pa.string()),
                                          pa.array([c for _, c in found], pa.int64())], ["path", "records"])

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, MANIFEST)


class DamagedRecord(ValueError):
    """A record whose framing or digest is wrong."""


def read_members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of one gzip member after the other, decompressed as it is read."""
    unpacker, parts, rest = zlib.decompressobj(31), [], b""
    while data := rest or stream.read(CHUNK):
        parts.append(unpacker.decompress(data))
        rest = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise DamagedRecord("the archive ends within a record")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """(fields, block) of a record, framed by its content length, its digests verified."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or rest[length:] != b"\r\n\r\n":
        raise DamagedRecord(f"wrong framing: {fields.get('warc-record-id')}")
    block = rest[:length]
    _, _, payload = block.partition(b"\r\n\r\n")
    checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (fields.get("warc-type") == "response")
    for name, content in checks:
        kind, _, digest = fields.get(name, "").partition(":")
        if digest and hashlib.new(kind, content).hexdigest() != digest:
            raise DamagedRecord(f"wrong {name}: {fields.get('warc-record-id')}")
    return fields, block


def read_archives(manifest: DataFrame) -> DataFrame:
    """A row for each record, in one pass over each archive: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to``, ``url`` and ``payload`` (null in a
    revisit). A damaged record stops the job."""

    def page(uri: str | None) -> int | None:
        return int(uri.strip("<>").removeprefix(PAGE)) if uri and uri.startswith(f"<{PAGE}") else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for fields, block in map(parse_record, read_members(stream)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)^content-length:\s*(\d+)", head, re.M)[1])
                    whole = fields["warc-type"] == "response"
                    rows.append((page(fields["warc-record-id"]), size, fields["warc-payload-digest"].partition(":")[2], fields["warc-type"],
                                 page(fields.get("warc-refers-to")), fields["warc-target-uri"], payload if whole else None))
                    held += len(block)
                    if held > 1 << 23:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    kinds = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
             ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), kinds)], [n for n, _ in kinds])

    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")
    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(run, schema)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write every page (page_id, url, html) to archives in ``folder``; returns the manifest.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is
    a response and the others revisit it. A null html is an empty payload, a null url is
    replaced by the record's own name. Pages without id are stored whole, as no record could
    refer to them. Other ids must be unique.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copies = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy(F.unhex("digest").alias("mark"))
                    .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("mark", "first"), "copies")
    few = copies.count() <= BROADCAST_ROWS // 4
    placed = rows.join(F.broadcast(copies) if few else copies, F.unhex("digest") == F.col("mark"), "left")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return stored(write_archives(placed.withColumn("refers_to", refers), folder), "manifest")
