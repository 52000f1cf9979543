"""Web archives: pages written as WARC records and read back in sequence.

Each record is a gzip member of its own. The reader decompresses a member piece
by piece, takes as many bytes as the record's content length says and checks
the digests, so its memory does not depend on the size of records or archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import written
from hirelens.session import work_dir
from hirelens.sources.tables import read_table

# Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
CAPTURED_AT = "1970-01-01T00:00:00Z"
_PIECE = 1 << 16
_PAGE_URN = "urn:x-page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(sha1) -> str:
    return "sha1:" + base64.b32encode(sha1.digest()).decode()


def record_head(kind: str, record_id: str, block: int, fields: dict[str, str | None]) -> bytes:
    """The header lines of a record; fields without a value are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>",
             *(f"{name}: {value}" for name, value in fields.items() if value is not None), f"Content-Length: {block}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                captured_at: str = CAPTURED_AT) -> bytes:
    """A response record, or a revisit that names the response with the same payload; compressed."""
    head = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = payload if refers_to is None else b""
    revisit = refers_to is not None
    name = lambda page: _PAGE_URN + ("" if page is None else str(page))
    fields = {
        "WARC-Date": captured_at,
        # White space and control characters would break the header's lines.
        "WARC-Target-URI": url and re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{name(refers_to)}>" if revisit else None,
        "WARC-Payload-Digest": _digest(hashlib.sha1(payload)),
        "WARC-Block-Digest": _digest(hashlib.sha1(head + body)),
        "Content-Type": "application/http;msgtype=response"}
    packer = zlib.compressobj(wbits=31)
    parts = (record_head("revisit" if revisit else "response", name(page_id), len(head) + len(body), fields),
             head, body, b"\r\n\r\n")
    return b"".join(map(packer.compress, parts)) + packer.flush()


class _Members:
    """Bytes of one gzip member after another, decompressed as they are asked for."""

    def __init__(self, stream):
        self.stream, self.raw, self.ready, self.decoder = stream, b"", b"", None

    def open(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self.raw = self.raw or self.stream.read(_PIECE)
        self.decoder = zlib.decompressobj(wbits=31)
        return bool(self.raw)

    def more(self) -> bytes:
        """The next bytes of this member, empty at its end."""
        if self.ready:
            out, self.ready = self.ready, b""
            return out
        while not self.decoder.eof:
            self.raw = self.raw or self.stream.read(_PIECE)
            if not self.raw:
                raise ValueError("the archive ends inside a record")
            out = self.decoder.decompress(self.raw, _PIECE)
            self.raw = self.decoder.unused_data if self.decoder.eof else self.decoder.unconsumed_tail
            if out:
                return out
        return b""

    def head(self) -> dict[str, str]:
        """Header fields by lower-case name, up to the empty line; the first line is under ``""``."""
        data = b""
        while (end := data.find(b"\r\n\r\n")) < 0:
            piece = self.more()
            if not piece:
                raise ValueError("a record has no complete header")
            data += piece
        self.ready = data[end + 4:] + self.ready
        first, *lines = data[:end].decode("utf-8", "replace").split("\r\n")
        return {"": first} | {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}

    def take(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes, in pieces."""
        while size:
            piece = self.more()
            if not piece:
                raise ValueError("a record is shorter than its content length")
            piece, self.ready = piece[:size], piece[size:] + self.ready
            size -= len(piece)
            yield piece


def read_records(stream, with_payload: bool = True) -> Iterator[dict]:
    """Each HTTP record of an archive: page_id, type, refers_to, payload length, digest and, if wanted, payload.

    A record whose framing or digest is wrong raises ValueError. For a revisit,
    length and digest are those of the payload that it stands for. Records that
    hold no HTTP message are checked and skipped.
    """
    members = _Members(stream)
    while members.open():
        fields = members.head()
        is_http = fields.get("content-type", "").startswith("application/http")
        block, payload, kept, length, http = hashlib.sha1(), hashlib.sha1(), [], 0, b""
        in_head = is_http
        for piece in members.take(int(fields["content-length"])):
            block.update(piece)
            if in_head:
                http += piece
                end = http.find(b"\r\n\r\n")
                if end < 0:
                    continue
                http, piece, in_head = http[:end], http[end + 4:], False
            payload.update(piece)
            length += len(piece)
            if with_payload:
                kept.append(piece)
        if b"".join(iter(members.more, b"")) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        if fields.get("warc-block-digest", _digest(block)) != _digest(block):
            raise ValueError(f"wrong block digest in {fields.get('warc-record-id')}")
        if not is_http:
            continue
        revisit = fields["warc-type"] == "revisit"
        digest = fields.get("warc-payload-digest", _digest(payload))
        if not revisit and digest != _digest(payload):
            raise ValueError(f"wrong payload digest in {fields.get('warc-record-id')}")
        if revisit:
            length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        yield {"page_id": _page_of(fields["warc-record-id"]), "payload_bytes": length,
               "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(), "record_type": fields["warc-type"],
               "refers_to": _page_of(fields.get("warc-refers-to", "")),
               "payload": b"".join(kept) if with_payload and not revisit else None}


def _page_of(record_id: str) -> int | None:
    found = re.fullmatch(f"<{_PAGE_URN}(-?[0-9]+)>", record_id)
    return int(found[1]) if found else None


def _write_batches(batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int) -> Iterator[pa.RecordBatch]:
    """Each attempt of a task writes archives under names of its own; only those it returns count."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    out, done = None, []
    for batch in batches:
        for page in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
            if out is None:
                path = f"{root}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(path, compression=None)
                done.append(path)
            out.write(page_record(*(value.as_py() for value in page)))
            if out.tell() >= archive_bytes:
                out.close()
                out = None
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["path"])


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record for each page and return the archives' paths.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, that with
    the largest page_id is stored; the others refer to it. Rows that repeat
    this id are each stored. Null pages are empty; a null id gets no number.
    """
    raw = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), raw.alias("html"))
    digest = F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.sha2("html", 256))
    stored = rows.select("page_id", digest.alias("digest")).where("digest is not null").groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored")
    # Pages without a digest match nothing; keys of their own spread them over the tasks.
    alone = F.concat(F.lit("alone "), F.xxhash64("page_id", "url", "html").cast("string"))
    rows = rows.withColumn("digest", F.coalesce(digest, alone)).join(stored, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("stored"), F.col("stored")).alias("refers_to"))
    return written(rows.mapInArrow(partial(_write_batches, folder=folder, archive_bytes=archive_bytes), "path string"),
                   "archives")


_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _read_batches(batches: Iterator[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)
    for path in (path for batch in batches for path in batch.column("path").to_pylist()):
        rows, size = [], 0
        with store.open_input_stream(path, compression=None) as stream:
            for record in read_records(stream, with_payload):
                rows.append(record)
                size += len(record["payload"] or b"")
                if len(rows) == 10_000 or size > 32 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_archives(paths: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``paths``, which lie on the file system of ``folder``; one task reads each."""
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(
        partial(_read_batches, folder=folder, with_payload=with_payload),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and return what the archives hold, without the payloads."""
    folder = work_dir(spark, "llm/warc", fresh=True)
    paths = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(paths, folder, with_payload=False).drop("payload")
