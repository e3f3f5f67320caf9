"""Web archives: writing pages as WARC records and reading them back in sequence.

An archive is a row of gzip members with one record each. The reader takes it in
small pieces: it inflates incrementally, takes each record's length from its
header, and checks the block and payload digests on the way, so that a task holds
one record at most, or none of its body when only its description is wanted.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from txnrisk.session import materialize, work_dir

#: Payloads of fewer bytes are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
GZIP = 31  # zlib's window setting for gzip members
RECORD_FIELDS = ("record_key string, url string, record_type string, refers_to string, payload_bytes long, "
                 "payload_digest string")


def _digest(sha1: object) -> str:
    return "sha1:" + base64.b32encode(sha1.digest()).decode()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^s3[an]:", "s3:", path)  # Hadoop's names of the same store
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)


def record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member. Line ends inside a field become spaces."""
    fields = {"WARC-Type": kind, **fields, "WARC-Block-Digest": _digest(hashlib.sha1(block)), "Content-Length": str(len(block))}
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(key: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """A page as a response, or as a revisit of the record ``original`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {"WARC-Record-ID": f"<urn:page:{key or ''}>", "WARC-Date": date, "WARC-Target-URI": url,
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": _digest(hashlib.sha1(payload))}
    if original is None:
        return record("response", fields, http.encode() + payload)
    fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
               "WARC-Refers-To": f"<urn:page:{original}>"}
    return record("revisit", fields, http.encode())


class _Members:
    """The inflated bytes of an archive, read on demand; knows where its members end."""

    def __init__(self, source: BinaryIO):
        self.source, self.packed, self.plain = source, b"", bytearray()
        self.member = None

    def next_member(self) -> bool:
        """Go on to the next gzip member; false at the end of the archive."""
        self.packed = self.packed or self.source.read(READ_BYTES)
        self.member = zlib.decompressobj(GZIP) if self.packed else None
        return self.member is not None

    def more(self) -> bool:
        """Inflate some more of this member; false if it has ended."""
        if self.member.eof:
            return False
        self.packed = self.packed or self.source.read(READ_BYTES)
        if not self.packed:
            raise ValueError("the archive ends inside a record")
        self.plain += self.member.decompress(self.packed, READ_BYTES)
        self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """Bytes up to and with ``mark``."""
        start = 0
        while (at := self.plain.find(mark, start)) < 0:
            start = max(0, len(self.plain) - len(mark) + 1)
            if not self.more():
                raise ValueError("a record's header does not end")
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        """The next bytes, ``n`` at most and one at least."""
        while not self.plain:
            if not self.more():
                raise ValueError("a record is shorter than its header says")
        out = bytes(self.plain[:n])
        del self.plain[:n]
        return out


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_records(source: BinaryIO, payloads: bool = False) -> Iterator[dict]:
    """The page records of an archive in order; ``payload`` too if ``payloads``.

    Raises ValueError if lengths don't fit or a digest is wrong. A revisit has no
    payload of its own; its length and digest are those of the page it repeats.
    """
    archive = _Members(source)
    while archive.next_member():
        head = _fields(archive.until(b"\r\n\r\n"))
        left, block, body = int(head["content-length"]), hashlib.sha1(), hashlib.sha1()
        http, kept, size = b"", [], 0
        in_body = not head.get("content-type", "").startswith("application/http")
        while left:
            part = archive.take(left)
            left -= len(part)
            block.update(part)
            if not in_body:
                http += part
                in_body = b"\r\n\r\n" in http
                http, _, part = http.partition(b"\r\n\r\n") if in_body else (http, b"", b"")
            size += len(part)
            body.update(part)
            if payloads:
                kept.append(part)
        # A member's last piece may hold its checksum alone and so add no bytes.
        while len(archive.plain) <= 4 and archive.more():
            pass
        name = head.get("warc-record-id")
        if archive.plain != b"\r\n\r\n":
            raise ValueError(f"record {name} does not have the length that its header says")
        archive.plain.clear()
        if _digest(block) != head["warc-block-digest"]:
            raise ValueError(f"record {name} has a wrong block digest")
        kind = head["warc-type"]
        if kind not in ("response", "revisit"):
            continue
        if kind == "revisit":
            size = int(_fields(http)["content-length"])
        elif _digest(body) != head["warc-payload-digest"]:
            raise ValueError(f"record {name} has a wrong payload digest")
        key = lambda field: re.sub(r"^<urn:page:|>$", "", head.get(field, "")) or None
        yield {"record_key": key("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": kind,
               "refers_to": key("warc-refers-to"), "payload_bytes": size,
               "payload_digest": base64.b32decode(head["warc-payload-digest"][5:]).hex()} | (
                   {"payload": b"".join(kept)} if payloads else {})


def write_archives(pages: DataFrame, key: str, url: str, text: str) -> DataFrame:
    """Write every row as a record; returns a table with the ``path`` of each archive.

    Payload is the text in UTF-8, empty for null. Of equal payloads of
    ``MIN_SHARED_BYTES`` or more, the row with the largest key is the response and
    the others revisit it; rows that share the largest key are all responses. Only
    groups of two or more enter the join, with one row each. A retried task writes
    under a new name, and only archives of finished tasks are listed.
    """
    payload = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1 and original is not null")
    shared = materialize(shared.drop("n"), "shared-payloads")
    rows = rows.join(shared, "digest", "left").select(
        F.col("key").cast("string").alias("key"), "url", "payload",
        F.when(~F.col("original").eqNullSafe(F.col("key")), F.col("original")).cast("string").alias("original"))
    folder, date = work_dir(pages.sparkSession, "archives"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, out, task = [], None, TaskContext.get()
        for batch in batches:
            for k, u, body, original in zip(*(c for c in batch.columns), strict=True):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}-{len(paths)}.warc.gz")
                    system, path = _open(paths[-1])
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                    out.write(record("warcinfo", {"WARC-Date": date, "Content-Type": "application/warc-fields"},
                                     b"format: WARC File Format 1.1\r\n"))
                out.write(page_record(k.as_py(), u.as_py(), body.as_py(), original.as_py(), date))
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return materialize(rows.mapInArrow(write, "path string"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of all archives in the column ``path``, one archive per task at a time."""
    schema = RECORD_FIELDS + (", payload binary" if payloads else "")

    def packed(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in records:
            rows.append(row)
            size += len(row.get("payload", b"")) + 256
            if size > READ_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [(f.name, {"long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary()}.get(
            f.dataType.simpleString(), pa.string())) for f in fields]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = _open(path)
                with system.open_input_stream(inner, compression=None) as source:
                    for found in packed(read_records(source, payloads)):
                        yield pa.RecordBatch.from_arrays(
                            [found.column(n).cast(t) for n, t in types], names=[n for n, _ in types])

    fields = _parse_datatype_string(schema).fields
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)
