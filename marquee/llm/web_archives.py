"""Web archives in ZIP packages: written by Spark tasks, read back by range without extraction.

A package holds stored (uncompressed) members::

    archive/data.warc.gz   one gzip member per WARC record
    indexes/index.cdx      one line per record: page id, offset and size in the archive

Since members are stored, a record's bytes lie at a fixed place of the
package.  The reader parses the central directory (ZIP64 too), finds the
archives and their indexes, and reads only the ranges it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import new_file, new_folder, open_folder, staged

WRITTEN = "file string, records long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
WIDE = 0xFFFFFFFF


# -- ZIP packages ------------------------------------------------------------

@dataclass
class Member:
    name: str
    stored: bool
    size: int
    header: int


def _wide_fields(extra: bytes, sizes: list[int]) -> list[int]:
    """Replace saturated 32-bit fields by those of the ZIP64 extra field (id 1), in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, n = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, at + 4))
            return [next(wide) if x == WIDE else x for x in sizes]
        at += 4 + n
    return sizes


def list_members(handle, size: int) -> list[Member]:
    """The members of a ZIP file, from its central directory."""
    tail_at = max(0, size - 65557)  # the end record, with the longest comment
    handle.seek(tail_at)
    tail = handle.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        handle.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", handle.read(56), 32)
    handle.seek(start)
    directory, at, members = handle.read(length), 0, []
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, names, extras, notes = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        plain, packed, header = _wide_fields(extra, [plain, packed, header])
        members.append(Member(name, method == 0, packed, header))
        at += 46 + names + extras + notes
    return members


def member_start(handle, member: Member) -> int:
    """Where the bytes of a stored member begin in its package."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    handle.seek(member.header)
    names, extras = struct.unpack_from("<HH", handle.read(30), 26)
    return member.header + 30 + names + extras


class PackageWriter:
    """Streams one archive member to a package, then adds its index and the directories.

    Sizes follow the data in a ZIP64 data descriptor, so nothing is held but the index.
    """

    def __init__(self, out):
        self.out, self.at, self.entries = out, 0, []
        self.begin("archive/data.warc.gz")

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)
        self.crc = zlib.crc32(data, self.crc)

    def begin(self, name: str) -> None:
        self.name, self.header, self.crc = name.encode(), self.at, 0
        extra = struct.pack("<HHQQ", 1, 16, 0, 0)
        self.write(struct.pack("<IHHHHHIIIHH", 0x04034B50, 45, 8, 0, 0, 0x21, 0, WIDE, WIDE, len(name), len(extra))
                   + self.name + extra)
        self.data, self.crc = self.at, 0

    def finish(self) -> None:
        crc, size = self.crc, self.at - self.data
        self.entries.append((self.name, crc, size, self.header))
        self.write(struct.pack("<IIQQ", 0x08074B50, crc, size, size))

    def close(self, index: bytes) -> None:
        self.finish()
        self.begin("indexes/index.cdx")
        self.write(index)
        self.finish()
        start = self.at
        for name, crc, size, header in self.entries:
            extra = struct.pack("<HHQQQ", 1, 24, size, size, header)
            self.write(struct.pack("<IHHHHHHIIIHHHHHII", 0x02014B50, 45, 45, 8, 0, 0, 0x21, crc, WIDE, WIDE, len(name),
                                   len(extra), 0, 0, 0, 0, WIDE) + name + extra)
        length, count, wide_end = self.at - start, len(self.entries), self.at
        self.write(struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, count, count, length, start))
        self.write(struct.pack("<IIQI", 0x07064B50, 0, wide_end, 1))
        self.write(struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, count, count, WIDE, WIDE, 0))
        self.out.close()


# -- WARC records --------------------------------------------------------------

def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written (without the ``sha1:`` label)."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: a response with the payload, or a revisit with only its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(page_id)}
    if url is not None:
        head["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else "%" + c.encode().hex("%") for c in url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": _urn(refers_to),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if ": " in line)


def parse_record(member: bytes) -> dict:
    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    h = _headers(head)
    http, payload = rest[:int(h["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda urn: int(urn.rpartition(":")[2][:-1])
    revisit = h["WARC-Type"] == "revisit"
    digest = h["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {h['WARC-Record-ID']} does not match its digest")
    return {"page_id": number(h["WARC-Record-ID"]), "url": h.get("WARC-Target-URI"), "record_type": h["WARC-Type"],
            "refers_to": number(h["WARC-Refers-To"]) if revisit else None, "payload_digest": digest,
            "payload_bytes": int(_headers(http)["Content-Length"]), "payload": None if revisit else payload}


# -- Spark jobs ------------------------------------------------------------------

def _digest() -> Column:
    return F.sha2(F.coalesce("html", F.lit("")), 256)


def first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload an earlier page (smaller id) already has.

    Only digests and ids are shuffled.  One very common payload is joined from
    the table of repeated digests, which Spark may split or broadcast by size.
    """
    digests = staged(pages.select("page_id", _digest().alias("digest"),
                                  F.octet_length(F.coalesce("html", F.lit(""))).alias("bytes"))
                     .where(F.col("bytes") >= least_bytes), "digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return digests.join(firsts.where("n > 1"), "digest").where("page_id > refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0,
                   most_bytes: int = 1 << 30) -> str:
    """Write a record per page (page_id, url, html) into ZIP packages under ``folder``; returns the folder.

    Of equal payloads of at least ``least_bytes``, the page with the smallest id
    is a response and the others revisit it.  Null html is an empty payload, a
    null url leaves out the header; rows without a page_id are left out, repeated
    rows get a record each, other columns are ignored.  A package is closed once its archive exceeds ``most_bytes``.
    """
    folder = folder or new_folder(pages.sparkSession, "web-archives")
    pages = pages.where("page_id is not null").select("page_id", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, index, done = None, [], []

        def close():
            package.close("".join(json.dumps(x) + "\n" for x in index).encode())
            done.append((name, len(index)))
            index.clear()

        for b in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if package is None:
                    name, out = new_file(folder, "pages", ".wacz")
                    package = PackageWriter(out)
                record = make_record(page_id, url, (html or "").encode(), refers_to)
                index.append([page_id, package.at - package.data, len(record)])
                package.write(record)
                if package.at > most_bytes:
                    close()
                    package = None
        if package is not None:
            close()
        if done:
            yield pa.record_batch({"file": [x[0] for x in done], "records": pa.array([x[1] for x in done], pa.int64())})

    linked = pages.withColumn("digest", _digest()).join(
        first_copies(pages, least_bytes), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    linked.mapInArrow(write, WRITTEN).write.parquet(f"{folder}/packages")
    return folder


def read_archives(spark: SparkSession, folder: str, split_bytes: int = 1 << 24) -> DataFrame:
    """Every record of the packages under ``folder``, with its payload (null for revisits).

    The packages' directories and indexes are read first; then tasks read
    ranges of about ``split_bytes`` of the archives, so one large package is shared by many.
    """
    def splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        for b in batches:
            for file in b.column(0).to_pylist():
                with fs.open_input_file(posixpath.join(path, file)) as f:
                    members = {m.name: m for m in list_members(f, f.size())}
                    index = members["indexes/index.cdx"]
                    f.seek(member_start(f, index))
                    lines = [json.loads(x) for x in f.read(index.size).splitlines()]
                    base = member_start(f, members["archive/data.warc.gz"])
                rows, sizes, first = [], [], None
                for _, at, size in lines:
                    first = at if first is None else first
                    sizes.append(size)
                    if at + size - first >= split_bytes:
                        rows.append((file, base + first, sizes))
                        sizes, first = [], None
                if sizes:
                    rows.append((file, base + first, sizes))
                yield pa.record_batch({"file": [r[0] for r in rows], "start": pa.array([r[1] for r in rows], pa.int64()),
                                       "sizes": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        for b in batches:
            for row in b.to_pylist():
                with fs.open_input_file(posixpath.join(path, row["file"])) as f:
                    f.seek(row["start"])
                    data = f.read(sum(row["sizes"]))
                at, records = 0, []
                for size in row["sizes"]:
                    records.append(parse_record(data[at:at + size]))
                    at += size
                    if len(records) == 1000 or at == len(data):
                        yield pa.RecordBatch.from_pylist(records, schema=RECORD_SCHEMA)
                        records = []

    packages = spark.read.parquet(f"{folder}/packages")
    ranges = staged(packages.repartition(max(1, packages.count()), "file").mapInArrow(
        splits, "file string, start long, sizes array<long>"), "ranges")
    return ranges.repartition(max(1, ranges.count()), "file", "start").mapInArrow(read, RECORDS)


RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload", pa.binary())])
