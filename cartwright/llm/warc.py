"""Web archives: a Spark data source for WARC files.

``spark.read.format("warc").load(folder)`` gives one row per record. Each
archive file is one partition. Of a record the headers are read first; when
its type or another header column fails a pushed-down filter, or when payloads
are not asked for, the rest of the record is skipped without being unpacked.
``df.write.format("warc").save(folder)`` writes one compressed archive per
task.

Records are compressed one by one, as the format recommends, and each states
its packed length in the gzip header's ``sl`` field. Archives from elsewhere
that lack the field, and uncompressed ones, are read as well.

``archive_pages`` turns web pages into archive rows in which equal payloads
are stored once.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import Row, StructType

SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
"""Columns that are WARC headers."""

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
"""What a revisit record names as the reason that its payload is elsewhere."""

CHUNK = 1 << 12
"""Bytes read or unpacked at a time, about as many as a record's headers take."""

BUFFER = 1 << 20
"""Bytes of an archive fetched at a time, whatever number of records they hold."""

DATE = "2026-07-01T00:00:00Z"


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else path.replace("file:", "file://", 1))


def _one_line(value: object) -> str:
    return " ".join(str(value).split())


def packed_record(row: Row) -> bytes:
    """One record, compressed, with its packed and full lengths in the gzip header."""
    body = bytes(row.payload) if row.payload is not None and row.record_type != "revisit" else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes or 0}\r\n\r\n".encode()
    headers = {name: getattr(row, column) for column, name in HEADERS.items()}
    headers |= {
        "WARC-Date": DATE,
        "WARC-Profile": REVISIT_PROFILE if row.record_type == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    lines = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in headers.items() if v is not None)
    plain = f"WARC/1.1\r\n{lines}\r\n".encode() + http + body + b"\r\n\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = squeeze.compress(plain) + squeeze.flush()
    length = 10 + 2 + 12 + len(packed) + 8
    extra = b"sl" + struct.pack("<HII", 8, length & 0xFFFFFFFF, len(plain) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra
    return head + packed + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


class _Member:
    """The record at the file's present place, read only as far as asked."""

    def __init__(self, file, size: int):
        self.file, self.start, self.size = file, file.tell(), size
        self.data, self.packed_length, self.ended = bytearray(), None, False
        first = file.read(CHUNK)
        self.gzip = first[:2] == b"\x1f\x8b"
        if self.gzip and len(first) > 24 and first[3] & 4 and first[12:14] == b"sl":
            self.packed_length = struct.unpack("<I", first[16:20])[0]
        self.unpack = zlib.decompressobj(31) if self.gzip else None
        self._take(first, CHUNK)

    def _take(self, chunk: bytes, most: int) -> None:
        """Add what ``chunk`` holds; of packed bytes, those that make more than ``most`` wait."""
        self.data += self.unpack.decompress(chunk, most) if self.gzip else chunk
        self.ended = not chunk or self.gzip and self.unpack.eof

    def _next(self, most: int) -> None:
        waiting = self.unpack.unconsumed_tail if self.gzip else b""
        self._take(waiting or self.file.read(max(most, CHUNK)), max(most, CHUNK))

    def until(self, n: int) -> None:
        while len(self.data) < n and not self.ended:
            self._next(n - len(self.data))

    def find(self, mark: bytes, at: int = 0) -> int:
        """Where ``mark`` ends; reads on until it is found."""
        while (found := self.data.find(mark, at)) < 0:
            if self.ended:
                raise ValueError(f"record at byte {self.start} has no end of headers")
            self.until(len(self.data) + 1)
        return found + len(mark)

    def skip(self, length: int) -> None:
        """Go on to the next record; this one has ``length`` bytes unpacked."""
        if not self.gzip:
            self.file.seek(min(self.start + length, self.size))
        elif self.packed_length:
            self.file.seek(self.start + self.packed_length)
        else:
            while not self.ended:
                self.data.clear()
                self._next(BUFFER)
            self.file.seek(self.file.tell() - len(self.unpack.unused_data))


def _fields(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_records(file, size: int, wanted: dict[str, frozenset], payloads: bool) -> Iterator[tuple]:
    """Rows of an open archive; ``wanted`` has the values allowed in header columns."""
    while file.tell() < size:
        member = _Member(file, size)
        head = member.find(b"\r\n\r\n")
        fields = _fields(bytes(member.data[:head]))
        total = head + int(fields.get("content-length", 0)) + 4
        values = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
        if all(values[c] in allowed for c, allowed in wanted.items()):
            length, body = None, head
            if fields.get("content-type", "").startswith("application/http"):
                body = member.find(b"\r\n\r\n", head)
                stated = _fields(bytes(member.data[head:body])).get("content-length")
                length = int(stated) if stated else None
            payload = None
            if payloads and values["record_type"] != "revisit":
                member.until(total)
                payload = bytes(member.data[body : total - 4])
            yield (*values.values(), total - 4 - body if length is None else length, payload)
        member.skip(total)


@dataclass
class ArchiveFile(InputPartition):
    path: str
    size: int


class WarcReader(DataSourceReader):
    """Plans one partition per archive and applies equality filters on header columns while reading."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.payloads = str(options.get("payloads", "true")).lower() == "true"
        self.wanted: dict[str, frozenset] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, EqualTo | In):
                allowed = frozenset([f.value] if isinstance(f, EqualTo) else f.value) - {None}
                self.wanted[column] = self.wanted.get(column, allowed) & allowed
            elif not (column in self.wanted and isinstance(f, IsNotNull)):
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = _filesystem(self.path)
        found = store.get_file_info(pafs.FileSelector(root, recursive=True))
        files = [ArchiveFile(f.path, f.size) for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz")) and f.size]
        return sorted(files, key=lambda f: f.path) or [ArchiveFile("", 0)]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition.size:
            store, _ = _filesystem(self.path)
            with store.open_input_file(partition.path) as stored, io.BufferedReader(stored, BUFFER) as file:
                yield from read_records(file, partition.size, self.wanted, self.payloads)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceWriter):
    """Each task writes one archive under a name of its own; an attempt that fails removes what it wrote."""

    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, rows: Iterator[Row]) -> Written:
        store, root = _filesystem(self.path)
        store.create_dir(root, recursive=True)
        final = f"{root}/{uuid.uuid4().hex}.warc.gz"
        part = f"{final}.part"
        try:
            with store.open_output_stream(part, compression=None) as out:
                for row in rows:
                    out.write(packed_record(row))
        except BaseException:
            store.delete_file(part)
            raise
        return Written(part)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = _filesystem(self.path)
        for m in messages:
            if m:
                store.move(m.path, m.path.removesuffix(".part"))

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = _filesystem(self.path)
        for m in messages:
            if m:
                store.delete_file(m.path)


class WarcSource(DataSource):
    """Options: the path, and ``payloads`` ("false" leaves payloads packed and null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def payload_digest(payload: Column) -> Column:
    """A payload's SHA-1 in upper-case base32: 5 hex digits make 4 letters."""
    hex_column = F.sha1(payload)
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    def four(i: int):
        bits = F.conv(F.substring(hex_column, 5 * i + 1, 5), 16, 10).cast("int")
        return [F.substring(letters, F.shiftright(bits, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)]

    return F.concat(*[c for i in range(8) for c in four(i)])


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive rows for ``page_id, url, html``: of equal payloads one is a response and the others revisit it.

    The response is the page with the largest id. Payloads under
    ``least_bytes`` are always stored. A null html is an empty payload, a null
    url leaves the header out. Rows that share a page id each give a record;
    with equal payloads too, each of them holds it.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    known = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    repeated = known.where("n > 1").select("sha1", "holder")
    found = rows.join(repeated, "sha1", "left")
    revisits = F.coalesce(F.col("page_id") != F.col("holder"), F.col("holder").isNotNull()) & (F.col("payload_bytes") >= least_bytes)
    return found.select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisits, F.concat(F.lit("<urn:page:"), F.col("holder"), F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), payload_digest(F.col("payload"))).alias("payload_digest"),
        "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload"),
    )
