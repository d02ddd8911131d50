"""A Spark data source for WARC archives, and the records that archive pages without storing copies twice."""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it of a URI or local path; Hadoop writes local ones as file:/x."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def record_bytes(row: dict, date: str) -> bytes:
    """One record: an HTTP response whose body is the payload, or a revisit with its headers only."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_length']}\r\n\r\n").encode()
    block = http if row["record_type"] == "revisit" else http + payload
    named = {_HEADERS[k]: v for k, v in row.items() if k in _HEADERS and v is not None}
    for key in ("WARC-Record-ID", "WARC-Refers-To"):
        if key in named:
            named[key] = f"<{named[key]}>"
    if row["record_type"] == "revisit":
        named["WARC-Profile"] = _REVISIT
    named |= {"WARC-Date": date, "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = [f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in named.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def compress_record(record: bytes, level: int = 4) -> bytes:
    """A gzip member whose extra field ``sl`` holds its own length, so readers can step over it."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 24 + len(body) + 8
    extra = struct.pack("<H2sHII", 12, b"sl", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes files under names of their own; only files that a finished job lists are ever read.
    Every job leaves a list of its own, so later jobs add records to a folder.

    A lost or repeated task therefore leaves unlisted files at most.
    """

    def __init__(self, path: str, date: str, file_bytes: int):
        self.path, self.date, self.file_bytes = path, date, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _open(self.path)
        store.create_dir(folder, recursive=True)
        names, out = [], None
        for batch in iterator:
            for small in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                for row in small.to_pylist():
                    if out is None or out.tell() > self.file_bytes:
                        if out is not None:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = store.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                    out.write(compress_record(record_bytes(row, self.date)))
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _open(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/_files-{uuid.uuid4().hex}") as out:
            out.write("".join(f"{name}\n" for m in messages if m for name in m.files).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: files of a job that did not finish are not listed."""


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One task per archive file. Filters on record headers are applied before a payload is unpacked."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = f.value if isinstance(f, In) else [f.value]
                self.wanted.append((f.attribute[0], frozenset(values)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, folder = _open(self.path)
        found = store.get_file_info(fs.FileSelector(folder)) if store.get_file_info(folder).type == fs.FileType.Directory \
            else [store.get_file_info(folder)]
        lists = [f.path for f in found if f.base_name.startswith("_files-")]
        if lists:
            names = []
            for listed in lists:
                with store.open_input_stream(listed) as lines:
                    names += lines.read().decode().split()
        else:
            names = [f.base_name for f in found if re.search(r"\.warc(\.gz)?$", f.base_name)]
        base = self.path.rstrip("/") if found and found[0].path != folder else self.path.rpartition("/")[0]
        return [ArchiveFile(f"{base}/{name}") for name in names] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, path = _open(partition.path)
        types = {"payload_length": pa.int64(), "payload": pa.binary()}
        names = [*_HEADERS, "payload_length", "payload"]
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names],
                                              names)

        with io.BufferedReader(store.open_input_file(path), 1 << 20) as data:
            for row in read_records(data, self._keeps, self.with_payload):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > _BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()

    def _keeps(self, row: dict) -> bool:
        return all(row[name] in values for name, values in self.wanted)


def _parse_headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def read_records(data: io.BufferedReader, keep, with_payload: bool = True) -> Iterator[dict]:
    """Records of a plain or gzipped archive whose headers ``keep`` accepts.

    Only the first bytes of a record are unpacked to read its headers; the rest of an unwanted one
    is stepped over by its length (gzip members without a length must be unpacked to find their end).
    """
    while lead := data.read(24):
        start = data.tell() - len(lead)
        if lead[:2] == b"\x1f\x8b":
            size = struct.unpack("<I", lead[16:20])[0] if lead[3:4] == b"\x04" and lead[12:14] == b"sl" else 0
            data.seek(start)
            if size:
                def take(n: int, at: int = start, size: int = size) -> bytes:
                    data.seek(at + 24)
                    return zlib.decompressobj(-15).decompress(data.read(min(size - 32, n)), 0 if n >= size else n)
                end, whole = start + size, size
            else:
                member = zlib.decompressobj(31)
                unpacked, end = bytearray(), start
                while not member.eof and (chunk := data.read(1 << 16)):
                    unpacked += member.decompress(chunk)
                    end += len(chunk)
                end -= len(member.unused_data)
                take, whole = (lambda n, u=bytes(unpacked): u[:n]), len(unpacked)
        elif lead.strip():
            def take(n: int, at: int = start) -> bytes:
                data.seek(at)
                return data.read(n)
            end = whole = 0
        else:
            continue
        n, text = 2048, take(2048)
        while b"\r\n\r\n" not in text and n < (1 << 24):
            n, text = n * 4, take(n * 4)
        head = text.partition(b"\r\n\r\n")[0]
        fields = _parse_headers(head)
        length = int(fields.get("content-length", 0))
        if not end:
            end, whole = start + len(head) + 4 + length + 4, len(head) + 4 + length
        row = {name: fields.get(header.lower()) for name, header in _HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        if keep(row):
            http = fields.get("content-type", "").startswith("application/http")
            body_starts = len(head) + 4
            unpack = with_payload and row["record_type"] != "revisit"
            block = take(max(whole, n))[body_starts:body_starts + length] if unpack or len(text) < body_starts + min(length, 1024) \
                else text[body_starts:body_starts + length]
            inner, _, body = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
            stated = _parse_headers(inner).get("content-length") if http else None
            row["payload_length"] = int(stated) if stated is not None else length - len(inner) - 4 * bool(http)
            row["payload"] = body if unpack else None
            yield row
        data.seek(end)


class WarcSource(DataSource):
    """``format("warc")``: option ``path``; to read, ``payload`` (false leaves payloads packed); to
    write, ``date`` and ``fileBytes`` (a new file begins beyond it)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"),
                          int(self.options.get("filebytes", self.options.get("fileBytes", 1 << 28))))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive file or folder. Filters on header columns reach the reader, for which the
    session's setting ``spark.sql.python.filterPushdown.enabled`` is switched on."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_warc(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write records with the columns of :data:`SCHEMA` to gzipped archives in a folder, beside those already there."""
    records.sparkSession.dataSource.register(WarcSource)
    columns = [part.split()[0] for part in SCHEMA.split(", ")]
    records.select(*columns).write.format("warc").option("date", date).mode("append").save(path)


def archive_records(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html",
                    least_bytes: int = 100, prefix: str = "urn:page:") -> DataFrame:
    """A record for every page: of equal payloads of at least ``least_bytes``, the smallest id is the
    response and the others revisit it.

    Record ids are ``prefix`` and the page's id, which must be unique and not NULL. A NULL payload
    is empty and a NULL URI is left out. Rows of a payload are counted before they are shuffled, so
    a payload that very many pages share meets in no single task.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("target_uri"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("payload_length"))
    copies = (rows.filter(F.col("payload_length") >= least_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    again = (rows.select("id", "digest").join(copies, "digest").filter(F.col("id") != F.col("first"))
             .select("id", "first"))
    named = rows.join(again, "id", "left")
    revisit = F.col("first").isNotNull()
    return named.select(
        F.concat(F.lit(prefix), F.col("id").cast("string")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.concat(F.lit(prefix), F.col("first").cast("string")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"))
