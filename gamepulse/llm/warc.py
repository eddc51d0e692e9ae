"""WARC archives as a Spark data source, ``format("warc")``.

Reading plans one partition for about ``split_bytes`` of archive files, and smaller ones
if there would be fewer than ``least_splits``. Each
record is a gzip member of its own or plain text. The reader parses a record's
headers first, and filters on record_type, record_id, target_uri, refers_to and
payload_digest are applied to them there. The payload of a record that is
filtered out, or of any record when the read schema has no payload column, is
passed over without being kept or decoded.

Writing gives each task files of its own under names no other attempt has. Only
when all tasks have ended are the files of the successful attempts named in a
manifest, and only files in a manifest are read, so a retried task leaves
nothing behind that is read twice.

Defined cases: a null payload is an empty one; a null target or reference is
left out of the headers and read back as null; control characters in a URI are
percent-encoded; an empty table writes no records.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import uuid
import zlib
from dataclasses import dataclass

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StringType

from gamepulse.llm.storage import Workspace

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
FILE_BYTES = 128 << 20
SPLIT_BYTES = 128 << 20
CHUNK = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _encoded_uri(uri: str) -> str:
    return "".join(f"%{ord(c):02X}" if ord(c) <= 32 or ord(c) == 127 else c for c in uri)


def record_bytes(record: dict, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP headers of its page and no payload."""
    payload = record["payload"] or b""
    revisit = record["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", record["record_type"]),
        ("WARC-Record-ID", f"<{record['record_id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", record["target_uri"] and _encoded_uri(record["target_uri"])),
        ("WARC-Payload-Digest", f"sha1:{record['payload_digest']}"),
        ("WARC-Profile", SAME_PAYLOAD if revisit else None),
        ("WARC-Refers-To", record["refers_to"] and f"<{record['refers_to']}>"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _Archive:
    """A file of plain or gzipped records, read forward in pieces."""

    def __init__(self, stream):
        self.stream, self.data, self.unzip = stream, b"", None
        first = stream.read(2)
        self.packed, self.zipped = first, first == b"\x1f\x8b"
        if not self.zipped:
            self.data, self.packed = first, b""

    def _more(self) -> bytes:
        if not self.zipped:
            return self.stream.read(CHUNK)
        while True:
            if self.unzip is None or self.unzip.eof:
                self.packed = (self.unzip.unused_data if self.unzip else self.packed) or self.stream.read(CHUNK)
                if not self.packed:
                    return b""
                self.unzip = zlib.decompressobj(31)
            else:
                self.packed = self.unzip.unconsumed_tail or self.stream.read(CHUNK)
                if not self.packed:
                    raise EOFError("the archive ends inside a record")
            if out := self.unzip.decompress(self.packed, 4 * CHUNK):
                return out

    def head(self) -> list[str]:
        """Lines up to the next empty one; none at the end of the file."""
        while (end := self.data.find(b"\r\n\r\n")) < 0:
            if not (more := self._more()):
                if self.data.strip():
                    raise EOFError("the archive ends inside a record's headers")
                return []
            self.data += more
        lines, self.data = self.data[:end], self.data[end + 4 :]
        return lines.decode("utf-8", "replace").split("\r\n")

    def take(self, size: int, keep: bool) -> bytes:
        """The next ``size`` bytes, or none of them if they aren't to be kept."""
        parts, left = [], size
        while left:
            if not self.data:
                if not self.zipped and not keep:
                    self.stream.seek(self.stream.tell() + left)
                    break
                self.data = self._more()
                if not self.data:
                    raise EOFError("the archive ends inside a record")
            part, self.data = self.data[:left], self.data[left:]
            left -= len(part)
            if keep:
                parts.append(part)
        return b"".join(parts)


def _headers(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _values(headers: dict[str, str]) -> dict[str, str | None]:
    values = {column: headers.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        values[column] = values[column] and values[column].strip("<>")
    values["payload_digest"] = values["payload_digest"] and values["payload_digest"].rpartition(":")[2]
    return values


class _Present:
    """All values but null, as a set of wanted ones."""

    def __contains__(self, value) -> bool:
        return value is not None

    def __and__(self, values):
        return values  # which hold no null


def read_records(stream, wanted: dict[str, set], columns: list[str]):
    """The records of one archive whose header values are among those ``wanted``."""
    archive = _Archive(stream)
    with_http = {"payload", "payload_bytes"} & set(columns)
    while lines := archive.head():
        headers = _headers(lines)
        values, left = _values(headers), int(headers["content-length"])
        matches = all(values[c] in allowed for c, allowed in wanted.items())
        if matches and with_http and headers.get("content-type", "").startswith("application/http"):
            http = archive.head()
            left -= len("\r\n".join(http).encode()) + 4
            length = _headers(http).get("content-length")
            values["payload_bytes"] = int(length) if length else left
        elif matches:
            values["payload_bytes"] = left
        payload = archive.take(left, keep=matches and "payload" in columns)
        archive.take(4, keep=False)
        if matches:
            values["payload"] = payload
            yield tuple(values[c] for c in columns)


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str], split_bytes: int, least_splits: int):
        self.folder, self.columns, self.split_bytes, self.least_splits = folder, columns, split_bytes, least_splits
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, IsNotNull):
                self.wanted.setdefault(column, _Present())
            elif column in HEADERS:
                values = ({f.value} if isinstance(f, EqualTo) else set(f.value)) - {None}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def _files(self) -> list[tuple[str, int]]:
        """What the folder's manifests name, or all archives of a folder without a manifest."""
        fs, path = pafs.FileSystem.from_uri(self.folder)
        found = [f for f in fs.get_file_info(pafs.FileSelector(path)) if f.is_file]
        manifests = [f.path for f in found if f.base_name.startswith("manifest-")]
        if manifests:
            named = [json.loads(line) for m in manifests for line in fs.open_input_stream(m).read().splitlines()]
            return [(f"{path}/{name}", size) for name, size in named]
        return [(f.path, f.size) for f in found if f.base_name.endswith((".warc", ".warc.gz"))]

    def partitions(self):
        files = sorted(self._files())
        split = min(self.split_bytes, sum(size for _, size in files) // self.least_splits)
        groups, room = [], 0
        for path, size in files:
            if not groups or size > room:
                groups.append(Files([]))
                room = split
            groups[-1].paths.append(path)
            room -= size
        return groups or [Files([])]

    def read(self, partition):
        fs, _ = pafs.FileSystem.from_uri(self.folder)
        for path in partition.paths:
            with fs.open_input_file(path) as stream:
                yield from read_records(stream, self.wanted, self.columns)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, file_bytes: int):
        self.folder, self.file_bytes = folder, file_bytes
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches) -> Written:
        fs, path = pafs.FileSystem.from_uri(self.folder)
        fs.create_dir(path, recursive=True)
        files, out, size, name = [], None, 0, ""

        def close():
            if out:
                out.close()
                files.append((name, size))

        for batch in batches:
            for record in (r for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)) for r in part.to_pylist()):
                if out is None or size >= self.file_bytes:
                    close()
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                packed = packer.compress(record_bytes(record, self.date)) + packer.flush()
                out.write(packed)
                size += len(packed)
        close()
        return Written(files)

    def commit(self, messages) -> None:
        fs, path = pafs.FileSystem.from_uri(self.folder)
        fs.create_dir(path, recursive=True)
        with fs.open_output_stream(f"{path}/manifest-{uuid.uuid4().hex}", compression=None) as out:
            for message in messages:
                for named in message.files if message else []:
                    out.write(json.dumps(named).encode() + b"\n")

    def abort(self, messages) -> None:
        fs, path = pafs.FileSystem.from_uri(self.folder)
        for message in messages:
            for name, _ in message.files if message else []:
                fs.delete_file(f"{path}/{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(
            self.options["path"], schema.fieldNames(), int(self.options.get("split_bytes", SPLIT_BYTES)),
            int(self.options.get("least_splits", 1)),
        )

    def writer(self, schema, overwrite) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", FILE_BYTES)))


def read_warc(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """The records of a folder's archives; name only the columns you need."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).option("least_splits", spark.sparkContext.defaultParallelism).load(folder)


def write_warc(records: DataFrame, folder: str) -> None:
    """Add archives of ``records`` (columns of SCHEMA) to a folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


@F.pandas_udf(StringType())
def _base32(hexadecimal: pd.Series) -> pd.Series:
    return hexadecimal.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())


def page_records(pages: DataFrame) -> DataFrame:
    """A record for each page (page_id, url, html), with the payload of equal pages stored once.

    Of pages with equal html, the one with the largest page_id is a response
    and the others are revisits that refer to it.
    """
    space = Workspace(pages.sparkSession, "page-records")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    owners = space.keep(hashed.groupBy("sha1").agg(F.max("page_id").alias("owner")), "owners")
    record_id = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    revisit = F.coalesce(F.col("page_id") != F.col("owner"), F.lit(False))
    return hashed.join(owners, "sha1").select(
        F.coalesce(record_id("page_id"), F.lit("urn:page:")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, record_id("owner")).alias("refers_to"),
        _base32("sha1").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
