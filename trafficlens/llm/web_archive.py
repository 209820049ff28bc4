"""Web archives: WARC records in ZIP files that are read in ranges, without unpacking.

An archive holds its WARC files and their indexes as stored members, so each
record, compressed on its own, lies somewhere in the ZIP file as it is. The
reader takes the members' places from the ZIP directory, the records' places
from the indexes, and then reads only ranges of the file, in many tasks.

Archives are opened by pyarrow: on a shared disk, S3, Google Cloud Storage or
HDFS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import checkpointed

#: A task starts another archive after so many bytes or records.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 1 << 30, 200_000
#: Bytes of neighbouring records that are read at once, and bytes that a task reads in all.
RANGE_BYTES, TASK_BYTES = 1 << 20, 64 << 20
#: Bytes of payloads that are handed on at once.
BATCH_BYTES = 16 << 20
#: Repeated payloads of so many bytes or more are stored once.
MIN_REPEATED = 1000

WARC_NAME, INDEX_NAME = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD_FIELDS = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


def _open(path: str, write: bool = False) -> pa.NativeFile:
    store, place = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    if not write:
        return store.open_input_file(place)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    return store.open_output_stream(place)


# Writing


def warc_record(record_id: str, url: str | None, date: str, digest: bytes, payload: bytes, refers_to: str | None) -> bytes:
    """A response with its payload, or a revisit that names the record with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and _PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to one archive; the index follows when it is closed."""

    def __init__(self, path: str) -> None:
        self.path, self.size, self.lines = path, 0, []
        self.file = _open(path, write=True)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(WARC_NAME, "w", force_zip64=True)

    def add(self, record: bytes, url: str | None, date: str) -> None:
        packer = zlib.compressobj(wbits=31)
        data = packer.compress(record) + packer.flush()
        self.member.write(data)
        place = {"url": url, "filename": WARC_NAME.rpartition("/")[2], "offset": self.size, "length": len(data)}
        self.lines.append(f"{url or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(place)}\n")
        self.size += len(data)

    def close(self) -> None:
        self.member.close()
        with self.zip.open(INDEX_NAME, "w") as index:
            index.writelines(line.encode() for line in sorted(self.lines))
        self.zip.close()
        self.file.close()


def write_archives(pages: DataFrame, folder: str, max_records: int = ARCHIVE_RECORDS) -> DataFrame:
    """Write a record per page to archives in ``folder`` and return their paths.

    The payload is ``html`` in UTF-8, empty for null. Of pages with equal
    payloads of ``MIN_REPEATED`` bytes or more, that with the largest page_id
    is stored, and the others refer to it; pages with that same id are stored
    too. Pages without id are stored if no equal one has an id. White space
    and control characters in a ``url`` are percent-encoded. A task that runs
    twice leaves an archive that isn't among the paths.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    stored = rows.where(F.octet_length("payload") >= MIN_REPEATED).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    rows = rows.join(stored, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, paths = None, []
        name = lambda page_id: "urn:page:" + ("" if page_id is None else str(page_id))
        for batch in batches:
            for page_id, url, payload, digest, other in zip(*(c for c in batch.columns)):
                if archive is None:
                    archive = ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.wacz")
                    paths.append(archive.path)
                url = url.as_py() and quote(url.as_py(), safe="".join(map(chr, range(33, 127))))
                refers_to = name(other.as_py()) if other.is_valid else None
                archive.add(warc_record(name(page_id.as_py()), url, date, digest.as_py(), payload.as_py(), refers_to), url, date)
                if archive.size >= ARCHIVE_BYTES or len(archive.lines) >= max_records:
                    archive = archive.close()
        if archive:
            archive.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return checkpointed(rows.mapInArrow(write, "path string"))


# Reading


def _zip64(extra: bytes, values: list[int]) -> list[int]:
    """Sizes and offset of a directory entry, of which those that are full stand in its ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == _FULL32 else v for v in values]
        at += 4 + size
    return values


def stored_members(file: BinaryIO) -> dict[str, tuple[int, int]]:
    """Where the content of each member of a ZIP file begins, and its size, from the directory at the file's end.

    Members that ZIP itself compresses have no readable ranges: ValueError.
    """
    end = file.seek(0, io.SEEK_END)
    file.seek(max(0, end - 22 - _FULL16))
    tail = file.read()
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file, or cut off")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    if _FULL16 == count or _FULL32 in (size, start):
        locator = tail[max(0, at - 20) : at]
        if locator[:4] == b"PK\6\7":
            file.seek(struct.unpack_from("<Q", locator, 8)[0])
            count, size, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(size), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        full, packed, offset = _zip64(extra, [full, packed, struct.unpack_from("<I", directory, at + 42)[0]])
        at += 46 + name_size + extra_size + note_size
        if method and re.search(r"\.(warc|cdxj?)(\.gz)?$", name):
            raise ValueError(f"{name} is compressed by ZIP, not stored")
        file.seek(offset + 26)
        members[name] = offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed
    return members


def record_ranges(file: BinaryIO) -> Iterator[tuple[int, int]]:
    """(start, size) of neighbouring records, some ``RANGE_BYTES`` together.

    A WARC file that no index lists can't be read in ranges: ValueError.
    """
    members = stored_members(file)
    places: dict[str, list[tuple[int, int]]] = {name: [] for name in members if re.search(r"\.warc(\.gz)?$", name)}
    by_name = {name.rpartition("/")[2]: name for name in places}
    for name, (start, size) in members.items():
        if re.search(r"\.cdxj?(\.gz)?$", name):
            file.seek(start)
            lines = file.read(size)
            for line in (zlib.decompress(lines, 31) if name.endswith(".gz") else lines).splitlines():
                entry = json.loads(line[line.index(b"{") :])
                places[by_name[entry["filename"]]].append((int(entry["offset"]), int(entry["length"])))
    for name, records in places.items():
        start, size = members[name]
        first = end = 0
        if size and not records:
            raise ValueError(f"no index lists the records of {name}")
        for offset, length in sorted(records):
            if offset != end or end - first >= RANGE_BYTES:
                if end > first:
                    yield start + first, end - first
                first = offset
            end = offset + length
        if end > first:
            yield start + first, end - first


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Each record of a range; those of files without compression follow each other by their lengths."""
    while data:
        if data[:2] == b"\x1f\x8b":
            unpacker = zlib.decompressobj(31)
            record = unpacker.decompress(data) + unpacker.flush()
            data = unpacker.unused_data
            yield record
        else:
            head = data.index(b"\r\n\r\n") + 4
            size = head + int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", data[:head])[1]) + 4
            yield data[:size]
            data = data[size:]


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple | None:
    """The ``RECORD_FIELDS`` of a response or revisit; None for records of other types.

    Digest and size of a revisit are those of the payload that it refers to;
    ``payload`` is null. A response whose payload doesn't have the digest of
    its header is damaged: ValueError.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    if warc["warc-type"] not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    bare = lambda value: value and value.strip("<>")
    algorithm, _, digest = warc.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha1":
        digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    size = len(payload)
    if warc["warc-type"] == "revisit":
        size, payload = int(_fields(http).get("content-length", 0)), None
    else:
        found = hashlib.sha1(payload).hexdigest()
        if algorithm == "sha1" and digest != found:
            raise ValueError(f"payload of {warc['warc-record-id']} is damaged")
        digest = found
    return bare(warc["warc-record-id"]), warc["warc-type"], warc.get("warc-target-uri"), bare(warc.get("warc-refers-to")), size, digest, payload


def read_archives(archives: DataFrame) -> DataFrame:
    """The ``RECORD_FIELDS`` of all responses and revisits in the archives that ``path`` names.

    Ranges of records are dealt to all tasks, so a large archive is read by
    many. Null paths and empty archives have no records.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with _open(path) as file:
                    ranges = list(record_ranges(file))
                starts, sizes = zip(*ranges) if ranges else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(ranges), pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], ["path", "start", "size"])

    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    types = [pa.int64() if "long" in field else pa.binary() if "binary" in field else pa.string() for field in RECORD_FIELDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        rows, held = [], 0
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                with _open(path) as file:
                    file.seek(start)
                    data = file.read(size)
                for record in filter(None, map(parse_record, _unpacked(data))):
                    rows.append(record)
                    held += len(record[-1] or b"")
                    if held >= BATCH_BYTES:
                        yield pack(rows)
                        rows, held = [], 0
        if rows:
            yield pack(rows)

    ranges = checkpointed(archives.select("path").where("path IS NOT NULL").mapInArrow(locate, "path string, start long, size long"))
    tasks = -(-(ranges.agg(F.sum("size")).first()[0] or 1) // TASK_BYTES)
    return ranges.repartition(max(tasks, archives.sparkSession.sparkContext.defaultParallelism), "path", "start").mapInArrow(read, RECORD_FIELDS)
