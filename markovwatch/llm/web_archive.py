"""Web records in ZIP-packaged archives, written by Spark and read by byte range.

An archive is a ZIP file with two stored members: the WARC records, each
compressed by itself, and an index of where each record lies. A reader finds the
members in the archive's directory and fetches single records from their place; nothing is
unpacked. Archives too large for plain ZIP fields use their ZIP64 forms.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import with_least

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_END, _END64, _FIND64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
#: Bytes fetched at a time while records are read one after another.
_AHEAD = 1 << 22


class ArchiveFile:
    """A file read by byte range; neighbouring ranges share a fetch."""

    def __init__(self, uri: str) -> None:
        store, path = fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri)
        self._file = store.open_input_file(path)
        self.size = self._file.size()
        self._start, self._held = 0, b""

    def read(self, start: int, length: int) -> bytes:
        end = self._start + len(self._held)
        if not self._start <= start <= start + length <= end:
            ahead = _AHEAD if start == end else 0  # only reads that follow each other fetch more
            self._start, self._held = start, self._file.read_at(min(max(length, ahead), self.size - start), start)
        return self._held[start - self._start:start - self._start + length]


@dataclass(frozen=True)
class Member:
    """A file inside a ZIP archive: where its bytes start, and how many there are."""

    name: str
    start: int
    size: int
    stored: bool


def archive_members(file: ArchiveFile) -> list[Member]:
    """The members of an archive, from its central directory.

    Reads the end of the file, the directory and each member's own header. Fields that are
    full in the plain directory come from their ZIP64 forms. ValueError if there is no directory.
    """
    tail_start = max(0, file.size - (1 << 16) - 22 - 20)
    tail = file.read(tail_start, file.size - tail_start)
    at = tail.rfind(_END)
    if at < 0:
        raise ValueError("not a ZIP archive")
    count, size, start = struct.unpack("<HII", tail[at + 10:at + 20])
    if at >= 20 and tail[at - 20:at - 16] == _FIND64:
        place = struct.unpack("<Q", tail[at - 12:at - 4])[0]
        end64 = file.read(place, 56)
        if end64[:4] != _END64:
            raise ValueError("no ZIP64 directory where the archive says it is")
        count, size, start = struct.unpack("<QQQ", end64[32:56])
    directory, members, at = file.read(start, size), [], 0
    for _ in range(count):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("broken ZIP directory")
        method, packed, full, name_size, extra_size, note_size, offset = struct.unpack(
            "<H8xIIHHH8xI", directory[at + 10:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + length:]
        local = file.read(offset, 30)
        if local[:4] != _LOCAL:
            raise ValueError(f"no member where the directory has {name}")
        members.append(Member(name, offset + 30 + sum(struct.unpack("<HH", local[26:30])), packed, method == 0))
        at += 46 + name_size + extra_size + note_size
    return members


def _header(kind: str, pairs: dict[str, object]) -> bytes:
    return "".join([f"{kind}\r\n", *(f"{name}: {value}\r\n" for name, value in pairs.items()), "\r\n"]).encode()


def _record(row: dict) -> tuple[bytes, dict]:
    """A page as a compressed WARC record, with its index entry. A revisit holds the page's headers only."""
    payload, first = row["html"].encode(), row["first"]
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    kind = "response" if first is None else "revisit"
    block += payload if first is None else b""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{row['page_id']}>", "WARC-Payload-Digest": f"sha256:{row['digest']}"}
    if row["url"]:
        head["WARC-Target-URI"] = row["url"].replace("\r", "%0D").replace("\n", "%0A")
    if first is not None:
        head["WARC-Refers-To"] = f"<urn:page:{first}>"
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(_header("WARC/1.1", head) + block + b"\r\n\r\n") + packer.flush(), {"page": row["page_id"], "type": kind}


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 1 << 25, least: int = 100) -> None:
    """Writes every page as a WARC record into ZIP archives of about ``archive_bytes`` under ``path``.

    Of pages with equal HTML of at least ``least`` bytes the one with the smallest
    id is a full response and the others revisit it. Null HTML is empty. Repeated rows with
    one id and null ids are written as they are: all but a page's own id can be revisited.
    An empty table gives no archive.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = with_least(rows, F.sha2("html", 256), F.col("page_id"), "_first").withColumns({
        "digest": F.sha2("html", 256),
        "first": F.when((F.octet_length("html") >= least) & (F.col("_first") != F.col("page_id")), F.col("_first")),
    }).drop("_first")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, index, size = [], [], 0

        def close() -> pa.RecordBatch:
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w", zipfile.ZIP_STORED) as out:
                out.writestr(RECORDS, b"".join(records))
                out.writestr(INDEX, "".join(f"{json.dumps(entry)}\n" for entry in index))
                out.comment = b"\n"  # Spark's text writer ends the file with this character itself
            return pa.RecordBatch.from_arrays([pa.array([archive.getvalue()[:-1]], pa.binary())], ["archive"])

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    record, entry = _record(row)
                    index.append({**entry, "offset": size, "length": len(record)})
                    records.append(record)
                    size += len(record)
                    if size >= archive_bytes:
                        yield close()
                        records, index, size = [], [], 0
        if records:
            yield close()

    (rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every record of the archives under ``path`` lies: archive, page, type, offset (in the file) and length."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                file = ArchiveFile(uri)
                members = {m.name: m for m in archive_members(file)}
                records, index = members[RECORDS], members[INDEX]
                if not (records.stored and index.stored):
                    raise ValueError(f"{uri} has compressed members, which cannot be read by range")
                found = [json.loads(line) for line in file.read(index.start, index.size).splitlines()]
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(uri, len(found)), pa.array([e["page"] for e in found], pa.int64()), pa.array([e["type"] for e in found], pa.string()),
                    pa.array([records.start + e["offset"] for e in found], pa.int64()), pa.array([e["length"] for e in found], pa.int64())],
                    ["archive", "page", "type", "offset", "length"])

    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("path")
    return files.mapInArrow(entries, "archive string, page long, type string, offset long, length long")


def _fields(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if line)


def _page(name: str | None) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">") if name else "None"
    return None if number == "None" else int(number)


def read_records(index: DataFrame) -> DataFrame:
    """The records at some places of the index, each fetched by its byte range.

    Columns: page_id, url, record_type, refers_to, payload (null for revisits), payload_bytes and
    payload_digest (SHA-256). A revisit's size and digest are those that it states of the full payload; a
    response's are taken from its payload, and ValueError tells of one that does not fit its digest.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                made = []
                for place in batch.slice(start, 256).to_pylist():
                    if place["archive"] != uri:
                        uri, file = place["archive"], ArchiveFile(place["archive"])
                    record = zlib.decompress(file.read(place["offset"], place["length"]), wbits=31)
                    head, block = record.split(b"\r\n\r\n", 1)
                    head = _fields(head)
                    http, payload = block[:int(head["Content-Length"])].split(b"\r\n\r\n", 1)
                    stated = head["WARC-Payload-Digest"].removeprefix("sha256:")
                    whole = head["WARC-Type"] == "response"
                    if whole and hashlib.sha256(payload).hexdigest() != stated:
                        raise ValueError(f"payload of {head['WARC-Record-ID']} does not fit its digest")
                    made.append((_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], _page(head.get("WARC-Refers-To")),
                                 payload if whole else None, len(payload) if whole else int(_fields(http)["Content-Length"]), stated))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), schema.types)], schema=schema)

    return index.select("archive", "offset", "length").mapInArrow(
        fetch, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
