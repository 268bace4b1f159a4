"""Web archives: exact round trips, and directories written by other tools."""

from __future__ import annotations

import hashlib
import struct
import zipfile

import pytest

from markovwatch.llm.web_archive import ArchiveFile, archive_members, read_index, read_records, write_archives


def test_pages_come_back_whole(spark, tmp_path):
    long = "<p>" + "é€😀\r\n\r\n" * 5000
    pages = [(1, "http://a", "x" * 99), (2, "http://b", "x" * 99), (5, "http://c", "y" * 100), (3, None, "y" * 100), (4, "u\r\nv", "y" * 100),
             (6, "http://d", None), (7, "", ""), (8, "http://e", long), (None, "http://f", long), (9, "http://e", long), (9, "http://e", long)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, first string")
    write_archives(table.repartition(3), f"{tmp_path}/a", archive_bytes=2000)
    index = read_index(spark, f"{tmp_path}/a")
    assert index.select("archive").distinct().count() > 1
    rows = read_records(index).collect()
    assert len(rows) == len(pages)
    texts = {i: (html or "").encode() for i, _, html in pages}
    for r in rows:
        assert r.payload_bytes == len(texts[r.page_id]) and r.payload_digest == hashlib.sha256(texts[r.page_id]).hexdigest()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == texts[r.page_id]
    refers = {r.page_id: r.refers_to for r in rows}
    assert refers == {1: None, 2: None, 3: None, 4: 3, 5: 3, 6: None, 7: None, 8: None, None: None, 9: 8}
    single = read_records(index.where("page = 4")).first()
    assert single.url == "u%0D%0Av" and single.refers_to == 3
    write_archives(table.limit(0), f"{tmp_path}/none")
    assert read_records(read_index(spark, f"{tmp_path}/none")).count() == 0


def test_archives_are_plain_zip_files(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), f"{tmp_path}/a")
    with zipfile.ZipFile(next(tmp_path.glob("a/part-*"))) as archive:
        assert archive.testzip() is None and len(archive.namelist()) == 2


def test_large_directories_are_read(tmp_path):
    """A ZIP64 directory: one member's size, place and the directory's own fields are in their long forms."""
    plain, data = tmp_path / "plain.zip", b"stored bytes"
    with zipfile.ZipFile(plain, "w") as out:
        with out.open(zipfile.ZipInfo("first"), "w", force_zip64=True) as member:
            member.write(data)
        out.writestr("packed", b"z" * 1000, zipfile.ZIP_DEFLATED)
    raw = plain.read_bytes()
    at = raw.index(b"PK\1\2")
    entry, rest = raw[at:at + 46], raw[at + 46:raw.index(b"PK\5\6")]
    extra = struct.pack("<HHQQQ", 1, 24, len(data), len(data), 0)
    wide = entry[:20] + b"\xff" * 8 + entry[28:30] + struct.pack("<H", len(extra)) + entry[32:42] + b"\xff" * 4
    directory = wide + rest[:5] + extra + rest[rest.index(b"PK\1\2"):]
    end64 = struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, 2, 2, len(directory), at)
    find64 = struct.pack("<4sIQI", b"PK\6\7", 0, at + len(directory), 1)
    end = struct.pack("<4sHHHHIIH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 3) + b"end"
    (tmp_path / "wide.zip").write_bytes(raw[:at] + directory + end64 + find64 + end)
    for name in ("plain.zip", "wide.zip"):
        file = ArchiveFile(f"file:{tmp_path}/{name}")
        first, packed = archive_members(file)
        assert (first.name, first.stored, file.read(first.start, first.size)) == ("first", True, data) and not packed.stored
    (tmp_path / "none").write_bytes(b"no archive")
    with pytest.raises(ValueError):
        archive_members(ArchiveFile(f"file:{tmp_path}/none"))
