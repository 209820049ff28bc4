"""Archives are written and read back, and their directory is read as Python's zipfile reads it."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pytest

from trafficlens.llm import web_archive
from trafficlens.llm.web_archive import parse_record, read_archives, stored_members, warc_record, write_archives

LONG = "ä<p>text</p>\r\n\r\n" * 100


def test_pages_come_back_from_archives(spark, tmp_path):
    pages = [(1, "http://a.example/x y", LONG), (7, "http://b.example/", LONG), (3, None, LONG), (None, "http://c.example", LONG), (4, "", "short"), (5, "http://d.example", "short"), (6, "http://e.example/\r\nX: 1", None), (8, "u", ""), (9, "u", "x" * 3_000_000), (9, "u", "x" * 3_000_000)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string").repartition(1)
    found = read_archives(write_archives(table, str(tmp_path / "archives"), max_records=4)).collect()
    assert len(list((tmp_path / "archives").iterdir())) == 3
    key = lambda row: tuple(map(str, row))
    name = lambda i: f"urn:page:{'' if i is None else i}"
    expected = [(name(i), "revisit" if html == LONG and i != 7 else "response", name(7) if html == LONG and i != 7 else None, len((html or "").encode())) for i, _, html in pages]
    assert sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in found), key=key) == sorted(expected, key=key)
    texts = {r.record_id: r.payload for r in found if r.record_type == "response"}
    assert texts[name(7)] == LONG.encode() and texts[name(6)] == b"" and len(texts[name(9)]) == 3_000_000
    assert len({r.payload_digest for r in found if r.payload_bytes == len(LONG.encode())}) == 1
    urls = {r.record_id: r.url for r in found}
    assert urls[name(1)] == "http://a.example/x%20y" and urls[name(3)] is None and "\n" not in urls[name(6)]


def test_empty_tables_have_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path))).count() == 0
    assert read_archives(spark.createDataFrame([(None,)], "path string")).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_members_lie_where_the_directory_says(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # the low one makes every entry a ZIP64 entry
    file = io.BytesIO()
    contents = {f"archive/ü{i}.warc": bytes([i]) * (i * 7) for i in range(40)}
    with zipfile.ZipFile(file, "w") as target:
        target.comment = b"a comment at the end"
        for name, content in contents.items():
            target.writestr(name, content)
    members = stored_members(file)
    assert {name: file.getvalue()[a : a + n] for name, (a, n) in members.items()} == contents


def test_archives_that_have_no_ranges_are_refused():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as target:
        target.writestr("archive/a.warc", "x" * 100)
    with pytest.raises(ValueError, match="compressed"):
        stored_members(file)
    with pytest.raises(ValueError, match="not a ZIP"):
        stored_members(io.BytesIO(b"PK"))
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as target:
        target.writestr("archive/a.warc", "x")
    with pytest.raises(ValueError, match="no index"):
        list(web_archive.record_ranges(file))


def test_neighbouring_records_form_ranges(monkeypatch, tmp_path):
    monkeypatch.setattr(web_archive, "RANGE_BYTES", 500)
    archive = web_archive.ArchiveWriter(str(tmp_path / "a.wacz"))
    for i in range(30):
        archive.add(warc_record(f"urn:page:{i}", None, "2020-01-01T00:00:00Z", hashlib.sha1(b"text").digest(), b"text", None), None, "2020")
    archive.close()
    data = (tmp_path / "a.wacz").read_bytes()
    ranges = list(web_archive.record_ranges(io.BytesIO(data)))
    records = [parse_record(r) for a, n in ranges for r in web_archive._unpacked(data[a : a + n])]
    assert len(ranges) > 5 and [r[0] for r in records] == [f"urn:page:{i}" for i in range(30)]


def test_damaged_payloads_are_noticed():
    record = warc_record("urn:page:1", None, "2020-01-01T00:00:00Z", bytes(20), b"text", None)
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record)
    assert parse_record(record.replace(b"WARC-Type: response", b"WARC-Type: metadata")) is None
