"""Web-archive files: an exact round trip, records inside pages, and damaged records."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from parcelflow.sinks.web_archive import capture_records, write_web_archive
from parcelflow.sources.web_archive import import_web_archive, read_web_archive, records

TIME = datetime(2026, 3, 1, 12, 30, 5, 123456)
INNER = "<pre>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n</pre>"
PAGES = [
    (1, " https://h.example/a b\tc-é-spid-1 ", 200, INNER, TIME),
    (2, "https://h.example/2", 500, "", TIME.replace(microsecond=0)),
    (-3, "https://h.example/2", 404, "line\nline\r\n\r\n", TIME.replace(microsecond=7)),
    (4, "https://h.example/4", 200, "₹" * 50_000, TIME),
]
COLUMNS = "page_id long, url string, status int, html string, fetched_at timestamp"


@pytest.mark.parametrize("files", [1, 3])
def test_pages_come_back_as_they_were(spark, tmp_path, files):
    pages = spark.createDataFrame(PAGES, COLUMNS).repartition(files)
    write_web_archive(capture_records(pages), f"{tmp_path}/files")
    found = import_web_archive(spark, f"{tmp_path}/files", f"{tmp_path}/out")
    assert sorted(map(tuple, found.collect())) == sorted(PAGES)
    assert spark.read.parquet(f"{tmp_path}/out/damaged").count() == 0


def test_damaged_records_are_set_aside(spark, tmp_path):
    def entry(number: int, length: int | str, kind: str = "response", date: str = "2026-03-01T12:30:05Z") -> bytes:
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:capture:{number}>\r\nWARC-Date: {date}\r\nContent-Length: {length}\r\n\r\n"
        return f"{head}HTTP/1.1 200 OK\r\n\r\npage{number}\r\n\r\n".encode()

    parts = [entry(1, 24), entry(2, 9), entry(3, 24), entry(4, "x"), entry(5, 24, "metadata"), entry(6, 24, date="today"), entry(7, 24), entry(8, 24)[:-9]]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(parts))
    # Each record is a gzip member of its own, as is usual.
    (tmp_path / "in/small.warc.gz").write_bytes(b"".join(map(gzip.compress, parts[:1] * 2)))
    (tmp_path / "in/empty.warc").write_bytes(b"")
    pages, damaged = read_web_archive(spark, str(tmp_path / "in"))
    assert sorted((r.page_id, r.html) for r in pages.collect()) == [(1, "page1")] * 3 + [(3, "page3"), (7, "page7")]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts))]
    found = damaged.orderBy("position").collect()
    assert [r.position for r in found] == [starts[i] for i in (1, 3, 5, 7)]
    assert all(r.file.endswith("plain.warc") and r.reason for r in found)


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_a_file_is_read_in_parts(size):
    """However a file is cut, its records are the same, and each is there before the next one's end is read."""
    one = b"WARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n\r\nW\r\n\r\n"
    data, taken = one * 3 + b"torn\r\n\r\n" + one, []

    def parts():
        for i in range(0, len(data), size):
            taken.append(i)
            yield data[i : i + size]

    found = []
    for position, headers, content in records(parts()):
        assert size == 1000 or taken[-1] <= position + 2 * len(one)
        found.append((position, content if headers else None))
    n = len(one)
    assert found == [(0, b"\r\n\r\nW"), (n, b"\r\n\r\nW"), (2 * n, b"\r\n\r\nW"), (3 * n, None), (3 * n + 8, b"\r\n\r\nW")]


def test_small_blocks_give_the_same_pages(spark, tmp_path):
    """Blocks of a file begin anywhere, also inside the start of a record."""
    pages = spark.range(3000).selectExpr("id page_id", "concat('https://h.example/', id) url", "200 status", "repeat('x', int(id % 50)) html", "timestamp'2026-03-01 12:00:00' fetched_at")
    write_web_archive(capture_records(pages.coalesce(1)), f"{tmp_path}/files")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "1009")
        found, damaged = read_web_archive(spark, f"{tmp_path}/files")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, pages.collect()))
        assert damaged.count() == 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
