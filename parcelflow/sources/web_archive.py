"""Read captured pages from web-archive (WARC) files.

Files are cut wherever a record may start, and one task puts a file's parts together again, record by record: a record
states its length, so nothing in a page is taken for the start of another. After a damaged record the reader goes on at the
next start of a record that it finds. A task holds one record at a time, not the file.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.pagepass import ship_package
from parcelflow.session import configure

# Begins the record id of a page that has a page_id.
PAGE_ID = "urn:capture:"
RECORD_END = "\r\n\r\n"
_END, _START = RECORD_END.encode(), b"WARC/1."
# Files are cut here. No part of it repeats its beginning, so a reader that starts anywhere finds the same cuts.
_CUT = b"\n" + _START
_TIME = re.compile(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d{1,9}))?Z")
_STATUS = re.compile(rb"HTTP/\d(?:\.\d)? (\d{3})\b")
SCHEMA = "page_id bigint, url string, status int, html string, fetched_at timestamp, file string, position bigint, reason string"


class Damaged(ValueError):
    """A record that can't be read."""


def headers_of(head: bytes) -> dict[str, str]:
    """A record's header lines by lower-case name. Only the blank after the colon is no part of a value."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.removeprefix(" ") for name, _, value in pairs}


def records(parts: Iterable[bytes]) -> Iterator[tuple[int, dict[str, str] | None, bytes | str]]:
    """(position, headers, content) of each record of a file that comes in parts; for a damaged one no headers and the reason."""
    parts, data, at = iter(parts), bytearray(), 0

    def reaches(size: int) -> bool:
        while len(data) < size and (part := next(parts, None)) is not None:
            data.extend(part)
        return len(data) >= size

    def find(mark: bytes, start: int = 0) -> int:
        while (found := data.find(mark, start)) < 0:
            start = max(start, len(data) - len(mark) + 1)
            if not reaches(len(data) + 1):
                break
        return found

    while reaches(1):
        try:
            reaches(len(_START))
            if not data.startswith(_START):
                raise Damaged("no record starts here")
            head = find(_END)
            if head < 0:
                raise Damaged("header without an end")
            headers = headers_of(bytes(data[:head]))
            length = headers.get("content-length", "").strip()
            if not (length.isascii() and length.isdigit()):
                raise Damaged("no content length")
            stop = head + len(_END) + int(length)
            reaches(stop + len(_END))
            if data[stop : stop + len(_END)] != _END:
                raise Damaged("content of another length")
            yield at, headers, bytes(data[head + len(_END) : stop])
            size = stop + len(_END)
        except Damaged as why:
            yield at, None, str(why)
            following = find(_END + _START, 1)
            size = following + len(_END) if following >= 0 else len(data)
        del data[:size]
        at += size


def unpacked(parts: Iterator[bytes]) -> Iterator[bytes]:
    """The parts of a file, decompressed if they are compressed with gzip, in one member or many."""
    first = next(parts)
    if first[:2] != b"\x1f\x8b":
        yield first
        yield from parts
        return
    member = zlib.decompressobj(31)
    for part in (p for ps in ([first], parts) for p in ps):
        while part:
            yield member.decompress(part, 1 << 22)
            part = member.unconsumed_tail
            if member.eof:
                part, member = member.unused_data, zlib.decompressobj(31)


def page_of(headers: dict[str, str], block: bytes) -> tuple:
    """(page_id, url, status, html, fetched_at) of a response record."""
    head, _, body = block.partition(_END)
    status, time = _STATUS.match(head), _TIME.fullmatch(headers.get("warc-date", "").strip())
    if not status:
        raise Damaged("no HTTP response")
    if not time:
        raise Damaged("no date")
    record_id = headers.get("warc-record-id", "").strip().strip("<>")
    number = record_id.removeprefix(PAGE_ID)
    # Pages from elsewhere get an id made from that of their record.
    own = number != record_id and number.lstrip("-").isdigit()
    page_id = int(number) if own else xxhash.xxh3_64_intdigest(record_id.encode()) >> 1
    fetched = datetime.fromisoformat(time[1]).replace(microsecond=int((time[2] or "0").ljust(6, "0")[:6]), tzinfo=timezone.utc)
    return page_id, headers.get("warc-target-uri"), int(status[1]), body.decode("utf-8", "replace"), fetched


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Each response record of the files under ``path`` as a page, and each damaged record with its file, position and reason.

    Other kinds of record give no row. Files may be compressed with gzip; positions then count uncompressed bytes.
    """
    ship_package(configure(spark))
    types = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.timestamp("us", "UTC"), pa.string(), pa.int64(), pa.string()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = ((file.as_py(), part.as_py()) for batch in batches for file, part in zip(*batch.columns))
        rows, size = [], 0
        for file, found in groupby(cuts, key=lambda cut: cut[0]):
            parts = (part if i == 0 else _CUT + part for i, (_, part) in enumerate(found))
            for position, headers, content in records(unpacked(parts)):
                try:
                    if headers is None:
                        raise Damaged(content)
                    if headers.get("warc-type", "").strip() != "response":
                        continue
                    rows.append((*page_of(headers, content), None, None, None))
                    size += len(content)
                except Damaged as why:
                    rows.append((*[None] * 5, file, position, str(why)))
                if size > 1 << 22 or len(rows) == 10_000:
                    yield packed(rows)
                    rows, size = [], 0
        if rows:
            yield packed(rows)

    files = spark.read.option("recursiveFileLookup", True).option("lineSep", _CUT.decode()).text(path)
    # Ids rise within a block of a file, and blocks within the file.
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")]
    parts = files.select(*place, F.col("value").cast("binary").alias("part"))
    return parts.repartition("file").sortWithinPartitions("file", "block", "id").select("file", "part").mapInArrow(run, SCHEMA)


def read_web_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(pages, damaged records) of the archive files under ``path``."""
    found = read_records(spark, path)
    pages = found.where(F.col("reason").isNull()).select("page_id", "url", "status", "html", "fetched_at")
    return pages, found.where(F.col("reason").isNotNull()).select("file", "position", "reason")


def import_web_archive(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the pages of the archive files under ``path`` to ``out/captures`` and the damaged records to ``out/damaged``."""
    pages, damaged = read_web_archive(spark, path)
    pages.write.parquet(f"{out}/captures")
    damaged.write.parquet(f"{out}/damaged")
    return spark.read.schema(pages.schema).parquet(f"{out}/captures")
