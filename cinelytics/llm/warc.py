"""Web archives in the WARC format, compressed with Zstandard.

An archive starts with a skippable frame that holds the compression
dictionary, followed by one frame per record, so a record can be read without
the ones before it.  A page whose content equals that of another one is
written as a revisit record that refers to it and carries no content.

Writing tasks put archives straight into a folder that the cluster shares and
return one row per finished archive.  Readers open only the archives of that
list, so files of a task that was stopped and repeated are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.scratch import stored
from cinelytics.runtime import ensure_package

ARCHIVE_BYTES = 32_000_000
_DICTIONARY_FRAME = 0x184D2A5D
_DICTIONARY_BYTES = 32_768
_SAMPLES = 200
_LEVEL = 3
_DATE = "2000-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_NAME = "urn:page:"


class BrokenRecord(ValueError):
    """A record whose headers or lengths do not fit the format."""


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, the usual digest of archive records."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, url: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps only the digest of its payload."""
    body = b"" if refers_to else payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "text/html",
        "Content-Length": str(len(body)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, by lower-case name, and content of a record.

    Raises ``BrokenRecord`` unless the version line, the required headers, the
    content length, the closing line ends and the digest of the content fit.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or not re.fullmatch(r"WARC/\d\.\d", version):
        raise BrokenRecord("no WARC version line")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise BrokenRecord(f"header without a colon: {line[:80]}")
        headers[name.lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise BrokenRecord(f"missing headers: {', '.join(sorted(missing))}")
    if not headers["content-length"].isdecimal():
        raise BrokenRecord("content length is no number")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or not rest.endswith(b"\r\n\r\n"):
        raise BrokenRecord(f"content length is {size}, the record holds {len(rest) - 4}")
    content = rest[:size]
    digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] == "response" and digest and digest != f"sha1:{payload_digest(content)}":
        raise BrokenRecord("content does not fit its digest")
    return headers, content


def write_archive(out: BinaryIO, records: list[bytes]) -> None:
    """Write records with a dictionary trained on some of them.

    Few or tiny records give no dictionary; the archive then starts with its
    first record.
    """
    try:
        step = max(1, len(records) // _SAMPLES)
        trained = zstandard.train_dictionary(_DICTIONARY_BYTES, records[::step], k=256, d=8)
    except zstandard.ZstdError:
        trained = None
    if trained:
        data = trained.as_bytes()
        out.write(struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data)
    packer = zstandard.ZstdCompressor(level=_LEVEL, dict_data=trained, write_content_size=True)
    for item in records:
        out.write(packer.compress(item))


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive, one at a time, each decoded from its own frame."""
    data = source.read(8)
    trained = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _DICTIONARY_FRAME:
        content = source.read(struct.unpack("<I", data[4:])[0])
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompress(content)
        trained, data = zstandard.ZstdCompressionDict(content), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=trained)
    while data := data or source.read(1 << 20):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise BrokenRecord("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(1 << 20)
        yield parse_record(b"".join(parts))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(_address(path))


def _address(path: str) -> str:
    """A path or address as PyArrow names it; Hadoop has names of its own for S3."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/*", "file:///", path))


def _repeats(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` of every page whose content stands in a page with a larger id."""
    digests = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return (digests.join(latest.filter("n > 1"), "digest").filter("page_id < refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive every row of ``pages`` below ``folder``, a location that all executors share.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the
    largest page_id is written in full and the others refer to it.  A null html
    or url is written as an empty one.  Returns ``path, records`` of each archive.
    """
    ensure_package(pages.sparkSession)
    system, at = _open(folder)
    system.create_dir(at, recursive=True)

    def save(records: list[bytes]) -> dict:
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, at = _open(path)
        with system.open_output_stream(at) as out:
            write_archive(out, records)
        return {"path": path, "records": len(records)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size, done = [], 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                records.append(record(f"{_RECORD_NAME}{'' if page_id is None else page_id}", url or "", html,
                                      None if refers_to is None else f"{_RECORD_NAME}{refers_to}"))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    done.append(save(records))
                    records, size = [], 0
        if records:
            done.append(save(records))
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("path", pa.string()), ("records", pa.int64())]))

    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    marked = (pages.join(stored(_repeats(pages, least_bytes), "repeats"), ["page_id", "digest"], "left")
              .select("page_id", "url", "html", "refers_to"))
    return stored(marked.mapInArrow(run, "path string, records long"), "archives")


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of all archives in the column ``path``.

    Returns ``page_id, url, record_type, refers_to, payload_digest, payload``; a
    revisit has no payload of its own.  Raises on a record that does not fit the
    format.
    """
    ensure_package(archives.sparkSession)
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload"]
    number = lambda name: int(digits) if (digits := (name or "").strip("<>").removeprefix(_RECORD_NAME)) else None

    def rows(path: str) -> Iterator[dict]:
        system, at = _open(path)
        with system.open_input_stream(at) as source:
            for head, payload in read_archive(source):
                kind = head["warc-type"]
                yield dict(zip(names, (number(head["warc-record-id"]), head.get("warc-target-uri"), kind,
                                       number(head.get("warc-refers-to")),
                                       head["warc-payload-digest"].removeprefix("sha1:"),
                                       payload if kind == "response" else None)))

    schema = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                part, size = [], 0
                for row in rows(path):
                    part.append(row)
                    size += len(row["payload"] or b"")
                    if size > 4_000_000 or len(part) == 5000:
                        yield pa.RecordBatch.from_pylist(part, schema=schema)
                        part, size = [], 0
                if part:
                    yield pa.RecordBatch.from_pylist(part, schema=schema)

    spread = archives.select("path").repartition(max(1, archives.count()))  # a number keeps Spark from merging them
    return spread.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, "
                                  "payload_digest string, payload binary")
