"""Web pages as compressed WARC archives that share a dictionary between their records.

Each archive starts with a skippable Zstandard frame that carries a
dictionary built from its own records; every record follows as a frame of its
own. Records can so be read one by one and still compress like one long text.
A payload is stored once: later captures of it are revisit records.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir

ARCHIVE_BYTES = 32_000_000     # of records before compression; bounds the memory of a task
DICTIONARY_BYTES = 64_000
SAMPLE_BYTES = 4_000_000       # of evenly spread records of an archive that its dictionary is built from

_DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
_ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC tools write it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in headers.items() if value is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """The record of one capture; a revisit has the headers of the answer but not its payload."""
    payload = (html or "").encode()
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%!#$&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Profile": _REVISIT if revisit else None,
        "Content-Type": "application/http;msgtype=response", "Page-ID": page_id, "Refers-To-Page-ID": refers_to,
    }
    return _record("revisit" if revisit else "response", headers, answer if revisit else answer + payload)


def compressed(records: list[bytes]) -> Iterator[bytes]:
    """The frames of an archive: its dictionary, then each record. Too few records for a dictionary go without one."""
    every = -(-sum(map(len, records)) // SAMPLE_BYTES)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[::every])
        yield _DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary.as_bytes()
    except zstandard.ZstdError:
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, records)


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of a compressed archive."""
    start, dictionary = stream.read(4), None
    if start == _DICTIONARY_FRAME:
        content = stream.read(int.from_bytes(stream.read(4), "little"))
        if content.startswith(_ZSTD_FRAME):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, start = zstandard.ZstdCompressionDict(content), b""
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        _Rest(start, stream), read_across_frames=True), 1 << 16)
    while line := plain.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := plain.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = plain.read(size)
        if len(block) < size or plain.read(4) != b"\r\n\r\n":
            raise ValueError(f"the archive breaks off in record {headers.get('warc-record-id')}")
        yield headers, block


class _Rest(io.RawIOBase):
    """A stream with the bytes already taken from it put back."""

    def __init__(self, taken: bytes, stream: io.BufferedIOBase):
        self.taken, self.stream = taken, stream

    def read(self, size: int = -1) -> bytes:
        taken, self.taken = self.taken, b""
        return taken or self.stream.read(size)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every row of `pages(page_id, url, html)`; return `(archive, records, bytes)`.

    `folder` must be reachable from all executors. Of rows with equal html the
    one with the largest page_id is a response and the others revisit it; if
    that id repeats, all its rows are responses. Null html counts as empty.
    The returned table is stored in the folder `index` beside the archives and
    names only complete ones: what a lost task leaves behind is never read.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.unhex(F.sha1(F.coalesce("html", F.lit("")))).alias("payload"))
    copies = f"{folder}/copies"
    (pages.groupBy("payload").agg(F.max("page_id").alias("kept"), F.count("*").alias("times")).where("times > 1")
     .drop("times").write.parquet(copies))
    # Read from its files the table has a known size: the planner broadcasts it only while it is small.
    captures = pages.join(spark.read.parquet(copies), "payload", "left").select(
        "page_id", "url", "html", "kept", (F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))).alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)

        def archive(records: list[bytes]) -> pd.DataFrame:
            name = f"{uuid.uuid4().hex}.warc.zst"
            about = _record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Filename": name,
                                         "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                for frame in compressed([about, *records]):
                    out.write(frame)
                size = out.tell()
            return pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [len(records)], "bytes": [size]})

        records, held = [], 0
        for batch in batches:
            for page_id, url, html, kept, revisit in batch.astype({"page_id": "Int64", "kept": "Int64"}).itertuples(index=False):
                records.append(_page_record(None if page_id is pd.NA else page_id, url, html, kept if revisit else None, revisit, date))
                held += len(records[-1])
                if held >= archive_bytes:
                    yield archive(records)
                    records, held = [], 0
        if records:
            yield archive(records)

    captures.mapInPandas(write, "archive string, records long, bytes long").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The page records of `archives(archive, records, bytes)`, checked against their digests.

    `payload_bytes` and `payload_digest` are those of the full payload, also
    for revisits; these have no `html`, and without `payloads` no record has.
    Characters that no address may hold come back percent-encoded in `url`.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, expected in zip(batch["archive"], batch["records"], strict=True):
                files, name = FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None, buffer_size=1 << 20) as stream:
                    rows, held, found = [], 0, 0
                    for headers, block in records_of(stream):
                        if headers["warc-type"] not in ("response", "revisit"):
                            continue
                        rows.append(row_of(headers, block))
                        held, found = held + len(block), found + 1
                        if held > 4_000_000:
                            yield frame(rows)
                            rows, held = [], 0
                    if found != expected:
                        raise ValueError(f"{path} has {found} page records instead of {expected}")
                    yield frame(rows)

    def row_of(headers: dict[str, str], block: bytes) -> tuple:
        answer, _, payload = block.partition(b"\r\n\r\n")
        size = int(answer.lower().rpartition(b"content-length:")[2].split()[0])
        digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
        if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
            raise ValueError(f"damaged payload of record {headers['warc-record-id']}")
        return (number(headers.get("page-id")), headers.get("warc-target-uri"), kind, number(headers.get("refers-to-page-id")),
                digest, size, payload.decode() if payloads and kind == "response" else None)

    def number(value: str | None) -> int | None:
        return None if value is None else int(value)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=[field.split()[0] for field in _RECORD.split(", ")])
        return found.astype({"page_id": "Int64", "refers_to": "Int64"})

    # The index is a few short rows; each task should get its share of the archives, not of the index.
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, total // 64_000_000)
    return archives.select("archive", "records").repartition(tasks, "archive").mapInPandas(read, _RECORD)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive `pages` in a new work folder and return what its records say, without payloads."""
    return read_archives(write_archives(pages, new_work_dir(pages.sparkSession, "archives")), payloads=False)
