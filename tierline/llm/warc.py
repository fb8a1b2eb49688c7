"""Web archives of pages: WARC records in dictionary-compressed Zstandard files.

Each archive starts with a skippable frame that holds a Zstandard dictionary, trained on
records of that archive, followed by one compressed frame for each record. Any record can
therefore be read alone, by its offset, with the dictionary of its file. Pages with equal
payloads are stored once: later ones are ``revisit`` records that refer to the first.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import scratch

# Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_SAMPLE_BYTES = 4_000_000
_DICTIONARY_BYTES = 64_000
_RECORD_SPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:page")

WRITTEN = "file string, records bigint"
READ = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORD_SPACE, str(page_id))}>"


def _header_text(value: str | None) -> str:
    return " ".join((value or "").split()) or "about:blank"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Target-URI: {_header_text(url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
        f"X-Page-ID: {page_id}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: {_record_id(refers_to)}",
            f"X-Refers-To-Page-ID: {refers_to}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class ArchiveWriter:
    """Writes records to a binary stream; the first few megabytes of them train the dictionary."""

    def __init__(self, out, level: int = 6):
        self._out, self._level = out, level
        self._first: list[bytes] = []
        self._held = self.records = 0
        self._compressor: zstandard.ZstdCompressor | None = None

    def add(self, data: bytes) -> None:
        self.records += 1
        if self._compressor is None:
            self._first.append(data)
            self._held += len(data)
            if self._held >= _SAMPLE_BYTES:
                self._begin()
        else:
            self._out.write(self._compressor.compress(data))

    def _begin(self) -> None:
        samples = [r[:50_000] for r in self._first]
        try:
            trained = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, level=self._level)
        except zstandard.ZstdError:  # too few or too uniform records: use their text as it is
            trained = zstandard.ZstdCompressionDict(b"".join(samples)[:_DICTIONARY_BYTES].ljust(8), zstandard.DICT_TYPE_RAWCONTENT)
        frame = trained.as_bytes()
        self._out.write(struct.pack("<II", DICTIONARY_FRAME, len(frame)) + frame)
        self._compressor = zstandard.ZstdCompressor(level=self._level, dict_data=trained)
        for data in self._first:
            self._out.write(self._compressor.compress(data))
        self._first = []

    def close(self) -> None:
        if self._compressor is None:
            self._begin()


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, from a binary stream, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    left = b""
    while chunk := left or source.read(1 << 20):
        one, parts = decompressor.decompressobj(), []
        while True:
            parts.append(one.decompress(chunk))
            if one.eof:
                break
            chunk = source.read(1 << 20)
            if not chunk:
                raise ValueError("the archive ends inside a record")
        left = one.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 100) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) below ``path``, one file for each task.

    Returns the files and their record counts. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the smallest page_id holds the payload. ``path`` is a folder that
    every executor reaches. A file appears under its name only when complete, so a lost
    or repeated task leaves nothing half written.

    A null html is an empty payload and a null url becomes ``about:blank``. Other columns
    are ignored; an empty table writes no archive.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    large = rows.where(F.length("payload") >= min_revisit_bytes)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    held = F.when((F.length("payload") >= min_revisit_bytes) & (F.col("first") < F.col("page_id")), F.col("first"))
    marked = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", held.alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        name = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.zst"
        part = f"{name}.{uuid.uuid4().hex}.part"
        writer = None
        with store.open_output_stream(part) as out:
            writer = ArchiveWriter(out)
            for f in frames:
                for row in f.itertuples(index=False):
                    refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                    writer.add(record(row.page_id, row.url, row.payload, row.digest, refers_to, date))
            if writer.records:
                writer.close()
        if writer.records:
            store.move(part, name)
            yield pd.DataFrame({"file": [name], "records": [writer.records]})
        else:
            store.delete_file(part)

    spark = pages.sparkSession
    listing = f"{path}/listing"
    marked.mapInPandas(write, WRITTEN).write.parquet(listing)
    return spark.read.parquet(listing)


def read_archives(files: DataFrame, path: str) -> DataFrame:
    """Every record of the archives in ``files`` (file), written below ``path``.

    Length and digest of a response are taken from the payload that was read; a revisit
    has no payload, and states those of the page it refers to.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(path)
        for f in frames:
            for name in f["file"]:
                rows: list[tuple] = []
                with io.BufferedReader(store.open_input_file(name)) as source:
                    for data in read_archive(source):
                        head, http, payload = parse(data)
                        kind, refers_to = head["WARC-Type"], head.get("X-Refers-To-Page-ID")
                        if kind == "response":
                            facts = len(payload), hashlib.sha256(payload).hexdigest()
                        else:
                            facts = int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append((int(head["X-Page-ID"]), *facts, kind, refers_to and int(refers_to), payload))
                        if len(rows) >= 500:
                            yield _frame(rows)
                            rows = []
                yield _frame(rows)

    # A fixed number of partitions: by their size alone, all file names would go to one task.
    names = files.select("file")
    return names.repartition(max(1, names.count()), "file").mapInPandas(read, READ)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in READ.split(", ")])
    return frame.astype({"refers_to": "Int64"})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each record's payload."""
    path = scratch(spark, "archives")
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(files, path).drop("payload")
