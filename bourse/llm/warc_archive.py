"""Web archives in seekable Zstandard bundles.

Records are WARC 1.1.  A bundle groups them into independently compressed
frames of about `FRAME` bytes and ends with the seekable format's table of
frame sizes, so a reader can decompress one frame alone.  The table that
`write_archive` returns maps each record to its bundle, frame and offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.storage import file_system, new_file, stored
from bourse.session import fresh_scratch
from bourse.sources.tables import read_landed

FRAME = 1 << 20
BUNDLE = 1 << 28
INDEX = "record_id long, bundle string, frame int, offset long, length long"
RECORD = ("record_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Header of our own for URLs that hold escapes; other readers pass over it.
_EXACT_URL = "X-Exact-URL"
_URN = "urn:page:"


class BundleWriter:
    """Writes one bundle after another into a folder."""

    def __init__(self, folder: str):
        self.folder, self.bundle = folder, None

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Bundle, frame, offset in the frame and length."""
        if self.bundle is None:
            self.bundle = new_file(self.folder, ".warc.zst")
            files, path = file_system(self.bundle)
            self.file, self.frames, self.frame, self.size = files.open_output_stream(path, compression=None), [], bytearray(), 0
        place = self.bundle, len(self.frames), len(self.frame), len(record)
        self.frame += record
        if len(self.frame) >= FRAME:
            self.end_frame()
            if self.size >= BUNDLE:
                self.close()
        return place

    def end_frame(self) -> None:
        if self.frame:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
            self.file.write(packed)
            self.frames.append((len(packed), len(self.frame)))
            self.size += len(packed)
            self.frame = bytearray()

    def close(self) -> None:
        if self.bundle is not None:
            self.end_frame()
            table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
            table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
            self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
            self.file.close()
            self.bundle = None


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, bundle: str):
        files, path = file_system(bundle)
        self.file = files.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        table = struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count))
        self.starts, at = [], 0
        for packed, _ in table:
            self.starts.append((packed, at))
            at += packed

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(*self.starts[number]))


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, captured_at: str,
                  refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that names the response holding the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = quote(url, safe="%/:?#[]@!$&'()*+,;=~-._") if url is not None else f"{_URN}{page_id}"
    # Escapes that the URL itself has would be lost with those added here.
    exact = f"{_EXACT_URL}: {quote(url, safe='/:')}\r\n" if url is not None and unquote(target) != url else ""
    revisit = f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <{_URN}{refers_to}>\r\n" if refers_to is not None else ""
    head = (f"WARC/1.1\r\nWARC-Type: {'revisit' if revisit else 'response'}\r\nWARC-Record-ID: <{_URN}{page_id}>\r\n"
            f"WARC-Date: {captured_at}\r\nWARC-Target-URI: {target}\r\n{exact}{revisit}"
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of `RECORD`.  A response's size and digest are those of the
    payload found; a revisit's are what it says of the payload it stands for."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(found[1]) if (found := re.fullmatch(f"<{_URN}(-?\\d+)>", fields.get(name, ""))) else None
    url = unquote(fields.get(_EXACT_URL, fields["WARC-Target-URI"]))
    url = None if url.startswith(_URN) else url
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return number("WARC-Record-ID"), url, "revisit", number("WARC-Refers-To"), size, digest, None
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return number("WARC-Record-ID"), url, "response", None, len(payload), digest, payload


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z",
                  least_revisit: int = 0) -> DataFrame:
    """Write one record for each row of `pages` (page_id, url, html) and return the `INDEX` table.

    Of records with equal payloads of at least `least_revisit` bytes, that with the
    largest page_id is the response and the others revisit it.  A null html is an
    empty payload.  Rows that share the largest id, or have none, are responses.
    A null url is written as the record's own id.  Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    latest = rows.groupBy("digest").agg(F.max("page_id").alias("latest"))
    older = (F.col("page_id") < F.col("latest")) & (F.octet_length("payload") >= least_revisit)
    rows = rows.join(latest, "digest").withColumn("refers_to", F.when(older, F.col("latest"))).drop("latest")
    names = [field.split()[0] for field in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = BundleWriter(folder)
        for batch in batches:
            values = [batch.column(name) for name in ("page_id", "url", "payload", "digest", "refers_to")]
            places = [(page_id, *bundles.add(format_record(page_id, url, payload, digest, captured_at, refers_to)))
                      for page_id, url, payload, digest, refers_to in
                      ((value.as_py() for value in row) for row in zip(*values))]
            if places:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*places), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], names)
        bundles.close()

    return stored(rows.mapInArrow(write, INDEX), "archive-index")


def read_archive(index: DataFrame) -> DataFrame:
    """The `RECORD` of each row of an index table, or of any part of one; only
    the frames that hold them are read."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = place = reader = frame = None
        found, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("bundle", "frame", "offset", "length"))):
                if row[0] != bundle:
                    bundle, reader = row[0], BundleReader(row[0])
                if row[:2] != place:
                    place, frame = row[:2], reader.frame(row[1])
                found.append(parse_record(frame[row[2]:row[2] + row[3]]))
                size += row[3]
                if size >= 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    # The index is small, what its rows stand for is not: spread them over all tasks.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_frame = index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return by_frame.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and report every record as read back."""
    index = write_archive(read_landed(spark, root, "pages"), fresh_scratch(spark, "archive"))
    return read_archive(index).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                      "record_type", "refers_to", "url")
