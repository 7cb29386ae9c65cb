"""WARC archives in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each with a group of
WARC records, and a seek table in a skippable frame at its end.  Any
Zstandard tool unpacks a bundle as a whole; the index returned by
``write_archives`` leads straight to one record: its bundle, its frame, and
its place in the unpacked frame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import open_file, saved, write_file
from claimlens.session import work_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable Zstandard format
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URI = "urn:record:"

INDEX = ("record_id string, path string, frame int, frame_start long, frame_bytes long, "
         "record_start long, record_bytes long")
RECORD = ("record_id string, url string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary")


def warc_record(record_id: str, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record with the payload as an HTTP response, or a revisit that names the record with the same payload."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else RECORD_URI + record_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{RECORD_URI}{record_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{RECORD_URI}{refers_to}>")]
    block = http if refers_to else http + payload
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def _id(uri: str | None) -> str | None:
    return uri.strip("<>").removeprefix(RECORD_URI) if uri else None


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records in ``data`` as (record_id, url, type, refers_to, payload_bytes, payload_digest, payload)."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        warc = _fields(data[at:body - 4])
        at = body + int(warc["content-length"]) + 4
        start = data.index(b"\r\n\r\n", body) + 4
        http = _fields(data[body:start - 4])
        revisit = warc["warc-type"] == "revisit"
        payload = None if revisit else data[start:at - 4]
        digest = warc["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha1(payload).hexdigest()
        yield (_id(warc["warc-record-id"]), warc["warc-target-uri"], warc["warc-type"], _id(warc.get("warc-refers-to")),
               int(http["content-length"]) if revisit else len(payload), digest, payload)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame, with each frame's packed and unpacked size."""
    table = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def read_seek_table(file) -> list[tuple[int, int]]:
    """(start, size) of each frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - 9 - 8 * count)
    packed = [a for a, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return list(zip(accumulate(packed, initial=0), packed))


def write_archives(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", least_revisit: int = 1000,
                   frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28) -> DataFrame:
    """Write a record per page to new bundles in the shared folder and return their index.

    Of the pages whose equal payload has at least ``least_revisit`` bytes, the
    one with the greatest id is stored and the others refer to it.  A null
    payload counts as empty, a null URL as the record's own name.  Ids must be
    unique.  A task may run twice; the index names only files of the run that
    counted, and other files are never read.
    """
    folder = work_dir(pages.sparkSession, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    records = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"))
    stored = saved(
        records.where(F.col("size") >= least_revisit).groupBy("digest")
        .agg(F.max("id").alias("stored"), F.count("*").alias("copies")).where("copies > 1").select("digest", "stored"),
        "repeated-payloads",
    )
    refers = F.when(F.col("stored") != F.col("id"), F.col("stored").cast("string"))
    records = records.join(stored, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "size",
        "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        names = [f.split()[0] for f in INDEX.split(", ")]
        path, frames, packed, index = "", [], [], []
        frame, places, held = bytearray(), [], 0

        def close_frame() -> None:
            nonlocal frame, places, held
            if frame:
                data = packer.compress(bytes(frame))
                index.extend((i, path, len(frames), held, len(data), start, size) for i, start, size in places)
                frames.append((len(data), len(frame)))
                packed.append(data)
                held += len(data)
                frame, places = bytearray(), []

        def close_bundle() -> pa.RecordBatch:
            nonlocal path, frames, packed, index, held
            close_frame()
            write_file(path, [*packed, seek_table(frames)])
            rows = pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if k < 2 else pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(zip(*index))], names)
            path, frames, packed, index, held = "", [], [], [], 0
            return rows

        for batch in batches:
            for row in zip(*batch.columns):
                i, page_url, body, size, digest, refers_to = (x.as_py() for x in row)
                path = path or f"{folder}/{uuid.uuid4().hex}.warc.zst"
                record = warc_record(i, page_url, body or b"", size, digest, refers_to, date)
                places.append((i, len(frame), len(record)))
                frame += record
                if len(frame) >= frame_bytes:
                    close_frame()
                    if held >= bundle_bytes:
                        yield close_bundle()
        if path:
            yield close_bundle()

    return saved(records.mapInArrow(write, INDEX), "archive-index")


def _rows(records: list[tuple], payload: bool) -> pa.RecordBatch:
    names = [f.split()[0] for f in RECORD.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    columns = list(zip(*records))
    if not payload:
        columns[-1] = [None] * len(records)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def read_archives(index: DataFrame, payload: bool = True) -> DataFrame:
    """All records of the bundles that ``index`` names, a bundle per task.

    Digest and size are taken from the payload as read, for revisits from the
    record's headers.  Without ``payload`` that column is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as file:
                    for start, size in read_seek_table(file):
                        file.seek(start)
                        yield _rows(list(parse_records(unpacker.decompress(file.read(size)))), payload)

    bundles = saved(index.select("path").distinct(), "bundles")
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, RECORD)


def fetch_records(index: DataFrame) -> DataFrame:
    """Only the records in the rows of ``index``; of each bundle, only their frames are read."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    file.seek(row["frame_start"])
                    data = unpacker.decompress(file.read(row["frame_bytes"]))
                yield _rows(list(parse_records(data[row["record_start"]:row["record_start"] + row["record_bytes"]])), True)

    return index.mapInArrow(fetch, RECORD)
