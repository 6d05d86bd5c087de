"""Web pages in WARC archives of independently compressed frames.

A bundle is a Zstandard file whose frames each hold some records, so that a
record can be read without the rest. Its last frame, which decoders skip,
lists the frames' sizes (the public "seekable" format). An index maps every
page to bundle, frame and the record's offset within the frame.

Pages whose payload equals another's are written as short revisit records that
name the page with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import OutputFile, file_system, shared_folder, stored

FRAME_BYTES = 1 << 20  # a frame ends after the record that brings it to this size
MIN_REVISIT_BYTES = 0  # smaller payloads are always written in full
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # marks of the format's last frame
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset long, length long"


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the page's HTTP header, with the payload's size, but not the payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Fields and block of the record at offset, and where the next one starts."""
    end = data.index(b"\r\n\r\n", offset)
    lines = data[offset:end].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    start = end + 4
    stop = start + int(fields["Content-Length"])
    return fields, data[start:stop], stop + 4


def _page(fields: dict[str, str], name: str) -> int | None:
    number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


class BundleWriter:
    """Collects records into frames and ends the file with the table of frames."""

    def __init__(self, folder: str, name: str):
        self._out = OutputFile(folder, name)
        self._packer = zstandard.ZstdCompressor(level=LEVEL)
        self._sizes: list[tuple[int, int]] = []
        self._frame = bytearray()

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame and offset in it at which data stands."""
        place = len(self._sizes), len(self._frame)
        self._frame += data
        if len(self._frame) >= FRAME_BYTES:
            self._flush()
        return place

    def _flush(self) -> None:
        packed = self._packer.compress(bytes(self._frame))
        self._out.write(packed)
        self._sizes.append((len(packed), len(self._frame)))
        self._frame.clear()

    def close(self) -> None:
        if self._frame:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self._sizes)
        table += struct.pack("<IBI", len(self._sizes), 0, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self._out.close()


class Bundle:
    """Random access to the frames of a bundle."""

    def __init__(self, folder: str, name: str):
        store, base = file_system(folder)
        self._file = store.open_input_file(f"{base}/{name}")
        size = self._file.size()
        count, _, mark = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{name} has no table of frames")
        table = self._file.read_at(8 * count, size - 9 - 8 * count)
        self._frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self._frames.append((at, packed, full))
            at += packed

    def __len__(self) -> int:
        return len(self._frames)

    def frame(self, k: int) -> bytes:
        at, packed, full = self._frames[k]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=full)


def read_record(folder: str, bundle: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Fields and block of one record, by its place in the index."""
    return parse(Bundle(folder, bundle).frame(frame), offset)[:2]


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) to bundles in folder and return the index.

    Of pages with equal payloads of at least min_revisit_bytes, that with the
    largest page_id holds the payload; rows that repeat this id hold it too. A
    null html is an empty payload, a null url is left out, and a null page_id
    gives a record without a number, which never holds a payload for others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = rows.where(F.octet_length("payload") >= min_revisit_bytes)
    held = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    held = held.where("n > 1 AND holder IS NOT NULL").select("digest", "holder")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    ready = rows.join(held, "digest", "left").withColumn("refers_to", refers_to).drop("holder")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, bundle = f"pages-{TaskContext.get().partitionId():06d}.warc.zst", None
        for batch in batches:
            index = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                page, url, body, digest, refers = (v.as_py() for v in row)
                bundle = bundle or BundleWriter(folder, name)
                data = record(page, url, body, len(body), base64.b32encode(bytes.fromhex(digest)).decode(), refers)
                index.append((page, name, *bundle.add(data), len(data)))
            columns = [pa.array(c, t) for c, t in zip(zip(*index, strict=True), types, strict=True)]
            if index:
                yield pa.RecordBatch.from_arrays(columns, names)
        if bundle:
            bundle.close()

    names = ["page_id", "bundle", "frame", "offset", "length"]
    types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
    # A fixed order makes a repeated task write the same bytes at the same places.
    return stored(ready.sortWithinPartitions("page_id", "digest", "url").mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """What the records of all bundles in the index say of their pages."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
            bundle = Bundle(folder, name)
            for k in range(len(bundle)):
                data, at, rows = bundle.frame(k), 0, []
                while at < len(data):
                    fields, block, at = parse(data, at)
                    http, _, body = block.partition(b"\r\n\r\n")
                    size, digest = int(http.rpartition(b" ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response":
                        found = base64.b32encode(hashlib.sha1(body).digest()).decode()
                        if (len(body), found) != (size, digest):
                            raise ValueError(f"{name}: damaged payload of {fields['WARC-Record-ID']}")
                    page, refers = _page(fields, "WARC-Record-ID"), _page(fields, "WARC-Refers-To")
                    rows.append((page, size, digest, fields["WARC-Type"], refers))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(bundles.count(), 1)).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to archives and report each as the archives have it."""
    folder = shared_folder(spark, "archives")
    return read_archives(write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder), folder)
