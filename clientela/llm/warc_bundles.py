"""Web archives in seekable Zstandard files.

Records are grouped into frames that decompress on their own. A seek table,
itself a frame that decoders skip, closes each file and lists the size of every
frame. An index maps record ids to a frame and a place within it. A page whose
payload another page has already brought is written as a revisit of it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.words import text_chunks
from clientela.operators.sizing import broadcast_if_small, skew_safe_join
from clientela.session import materialize, new_work_dir

# Smaller payloads are always written in full.
MIN_REVISIT_BYTES = 1_000
FRAME_BYTES = 1_000_000
FILE_BYTES = 256_000_000
# Zstandard's number of a skippable frame, and the mark that ends a seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame_start long, frame_size long, offset long, length long"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record in an uncompressed stretch of an archive."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at : body - 4].decode("utf-8").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        at = body + int(headers["Content-Length"])
        yield headers, data[body:at]
        at += 4


class BundleWriter:
    """Writes records into one file; ``places`` maps them to frames once these are closed."""

    def __init__(self, path: str):
        system, where = fs.FileSystem.from_uri(path)
        system.create_dir(where.rsplit("/", 1)[0])
        self.path, self.out = path, system.open_output_stream(where, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.start, self.buffer, self.waiting, self.places = 0, bytearray(), [], []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.waiting.append((page_id, len(self.buffer), len(data)))
        self.buffer += data
        if len(self.buffer) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        frame = zstandard.ZstdCompressor().compress(bytes(self.buffer))
        self.out.write(frame)
        self.frames.append((len(frame), len(self.buffer)))
        self.places += [(page, self.path, self.start, len(frame), offset, length) for page, offset, length in self.waiting]
        self.start += len(frame)
        self.buffer, self.waiting = bytearray(), []

    def close(self) -> None:
        if self.buffer:
            self._close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """``(compressed, uncompressed)`` size of each frame, from the end of a file."""
    count, _, mark = struct.unpack("<IBI", data[-9:])
    if mark != SEEKABLE:
        raise ValueError("the file has no seek table")
    return list(struct.iter_unpack("<II", data[-9 - 8 * count : -9]))


def _write(root: str, date: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task writes new files; only the files in the index count.
        writer = None
        for chunk in text_chunks(batches, "html"):
            for page in chunk.to_pylist():
                writer = writer or BundleWriter(f"{root}/{uuid.uuid4().hex}.warc.zst")
                writer.add(page["page_id"], record(page["page_id"], page["url"], (page["html"] or "").encode("utf-8", "replace"), page["refers_to"], date))
                if writer.start >= FILE_BYTES:
                    writer.close()
                    yield _places(writer)
                    writer = None
        if writer:
            writer.close()
            yield _places(writer)

    return write


def _places(writer: BundleWriter) -> pa.RecordBatch:
    names = ["page_id", "file", "frame_start", "frame_size", "offset", "length"]
    types = [pa.int64(), pa.string()] + [pa.int64()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*writer.places), types)], names)


def read_range(path: str, start: int, size: int) -> bytes:
    """The uncompressed content of the frame at ``start``."""
    system, where = fs.FileSystem.from_uri(path)
    with system.open_input_file(where) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(size, start))


def revisits(payloads: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of payloads that belong to a page with a larger id."""
    payloads = payloads.where(F.col("digest").isNotNull()).select("page_id", "digest")
    first = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return skew_safe_join(payloads, first.drop("n"), ["digest"], "inner").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, root: str) -> DataFrame:
    """Write a record for each page under ``root`` and return the index, one row per record.

    ``pages`` has an integer ``page_id``, ``url`` and ``html`` (NULL: empty).
    ``root`` is a path or URI that all executors reach. Of equal payloads of
    1,000 bytes or more, the one with the largest page id is written in full
    and the others revisit it. Pages with a NULL id are written in full under
    a random record id. Rows may share an id: each keeps its own payload.
    """
    digest = F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.sha1(F.encode("html", "UTF-8")))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", digest.alias("digest"))
    linked = pages.join(broadcast_if_small(revisits(pages)), ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(linked.mapInArrow(_write(f"{root}/files", date), INDEX), f"{root}/index")


def _page_of(urn: str | None) -> int | None:
    return int(urn.strip("<>").rsplit(":", 1)[1]) if urn and urn.startswith("<urn:page:") else None


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frame in batch.to_pylist():
            rows = []
            for headers, block in records(read_range(frame["file"], frame["frame_start"], frame["frame_size"])):
                http, payload = block.split(b"\r\n\r\n", 1)
                full = headers["WARC-Type"] == "response"
                stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = hashlib.sha1(payload).hexdigest() if full else base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
                rows.append((
                    _page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), len(payload) if full else stated, digest,
                    headers["WARC-Type"], _page_of(headers.get("WARC-Refers-To")),
                ))
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(index: DataFrame) -> DataFrame:
    """Read every frame that ``index`` names: one row per record, without its payload."""
    frames = index.select("file", "frame_start", "frame_size").distinct()
    return frames.mapInArrow(
        _read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
