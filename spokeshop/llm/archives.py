"""Keep web pages in WARC files that can be read from any record on.

Records are grouped into independent Zstandard frames, and every file ends with a seek table
(the published seekable format: a skippable frame with the compressed and full size of each
frame), so ordinary Zstandard and WARC tools read the files too. An index maps the identifier
of every record to its file, its frame and its offset within the frame; reading a record
decompresses one frame.

Of pages with equal content one is stored as a response; the others become revisit records,
which have its headers and refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.llm.tables import staged
from spokeshop.session import run_folder

FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20
FRAMES_A_TASK = 64
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A record's identifier and those it refers to are URIs made from the page's key.
RECORD_URI = "urn:x-page:"

INDEX = "record_id string, file string, frame int, offset long"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path that Spark uses, and the path within it."""
    return fs.FileSystem.from_uri(f"s3://{path[6:]}" if path.startswith("s3a://") else path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_record(key: object, url: str | None, payload: bytes, same_as: object, date: str) -> tuple[str, bytes]:
    """A page's record identifier and record: a response, or a revisit of the page ``same_as``."""
    record_id = f"<{RECORD_URI}{'' if key is None else key}>"
    revisit = same_as is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record_id, warc_record({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        # Control characters and spaces would break the header line.
        "WARC-Target-URI": "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or record_id[1:-1]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{RECORD_URI}{same_as}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }, head if revisit else head + payload)


class ArchiveFile:
    """Writes records to one file, a frame at a time, and the seek table at its end."""

    def __init__(self, folder: str, date: str, frame_bytes: int):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = file_system(self.path)
        store.create_dir(path.rpartition("/")[0])
        self.out, self.frame_bytes, self.size = store.open_output_stream(path, compression=None), frame_bytes, 0
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.offset = 0
        info = b"format: WARC File Format 1.1\r\n"
        self.add(warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date,
                              "Content-Type": "application/warc-fields"}, info))

    def add(self, record: bytes) -> tuple[int, int]:
        """Take a record; returns its frame and its offset in it."""
        if self.offset and self.offset + len(record) > self.frame_bytes:
            self.end_frame()
        place = len(self.frames), self.offset
        self.waiting.append(record)
        self.offset += len(record)
        return place

    def end_frame(self) -> None:
        frame = zstandard.ZstdCompressor().compress(b"".join(self.waiting))
        self.out.write(frame)
        self.frames.append((len(frame), self.offset))
        self.size += len(frame)
        self.waiting, self.offset = [], 0

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url", html: str = "html",
                   date: dt.datetime | None = None, frame_bytes: int = FRAME_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every page to WARC files in ``folder`` and return the index of all records.

    The payload is the page in UTF-8, empty for NULL. Of pages with equal payloads the one with
    the largest key is the response. Rows that repeat both key and payload each get a record.
    A page without a key revisits an equal one that has a key, and nothing refers to it. Without a URL a
    record's identifier stands in for it. Other columns are ignored.

    ``folder`` must be shared by all executors; by default it is a new one under the checkpoint
    folder. A task that is run again writes new files, and the index names only those of tasks
    that finished.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"))
    # Only contents that recur are joined back, as one row each.
    shared = rows.groupBy("digest").agg(F.max("key").alias("last"), F.count("*").alias("copies")).filter("copies > 1")
    same_as = F.when(F.col("key").isNull() | (F.col("key") < F.col("last")), F.col("last"))
    planned = rows.join(shared, "digest", "left").select("key", "url", "payload", same_as.alias("same_as"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            placed = []
            for row in zip(*(column for column in batch.columns)):
                page, address, content, original = (value.as_py() for value in row)
                if archive is None:
                    archive = ArchiveFile(folder, stamp, frame_bytes)
                record_id, record = page_record(page, address, content, original, stamp)
                placed.append((record_id, archive.path, *archive.add(record)))
                if archive.size >= file_bytes:
                    archive.close()
                    archive = None
            names = ("record_id", "file", "frame", "offset")
            types = (pa.string(), pa.string(), pa.int32(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*placed)) or [[]] * 4, types)], names=names)
        if archive:
            archive.close()

    return staged(planned.mapInArrow(write, INDEX), "archive-index")


@lru_cache(maxsize=4)
def seek_table(path: str) -> list[tuple[int, int]]:
    """Where each frame of a file starts, and its compressed size, from the table at the file's end."""
    store, name = file_system(path)
    with store.open_input_file(name) as f:
        f.seek(f.size() - 9)
        count, flags, magic = struct.unpack("<IBI", f.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        entry = 12 if flags & 0x80 else 8
        f.seek(f.size() - 9 - count * entry)
        sizes = [struct.unpack_from("<I", e)[0] for e in (f.read(entry) for _ in range(count))]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def read_frame(path: str, frame: int) -> bytes:
    start, size = seek_table(path)[frame]
    store, name = file_system(path)
    with store.open_input_file(name) as f:
        f.seek(start)
        return zstandard.ZstdDecompressor().decompress(f.read(size))


def parse_record(frame: bytes, offset: int) -> tuple:
    """The record at an offset, in the order of RECORDS; a revisit has no payload but its full size."""
    end = frame.index(b"\r\n\r\n", offset)
    headers = dict(line.split(": ", 1) for line in frame[offset:end].decode().split("\r\n")[1:])
    block = frame[end + 4:end + 4 + int(headers["Content-Length"])]
    head, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line[15:]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return (headers["WARC-Record-ID"], headers["WARC-Type"], headers["WARC-Target-URI"], headers.get("WARC-Refers-To"), digest, length,
            None if revisit else payload)


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of an index name, each frame being read once.

    Payloads are checked against their digests. Pass the whole index to read whole archives, or
    any part of it to read those records alone.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        place, frame = None, b""
        for batch in batches:
            found: list[tuple] = []
            held = 0
            for file, number, offset in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "offset"))):
                if (file, number) != place:
                    place, frame = (file, number), read_frame(file, number)
                found.append(parse_record(frame, offset))
                held += len(found[-1][-1] or b"")
                if held > 16 * FRAME_BYTES:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                    found, held = [], 0
            if found:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    # An index is small beside the records it names, so its own size must not decide on the tasks.
    frames = index.select("file", "frame").distinct().count()
    return (
        index.select("file", "frame", "offset").repartition(max(1, -(-frames // FRAMES_A_TASK)), "file", "frame")
        .sortWithinPartitions("file", "frame", "offset").mapInArrow(read, RECORDS)
    )


def page_key(column: str) -> F.Column:
    """The page's key in a record identifier, as text; NULL if it has none."""
    return F.nullif(F.regexp_extract(column, f"^<{RECORD_URI}(.*)>$", 1), F.lit(""))
