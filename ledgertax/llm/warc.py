"""Web archives (WARC 1.1) compressed with Zstandard, written and read by many tasks.

Every record is a Zstandard frame of its own, so that a record can be fetched by its
position.  Small pages compress badly alone; a dictionary trained on the archive's first
pages mends that.  It lies in a skippable frame at the start of the archive, and a reader
loads it before it decodes the records, one frame after the other.

A page whose payload another one has already is stored as a *revisit*: a record without
payload that refers to the *response* with the same digest.
"""

from __future__ import annotations

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast
from ..storage import file_system, new_file

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

#: Uncompressed bytes after which the next archive begins.
ARCHIVE_BYTES = 256 << 20
#: Bytes of an archive's first records that its dictionary is trained on, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 64 << 10
READ_BYTES = 1 << 20
#: Payload bytes that a reader hands on at once.
BATCH_BYTES = 16 << 20

WRITTEN = "archive string, records long, bytes long"
RECORDS = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
    ("written_at", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ("fault", pa.string()),
])
RECORD_COLUMNS = (
    "archive string, position long, record_type string, record_id string, target_uri string, written_at string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, fault string"
)


class ArchiveError(ValueError):
    """The archive or one of its records breaks the format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    uri = quote(url, safe=string.punctuation) if url else record_id(page_id)[1:-1]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    if is_revisit:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    else:
        block += payload
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _frames(first: list[bytes], rest: Iterator[bytes]) -> Iterator[bytes]:
    """An archive's bytes: the dictionary, if there is one, then a frame for each record."""
    dictionary = _dictionary(first)
    if dictionary:
        content = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
    yield from map(compress, first)
    yield from map(compress, rest)


class _Counted:
    """Records up to a number of bytes; what goes beyond stays for the next archive."""

    def __init__(self, records: Iterator[bytes]):
        self.records, self.count, self.bytes = records, 0, 0

    def up_to(self, limit: int) -> Iterator[bytes]:
        while self.bytes < limit and (record := next(self.records, None)) is not None:
            self.count, self.bytes = self.count + 1, self.bytes + len(record)
            yield record


def _writer(folder: str, date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for page_id, url, payload, refers_to, is_revisit in zip(*(column for column in batch.columns)):
                yield _record(page_id.as_py(), url.as_py(), payload.as_py() or b"", refers_to.as_py(), is_revisit.as_py(), date)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = records(batches)
        while True:
            some = _Counted(pages)
            first = list(some.up_to(SAMPLE_BYTES))
            if not first:
                return
            path, size = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
            with new_file(path) as out:
                for frame in _frames(first, some.up_to(ARCHIVE_BYTES)):
                    out.write(frame)
                    size += len(frame)
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [some.count], "bytes": [size]})

    return write


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Writes a record for every page to archives in ``folder``; returns their paths, records and sizes.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    identifier becomes the response and the others revisits of it.  A page without text has
    an empty payload, and one without an address goes under its identifier.  Pages without
    an identifier, and all copies of the row that is the response, are responses too.
    Other columns are not stored.  Use a new folder for every run: the returned table,
    kept there as ``manifest``, names the archives that count.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    digest = F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload"))
    seen = pages.select("id", digest.alias("digest")).where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Only shared payloads are looked up: mostly few enough to go to every task, so that pages need no shuffle.
    shared = seen.where("n > 1").drop("n").checkpoint()
    pages = pages.withColumn("digest", digest).join(bounded_broadcast(shared), "digest", "left")
    is_revisit = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder.rstrip("/")
    written = pages.select("id", "url", "payload", "first", is_revisit.alias("is_revisit")).mapInArrow(_writer(folder, date), WRITTEN)
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(WRITTEN).parquet(f"{folder}/manifest")


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of all archives below a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("archive"))


def _read_frames(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Position and content of every frame, read in pieces of bounded size."""
    position, rest, dictionary = 0, stream.read(8), None
    if len(rest) == 8 and struct.unpack("<I", rest[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", rest[4:])[0]
        content = stream.read(size)
        if len(content) < size:
            raise ArchiveError("the dictionary is cut off")
        if content[:4] == struct.pack("<I", ZSTD_FRAME):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, position, rest = zstandard.ZstdCompressionDict(content), 8 + size, b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest := rest or stream.read(READ_BYTES):
        frame, found, start = decompressor.decompressobj(), [], position
        while not frame.eof:
            rest = rest or stream.read(READ_BYTES)
            if not rest:
                raise ArchiveError(f"the frame at {start} is cut off")
            found.append(frame.decompress(rest))
            position += len(rest) - len(frame.unused_data)
            rest = frame.unused_data
        yield start, b"".join(found)


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by name in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """Fields and payload of one record; an ``ArchiveError`` says what is wrong with it."""
    head, end, block = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not end:
        raise ArchiveError("no WARC header")
    fields = _fields(head)
    if missing := [name for name in REQUIRED if not fields.get(name)]:
        raise ArchiveError(f"no {', '.join(missing)}")
    if not fields["content-length"].isdecimal() or len(block) != int(fields["content-length"]) + 4 or not block.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"Content-Length is {fields['content-length']}, the block has {len(block) - 4} bytes")
    payload = block[:-4]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, end, payload = payload.partition(b"\r\n\r\n")
        if not end:
            raise ArchiveError("the HTTP header has no end")
        told, size = _fields(http).get("content-length"), len(payload)
        if fields["warc-type"] == "revisit":
            size = int(told) if told and told.isdecimal() else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields["warc-type"] == "revisit":
        payload = None
    elif digest and len(digest) == 32 and digest != payload_digest(payload):
        raise ArchiveError("the payload does not have its digest")
    return {
        "record_type": fields["warc-type"], "record_id": fields["warc-record-id"], "target_uri": fields.get("warc-target-uri"), "written_at": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }


def _records_of(path: str) -> Iterator[dict]:
    filesystem, place = file_system(path)
    with filesystem.open_input_stream(place, compression=None) as stream:
        try:
            for position, record in _read_frames(stream):
                if record:  # a skippable frame holds none
                    try:
                        yield {"archive": path, "position": position, **parse_record(record)}
                    except ArchiveError as error:
                        yield {"archive": path, "position": position, "fault": str(error)}
        except (ArchiveError, zstandard.ZstdError) as error:
            yield {"archive": path, "fault": f"not readable from here on: {error}"}


def _reader(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch["archive"].to_pylist():
                for row in _records_of(path):
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 200
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return read


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of archives, given by their paths in column ``archive``, one archive at a time in each task.

    A record whose header or length is wrong, or whose payload lacks its digest, has its
    position and the ``fault`` only; so does the rest of an archive that can't be decoded.
    The payload's size and digest of a revisit are those of the response it stands for.
    ``with_payload=False`` checks the payloads but leaves them out.
    """
    paths = archives.select("archive")
    return paths.repartition(max(1, min(paths.count(), 100_000)), "archive").mapInArrow(_reader(with_payload), RECORD_COLUMNS)


def page_id(record_id: str) -> F.Column:
    """The page identifier in a record identifier of ``write_archives``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
