"""WARC archives: write pages, normalise whole-file gzip streams, and read records back by offset.

Writers often compress an archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a stream once, rewrites each record as a gzip member of its own and notes
where each member lies, so that any record can then be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.llm.storage import saved

ARCHIVE_BYTES = 64 << 20  # payload after which a task starts the next archive
CHUNK = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, revisit: bool) -> bytes:
    """One uncompressed response record, or a revisit record without its payload."""
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url}")
    fields = [
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{name}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    fields += [f"Page-ID: {page_id}"] * (page_id is not None)
    if revisit:
        fields += [f"WARC-Profile: {_PROFILE}"] + [f"Refers-To-Page-ID: {refers_to}"] * (refers_to is not None)
    else:
        block += payload
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Inflated(io.RawIOBase):
    """The uncompressed bytes of a gzip stream of one or more members, read in small pieces."""

    def __init__(self, source: BinaryIO):
        self.source, self.engine, self.rest = source, zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, room) -> int:
        while True:
            if self.engine.eof:
                self.rest, self.engine = self.engine.unused_data, zlib.decompressobj(31)
            data = self.rest or self.source.read(CHUNK)
            if not data:
                return 0
            out = self.engine.decompress(data, len(room))
            self.rest = self.engine.unconsumed_tail
            if out:
                room[: len(out)] = out
                return len(out)


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The raw header of the next record and its fields in lower case; empty at the end."""
    raw = b""
    while (line := stream.readline()) and (line.strip() or not raw.strip()):
        raw += line
    fields = dict(x.split(": ", 1) for x in raw.decode().strip().split("\r\n")[1:] if ": " in x)
    return raw + line, {k.lower(): v for k, v in fields.items()}


def normalise_archive(source: BinaryIO, target: BinaryIO) -> Iterator[dict]:
    """Copy an archive record by record into members of their own; give each member's place.

    The stream is inflated once and only a piece of a record is in memory at a time.
    """
    stream, offset = io.BufferedReader(_Inflated(source), CHUNK), 0
    while True:
        raw, fields = read_header(stream)
        if not fields:
            return
        engine, left = zlib.compressobj(6, zlib.DEFLATED, 31), int(fields["content-length"]) + 4
        size = target.write(engine.compress(raw.lstrip(b"\r\n")))
        while left:
            piece = stream.read(min(left, CHUNK))
            if not piece:
                raise EOFError("the archive ends inside a record")
            left -= len(piece)
            size += target.write(engine.compress(piece))
        size += target.write(engine.flush())
        yield {"offset": offset, "length": size, "type": fields["warc-type"], "id": fields["warc-record-id"]}
        offset += size


def open_store(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of ``path`` and the path within it; Hadoop's names for S3 are understood."""
    scheme, mark, rest = path.partition("://")
    return arrow_fs.FileSystem.from_uri("s3" + mark + rest if scheme in ("s3a", "s3n") else path)


def _create(path: str) -> tuple[arrow_fs.FileSystem, str]:
    where, inner = open_store(path)
    where.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return where, inner


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as WARC archives of one gzip stream each; return their paths as ``archive``.

    ``pages`` has ``page_id``, ``url``, ``html``, ``refers_to`` and ``revisit``. File names follow
    from the task's number, so a task that runs again replaces its own files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, names, size, out = TaskContext.get().partitionId(), [], ARCHIVE_BYTES, None
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to", "revisit")), strict=True):
                if size >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                        sink.close()
                    names.append(f"{folder}/whole/{task:06}-{len(names):04}.warc.gz")
                    where, inner = _create(names[-1])
                    sink, size = where.open_output_stream(inner, compression=None), 0
                    out = gzip.GzipFile(filename="", fileobj=sink, mode="wb", compresslevel=1, mtime=0)
                size += out.write(warc_record(*(x.as_py() for x in row)))
        if out:
            out.close()
            sink.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    return saved(pages.select("page_id", "url", "html", "refers_to", "revisit").mapInArrow(write, "archive string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` with a member per record and an index beside it (JSON lines).

    Returns ``archive`` and ``index``, the paths of the new files.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for path in batch["archive"].to_pylist():
                name = f"{folder}/members/{path.rsplit('/', 1)[-1]}"
                where, inner = _create(name)
                source_fs, source_path = open_store(path)
                with source_fs.open_input_stream(source_path, compression=None) as source, where.open_output_stream(inner, compression=None) as target, where.open_output_stream(inner + ".idx", compression=None) as index:
                    for entry in normalise_archive(source, target):
                        index.write(json.dumps(entry).encode() + b"\n")
                made.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.string()), pa.array([m + ".idx" for m in made], pa.string())], names=["archive", "index"])

    return saved(_spread(archives).mapInArrow(rewrite, "archive string, index string"), "members")


def _spread(archives: DataFrame) -> DataFrame:
    """A few archives for each task: their table is small, the files it names are not."""
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), archives.columns[0])


def read_archives(members: DataFrame) -> DataFrame:
    """Read every record of normalised archives through its index entry.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    A response whose payload does not have its digest raises an error.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [f.split()[0] for f in schema.split(", ")]

    def parse(member: bytes) -> tuple:
        stream = io.BytesIO(gzip.decompress(member))
        _, fields = read_header(stream)
        block = stream.read(int(fields["content-length"]))
        head, _, payload = block.partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and payload_digest(payload) != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        page, refers = fields.get("page-id"), fields.get("refers-to-page-id")
        return page and int(page), length, digest, fields["warc-type"], refers and int(refers)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch["archive"].to_pylist(), batch["index"].to_pylist(), strict=True):
                where, inner = open_store(archive)
                with where.open_input_file(inner) as data, where.open_input_stream(open_store(index)[1], compression=None) as lines:
                    rows = [parse(data.read_at(e["length"], e["offset"])) for e in map(json.loads, io.BufferedReader(lines))]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    return _spread(members).mapInArrow(read, schema)


def deduplicated_records(pages: DataFrame, smallest_payload: int = 0) -> DataFrame:
    """Add ``revisit`` and ``refers_to`` to ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``smallest_payload`` bytes, the one with the smallest
    ``page_id`` is the response and the others revisit it. Of repeated rows of that page, one is the
    response. A page without an id is never the response of one that has an id.
    """
    text = F.coalesce(F.col("html").cast("string"), F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html",
        F.unhex(F.sha2(text, 256)).alias("payload_key"), F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_key"),
    )
    # Roles follow from ids and digests alone; the payloads move once, to the task that writes them.
    keys = ["payload_key", "page_key"]
    each = saved(keyed.groupBy(*keys).agg(F.first("page_id").alias("own_id"), F.count("*").alias("n")), "payload-keys")
    best = F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id")).alias("best")
    shared = each.groupBy("payload_key").agg(F.sum("n").alias("copies"), best).where("copies > 1")
    roles = each.join(shared, "payload_key").select(
        *keys, F.col("best.own_id").alias("first_id"), F.col("own_id").eqNullSafe(F.col("best.own_id")).alias("is_first")
    )
    repeat = F.row_number().over(Window.partitionBy(*keys).orderBy("url")) > 1
    copy = F.col("is_first").isNotNull() & (~F.col("is_first") | repeat)
    every = keyed.join(roles, keys, "left").withColumn("revisit", copy & (F.octet_length(text) >= smallest_payload))
    return every.select("page_id", "url", "html", F.when(F.col("revisit"), F.col("first_id")).alias("refers_to"), "revisit")
