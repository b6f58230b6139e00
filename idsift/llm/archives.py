"""Write web pages as WARC archives and stream them back as a chunked record table.

A payload of any size travels as rows of record id and chunk number, on the way into an archive
and out of it. Digests and lengths run along with the chunks, so no task holds a whole record.
Pages with equal payloads are stored once; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.session import new_run_dir, saved

CHUNK_BYTES = 1 << 20
#: Compressed bytes that one task reads in a row.
SEGMENT_BYTES = 16 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT_SCHEMA = "path string, first long, last long, records long"
CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("bytes_so_far", T.LongType()),
        T.StructField("digest_so_far", T.StringType()),
        T.StructField("is_last", T.BooleanType()),
    ]
)


def page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per payload chunk of each page, in order, with the page's record type.

    The page with the largest ``page_id`` among equal payloads is the response; the others
    revisit it and carry no payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    told = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    keys = saved(told.select("page_id", "sha1", "payload_bytes").distinct(), "page-digests")
    newest = keys.groupBy("sha1", "payload_bytes").agg(F.max("page_id").alias("_newest"))
    roles = keys.join(newest, ["sha1", "payload_bytes"]).select(
        F.col("page_id").alias("_id"), F.col("sha1").alias("_sha1"), F.when(F.col("_newest") != F.col("page_id"), F.col("_newest")).alias("refers_to")
    )
    count = F.when(F.col("refers_to").isNull(), F.ceil(F.col("payload_bytes") / chunk_bytes)).otherwise(0)
    return (
        told.join(roles, told["page_id"].eqNullSafe(roles["_id"]) & (told["sha1"] == roles["_sha1"]))
        .select("*", F.explode(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)).cast("int"))).alias("chunk"))
        .select(
            "page_id",
            "url",
            "sha1",
            "payload_bytes",
            "refers_to",
            "chunk",
            F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
            .otherwise(F.lit(b""))
            .alias("data"),
        )
    )


def base32_of_hex(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def _heads(row: dict, written: str) -> bytes:
    """The WARC and HTTP headers of a record."""
    size, revisit = row["payload_bytes"], row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Date: {written}",
        f"WARC-Payload-Digest: sha1:{base32_of_hex(row['sha1'])}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else size)}",
    ]
    if row["url"] is not None:
        uri = "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in row["url"])
        lines.append(f"WARC-Target-URI: {uri}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write ``page_chunks`` rows to gzipped WARC files and return the saved list of segments.

    Each task attempt writes a file of its own name. Only files of attempts that succeeded are in
    the returned list, so repeated tasks do no harm.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, pack, path, first, records = None, None, "", 0, 0
        segments: list[tuple[str, int, int, int]] = []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["chunk"] == 0:
                    if out is None:
                        store, top = fs.FileSystem.from_uri(folder)
                        store.create_dir(top, recursive=True)
                        path = f"{top}/pages-{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(path, compression=None)
                    if pack is not None:
                        out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                        if out.tell() - first >= SEGMENT_BYTES:
                            segments.append((path, first, out.tell(), records))
                            first, records = out.tell(), 0
                    pack = zlib.compressobj(wbits=31)
                    out.write(pack.compress(_heads(row, written)))
                    records += 1
                out.write(pack.compress(row["data"]))
        if out is not None:
            out.write(pack.compress(b"\r\n\r\n") + pack.flush())
            segments.append((path, first, out.tell(), records))
            out.close()
        names = ["path", "first", "last", "records"]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, s)) for s in segments],
            pa.schema([("path", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("records", pa.int64())]),
        )

    return saved(chunks.mapInArrow(write, SEGMENT_SCHEMA), "archive-segments")


class _Record:
    """Follows one record through its decompressed bytes."""

    def __init__(self) -> None:
        self.head, self.body_at, self.fields, self.length = b"", -1, {}, 0
        self.chunk, self.seen, self.digest, self.data = 0, 0, hashlib.sha1(), bytearray()

    def feed(self, data: bytes, last: bool, chunk_bytes: int, with_data: bool) -> Iterator[dict]:
        if self.body_at < 0:
            self.head += data
            ends = self.head.find(b"\r\n\r\n")
            ends = self.head.find(b"\r\n\r\n", ends + 4) if ends >= 0 else ends
            if ends < 0:
                return
            for line in self.head[:ends].decode("utf-8").split("\r\n"):
                name, _, value = line.partition(": ")
                # The HTTP head follows the WARC head, so its length of the payload comes last.
                self.fields[name.lower()] = value
            self.length = int(self.fields["content-length"]) if self.fields["warc-type"] == "response" else 0
            self.body_at, data, self.head = ends + 4, self.head[ends + 4 :], b""
        self.data += data[: self.length - self.seen - len(self.data)]
        while len(self.data) >= chunk_bytes:
            yield self._row(bytes(self.data[:chunk_bytes]), with_data)
            del self.data[:chunk_bytes]
        if last and (self.data or not self.chunk):
            yield self._row(bytes(self.data), with_data)

    def _row(self, data: bytes, with_data: bool) -> dict:
        self.digest.update(data)
        self.seen += len(data)
        revisit = self.fields["warc-type"] == "revisit"
        told = self.fields["warc-payload-digest"].removeprefix("sha1:")
        row = {
            "record_id": self.fields["warc-record-id"].strip("<>"),
            "chunk": self.chunk,
            "record_type": self.fields["warc-type"],
            "refers_to": self.fields.get("warc-refers-to", "").strip("<>") or None,
            "data": data if with_data else None,
            "bytes_so_far": int(self.fields["content-length"]) if revisit else self.seen,
            "digest_so_far": told if revisit else base64.b32encode(self.digest.digest()).decode(),
            "is_last": revisit or self.seen == self.length,
        }
        self.chunk += 1
        return row


def read_archives(segments: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Stream archives into rows of record id and chunk number (``CHUNK_SCHEMA``).

    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) cover the payload up to and including
    the chunk, so the row with ``is_last`` tells those of the whole payload. A revisit record is
    one row without data that repeats the length and digest of the payload it refers to.
    """
    schema = pa.schema(
        [
            ("record_id", pa.string()),
            ("chunk", pa.int64()),
            ("record_type", pa.string()),
            ("refers_to", pa.string()),
            ("data", pa.binary()),
            ("bytes_so_far", pa.int64()),
            ("digest_so_far", pa.string()),
            ("is_last", pa.bool_()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows: list[dict] = []
        held = 0
        for segment in (s for b in batches for s in b.to_pylist()):
            with store.open_input_file(segment["path"]) as source:
                source.seek(segment["first"])
                left, raw = segment["last"] - segment["first"], b""
                while left or raw:
                    record, unpack = _Record(), zlib.decompressobj(wbits=31)
                    while not unpack.eof:
                        if not raw:
                            raw = source.read(min(left, 1 << 18))
                            left -= len(raw)
                        data = unpack.decompress(raw, chunk_bytes)
                        raw = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
                        for row in record.feed(data, unpack.eof, chunk_bytes, with_data):
                            rows.append(row)
                            held += len(row["data"] or b"") + 200
                        if held >= 8 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return segments.repartition(segments.sparkSession.sparkContext.defaultParallelism * 2, "path", "first").mapInArrow(read, CHUNK_SCHEMA)


def _page(record: str) -> Column:
    return F.regexp_extract(record, r"(-?\d+)$", 1).try_cast("long")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and report every record as read back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    A null page has an empty payload. A page without a ``page_id`` is a response of its own. Rows that repeat a page are archived as often. Archives go
    to ``folder``, by default a new one in the session's shared work folder.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    segments = write_archives(page_chunks(pages), folder)
    return read_archives(segments, folder, with_data=False).filter("is_last").select(
        _page("record_id").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), _page("refers_to")).alias("refers_to"),
    )
