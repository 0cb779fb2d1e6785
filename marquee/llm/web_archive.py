"""Write and read web archives (WARC, one gzip member per record).

Writing goes through Spark's text writer, whose committer keeps the output
whole when tasks are lost and which reaches any file system that Spark does.
It ends each row with one byte; that is the zero byte in which the gzip member
of a record under 16 MB ends anyway.

Reading is split by byte ranges.  A task looks for gzip's first bytes in its
range and takes each find for the start of a record only if a WARC header can
be decoded there; it owns the records that start in its range and reads the
last one to its end.  The first bytes of gzip may also occur by chance within
a record, even at the border of two ranges: the pieces of such a record are
put together afterwards.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import text_of
from marquee.sources.storage import new_path, publish

MAGIC = b"\x1f\x8b\x08"
MIN_SHARED_BYTES = 1000
BROADCAST_ROWS = 1_000_000
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
FIELDS = [x.split()[0] for x in RECORD.split(", ")]
PIECE = "file string, start long, place long, piece binary"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member.  A revisit has no payload, but the HTTP
    header with its length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def write_archive(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", page_id: str = "page_id",
                  url: str = "url", html: str = "html") -> None:
    """Write a record for each row to new archive files in folder ``path``.

    Of rows with equal payloads of ``MIN_SHARED_BYTES`` or more, the one with
    the largest id holds the payload and the others refer to it.  Rows that
    share that id all hold it.  A null page is an empty payload.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), text_of(html).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = (rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    shared = publish(shared, new_path(spark, "archive-shared"))
    few = shared.count() <= BROADCAST_ROWS
    rows = rows.join(F.broadcast(shared) if few else shared, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for p, u, h, r in zip(*(c.to_pylist() for c in batch.columns)):
                member = record_bytes(p, u, h.encode(), r, date)
                if member[-1]:  # 16 MB or more: an empty member, which adds nothing, ends in zero
                    member += gzip.compress(b"", mtime=0)
                members.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.large_binary())], ["value"])

    members = rows.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
    members.write.option("lineSep", "\0").text(path)


def parsed(data: bytes) -> tuple:
    """Fields of a record in the order of ``RECORD``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", 0))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        length = int(stated[1]) if stated else len(payload)
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if digest else None
    if kind == "revisit":
        payload = None
    elif digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields.get('warc-record-id')} differs from its digest")
    return (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest,
            length, payload)


class Members:
    """Puts gzip members together from the pieces between finds of MAGIC."""

    def __init__(self):
        self.pieces: list[bytes] = []
        self.out: list[bytes] = []
        self.gzip = None

    def add(self, piece: bytes) -> bytes | None:
        """The record that the piece completes, if any."""
        if self.gzip is None:
            self.pieces, self.out, self.gzip = [], [], zlib.decompressobj(31)
        self.pieces.append(piece)
        self.out.append(self.gzip.decompress(piece))
        if not self.gzip.eof:
            return None
        self.gzip = None
        return b"".join(self.out)


class Starts:
    """Looks for the first piece of a byte range with which a record starts."""

    def __init__(self):
        self.pieces: list[bytes] = []
        self.open: list[tuple[int, object, bytes]] = []  # first piece, gzip, what it gave so far

    def add(self, piece: bytes) -> int | None:
        """Number of that piece, as soon as it is known."""
        self.pieces.append(piece)
        still = []
        for first, member, text in [*self.open, (len(self.pieces) - 1, zlib.decompressobj(31), b"")]:
            try:
                text += member.decompress(piece)
            except zlib.error:
                continue
            if text.startswith(b"WARC/"):
                return first
            if len(text) < 5 and not member.eof:
                still.append((first, member, text))
        self.open = still
        return None


def _batch(records: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in records], k) for i, k in enumerate(kinds)], FIELDS)


def _scanned(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Records of each byte range, or else the pieces that belong to records
    over its borders."""
    at, members, starts, place = None, Members(), None, 0

    def left() -> list[tuple]:
        pieces = starts.pieces if starts else members.pieces if members.gzip else []
        return [(*at, place + i, p) for i, p in enumerate(pieces)]

    for batch in batches:
        records, loose = [], []
        for file, start, value in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, start) != at:
                loose += left() if at else []
                at, members, starts, place = (file, start), Members(), Starts(), 0
                if start == 0:
                    continue  # what stands before the first find
            pieces = [MAGIC + value]
            if starts:
                first = starts.add(pieces[0])
                if first is None:
                    continue
                loose += [(*at, i, p) for i, p in enumerate(starts.pieces[:first])]
                pieces, starts, place = starts.pieces[first:], None, first
            for piece in pieces:
                if record := members.add(piece):
                    records.append(parsed(record))
                    place += len(members.pieces)
        yield _batch(records) if whole else _pieces(loose)
    if not whole and at:
        yield _pieces(left())


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                      ["file", "start", "place", "piece"])


def _assembled(table: pa.Table) -> pa.Table:
    members, records = Members(), []
    for piece in table.sort_by([("start", "ascending"), ("place", "ascending")])["piece"].to_pylist():
        if record := members.add(piece):
            records.append(parsed(record))
    if members.gzip:
        raise ValueError(f"{table['file'][0]} ends within a record")
    return pa.Table.from_batches([_batch(records)])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive files in a folder, with columns ``RECORD``.

    ``payload_digest`` is in hexadecimal; ``payload`` is null for revisits.  A
    payload that differs from its digest and a file that ends within a record
    are errors.  File names must not end in .gz, or Spark would unpack each
    file in one task.
    """
    pieces = (
        spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
        .select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    )
    whole = pieces.mapInArrow(lambda b: _scanned(b, True), RECORD)
    loose = pieces.mapInArrow(lambda b: _scanned(b, False), PIECE)
    return whole.unionAll(loose.groupBy("file").applyInArrow(_assembled, RECORD))
