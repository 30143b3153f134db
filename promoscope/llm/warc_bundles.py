"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends
with a seek table of its frames (a skippable frame, so any Zstandard reader can
still read the whole file), and an index says in which frame and where in it
each record lies.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.sources.warehouse import new_warehouse_root, stage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:page:"

INDEX = "page_id long, bundle string, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    """One record: a response, or a revisit of the response ``refers_to``, which leaves the payload out.

    A revisit keeps the response's HTTP header and with it the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {captured_at}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # A line break would end the header line.
        header.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        header.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        header.append(f"WARC-Refers-To: <{_ID}{refers_to}>")
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records in a decompressed frame, as rows of :data:`RECORDS`."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        header = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4:end + 4 + int(header["Content-Length"])]
        at = end + 4 + len(block) + 4
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        number, refers_to = (header.get(name, "").strip("<>").removeprefix(_ID)
                             for name in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (int(number) if number else None, header.get("WARC-Target-URI"), header["WARC-Type"],
               int(refers_to) if refers_to else None, length, header["WARC-Payload-Digest"].removeprefix("sha1:"),
               payload if header["WARC-Type"] == "response" else None)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the name there; Spark's ``s3a`` addresses are plain ``s3`` to Arrow."""
    return fs.FileSystem.from_uri("s3://" + path.removeprefix("s3a://") if path.startswith("s3a://") else path)


class BundleWriter:
    """Writes records into one seekable bundle."""

    def __init__(self, path: str, frame_bytes: int = FRAME_BYTES):
        store, name = _located(path)
        self.path, self.file, self.frame_bytes = path, store.open_output_stream(name, compression=None), frame_bytes
        self.frames: list[tuple[int, int]] = []
        self.records: list[tuple[int | None, bytes]] = []
        self.offset = self.waiting = 0

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        """Add a record; returns index rows for the records of a frame that this completes."""
        self.records.append((page_id, record))
        self.waiting += len(record)
        return self.end_frame() if self.waiting >= self.frame_bytes else []

    def end_frame(self) -> list[tuple]:
        if not self.records:
            return []
        data = b"".join(record for _, record in self.records)
        packed = zstandard.compress(data)
        self.file.write(packed)
        rows, at = [], 0
        for page_id, record in self.records:
            rows.append((page_id, self.path, self.offset, len(packed), at, len(record)))
            at += len(record)
        self.frames.append((len(packed), len(data)))
        self.offset += len(packed)
        self.records, self.waiting = [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.file.close()
        return rows


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of a bundle, from the table at its end."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((at, packed))
        at += packed
    return frames


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _write(folder: str, captured_at: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    # A name for each attempt: what a lost executor left behind is in no index.
                    task = TaskContext.get()
                    name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}.warc.zst"
                    writer = BundleWriter(f"{folder}/{name}")
                payload = (html or "").encode()
                rows += writer.add(page_id, warc_record(page_id, url, payload, refers_to, captured_at))
                if writer.offset >= BUNDLE_BYTES:
                    rows += writer.close()
                    writer = None
            yield _batch(rows, INDEX)
        if writer is not None:
            yield _batch(writer.close(), INDEX)
    return run


def write_bundles(pages: DataFrame, folder: str, least_revisit_bytes: int = 0,
                  captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html); returns the index of records.

    ``folder`` must be reachable from all executors and exist, or lie in a store
    without folders. Of the pages with equal payloads of at least
    ``least_revisit_bytes`` bytes, the one with the largest id is the response
    and the others revisit it. A null html is an empty payload. A row with a
    null id gets a record with an empty id; rows that repeat the id of a
    response are responses too.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                         F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    # One row for each repeated payload, in several copies, so that a payload with very many pages is split.
    salts = 16
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int")
    repeated = (
        keyed.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("pages")).where("pages > 1")
        .select("digest", "response", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    records = keyed.withColumn("salt", salt).join(repeated, ["digest", "salt"], "left")
    index = records.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(
        _write(folder, captured_at), INDEX)
    return stage(index, "archive-index")


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, name = _located(path)
            with store.open_input_file(name) as file:
                yield _batch([(path, *frame) for frame in seek_table(file)],
                             "bundle string, frame_offset long, frame_bytes long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, offset, size in zip(*(column.to_pylist() for column in batch.columns)):
            store, name = _located(path)
            with store.open_input_file(name) as file:
                file.seek(offset)
                yield _batch(list(parse_records(zstandard.decompress(file.read(size)))), RECORDS)


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index names, read frame by frame by way of their seek tables."""
    frames = index.select("bundle").distinct().mapInArrow(_frames, "bundle string, frame_offset long, frame_bytes long")
    return frames.repartition("bundle", "frame_offset").mapInArrow(_read, RECORDS)


def read_pages(index: DataFrame, page_ids: DataFrame) -> DataFrame:
    """The records of some pages (column ``page_id``): only the frames that hold them are read."""
    frames = index.join(page_ids, "page_id", "left_semi").select("bundle", "frame_offset", "frame_bytes").distinct()
    return frames.mapInArrow(_read, RECORDS).join(page_ids, "page_id", "left_semi")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list every record."""
    folder = new_warehouse_root(spark, "archive")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    index = write_bundles(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
