"""Web archives: pages as WARC records in seekable Zstandard files.

Records are grouped into frames of about a megabyte that are compressed on their own. A table at
the end of each file gives the sizes of its frames (the seekable format of Zstandard: a frame that
decoders skip, so ``zstdcat`` reads the files too), and an index maps every record's id to its file,
its frame and its place in the unpacked frame. One record is read by unpacking one frame.

A payload that several pages share is stored once, as the response of the largest page id. The other
pages become revisit records, which name that page and keep the HTTP header without the payload.

``<folder>/archives`` holds the files and ``<folder>/index`` the index, written by Spark. A task that is
run again writes a new file, and only files named by the index count, so lost executors leave at most
unused files behind. The folder must be one that all tasks can open by its path or address.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30
FRAMES_PER_TASK = 64
SALTS = 32
# The seekable format of Zstandard: the skippable frame's first bytes, and the last ones of a file.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, file string, frame int, offset int, length int"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
           "payload string")
PAGE = "urn:page:"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that ends a file: packed and unpacked size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def read_seek_table(file, size: int) -> np.ndarray:
    """Where each frame begins in a file of ``size`` bytes, and where the last one ends."""
    n_frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    entries = np.frombuffer(file.read_at(8 * n_frames, size - 9 - 8 * n_frames), "<u4").reshape(-1, 2)
    return np.concatenate([[0], np.cumsum(entries[:, 0], dtype=np.int64)])


def _record(kind: str, name: str, date: str, block: bytes, **fields: str | None) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
            **{k.replace("_", "-"): v for k, v in fields.items() if v is not None}, "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit of the page ``refers_to`` without it."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name, target = f"{PAGE}{'' if page_id is None else page_id}", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    shared = {"WARC_Target_URI": target, "WARC_Payload_Digest": f"sha1:{digest}", "Content_Type": "application/http;msgtype=response"}
    if refers_to is None:
        return _record("response", name, date, block + payload, **shared)
    return _record("revisit", name, date, block, WARC_Refers_To=f"<{PAGE}{refers_to}>",
                   WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **shared)


def parse_record(record: bytes) -> dict:
    """The fields of :data:`RECORDS`; a revisit has no payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
    page_id = fields["WARC-Record-ID"][1 + len(PAGE):-1]
    return {"page_id": int(page_id) if page_id else None, "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": int(refers_to[1 + len(PAGE):-1]) if refers_to else None,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": payload.decode() if kind == "response" else None}


class ArchiveFile:
    """One archive that a task writes frame by frame."""

    def __init__(self, filesystem: FileSystem, path: str, date: str) -> None:
        self.name, self.packer = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor()
        self.stream, self.frames, self.size = filesystem.open_output_stream(f"{path}/{self.name}", compression=None), [], 0
        self.parts = [_record("warcinfo", f"urn:uuid:{uuid.uuid4()}", date, b"format: WARC File Format 1.1\r\n", Content_Type="application/warc-fields")]
        self.filled = len(self.parts[0])

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Append a record; its frame, its place there and its length."""
        place = len(self.frames), self.filled, len(record)
        self.parts.append(record)
        self.filled += len(record)
        if self.filled >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.parts))
        self.stream.write(packed)
        self.frames.append((len(packed), self.filled))
        self.size += len(packed)
        self.parts, self.filled = [], 0

    def close(self) -> None:
        if self.parts:
            self.end_frame()
        self.stream.write(seek_table(self.frames))
        self.stream.close()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``: the largest id among the pages of the same payload, if another and
    if the payload has ``least_bytes`` or more; null for a response. A null html is an empty payload.

    A payload that many pages share is spread over salted keys for the join."""
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    own = own.withColumn("digest", F.unhex(F.sha2("html", 256)))
    shared = (own.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
              .select("digest", "last", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = own.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    other = F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last"))
    return salted.join(shared, ["digest", "salt"], "left").select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write one record for each page (``page_id, url, html``; other columns are ignored).

    Null html is an empty payload, a null url is left out, and characters that a URL cannot hold are
    percent-encoded. Pages that repeat the id of a response are responses too. ``date`` (now, unless given)
    is the time of all records. A folder that exists already is refused."""
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, path), file = FileSystem.from_uri(f"{folder}/archives"), None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    filesystem.create_dir(path, recursive=True)
                    file = ArchiveFile(filesystem, path, date)
                payload = html.encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                rows.append((page_id, file.name, *file.add(page_record(page_id, url, payload, digest, len(payload), refers_to, date))))
                if file.size >= FILE_BYTES:
                    file.close()
                    file = None
            if rows:
                types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["page_id", "file", "frame", "offset", "length"])
        if file:
            file.close()

    mark_revisits(pages, least_revisit_bytes).mapInArrow(run, INDEX).write.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str, page_ids: DataFrame | None = None) -> DataFrame:
    """The records of all pages, or of those in the column ``page_id`` of a table, as :data:`RECORDS`.

    Only frames that hold wanted records are unpacked. ``payload`` is null for revisits; their digest and
    number of bytes are those of the payload they share."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, path), name, unpacker = FileSystem.from_uri(f"{folder}/archives"), None, zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    file = filesystem.open_input_file(f"{path}/{name}")
                    begins = read_seek_table(file, file.size())
                begin, end = begins[row["frame"]:row["frame"] + 2].tolist()
                frame = unpacker.decompress(file.read_at(end - begin, begin))
                found = [parse_record(frame[p["offset"]:p["offset"] + p["length"]]) for p in row["places"]]
                yield pa.RecordBatch.from_pylist(found, pa.schema([
                    (k, pa.int64() if kind == "long" else pa.string()) for k, kind in (f.split() for f in RECORDS.split(", "))]))

    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    if page_ids is not None:
        index = index.join(page_ids.select("page_id"), "page_id", "left_semi")
    frames = index.groupBy("file", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    # The index is small beside the archives, so tasks are sized by the frames they unpack.
    n_tasks = -(-frames.count() // FRAMES_PER_TASK) or 1
    return frames.repartitionByRange(n_tasks, "file", "frame").sortWithinPartitions("file", "frame").mapInArrow(run, RECORDS)
