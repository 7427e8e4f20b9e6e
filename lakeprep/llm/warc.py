"""Web archives with a capture index of two levels.

Every partition of pages becomes a gzip-compressed WARC file of its own, one
member per record, so that a record can be read alone.  The index lists all
captures by reversed-host URL key in sorted files of compressed blocks.  Each
index file ends with a directory that has one entry per block.  A lookup
searches the directory, reads one block, searches that, and reads the record.

Files are written by the executors to a shared folder (any store that Arrow's
file systems reach).  They carry unique names, and only files named in the
stored capture table count, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.worker import Memo
from lakeprep.workspace import new_work_dir

LEAST_REVISIT_BYTES = 0
BLOCK_CAPTURES = 1000
OPEN_FILES = 16
BLOCKS_HELD = 8

PAYLOAD_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "key string, archive string, start long, size long"
INDEX_FILES = "first string, last string, file string, start long, size long"


def url_key(url: str | None, page_id: int | None) -> str:
    """Sort key of a capture: host labels from the right, then path and query, then the page.

    A URL that can't be parsed is its own key.
    """
    url = (url or "").strip()
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
        url = f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        pass
    return f"{url.replace(' ', '%20')} {'' if page_id is None else f'{page_id:020d}'}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str) -> int | None:
    number = uri[len("<urn:page:") : -1]
    return int(number) if number else None


def write_record(
    page_id: int | None, url: str | None, payload: bytes, revisits: str | None, date: str
) -> bytes:
    """One WARC record; a revisit has the HTTP head but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: {PAYLOAD_TYPE}\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = head.encode() + (b"" if revisits else payload)
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": _page_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisits:
        fields |= {"WARC-Refers-To": revisits, "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_record(raw: bytes) -> dict:
    """What a record says about its page; a response's payload is checked against its digest."""
    head, rest = raw.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To")
    if not refers_to and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(refers_to) if refers_to else None,
        "payload": None if refers_to else payload,
    }


RECORD = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, payload binary"
)


def _record_batch(records: list[dict]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RECORD.split(", "))])
    return pa.RecordBatch.from_pylist(records, schema)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, payload, refers_to``: of equal payloads, the largest ``page_id`` is kept.

    ``refers_to`` names that page for the others.  Payloads of fewer than
    ``least_bytes`` bytes are never revisits.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload"))
    own = own.withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= least_bytes
    last = own.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("last"))
    other = long_enough & ~F.col("page_id").eqNullSafe(F.col("last"))
    return own.join(last, "digest", "left").select(
        "page_id", "url", "payload", F.when(other, F.col("last")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes the pages of :func:`mark_revisits` to archives; returns where each capture is."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, start = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, payload, refers_to in zip(*batch.columns):
                    page_id, url = page_id.as_py(), url.as_py()
                    revisits = _page_uri(refers_to.as_py()) if refers_to.is_valid else None
                    record = write_record(page_id, url, payload.as_py(), revisits, date)
                    member = gzip.compress(record, 6)
                    out.write(member)
                    rows.append((url_key(url, page_id), name, start, len(member)))
                    start += len(member)
                columns = [pa.array(c) for c in zip(*rows)]
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, ["key", "archive", "start", "size"])

    folders = pages.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    folders.getFileSystem(pages.sparkSession._jsc.hadoopConfiguration()).mkdirs(folders)
    pages.mapInArrow(write, CAPTURES).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Writes the sorted captures in compressed blocks; returns a row per index file.

    The row says which keys the file spans and where its block directory is.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, directory, start, lines = f"{uuid.uuid4().hex}.cdx.gz", [], 0, []
        last = ""

        def close_block() -> bytes:
            nonlocal start, lines
            block = gzip.compress("\n".join(json.dumps(x) for x in lines).encode())
            directory.append((lines[0][0], start, len(block)))
            start, lines = start + len(block), []
            return block

        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(row)
                    last = row[0]
                    if len(lines) == BLOCK_CAPTURES:
                        out.write(close_block())
            if lines:
                out.write(close_block())
            footer = gzip.compress(json.dumps(directory).encode())
            out.write(footer)
        if directory:
            row = (directory[0][0], last, name, start, len(footer))
            names = ["first", "last", "file", "start", "size"]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names)

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, INDEX_FILES).write.parquet(f"{folder}/index")
    return captures.sparkSession.read.parquet(f"{folder}/index")


class CaptureIndex:
    """Finds and reads captures by key, with range reads only."""

    def __init__(self, folder: str, files: list[tuple]):
        self.store, self.root = _store(folder)
        self.files = sorted(files)
        self.lasts = [f[1] for f in self.files]
        self.opened = Memo(lambda name: self.store.open_input_file(f"{self.root}/{name}"), OPEN_FILES)
        self.directories = Memo(lambda at: json.loads(self.read(*at)), OPEN_FILES)
        self.blocks = Memo(self._block, BLOCKS_HELD)

    def read(self, name: str, start: int, size: int) -> bytes:
        return gzip.decompress(self.opened[name].read_at(size, start))

    def _block(self, at: tuple[str, int, int]) -> list[list]:
        return [json.loads(line) for line in self.read(*at).decode().split("\n")]

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Where the captures with ``key`` are."""
        for first, last, name, start, size in self.files[bisect_left(self.lasts, key) :]:
            if first > key:
                return
            directory = self.directories[name, start, size]
            firsts = [entry[0] for entry in directory]
            begin = max(0, bisect_left(firsts, key) - 1)
            for _, block_start, block_size in directory[begin : bisect_right(firsts, key)]:
                lines = self.blocks[name, block_start, block_size]
                keys = [line[0] for line in lines]
                for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                    yield tuple(line[1:])


def look_up(wanted: DataFrame, index_files: DataFrame, folder: str) -> DataFrame:
    """The archived records of ``wanted`` (``url``, ``page_id``), each key's captures once.

    Keys are looked up in sorted order, so neighbours use the same blocks.
    """
    files = [tuple(row) for row in index_files.collect()]  # a row for each index file

    @F.arrow_udf("string")
    def keys(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        return pa.array([url_key(u.as_py(), p.as_py()) for u, p in zip(urls, page_ids)], pa.string())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, files)
        for batch in batches:
            records = []
            for key in batch.column(0).to_pylist():
                records += [read_record(index.read(*at)) for at in index.find(key)]
                if len(records) >= 200:
                    yield _record_batch(records)
                    records = []
            yield _record_batch(records)

    sorted_keys = wanted.select(keys("url", "page_id").alias("key")).distinct()
    sorted_keys = sorted_keys.repartitionByRange("key").sortWithinPartitions("key")
    return sorted_keys.mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archives ``page_id, url, html`` under ``folder``, indexes it, and returns the index files.

    A null html is an empty payload, and a null URL an empty one.
    """
    return write_index(write_archives(mark_revisits(pages), folder), folder)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all pages and reads every record back through the index."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    folder = new_work_dir(spark, "archive")
    files = archive_pages(pages, folder)
    return look_up(pages, files, folder).drop("url", "payload")
