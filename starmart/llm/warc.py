"""Web archives in WARC format, written and read in parallel through an index of byte ranges.

``write_archives`` turns each task's pages into one ``.warc.gz`` file, every record a gzip member of
its own, and writes the index: file, offset, length, URL and digest per record.  A repeated payload is
stored once, as a ``response``; the others become ``revisit`` records that refer to it.
``read_archives`` takes any selection of index rows, sorts them by file and offset, and fetches
neighbouring records with one byte-range read.

A task that is run again writes a new file and only the index rows of the successful attempt count, so
lost executors leave at most files that no index row names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import text_slices
from starmart.session import checkpoint_dir

MOST_READ = 8 << 20  # bytes fetched by one range read, unless a single record is longer
MOST_GAP = 64 << 10  # unwanted bytes between two records that one read may skip over
SPAN = 64 << 20  # bytes of one archive whose records are read by one task

_INDEX = "archive string, offset bigint, length bigint, url string, digest string, record_type string, record string"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Hadoop-style URI."""
    uri = re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", uri))
    return fs.FileSystem.from_uri(uri)


def _record(row: dict, date: str) -> tuple[bytes, str, str]:
    """One WARC record, its digest and its type; ``first`` names the record that holds the payload."""
    payload = (row["text"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "response" if row["first"] in (None, row["id"]) else "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if kind == "response" else http
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:page:{row['id']}>" if row["id"] is not None else f"WARC-Record-ID: <{uuid.uuid4().urn}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{row['first']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest, kind


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page under ``folder``, a new folder on shared storage; returns the index.

    Of equal payloads of at least ``min_revisit_bytes`` the page with the smallest id is the response.
    A null payload counts as empty, a null URL leaves out its header, and a page without an id gets a
    random record id.  The index is kept in ``folder`` as the Parquet table ``index``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(payload_column, F.lit(""))
    source = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("typed_id"),
                          F.col(url_column).cast("string").alias("url"), html.alias("text"), F.sha1(html.cast("binary")).alias("code"))
    shared = (source.where(F.octet_length("text") >= min_revisit_bytes).groupBy("code")
              .agg(F.min("typed_id").cast("string").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        try:
            for batch in text_slices(batches):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                index = []
                for row in batch.to_pylist():
                    record, digest, kind = _record(row, date)
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    index.append((name, offset, len(member), row["url"], digest, kind, row["id"]))
                    offset += len(member)
                names = ("archive", "offset", "length", "url", "digest", "record_type", "record")
                types = (pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*index), types)], names=names)
        finally:
            if out is not None:
                out.close()

    (source.join(shared.select("code", "first"), "code", "left").select("id", "url", "text", "first")
     .mapInArrow(write, _INDEX).write.parquet(f"{folder}/index"))
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def _parse(member: bytes) -> dict:
    """Fields of one record as ``read_archives`` returns them; raises if a payload fails its digest."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page = re.compile(r"<urn:page:(.*)>", re.S)
    own, other = (page.fullmatch(fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"record": own and own[1], "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": kind, "refers_to": other and other[1],
            "payload": payload.decode() if kind == "response" else None}


def read_archives(selected: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of the ``selected`` index rows, parsed from the archives under ``folder``.

    Columns: ``record`` (the page id as text), ``url``, ``payload_bytes`` and ``payload_digest`` (of the
    full payload, for revisits too), ``record_type``, ``refers_to`` and, for responses, ``payload``.
    """
    schema = pa.schema([("record", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())]
                       + [("payload", pa.string())] * with_payload)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        opened: tuple[str, pa.NativeFile] | None = None
        wanted: list[tuple[str, int, int]] = []

        def read() -> pa.RecordBatch:
            nonlocal opened
            name, start, _ = wanted[0]
            if opened is None or opened[0] != name:
                if opened:
                    opened[1].close()
                opened = name, system.open_input_file(f"{root}/{name}")
            data = opened[1].read_at(wanted[-1][1] + wanted[-1][2] - start, start)
            rows = [_parse(data[offset - start : offset - start + length]) for _, offset, length in wanted]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if wanted and (name != wanted[0][0] or offset + length - wanted[0][1] > MOST_READ
                               or offset - wanted[-1][1] - wanted[-1][2] > MOST_GAP):
                    yield read()
                    wanted = []
                wanted.append((name, offset, length))
        if wanted:
            yield read()
        if opened:
            opened[1].close()

    kind = "record string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    span = F.floor(F.col("offset") / SPAN)
    return (selected.select("archive", "offset", "length").repartition("archive", span)
            .sortWithinPartitions("archive", "offset").mapInArrow(fetch, kind + ", payload string" * with_payload))


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then list every record as read back from the archives."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    kind = pages.schema["page_id"].dataType
    return read_archives(write_archives(pages, folder), folder, with_payload=False).select(
        F.col("record").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url")
