"""WARC archives: a writer, and a reader that many tasks can share a file in.

Every record is a gzip member of its own.  A reader task gets a range of bytes, looks
for gzip headers in it, checks each candidate by decoding the record header behind it,
and reads the records that start inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.common import stored, whole_text
from ratingflow.sources.storage import fresh_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
WINDOW = 1 << 20  # bytes read at a time
SPLIT = 64 << 20  # bytes that a reader task owns
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "path string, bytes long"
RECORD = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, payload binary"
)


def plan_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to`` of every page.

    Of equal payloads of at least ``min_bytes`` bytes the page with the smallest id keeps
    its own; the others refer to it and carry none.  A null html is an empty payload.
    Rows with a null id keep their payload, as do rows that repeat the smallest id.
    """
    payload = whole_text("html").cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = (
        rows.where((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.unhex("digest").alias("same"), "first")
    )
    # The join is on the digest's bytes, not its text, so Spark deals both sides anew and can split a payload
    # that very many pages share.
    joined = rows.join(first, F.unhex("digest") == F.col("same"), "left")
    repeat = (F.col("first") < F.col("page_id")) & (F.octet_length("payload") >= min_bytes)
    return joined.select("page_id", "url", "payload", F.when(repeat, F.col("first")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit states its payload's digest and length but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = b"" if refers_to is not None else payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {url} {digest}').urn}>",
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Length": len(payload),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To-Page-ID": refers_to,
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(VERSION + lines.encode() + b"\r\n" + body + b"\r\n\r\n") + pack.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records below ``folder``, one file per task; returns ``path`` and ``bytes`` of each.

    A task writes under a name of its own and reports that name, so what a lost or
    repeated task leaves behind is never read.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "payload", "refers_to")]
                for row in zip(*columns, strict=True):
                    size += out.write(record_bytes(*(v.as_py() for v in row)))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return stored(records.mapInArrow(task, WRITTEN), "warc-files")


def _parse(data: bytes) -> dict[str, str] | None:
    """The header fields at the start of a record, None if it is none."""
    if not data.startswith(VERSION) or b"\r\n\r\n" not in data:
        return None
    lines = data[len(VERSION) : data.index(b"\r\n\r\n")].decode("utf-8", "replace").split("\r\n")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def _is_record(store_file, at: int) -> bool:
    """Whether a gzip member that holds a record starts at ``at``; a magic number alone may be chance."""
    store_file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(store_file.read(4096), len(VERSION)) == VERSION
    except zlib.error:
        return False


def read_range(path: str, start: int, stop: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of the records that start in bytes ``start`` to ``stop`` of an archive."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as f:
        at = start
        while at < stop:  # find the first record
            f.seek(at)
            window = f.read(min(WINDOW, stop - at) + len(MAGIC) - 1)
            found = window.find(MAGIC)
            while found >= 0 and not _is_record(f, at + found):
                found = window.find(MAGIC, found + 1)
            if found >= 0:
                at += found
                break
            at += WINDOW
        f.seek(at)
        data = b""
        while at < stop:  # the next record starts where one ends
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                data = data or f.read(WINDOW)
                if not data:
                    if not parts:
                        return
                    raise EOFError(f"{path}: the record at byte {at} is cut off")
                parts.append(member.decompress(data))
                at += len(data) - len(member.unused_data)
                data = member.unused_data
            record = b"".join(parts)
            head = _parse(record)
            if head is None:
                raise ValueError(f"{path}: no record before byte {at}")
            body = record.index(b"\r\n\r\n") + 4
            yield head, record[body : body + int(head["Content-Length"])]


def read_archives(files: DataFrame, split: int = SPLIT) -> DataFrame:
    """All records of the archives in ``files`` (``path``, ``bytes``), in ranges of ``split`` bytes.

    Any large file is shared by several tasks.  Returns ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``payload`` (null in a revisit).
    """
    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split))).alias("start")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, held = [], 0
                for head, body in read_range(row["path"], row["start"], min(row["bytes"], row["start"] + split)):
                    first = head.get("WARC-Refers-To-Page-ID")
                    number = head.get("WARC-Page-ID")
                    rows.append(
                        {
                            "page_id": None if number is None else int(number),
                            "url": head.get("WARC-Target-URI"),
                            "record_type": head["WARC-Type"],
                            "payload_bytes": int(head["WARC-Payload-Length"]),
                            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "refers_to": None if first is None else int(first),
                            "payload": body if head["WARC-Type"] == "response" else None,
                        }
                    )
                    held += len(body)
                    if held > 8 << 20 or len(rows) >= 2000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(RECORD)
    arrow = to_arrow_schema(schema)
    spread = ranges.repartition(F.xxhash64("path", "start"))
    return spread.mapInArrow(task, schema)


def archive_pages(spark: SparkSession, pages: DataFrame, min_bytes: int = 0, split: int = SPLIT) -> DataFrame:
    """Write ``pages`` to new archives in the shared work folder and read all records back."""
    return read_archives(write_archives(plan_records(pages, min_bytes), fresh_dir(spark, "warc")), split)
