"""WARC archives written and read as a table of record chunks.

A payload travels as rows of (record, chunk number, bytes), so neither writing nor
reading holds a whole payload in a task's memory. Reading carries the payload's length
and SHA-256 from chunk to chunk; the last chunk of a record has those of all of it.
Payloads that an earlier record already holds are written as revisits of that record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.llm.common import settled

CHUNK_BYTES = 256 * 1024
# An archive is closed after the record with which it passes this size.
ARCHIVE_BYTES = 64 * 1024 * 1024
# Chunk rows handed to Spark at a time.
ROWS = 32
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "urn:x-record:"

CHUNKS = (
    "archive string, place bigint, record_id string, record_type string, refers_to string, "
    "chunk_no int, chunk binary, payload_bytes bigint, payload_digest string, is_last boolean"
)


def _header(row, date: str) -> bytes:
    block = len(HTTP_HEADER) + (0 if row.refers_to else row.payload_bytes)
    fields = {
        "WARC-Type": "revisit" if row.refers_to else "response",
        "WARC-Record-ID": f"<{RECORD}{quote(row.record_id or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row.uri or "", safe=":/?#[]@!$&'()*+,;=%") or None,
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "WARC-Refers-To": f"<{RECORD}{quote(row.refers_to, safe='')}>" if row.refers_to else None,
        "WARC-Profile": PROFILE if row.refers_to else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": block,
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + HTTP_HEADER


def write_archives(pages: DataFrame, folder: str, date: str, smallest: int = 100) -> DataFrame:
    """Writes one record per row of ``pages`` and returns the archives (path, records).

    ``pages`` has record_id (bigint), uri and payload (binary, NULL counting as empty). Of
    equal payloads of at least ``smallest`` bytes, the record with the smallest id is the
    response and the others revisit it; rows that share that id are all responses, and
    without any id no record revisits another. ``folder`` must be reachable from every
    executor. A task that is run again writes new files; only the returned ones count.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    sized = pages.select(
        "record_id", "uri", payload.alias("payload"),
        F.length(payload).cast("bigint").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"),
    )
    firsts = (
        sized.where(F.col("payload_bytes") >= smallest)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    repeats = ~F.col("record_id").eqNullSafe(F.col("first"))
    records = sized.join(firsts, "payload_digest", "left").withColumn("refers_to", F.when(repeats, F.col("first")))
    last = F.when(F.col("refers_to").isNull(), F.greatest(F.col("payload_bytes") - 1, F.lit(0)) / CHUNK_BYTES).otherwise(0)
    chunks = records.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor(last).cast("int"))).alias("chunk_no")
    ).select(
        F.col("record_id").cast("string"), F.col("refers_to").cast("string"), "uri", "payload_bytes", "payload_digest",
        "chunk_no",
        F.when(
            F.col("refers_to").isNull(),
            F.substring("payload", F.col("chunk_no") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)),
        ).alias("chunk"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        done, out, record, name, n = [], None, None, "", 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.chunk_no == 0:
                    if record:
                        _close_record(record)
                    if out and out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        done.append((name, n))
                        out = None
                    if not out:
                        name, n = posixpath.join(root, f"{uuid.uuid4().hex}.warc.gz"), 0
                        out = store.open_output_stream(name, compression=None)
                    record = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0)
                    record.write(_header(row, date))
                    n += 1
                if row.chunk:
                    record.write(row.chunk)
        if record:
            _close_record(record)
            out.close()
            done.append((name, n))
        yield pd.DataFrame(done, columns=["path", "records"])

    return settled(chunks.mapInPandas(write, "path string, records bigint"))


def _close_record(record: gzip.GzipFile) -> None:
    record.write(b"\r\n\r\n")
    record.close()


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the blank line, by lower-case name; the first line under ''."""
    found = {"": stream.readline().decode("utf-8", "replace").strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _id(value: str | None) -> str | None:
    return unquote(value.strip("<>").removeprefix(RECORD)) or None if value else None


def chunks_of(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of one archive from ``place`` on: see ``CHUNKS``, without the archive."""
    place = 0
    while start := stream.peek(1)[:1]:
        if start in b"\r\n":
            stream.readline()
            continue
        fields = _fields(stream)
        left = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while left > 0 and (line := stream.readline(left)):
                left -= len(line)
                if line == b"\r\n":
                    break
        ids = _id(fields.get("warc-record-id")), fields.get("warc-type"), _id(fields.get("warc-refers-to"))
        digest, size, number = hashlib.sha256(), 0, 0
        while True:
            chunk = stream.read(min(left, chunk_bytes))
            if len(chunk) < min(left, chunk_bytes):
                raise EOFError(f"record {ids[0]} ends early")
            left -= len(chunk)
            size += len(chunk)
            digest.update(chunk)
            yield place, *ids, number, chunk, size, digest.copy().hexdigest(), left == 0
            number += 1
            if left == 0:
                break
        place += 1


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The chunk rows of all ``archives`` (column path), in each record's order.

    ``folder`` names the file system that holds them. ``place`` counts an archive's
    records; payload_bytes and payload_digest cover the payload up to and with the chunk.
    A revisit has one empty chunk. An archive that ends within a record fails the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        columns = [part.split()[0] for part in CHUNKS.split(", ")]
        for path in (path for batch in batches for path in batch["path"]):
            rows = []
            with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as unpacked:
                for row in chunks_of(io.BufferedReader(unpacked, CHUNK_BYTES)):
                    rows.append((path, *row))
                    if len(rows) == ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)

    return archives.select("path").mapInPandas(read, CHUNKS)
