"""Web archives: write pages as WARC records, read archives back, and put segmented records together.

Payloads travel in chunked transfer framing. A record longer than a segment
is written as a first segment and continuations that name its identifier;
reading groups them by that identifier, orders them by segment number, checks
the stated total length and takes the payload out of its framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.workspace import job_dir, read_table

#: Bytes of a record's block per segment, and records per archive file.
SEGMENT_BYTES = 32_768
RECORDS_PER_FILE = 2_000
CHUNK_BYTES = 8_192
RECORD_END = b"\r\n\r\n"
CRLF = b"\r\n"


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line_end = body.index(CRLF, at)
        size = int(body[at:line_end].split(b";")[0], 16)
        at = line_end + 2
        if not size:
            return b"".join(parts)
        if size < 0 or body[at + size : at + size + 2] != CRLF:
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[at : at + size])
        at += size + 2


def header_block(first: str, fields: list[tuple[str, object]]) -> bytes:
    """A start line and the fields that have a value, with line breaks taken out of values."""
    lines = [first, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields if v is not None)]
    return "\r\n".join(lines).encode() + RECORD_END


def page_records(record_id: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, segment: int) -> list[bytes]:
    """The records of one page: a revisit, a response, or a response in segments."""
    revisit = refers_to is not None
    if revisit:
        block = header_block("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    else:
        block = header_block("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Transfer-Encoding", "chunked")]) + chunked(payload)
    parts = [block[k : k + segment] for k in range(0, len(block), segment)]
    records = []
    for number, part in enumerate(parts, 1):
        fields = [
            ("WARC-Type", ("revisit" if revisit else "response") if number == 1 else "continuation"),
            ("WARC-Record-ID", f"<{record_id}>" if number == 1 else f"<{record_id}.{number}>"),
            ("WARC-Segment-Origin-ID", f"<{record_id}>" if number > 1 else None),
            ("WARC-Segment-Number", number if len(parts) > 1 else None),
            ("WARC-Segment-Total-Length", len(block) if 1 < number == len(parts) else None),
            ("Content-Length", len(part)),
        ]
        if number == 1:
            fields += [
                ("WARC-Target-URI", url),
                ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
                ("Page-ID", page_id),
                ("Refers-To-Page-ID", refers_to),
            ]
        records.append(header_block("WARC/1.1", fields) + part)
    return records


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT_BYTES) -> None:
    """Write (page_id, url, html) as gzip-compressed archives under ``path``.

    Of pages with equal payloads the one with the smallest ``page_id`` is a
    response and the others revisit it. Null html is an empty payload, and
    each of several equal rows gets a record.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    decided = payloads.join(firsts, "digest").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            lines = []
            for page_id, url, payload, refers_to in zip(*(batch.column(k) for k in range(4))):
                record_id = f"urn:warc-record:{task}-{written}"
                lines += page_records(record_id, page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), segment)
                written += 1
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], ["record"])

    # the text writer puts bytes down as they are; its line separator ends each record
    written = decided.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    written.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


RECORD_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "origin_id": "WARC-Segment-Origin-ID",
    "segment_number": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "page_id": "Page-ID",
    "refers_to": "Refers-To-Page-ID",
}


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an uncompressed archive, with their fields and block."""
    at = 0
    while at < len(archive):
        head_end = archive.index(RECORD_END, at)
        lines = archive[at:head_end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = head_end + len(RECORD_END)
        end = start + int(fields["content-length"])
        yield {name: fields.get(field.lower()) for name, field in RECORD_FIELDS.items()} | {"block": archive[start:end]}
        at = end + len(RECORD_END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, segments still apart.

    An archive may be compressed as a whole or record by record.
    """
    names = [*RECORD_FIELDS, "block"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as archive:  # reads all members
                    rows = list(parse_records(archive.read()))
                columns = [pa.array([r[n] for r in rows], pa.binary() if n == "block" else pa.string()) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"{n} {'binary' if n == 'block' else 'string'}" for n in names)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, schema)


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Whole records with their ``payload``.

    Continuations join the record they name, in the order of their numbers. A
    record that lacks a segment, whose length is not the stated total or whose
    chunked framing is broken has a null payload and ``complete`` false.
    """
    segmented = F.col("segment_number").isNotNull()
    whole = records.where(~segmented).select(*RECORD_FIELDS, "block", F.lit(True).alias("complete"))
    part = F.struct(F.col("segment_number").cast("int").alias("number"), "block")
    first_fields = [F.max(F.when(F.col("origin_id").isNull(), F.col(n))).alias(n) for n in RECORD_FIELDS if n not in ("total_length", "record_id")]
    joined = (
        records.where(segmented)
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(*first_fields, F.max(F.col("total_length").cast("long")).alias("total_length"), F.array_sort(F.collect_list(part)).alias("parts"))
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda whole, p: F.concat(whole, p["block"])))
    )
    numbers = F.transform("parts", lambda p: p["number"])
    complete = (numbers == F.sequence(F.lit(1), F.size("parts"))) & (F.length("block") == F.col("total_length"))
    joined = joined.select(*RECORD_FIELDS, "block", F.coalesce(complete, F.lit(False)).alias("complete"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, lengths, readable = [], [], []
            for block, complete in zip(batch.column("block"), batch.column("complete")):
                head, _, body = block.as_py().partition(RECORD_END)
                headers = {k.lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(CRLF)[1:])}
                whole = complete.as_py()
                if whole and headers.get(b"transfer-encoding", b"").lower() == b"chunked":
                    try:
                        body = unchunked(body)
                    except ValueError:
                        whole = False
                readable.append(whole)
                payloads.append(body if whole else None)
                stated = headers.get(b"content-length")
                lengths.append((int(stated) if stated else len(body)) if whole else None)
            kept = [batch.column(n) for n in RECORD_FIELDS]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(readable, pa.bool_()), pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64())], [*RECORD_FIELDS, "complete", "payload", "payload_bytes"]
            )

    schema = ", ".join(f"{n} string" for n in RECORD_FIELDS) + ", complete boolean, payload binary, payload_bytes bigint"
    columns = [F.col(n).cast("string").alias(n) for n in RECORD_FIELDS]
    return whole.unionByName(joined).select(*columns, "block", "complete").mapInArrow(decode, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    path = job_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return reassemble_segments(read_records(spark, path)).select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
