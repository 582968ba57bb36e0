"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file begins with a version block whose second line names the fields of all record headers
(five in version 1, ten in version 2). Each record is a header line and as many bytes as it declares.
Records become WARC records with identifiers made from their place in the archive, ISO timestamps,
types and digests. Of equal payloads one stays a response; the others revisit it.

WARC files are written by Spark's text writer: a record is one row, whose line end completes the
record's closing blank lines, and whose bytes pass unchanged.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of records that a task hands on together.
BATCH = 8 << 20
END = b"\r\n\r\n"
RECORDS = (
    "record_id string, record_type string, url string, ip string, date string, content_type string, "
    "http_header string, payload binary, payload_bytes long, payload_digest string"
)
WARC_RECORDS = (
    "record_id string, record_type string, url string, date string, refers_to string, http_header string, "
    "payload binary, payload_bytes long, payload_digest string, intact boolean"
)


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, body) of each record of an ARC file but its version block."""
    content = _unpacked(content)
    line_end = content.index(b"\n")
    at = line_end + 1 + int(content[:line_end].rsplit(b" ", 1)[1])
    fields = content[line_end + 1 : at].split(b"\n")[1].decode().split()
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        line_end = content.index(b"\n", at)
        # Only the address, which comes first, may hold blanks.
        values = content[at:line_end].rstrip(b"\r").decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        header = dict(zip(fields, values))
        start, at = at, line_end + 1 + int(header["Archive-length"])
        yield start, header, content[line_end + 1 : at]


def _split_http(body: bytes) -> tuple[str | None, bytes]:
    if not body.startswith(b"HTTP/"):
        return None, body
    header, _, payload = body.partition(END)
    return header.decode("latin-1"), payload


def _timestamp(date: str) -> str:
    """ARC's YYYYMMDDhhmmss as an ISO time; missing digits are the earliest ones."""
    d = (date[:14] + "00000101000000"[len(date[:14]) :]) if date.isdigit() else "00010101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _batches(rows: Iterator[tuple], columns: str) -> Iterator[pd.DataFrame]:
    names, held, size = [c.split()[0] for c in columns.split(", ")], [], 0
    place = names.index("payload")
    for row in rows:
        held.append(row)
        size += len(row[place] or b"") + 1000
        if size >= BATCH:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def read_arc(files: DataFrame) -> DataFrame:
    """One row per record of ARC files given as (path, content), plain or gzip, of either version.

    Records with an HTTP header become responses, others resources. Identifiers depend on path and
    offset only. Null and empty files have no records.
    """

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                for offset, header, body in arc_records(content) if content else ():
                    http, payload = _split_http(body)
                    yield (
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}",
                        "resource" if http is None else "response",
                        header["URL"],
                        header.get("IP-address"),
                        _timestamp(header.get("Archive-date", "")),
                        header.get("Content-type"),
                        http,
                        payload,
                        len(payload),
                        digest(payload),
                    )

    return files.select("path", "content").mapInPandas(lambda frames: _batches(rows(frames), RECORDS), RECORDS)


def http_field(name: str) -> Column:
    """A field of the column http_header; empty if it isn't there."""
    return F.regexp_extract("http_header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)


def with_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """``records`` with refers_to: the record whose equal payload makes a response a revisit, or null.

    The first response by ``order`` (then record_id) stays one, as do payloads under ``least_bytes``.
    Only identifiers are grouped by payload; payloads are matched to them by record.
    """
    responses = records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes))
    keys = responses.select("payload_digest", "record_id", F.struct(order.alias("order"), "record_id").alias("place"))
    first = keys.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = keys.join(first, "payload_digest").where("record_id <> first.record_id")
    records = records.join(later.select("record_id", F.col("first.record_id").alias("refers_to")), "record_id", "left")
    return records.withColumn("record_type", F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(F.col("record_type")))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records, with refers_to, as gzip-packed WARC files into a new folder. Revisits have no payload."""
    http, revisit = F.col("http_header").isNotNull(), F.col("record_type") == "revisit"
    payload = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    block = F.concat(F.when(http, F.concat("http_header", F.lit("\r\n\r\n"))).otherwise(""), payload)
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    kind = F.when(http, "application/http;msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))
    profile = F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.format_string("<%s>", "record_id")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Profile", profile),
        field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        # An extension field: a revisit's own block does not tell how long its payload was.
        field("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Type", kind),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r"),
    )
    records.select(record.alias("value")).write.text(folder, compression="gzip", lineSep="\n")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a WARC file."""
    content, at = _unpacked(content), 0
    while at < len(content):
        head_end = content.index(END, at)
        lines = content[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = head_end + len(END)
        at = start + int(header["content-length"])
        yield header, content[start:at]
        at += len(END)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of a folder of WARC files; ``intact`` tells whether a payload fits its digest.

    A revisit has its full payload's length and digest, and no payload. Without ``payloads`` that
    column is null, and only checked.
    """

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for frame in frames:
            for content in frame["content"]:
                for header, block in warc_records(content) if content else ():
                    http, payload = _split_http(block)
                    kind, want = header["warc-type"], header.get("warc-payload-digest", "").removeprefix("sha1:")
                    revisit = kind == "revisit"
                    yield (
                        header["warc-record-id"].strip("<>"),
                        kind,
                        header.get("warc-target-uri"),
                        header.get("warc-date"),
                        header["warc-refers-to"].strip("<>") if "warc-refers-to" in header else None,
                        http,
                        payload if payloads and not revisit else None,
                        int(header.get("warc-payload-length", 0)) if revisit else len(payload),
                        want if revisit else digest(payload),
                        None if revisit else not want or digest(payload) == want,
                    )

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(lambda frames: _batches(rows(frames), WARC_RECORDS), WARC_RECORDS)
