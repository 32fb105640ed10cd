"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC file begins with a ``filedesc`` record that names the format version.
Version 1 record headers hold five fields, version 2 headers ten; the last is
always the length of the record, which alone tells where the next one begins.
WARC records need what ARC lacks: identifiers, ISO timestamps, record types,
payload digests and references between captures of equal payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.operators.tagging import attach
from linkgraph.plans.tables import write_table

#: Fields of a record header by format version.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
#: Records in one WARC file at most; files are read whole.
RECORDS_PER_FILE = 5000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORD = (
    "archive string, position bigint, url string, ip string, date string, content_type string, "
    "http_head binary, payload binary, payload_bytes bigint, payload_digest string"
)
WARC_RECORD = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "refers_to_uri string, http_head binary, payload binary, payload_digest string"
)


def _opened(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of an ARC file, plain or gzipped, without its ``filedesc``.

    Raises ValueError if a header does not have the fields of the version that
    the file declares, or if the file ends inside a record.
    """
    stream, fields, position = _opened(content), None, 0
    while line := stream.readline():
        if line.strip():
            values = line.rstrip(b"\r\n").split(b" ")
            if fields and len(values) != len(fields):
                raise ValueError(f"ARC header at byte {position} has {len(values)} fields, not {len(fields)}")
            size = int(values[-1])
            block = stream.read(size)
            if len(block) != size:
                raise ValueError(f"the ARC record at byte {position} is cut short")
            if fields is None:
                if not line.startswith(b"filedesc://"):
                    raise ValueError("an ARC file begins with a filedesc record")
                fields = HEADER_FIELDS[int(block.split(b" ", 1)[0])]
            else:
                named = {k: v.decode("utf-8", "replace") for k, v in zip(fields, values, strict=True)}
                yield named | {"position": position, "block": block}
            position += size
        position += len(line)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header lines with their blank line, and the payload behind them."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def read_arc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all ARC files below a folder, one row each, with payload digests.

    Without payloads the rows are a light index of the archive.
    """
    names = [field.split()[0] for field in ARC_RECORD.split(", ")]
    kinds = {"http_head": pa.binary(), "payload": pa.binary(), "position": pa.int64(), "payload_bytes": pa.int64()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                rows, held = [], 0
                for record in parse_arc(content):
                    head, payload = _split_http(record.pop("block"))
                    rows.append(
                        {name: record.get(name) for name in names}
                        | {"archive": file.rpartition("/")[2], "http_head": head, "payload_bytes": len(payload)}
                        | {"payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload if with_payload else None}
                    )
                    held += len(payload)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, ARC_RECORD)


def _record_id() -> Column:
    """A stable identifier from where a record stands in the old archive."""
    digest = F.md5(F.concat_ws(":", "archive", F.col("position").cast("string")).cast("binary"))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *parts))


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    prefer: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write the records of ARC files as gzipped WARC files.

    Of the captures with equal payload of at least ``min_revisit_bytes`` one is
    kept as a response, the one with the largest ``prefer`` (a column over the
    fields of :data:`ARC_RECORD`; the latest date by default), and the others
    become revisit records that refer to it.  Ties go to the larger identifier.
    Records without an HTTP header become resource records.
    """
    # Which captures are equal shows in an index without payloads. The payloads themselves
    # are only joined by record, so the copies of a common page don't meet in one task.
    prefer = F.col("date") if prefer is None else prefer
    index = read_arc(spark, source, with_payload=False).where(F.col("payload_bytes") >= min_revisit_bytes)
    index = index.select("payload_digest", F.struct(prefer.alias("prefer"), _record_id().alias("id"), "url").alias("capture"))
    index = write_table(index, storage.new_work_dir(spark, "archive-index"))
    kept = index.groupBy("payload_digest").agg(F.max("capture").alias("kept"), F.count("*").alias("captures"))
    kept = kept.where("captures > 1").select(F.col("payload_digest").alias("__digest"), "kept")
    revisits = attach(index, "payload_digest", kept, "__digest", how="inner").where("capture.id <> kept.id")
    revisits = revisits.select(F.col("capture.id").alias("record_id"), "kept")
    joined = read_arc(spark, source).withColumn("record_id", _record_id()).join(revisits, "record_id", "left")
    revisit = F.col("kept").isNotNull()
    http = F.octet_length("http_head") > 0
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    stamp = F.to_timestamp(F.rpad("date", 14, "0"), "yyyyMMddHHmmss")
    lines = {
        "WARC-Type": F.when(revisit, "revisit").when(http, "response").otherwise("resource"),
        "WARC-Record-ID": F.concat(F.lit("<"), F.col("record_id"), F.lit(">")),
        "WARC-Date": F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<"), F.col("kept.id"), F.lit(">"))),
        "WARC-Refers-To-Target-URI": F.when(revisit, F.col("kept.url")),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in lines.items()))
    # A WARC record ends with two line ends, which the text writer adds; the rest is written byte for byte.
    record = F.concat(F.concat(header, F.lit("\r\n\r\n")).cast("binary"), block).cast("string")
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(target)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record of a WARC file, plain or gzipped."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record begins with its version")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]):
            raise ValueError("the last WARC record is cut short")
        yield fields, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files below a folder, as :data:`WARC_RECORD`.

    Revisits have no payload; their digest is that of the payload they refer to.
    """
    names = [field.split()[0] for field in WARC_RECORD.split(", ")]
    schema = pa.schema([(n, pa.binary() if n in ("http_head", "payload") else pa.string()) for n in names])

    def row(fields: dict[str, str], block: bytes) -> dict:
        kind = fields["warc-type"]
        head, payload = _split_http(block)
        return {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": kind,
            "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "refers_to_uri": fields.get("warc-refers-to-target-uri"),
            "http_head": head,
            "payload": None if kind == "revisit" else payload,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")
            if kind == "revisit"
            else hashlib.sha1(payload).hexdigest(),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                rows, held = [], 0
                for fields, block in parse_warc(content):
                    rows.append(row(fields, block))
                    held += len(block)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, WARC_RECORD)
