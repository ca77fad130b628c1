"""Web archives: writes pages as WARC records, and reads archives that may be damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsentry.llm.common import small, store

END = "\r\n\r\n"
# Says that a revisit has the payload of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD_BYTES = 1 << 16  # read at first to find a record's header; longer ones take more
BLOCK = 1 << 22
BROADCAST_PAYLOADS = 200_000
SCHEMA = ("path string, offset long, length long, type string, record_id string, refers_to string, uri string, "
          "payload binary, problem string")


def write_pages(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                least_bytes: int = 100, records: int = 10_000) -> None:
    """Writes one WARC 1.1 record per page to files of up to ``records`` records below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is a
    response, and the others are revisits that refer to it and hold no payload.  Smaller ones are
    responses.  A null payload is empty, a null URL is left out, and control characters in a URL
    are dropped.  A page without an id is always a response; rows that repeat the smallest id are
    all responses.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha2(F.col("html"), 256))
    shared = store(rows.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n"))
                   .filter("n > 1").select("digest", "first"), "shared-payloads")
    rows = rows.join(small(shared, BROADCAST_PAYLOADS), "digest", "left")
    again = F.coalesce((F.col("size") >= least_bytes) & (F.col("id") != F.col("first")), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
                        F.concat(F.lit("WARC-Record-ID: "), urn("id")),
                        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
                        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x1F\x7F]", "")),
                        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
                        F.when(again, F.concat(F.lit("WARC-Refers-To: "), urn("first"))),
                        F.when(again, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
                        F.concat(F.lit("Content-Length: "), F.when(again, F.lit(0)).otherwise(F.col("size")).cast("string")))
    record = F.concat(lines, F.lit(END), F.when(again, F.lit("")).otherwise(F.col("html")))
    # The blank lines that end a record are the writer's line separator.
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", records).text(path)


class _Blocks:
    """Random access to a file that keeps one block in memory."""

    def __init__(self, file):
        self.file, self.size, self.start, self.data = file, file.size(), 0, b""

    def get(self, at: int, n: int) -> bytes:
        if not (self.start <= at and at + n <= self.start + len(self.data)):
            self.file.seek(at)
            self.start, self.data = at, self.file.read(max(n, BLOCK))
        return self.data[at - self.start:at - self.start + n]

    def find(self, marks: tuple[bytes, ...], at: int) -> int:
        """The next place of any mark from ``at`` on, or the file's end."""
        reach = max(map(len, marks)) - 1
        while at < self.size:
            data = self.get(at, min(BLOCK, self.size - at))
            found = [i for i in (data.find(m) for m in marks) if i >= 0]
            if found:
                return at + min(found)
            at += max(1, len(data) - reach)
        return self.size


def _parse(head: bytes) -> dict[str, str]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/\d\.\d", first):
        raise ValueError("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    return fields


def _checked(fields: dict[str, str], block: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields and payload, once its digests are found right.

    A block of HTTP holds the payload behind its own headers.  A revisit's payload digest is that
    of the record it refers to.  Digests come in hexadecimal or base32; other kinds aren't checked.
    """
    http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(END.encode())[2] if http else block
    for name, data in (("warc-block-digest", block), ("warc-payload-digest", payload)):
        kind, _, digest = fields.get(name, "").partition(":")
        if kind.lower() in ("sha1", "sha256") and not (name == "warc-payload-digest" and fields.get("warc-type") == "revisit"):
            found = hashlib.new(kind.lower(), data)
            if digest.lower() not in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower()):
                raise ValueError("wrong digest")
    return fields, payload


def _plain(blocks: _Blocks, at: int) -> tuple[dict[str, str], bytes, int]:
    n = min(HEAD_BYTES, blocks.size - at)
    while END.encode() not in (data := blocks.get(at, n)) and data.startswith(b"WARC/") and n < blocks.size - at:
        n = min(4 * n, blocks.size - at)
    head = data.partition(END.encode())[0]
    fields, begin = _parse(head), at + len(head) + len(END)
    end = begin + int(fields["content-length"])
    if end + len(END) > blocks.size or blocks.get(end, len(END)) != END.encode():
        raise ValueError("no end of record")
    return *_checked(fields, blocks.get(begin, end - begin)), end + len(END)


def _member(blocks: _Blocks, at: int) -> tuple[dict[str, str], bytes, int]:
    unzip, parts, end = zlib.decompressobj(31), [], at
    while not unzip.eof:
        data = blocks.get(end, min(HEAD_BYTES, blocks.size - end))
        if not data:
            raise ValueError("cut gzip member")
        parts.append(unzip.decompress(data))
        if len(parts) == 1 and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
            raise ValueError("no version line")
        end += len(data) - len(unzip.unused_data)
    head, _, rest = b"".join(parts).partition(END.encode())
    fields = _parse(head)
    n = int(fields["content-length"])
    if rest[n:] != END.encode():
        raise ValueError("no end of record")
    return *_checked(fields, rest[:n]), end


def salvage(file):
    """(offset, length, fields, payload, problem) for all valid records and all gaps of an archive.

    Where a record or gzip member fails its checks, the next version line or member is tried,
    until one is valid.  The bytes between are one gap, with no fields and the first problem.
    """
    blocks, at, gap, problem = _Blocks(file), 0, None, ""
    while at < blocks.size:
        try:
            fields, payload, end = (_member if blocks.get(at, 2) == b"\x1f\x8b" else _plain)(blocks, at)
        except (ValueError, zlib.error) as e:
            if gap is None:
                gap, problem = at, str(e)
            at = blocks.find((b"WARC/1.", b"\x1f\x8b\x08"), at + 1)
            continue
        if gap is not None:
            yield gap, at - gap, None, None, problem
            gap = None
        yield at, end - at, fields, payload, None
        at = end
    if gap is not None:
        yield gap, blocks.size - gap, None, None, problem


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the plain or gzipped archives below ``path``, and their gaps.

    Columns: path, offset, length, type, record_id, refers_to, uri, payload and problem.  A gap,
    the bytes between valid records, has the type ``quarantined`` and says what failed first.
    Each file is read as a stream by one task, which holds one record and one block at a time.
    Empty files have no rows.  Files lie on local or shared disks, HDFS, S3 or other stores that
    Arrow's file systems open.
    """
    def run(batches):
        from pyarrow.fs import FileSystem

        for batch in batches:
            for name in batch.column("path").to_pylist():
                uri = re.sub(r"^file:/+", "file:///", name).replace("s3a://", "s3://", 1)
                system, inner = FileSystem.from_uri(uri)
                rows, size = [], 0
                with system.open_input_file(inner) as file:
                    for offset, length, fields, payload, problem in salvage(file):
                        get = (fields or {"warc-type": "quarantined"}).get
                        rows.append((name, offset, length, get("warc-type"), get("warc-record-id"), get("warc-refers-to"),
                                     get("warc-target-uri"), payload, problem))
                        size += length
                        if size > BLOCK:
                            yield pack(rows)
                            rows, size = [], 0
                yield pack(rows)

    def pack(rows):
        types = [pa.binary() if c.endswith("binary") else pa.int64() if c.endswith("long") else pa.string() for c in SCHEMA.split(", ")]
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in SCHEMA.split(", ")])

    return spark.read.format("binaryFile").load(path).select("path").mapInArrow(run, SCHEMA)


def resolve_pages(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, uri) of each page record.

    A revisit takes size and digest from the payload of the response that it refers to; they are
    null if that response is lost.
    """
    rows = store(records.filter("type in ('response', 'revisit')").select(
        "type", "record_id", "refers_to", "uri", F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("digest")), "archive-records")
    wanted = rows.filter("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    full = (rows.filter("type = 'response'").join(wanted, "record_id", "left_semi").groupBy(F.col("record_id").alias("source"))
            .agg(F.first("bytes").alias("full_bytes"), F.first("digest").alias("full_digest")))
    again = F.col("type") == "revisit"
    return rows.join(full, F.col("refers_to") == F.col("source"), "left").select(
        F.expr("try_cast(regexp_extract(record_id, '^<urn:page:(-?[0-9]+)>$', 1) as bigint)").alias("page_id"),
        F.when(again, F.col("full_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(again, F.col("full_digest")).otherwise(F.col("digest")).alias("payload_digest"), F.col("type").alias("record_type"),
        F.expr("try_cast(regexp_extract(refers_to, '^<urn:page:(-?[0-9]+)>$', 1) as bigint)").alias("refers_to"), "uri")
