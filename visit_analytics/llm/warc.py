"""Write pages as WARC archives and assemble captures from archives.

Writing: every page becomes a request, a response and a metadata record. A page
whose payload equals that of an earlier page (smallest id first) and is not tiny
gets a revisit record that refers to the response instead of repeating it.

Reading: a capture's records may lie anywhere in the archives. Request and
metadata records name their response in WARC-Concurrent-To and revisits name
theirs in WARC-Refers-To; joins over these identifiers put each transaction
together and emit one nested row per capture.

Defined results for odd input: a null html is an empty payload; a null url is
left out of the records; control characters in a url are percent-encoded;
payloads may hold anything, lines that look like record headers included, as
records are read by their stated length. A response without request or metadata
record has null there; the smallest record id counts where several name the
same response. Page ids must be unique.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "date string, header string, payload_bytes bigint, payload_digest string, payload binary"
)


def _record_id(kind: str, page_id: str = "page_id") -> Column:
    """A urn:uuid that depends on the page id and the record's kind only."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), F.col(page_id).cast("string")))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _record(kind: str | Column, record_id: Column, block: Column, extra: list[tuple[str, Column]]) -> Column:
    """A record without the two line ends that close it (the writer adds them)."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *extra,
              ("Content-Length", F.octet_length(block).cast("string"))]
    # concat gives null for an absent value, and concat_ws leaves it out.
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block)


def with_first_copies(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``digest`` of the payload and ``first_id``, the page that stores it (null: this one)."""
    digest = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    # Only payloads that occur twice have anything to refer to; the rest join nothing.
    first = (
        digest.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").drop("copies")
    )
    later = digest.join(first, "digest").where("page_id > first_id").select("page_id", "first_id")
    return digest.join(later, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into a new ``folder``.

    ``date`` is the capture time for pages, which carry none.
    """
    rows = with_first_copies(pages, min_revisit_bytes)
    uri = F.expr(r"regexp_replace(url, '[\\x00-\\x20\\x7F]', '%20')")
    response = _record_id("response")
    revisit = F.col("first_id").isNotNull()
    refers = F.when(revisit, _record_id("response", "first_id"))
    http = F.concat(F.lit(HTTP_OK), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    host = F.coalesce(F.regexp_extract(uri, "^[a-z]+://([^/?#]+)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(uri, "^[a-z]+://[^/?#]+([^#]*)", 1), F.lit("/"))
    records = F.array(
        _record(
            F.when(revisit, "revisit").otherwise("response"), response,
            F.when(revisit, http).otherwise(F.concat(http, F.col("html"))),
            [*common, ("Content-Type", F.lit("application/http; msgtype=response")),
             ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
             ("WARC-Profile", F.when(revisit, F.lit(PROFILE))), ("WARC-Refers-To", refers)],
        ),
        _record(
            "request", _record_id("request"),
            F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")),
            [*common, ("Content-Type", F.lit("application/http; msgtype=request")), ("WARC-Concurrent-To", response)],
        ),
        _record(
            "metadata", _record_id("metadata"),
            F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")),
            [*common, ("Content-Type", F.lit("application/warc-fields")), ("WARC-Concurrent-To", response)],
        ),
    )
    # The text writer ends each value with the separator: exactly what closes a record.
    rows.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", 60_000).text(folder)


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of one or more gzip members, or of plain bytes, in parts of bounded size."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    while data:
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            part = member.decompress(data, READ_BYTES)
            data = member.unconsumed_tail
            if not part and not data and not member.eof:
                raise ValueError("the archive ends inside a gzip member")
            yield part
        data = member.unused_data


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record in an archive's bytes; field names in lower case."""
    parts, held = _inflated(data), bytearray()

    def fill(n: int) -> bool:
        while len(held) < n:
            part = next(parts, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while True:
        end = held.find(b"\r\n\r\n")
        while end < 0:
            before = len(held)
            if not fill(before + 1):
                if held.strip():
                    raise ValueError("the archive ends inside a record header")
                return
            end = held.find(b"\r\n\r\n", max(0, before - 3))
        version, *lines = held[:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts here: {version[:40]!r}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, length = end + 4, int(fields["content-length"])
        if not fill(start + length):
            raise ValueError("the archive ends inside a record")
        block = bytes(held[start : start + length])
        fill(start + length + 4)
        del held[: start + length + 4]
        yield fields, block


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of every archive in ``folder``.

    ``header`` is the HTTP header, or the whole block of other records. The size
    and digest of the payload are taken from the bytes read; the payload itself
    is null without ``with_payload``, for jobs that need the figures only.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def row(fields: dict[str, str], block: bytes) -> tuple:
        header, payload = block, None
        if fields.get("content-type", "").startswith("application/http"):
            header, _, payload = block.partition(b"\r\n\r\n")
        holds = payload is not None and fields["warc-type"] == "response"
        return (
            fields["warc-record-id"], fields["warc-type"], fields.get("warc-concurrent-to"),
            fields.get("warc-refers-to"), fields.get("warc-target-uri"), fields.get("warc-date"),
            header.decode("utf-8", "replace"),
            len(payload) if holds else None, hashlib.sha256(payload).hexdigest() if holds else None,
            payload if holds and with_payload else None,
        )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 7 + [pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in parse_records(content.as_py()):
                    rows.append(row(fields, block))
                    size += len(block) if with_payload else 0
                    if len(rows) >= 5_000 or size >= 32 * READ_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, ``target_uri``, ``response``, ``request``, ``metadata``.

    ``response`` holds the type (response or revisit), the record a revisit
    refers to, and the full payload's size, digest and bytes: a revisit has those
    of the response it refers to.
    """
    answers = records.where(F.col("record_type").isin("response", "revisit"))

    def partner(kind: str) -> DataFrame:
        """The records of one kind by the response they belong to, one each."""
        own = F.struct("record_id", "date", "header")
        return (
            records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
            .groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min(own).alias(kind))
        )

    stored = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"),
        F.col("payload_digest").alias("full_digest"), F.col("payload").alias("full_payload"),
    )
    direct = answers.where("record_type = 'response'").select(
        "*", F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"),
        F.col("payload").alias("full_payload"),
    )
    revisits = answers.where("record_type = 'revisit'").join(stored, "refers_to", "left")
    response = F.struct(
        "record_type", "refers_to", "date", "header", F.col("full_bytes").alias("payload_bytes"),
        F.col("full_digest").alias("payload_digest"), F.col("full_payload").alias("payload"),
    )
    return (
        direct.unionByName(revisits)
        .select("record_id", "target_uri", response.alias("response"))
        .join(partner("request"), "record_id", "left")
        .join(partner("metadata"), "record_id", "left")
        .select("record_id", "target_uri", "response", "request", "metadata")
    )


def page_id_of(metadata: Column) -> Column:
    """The page id that ``write_archives`` noted in a capture's metadata record."""
    return F.regexp_extract(metadata["header"], r"page-id: (-?\d+)", 1).cast("bigint")
