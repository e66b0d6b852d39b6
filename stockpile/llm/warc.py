"""Web captures as WARC archives: writing them, and assembling records back into captures.

Every capture is a transaction of three records: the request, the response or
a revisit of an equal payload, and metadata. The latter two name the request
as concurrent. Archives are text files of UTF-8 records; the empty line pair that
ends each record is the writer's line separator.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.workspace import Workspace

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
RECORDS_AT_ONCE = 2000
RECORDS = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "capture_id long, payload_bytes long, payload_digest string, payload binary"
)


def record_id(kind: str, name: Column) -> Column:
    """A record's identifier."""
    return F.concat(F.lit(f"<urn:capture:{kind}:"), name.cast("string"), F.lit(">"))


def lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field with a null value is left out."""
    values = [(name, value if isinstance(value, Column) else F.lit(value)) for name, value in fields]
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in values))


def record(headers: Column, block: Column) -> Column:
    """One record without the line pair that ends it."""
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.lit("WARC/1.1\r\n"), headers, length, F.lit(RECORD_END), block)


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z", smallest: int = 1000) -> None:
    """Archive the rows ``page_id, url, html`` below ``path``.

    Of pages with equal payloads of at least ``smallest`` bytes, that with the
    largest ``page_id`` is stored as a response and the others revisit it. A
    null html is an empty payload, a null url an empty target. ``captured`` is
    the capture time to record. Every row is a capture with an identifier of its
    own, also if it repeats a page or has no ``page_id``; pages without one are always stored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", "").alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("size"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.uuid().alias("capture"),
    )
    with Workspace(pages.sparkSession) as work:
        large = keyed.where(F.col("size") >= smallest)
        shared = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        twice = work.keep(shared.where("n > 1").select("digest", "original"), "equal-payloads")
        copies = work.keep(
            large.select("page_id", "digest").join(twice, "digest").where("page_id < original").select("page_id", "digest", "original").distinct(),
            "revisits",
        )
        found = keyed.join(copies, ["page_id", "digest"], "left")
        capture = F.col("capture")
        page, again = F.col("page_id"), F.col("original").isNotNull()
        common = (("WARC-Date", captured), ("WARC-Target-URI", F.col("url")))
        request = record(
            lines(("WARC-Type", "request"), ("WARC-Record-ID", record_id("request", capture)), *common),
            F.lit("GET / HTTP/1.1\r\n\r\n"),
        )
        reply = F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
            lines(("Content-Length", F.col("size").cast("string"))),
            F.lit("\r\n"),
            F.when(again, "").otherwise(F.col("html")),
        )
        response = record(
            lines(
                ("WARC-Type", F.when(again, "revisit").otherwise("response")),
                ("WARC-Record-ID", record_id("response", F.coalesce(page.cast("string"), capture))),
                ("WARC-Concurrent-To", record_id("request", capture)),
                ("WARC-Refers-To", record_id("response", F.col("original"))),
                ("WARC-Profile", F.when(again, PROFILE)),
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                *common,
            ),
            reply,
        )
        about = record(
            lines(
                ("WARC-Type", "metadata"),
                ("WARC-Record-ID", record_id("metadata", capture)),
                ("WARC-Concurrent-To", record_id("request", capture)),
                *common,
            ),
            F.concat_ws("", F.lit("capture-id: "), page.cast("string")),
        )
        found.select(F.explode(F.array(request, response, about)).alias("value")).write.option(
            "lineSep", RECORD_END
        ).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives below ``path``, one per row.

    A response's payload size and digest are taken from the stored bytes, a
    revisit's from its headers. ``payloads`` false leaves the payload null.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "refers_to", "target_uri")]
            + [("capture_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
            + [("payload", pa.binary())]
        )
        for batch in batches:
            for content in batch.column("content"):
                held = []
                for found in records(memoryview(content.as_buffer())):
                    held.append(found if payloads else found | {"payload": None})
                    if len(held) == RECORDS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def records(archive: memoryview) -> Iterator[dict]:
    """The records of one gzip archive, inflated a piece at a time."""
    pieces, held = inflated(archive), bytearray()

    def filled(enough: int) -> bool:
        while len(held) < enough and (piece := next(pieces, None)) is not None:
            held.extend(piece)
        return len(held) >= enough

    while filled(1):
        end = held.find(b"\r\n\r\n")
        while end < 0 and filled(len(held) + 1):
            end = held.find(b"\r\n\r\n")
        fields = headers_of(bytes(held[:end]))
        size = int(fields["content-length"])
        filled(end + size + 8)
        block = bytes(held[end + 4 : end + 4 + size])
        del held[: end + size + 8]
        yield described(fields, block)


def inflated(archive: memoryview) -> Iterator[bytes]:
    """The content of a gzip file piece by piece; archives often hold one gzip member for each record."""
    inflate, rest, place = zlib.decompressobj(31), b"", 0
    while rest or place < len(archive):
        if not rest:
            rest, place = archive[place : place + CHUNK], place + CHUNK
        yield inflate.decompress(rest)
        rest = inflate.unused_data
        if inflate.eof:
            inflate = zlib.decompressobj(31)


def headers_of(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def described(fields: dict[str, str], block: bytes) -> dict:
    """The row of one record."""
    kind = fields["warc-type"]
    row = {
        "record_id": fields["warc-record-id"],
        "type": kind,
        "concurrent_to": fields.get("warc-concurrent-to"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
    }
    if kind == "metadata":
        page = block.partition(b": ")[2]
        row["capture_id"] = int(page) if page else None
    elif kind == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        digest = hashlib.sha1(payload).hexdigest()
        row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
    elif kind == "revisit":
        reply = headers_of(block.partition(b"\r\n\r\n")[0])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        row |= {"payload_bytes": int(reply["content-length"]), "payload_digest": digest}
    return row


def assemble_captures(found: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id, request, response, metadata``.

    Responses, revisits and metadata meet their request through the record
    that they name as concurrent, in one aggregation that reads the archives
    once. A request without one of them has a null in its place; a record whose
    request is missing forms no capture.
    """

    def part(kinds: str, *fields: str) -> Column:
        return F.first(F.when(F.expr(f"type in ({kinds})"), F.struct(*fields)), ignorenulls=True)

    transaction = F.coalesce("concurrent_to", "record_id").alias("transaction")
    captures = found.groupBy(transaction).agg(
        part("'request'", "record_id", "target_uri").alias("request"),
        part("'response', 'revisit'", "record_id", "type", "refers_to", "payload_bytes", "payload_digest", "payload").alias("response"),
        part("'metadata'", "record_id", "capture_id").alias("metadata"),
    )
    return captures.where("request is not null").select(F.col("metadata.capture_id").alias("capture_id"), "request", "response", "metadata")
