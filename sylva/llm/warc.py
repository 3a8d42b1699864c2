"""Write pages as WARC archives, and read captures back from the archives.

Each page becomes three records: the request, the response (or a revisit, where
another page holds the same payload) and metadata.  Reading joins the records
of one capture through their WARC-Concurrent-To identifiers, wherever in the
archives they lie, and gives one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sylva.llm.common import read, stage
from sylva.workspace import new_run_dir

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CAPTURED_AT = "1970-01-01T00:00:00Z"
#: Records per archive file; bounds what one reading task decompresses at a time.
RECORDS_PER_FILE = 6_000
#: Bytes of records that a reading task hands over at a time.
BATCH_BYTES = 8 << 20

RECORDS = pa.schema(
    [
        ("id", pa.string()),
        ("capture", pa.string()),
        ("type", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of ``payload`` in base32: 5 hexadecimal digits at a time give 4 letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, key: Column) -> Column:
    """A URN that is the same whenever the record of ``key`` is written."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), key.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: str, headers: dict[str, Column], content_type: str, body: Column) -> Column:
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {CAPTURED_AT}\r\n"),
        F.concat_ws("\r\n", *lines),  # headers with a NULL value are left out
        F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit(END),
        body,
    )


def with_revisits(pages: DataFrame, id_col: str, body_col: str, min_bytes: int) -> DataFrame:
    """Key, address, payload and digest of every page; ``refers_to`` is the page that holds an equal payload.

    Of equal payloads of at least ``min_bytes`` bytes the page with the largest
    id holds it.  Only ids and digests are grouped; the pages themselves move
    once, by id.
    """
    payload = F.coalesce(F.col(body_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page"),
        F.regexp_replace("url", r"[\x00-\x20\x7f]", "").alias("uri"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    keys = stage(rows.where(F.octet_length("payload") >= min_bytes).select("page", "digest"), "payload-digests")
    holders = keys.groupBy("digest").agg(F.max("page").alias("holder"), F.min("page").alias("least"))
    revisits = (
        keys.join(holders.where("least < holder"), "digest")
        .where("page < holder")
        .select(F.struct("page", "digest").alias("__of"), F.col("holder").alias("refers_to"))
        .distinct()
    )
    return rows.join(revisits.hint("shuffle_hash"), F.struct("page", "digest") == F.col("__of"), "left").drop("__of")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", body_col: str = "html", min_bytes: int = 0
) -> None:
    """Write ``pages`` (an id, ``url`` and a text payload) as gzipped WARC files in the new folder ``path``.

    A NULL payload is written as an empty one.  Rows that repeat both id and
    payload get the same record ids, so they are one capture; rows without an
    id are told apart by their payload.
    """
    rows = with_revisits(pages, id_col, body_col, min_bytes)
    name = lambda page: F.concat_ws("/", page.cast("string"), F.col("digest"))
    own, is_revisit = name(F.col("page")), F.col("refers_to").isNotNull()
    this = record_id("response", own)
    common = {"WARC-Target-URI": F.col("uri")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    records = F.array(
        _record(
            "request",
            {"WARC-Record-ID": record_id("request", own), "WARC-Concurrent-To": this} | common,
            "application/http;msgtype=request",
            F.lit(f"GET / HTTP/1.1{END}"),
        ),
        F.when(
            is_revisit,
            _record(
                "revisit",
                {
                    "WARC-Record-ID": this,
                    "WARC-Refers-To": record_id("response", name(F.col("refers_to"))),
                    "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                }
                | common
                | digest,
                "application/http;msgtype=response",
                F.lit(HTTP_HEAD),
            ),
        ).otherwise(
            _record(
                "response",
                {"WARC-Record-ID": this} | common | digest,
                "application/http;msgtype=response",
                F.concat(F.lit(HTTP_HEAD), "payload"),
            )
        ),
        _record(
            "metadata",
            {"WARC-Record-ID": record_id("metadata", own), "WARC-Concurrent-To": this} | common,
            "application/warc-fields",
            F.concat(F.lit("page-id: "), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit("\r\n")),
        ),
    )
    # The end of a record serves as the writer's line separator, which makes each text file an archive.
    rows.select(F.explode(records)).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content block of each record of one archive."""
    file = io.BytesIO(archive)
    stream = gzip.GzipFile(fileobj=file) if archive[:2] == b"\x1f\x8b" else file
    with io.BufferedReader(stream, 1 << 16) if stream is not file else stream as lines:
        while version := lines.readline():
            if not version.strip():
                continue
            headers = {}
            while (line := lines.readline()).strip():
                key, _, value = line.decode("utf-8", "replace").partition(":")
                headers[key.strip().lower()] = value.strip()
            yield headers, lines.read(int(headers.get("content-length") or 0))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; ``capture`` is the record that it belongs to.

    Digests and sizes are taken from the payloads read.  A revisit has neither
    payload nor size, and its digest comes from its header.  The payload of
    metadata is its content; without ``with_payload`` other payloads are left out.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for archive in batch.column(0):
                for headers, block in parse_records(archive.as_py()):
                    kind = headers.get("warc-type")
                    payload = block.partition(b"\r\n\r\n")[2] if kind in ("request", "response") else block
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    if kind == "response":
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    row = {
                        "id": headers.get("warc-record-id"),
                        "capture": headers.get("warc-concurrent-to") or headers.get("warc-record-id"),
                        "type": kind,
                        "target_uri": headers.get("warc-target-uri"),
                        "refers_to": headers.get("warc-refers-to"),
                        "digest": digest,
                        "payload_bytes": None if kind == "revisit" else len(payload),
                        "payload": payload if kind == "metadata" or with_payload and kind != "revisit" else None,
                    }
                    found.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, RECORDS)
                        found, held = [], 0
        yield pa.RecordBatch.from_pylist(found, RECORDS)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        rows,
        "id string, capture string, type string, target_uri string, refers_to string, digest string, "
        "payload_bytes long, payload binary",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture, with ``response``, ``requests`` and ``metadata`` nested in it.

    Records join through the identifier that they are concurrent to.
    Records whose response is missing are left out.
    """
    part = F.struct("id", "type", "target_uri", "refers_to", "digest", "payload_bytes", "payload")
    of = lambda *kinds: F.when(F.col("type").isin(*kinds), part)
    return (
        records.groupBy("capture")
        .agg(
            F.first(of("response", "revisit"), ignorenulls=True).alias("response"),
            F.collect_list(of("request")).alias("requests"),
            F.collect_list(of("metadata")).alias("metadata"),
        )
        .where(F.col("response").isNotNull())
    )


def page_id(metadata: Column) -> Column:
    """The page id named in a capture's metadata; NULL if it has none."""
    value = F.regexp_extract(F.decode(metadata[0]["payload"], "UTF-8"), r"page-id: ([^\r\n]*)", 1)
    return value.try_cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe each capture."""
    path = new_run_dir(spark, "warc")
    write_archives(read(spark, data_dir, "pages"), path)
    captures = stage(
        assemble_captures(read_archives(spark, path, with_payload=False)).select(
            page_id(F.col("metadata")).alias("page_id"), "response.*"
        ),
        "captures",
    )
    originals = captures.where(F.col("type") == "response").select(
        F.col("id").alias("original"), F.col("page_id").alias("original_page"), F.col("payload_bytes").alias("bytes")
    )
    return captures.join(originals, F.col("refers_to") == F.col("original"), "left").select(
        "page_id",
        F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("original_page").alias("refers_to"),
    )
