"""Write pages to WARC archives with payload deduplication."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.times import as_utc
from bestiary.llm.arrays import split_batches
from bestiary.llm.frames import broadcast_if_small
from bestiary.llm.warc_format import encode_record, encode_fields, payload_digest
from bestiary.operators.joins import join_on_values
from bestiary.sources.files import SharedPath

PAGE_ID_FIELD = "page-id"
# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_FIELDS_CONTENT_TYPE = "application/warc-fields"


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    *,
    revisit_from_bytes: int = 0,
    file_bytes: int = 16 << 20,
) -> None:
    """Write one capture per row of `pages` to `.warc.gz` files of about `file_bytes` in the new directory `location`.

    Each capture has a response record with the full UTF-8 `html` as its payload, a request record, and a
    metadata record with the page id. The last two reference the response through `WARC-Concurrent-To`.
    Payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest id is written as a
    response and the rest as revisits. Rows tied for the largest id are all written as responses.

    A null `html` is treated as empty, a null id sorts lowest, and a null or empty URL becomes `about:blank`.
    Files are written through Spark's commit protocol, so task retries leave no duplicates. Empty input
    writes no records.
    """
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_groups = rows.filter(
        F.octet_length("payload") >= revisit_from_bytes
    ).groupBy("content")
    duplicate_payloads = payload_groups.agg(
        F.expr("count(*) AS copies"), F.expr("max(struct(page_id, url)) AS best")
    ).filter("copies > 1")
    originals = duplicate_payloads.selectExpr(
        "content", "best.page_id AS original_id", "best.url AS original_url"
    )
    capture_rows = join_on_values(
        rows, broadcast_if_small(originals), ["content"], "left"
    ).drop("content")
    capture_rows = capture_rows.withColumn(
        "revisits", F.expr("original_id IS NOT NULL AND NOT page_id <=> original_id")
    )
    warc_date = as_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            _encode_capture(page, warc_date)
            for batch in split_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for archive in _encode_archives(captures, warc_date, file_bytes):
            yield pa.record_batch({"archive": [archive.removesuffix(b"\0")]})

    # Spark's text writer writes each value's raw bytes followed by a line separator. An archive ends in a zero
    # byte (the high byte of the last gzip member's size), so that byte is stripped above and restored by `lineSep`.
    archives = capture_rows.mapInArrow(encode_partition, "archive binary").selectExpr(
        "string(archive)"
    )
    archives.write.options(maxRecordsPerFile=1, lineSep="\0", compression="none").text(
        location
    )
    SharedPath(pages.sparkSession, location).change_suffixes(".txt", ".warc.gz")


def _encode_archives(
    captures: Iterator[bytes], warc_date: str, file_bytes: int
) -> Iterator[bytes]:
    """Yield complete archives, each a `warcinfo` record followed by captures until `file_bytes` is reached."""
    for first_capture in captures:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _new_record_id(),
            "WARC-Date": warc_date,
        }
        warcinfo = encode_record(
            headers | {"Content-Type": _FIELDS_CONTENT_TYPE},
            encode_fields({"format": "WARC File Format 1.1"}),
        )
        archive = bytearray(warcinfo + first_capture)
        while len(archive) < file_bytes and (capture := next(captures, None)):
            archive += capture
        yield bytes(archive)


def _encode_capture(page: dict, warc_date: str) -> bytes:
    uri = _encode_uri(page["url"])
    response_id = _new_record_id()

    def build_record(
        record_type: str, record_id: str, extra_headers: dict, block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": warc_date,
            "WARC-Target-URI": uri,
        }
        return encode_record(headers | extra_headers, block)

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_head = b"HTTP/1.1 200 OK\r\n" + encode_fields(http_fields) + b"\r\n"
    response_headers = {
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["revisits"]:
        refers_to_headers = {
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
        response = build_record(
            "revisit",
            response_id,
            {"WARC-Profile": _REVISIT_PROFILE} | refers_to_headers | response_headers,
            http_head,
        )
    else:
        response = build_record(
            "response", response_id, response_headers, http_head + page["payload"]
        )

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        return build_record(
            record_type,
            _new_record_id(),
            {"WARC-Concurrent-To": response_id, "Content-Type": content_type},
            block,
        )

    request_line = f"GET {uri.partition('#')[0]} HTTP/1.1\r\n\r\n".encode()
    request = build_concurrent_record(
        "request", "application/http; msgtype=request", request_line
    )
    return (
        response
        + request
        + build_concurrent_record(
            "metadata",
            _FIELDS_CONTENT_TYPE,
            encode_fields({PAGE_ID_FIELD: page["page_id"]}),
        )
    )


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _new_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"
