import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from bestiary.llm import queries
from bestiary.llm.warc_captures import assemble_captures, read_records
from bestiary.llm.warc_format import MalformedArchive, decode_records, encode_record
from bestiary.llm.warc_writer import write_archives
from tests.helpers import row_multiset, march_utc, collect_tuples
from tests.llm.corpus import (
    write_tables,
    pages,
    generate_text,
    with_conflicting_columns,
)

# Page 3 is a synthetic injection case: its body mimics a WARC record and its URL mimics a WARC header.
EDGE_CASE_PAGES = [
    *[(1, None, None), (2, "", "")],
    (
        3,
        "http://a.test/é b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é",
    ),
    (4, "http://a.test/long", generate_text(300_000, 0)),
    *[(5, "http://a.test/twice", "twice")] * 2,
    *((page_id, "http://a.test/hot", "hot") for page_id in [None, *range(100, 200)]),
]


def expected_report(rows):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        record_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        return (
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *record_fields,
        )

    return [build_expected_row(page_id, html) for page_id, _, html in rows]


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_PAGES, []], ids=["generated", "odd", "empty"]
)
def test_archived_pages_query_reports_every_page(spark, data_root, tmp_path, rows):
    data_dir = (
        str(data_root / "sf0.01")
        if rows is None
        else write_tables(tmp_path, pages=pages(spark, rows))
    )
    input_rows = collect_tuples(
        queries.read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    assert row_multiset(queries.archived_pages(spark, data_dir)) == row_multiset(
        expected_report(input_rows)
    )


def test_archives_are_valid_gzip_and_round_trip_all_payloads(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    write_archives(
        pages(spark, EDGE_CASE_PAGES),
        str(archive_dir),
        march_utc(1),
        revisit_from_bytes=4,
        file_bytes=10_000,
    )
    archives = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(archives) > 3 and all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for archive in archives
    )
    captures_df = assemble_captures(read_records(spark, str(archive_dir)))
    result_df = captures_df.selectExpr(
        "response.payload", "size(requests)", "size(metadata)"
    )
    assert row_multiset(result_df) == row_multiset(
        [((html or "").encode(), 1, 1) for _, _, html in EDGE_CASE_PAGES]
    )


def test_captures_are_assembled_regardless_of_reference_direction(spark):
    records = [
        *[
            ("a", "response", None),
            ("a-ask", "request", ["a"]),
            ("a-note", "metadata", ["a-ask"]),
        ]
        * 2,
        *[
            ("b", "revisit", ["b-ask", "b-note"]),
            ("b-ask", "request", []),
            ("b-note", "metadata", [None]),
        ],
        *[
            ("both", "metadata", ["b", "a"]),
            ("lost-ask", "request", ["lost"]),
            ("lost-note", "metadata", ["lost-ask"]),
        ],
        *[("info", "warcinfo", []), (None, "response", []), ("typeless", None, ["a"])],
        *[
            ("hot", "response", []),
            *((f"hot-{i}", "metadata", ["hot"]) for i in range(200)),
        ],
    ]
    schema = "record_id string, record_type string, concurrent_to array<string>"
    captures_df = assemble_captures(
        with_conflicting_columns(spark.createDataFrame(records, schema)),
        records_per_row=20,
    )
    record_id_columns = (
        f"{column}.record_id" for column in ("response", "requests", "metadata")
    )
    rows = sorted(
        collect_tuples(captures_df.select("capture_id", "part", *record_id_columns))
    )
    assert [row for row in rows if row[0] != "hot"] == [
        ("a", 0, "a", ["a-ask"], ["a-note", "both"]),
        ("b", 0, "b", ["b-ask"], ["b-note"]),
        ("lost-ask", 0, None, ["lost-ask"], ["lost-note"]),
    ]
    metadata_counts = [len(row[-1]) for row in rows if row[0] == "hot"]
    assert sum(metadata_counts) == 200 and max(metadata_counts) < 40


def test_decodes_uncompressed_archives_with_folded_headers():
    archive = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    headers = [("warc-type", "resource"), ("note", "one two"), ("content-length", "2")]
    assert list(decode_records(archive * 2)) == [(headers, b"hi")] * 2


# Synthetic, deliberately corrupted archives.
@pytest.mark.parametrize(
    "archive",
    [
        b"junk",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab",
        encode_record({}, b"ab")[:-9],
    ],
)
def test_malformed_archive_raises(archive):
    with pytest.raises(MalformedArchive):
        list(decode_records(archive))
