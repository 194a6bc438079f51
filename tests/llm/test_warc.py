import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelfline.llm import queries, warc, warc_format
from tests.llm.corpus import (
    to_multiset,
    make_data_dir,
    make_corpus_df,
    prose,
    read_table_rows,
    with_extra_columns,
)

# Synthetic payload that mimics the boundary between two WARC records.
NESTED_WARC_TEXT = "é" * 50 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
LONG_TEXT = prose("long", 400_000)
PAGES = [
    (5, "http://a.example/5", NESTED_WARC_TEXT),
    (3, "http://b.example/3", NESTED_WARC_TEXT),
    (None, None, NESTED_WARC_TEXT),
    (10, "http://a.example/10", "x" * 99),
    (11, "http://a.example/11", "x" * 99),
    (12, "http://a.example/12", "é" * 50),
    (12, "http://a.example/12", "é" * 50),
    (20, "", None),
    (21, "http://a.example/ü", ""),
    (30, "http://a.example/30", LONG_TEXT),
    (31, "http://a.example/31", LONG_TEXT),
]
REFERS_TO = [3, None, 3, None, None, None, 12, None, None, None, 30]


def read_warc_records(directory: Path) -> list[warc_format.Record]:
    records = []
    for path in directory.glob("*.warc.gz"):
        with path.open("rb") as archive:
            records += [record for _, _, record in warc_format.stream_records(archive)]
    return records


def make_external_record(
    record_type: str, record_number: int, block: bytes, *extra_headers: str
) -> bytes:
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:x:{record_number}>",
        f"WARC-Date: 2020-01-0{record_number}T00:00:00Z",
    ]
    headers += [
        *extra_headers,
        "Content-Type: application/http;\r\n msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"
    )


def test_duplicate_payloads_of_at_least_100_bytes_refer_to_smallest_page_id(
    spark, tmp_path
):
    def make_expected_row(page, refers_to):
        payload = (page[2] or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page[0],
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    actual = queries.warc_round_trip(
        spark, make_data_dir(tmp_path, PAGES, "pages")
    ).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        map(make_expected_row, PAGES, REFERS_TO)
    )


def test_deduplicated_archives_round_trip_with_new_record_ids_and_valid_references(
    spark, tmp_path, as_on_a_cluster
):
    crawl_dir = tmp_path / "a crawl"
    deduplicated_dir = tmp_path / "deduplicated"
    pages_df = with_extra_columns(
        make_corpus_df(spark, PAGES, "pages"), "date", "payload", "offset"
    ).coalesce(2)
    warc.write_pages(pages_df, str(crawl_dir), archive_bytes=1_000)
    # Simulate a partial file left by a failed task attempt.
    (crawl_dir / "abandoned.warc.gz").write_bytes(b"\x1f\x8b")
    warc.deduplicate_archives(spark, str(crawl_dir), str(deduplicated_dir))

    restored_pages = warc.read_pages(spark, str(deduplicated_dir)).collect()
    assert to_multiset(restored_pages) == to_multiset(
        (page_id, url, (html or "").encode()) for page_id, url, html in PAGES
    )
    records_by_id = {
        record["WARC-Record-ID"]: record
        for record in read_warc_records(deduplicated_dir)
    }
    source_rows = warc.scan_archives(spark, str(crawl_dir)).collect()
    assert len(
        {row.archive for row in source_rows}
    ) > 2 and not records_by_id.keys() & {row.record_id for row in source_rows}
    revisits = [
        record for record in records_by_id.values() if record["WARC-Type"] == "revisit"
    ]
    assert [record.payload for record in revisits] == [b""] * 4
    for record in revisits:
        assert (
            warc_format.sha256_label(records_by_id[record["WARC-Refers-To"]].payload)
            == record["WARC-Payload-Digest"]
        )


def test_preserves_requests_and_resolves_revisits_in_external_archives(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    digest_header = "WARC-Payload-Digest: sha1:MADEUP"
    (tmp_path / "other.warc.gz").write_bytes(
        make_external_record("response", 1, http_header + b"\xff" * 200, digest_header)
        + make_external_record(
            "request", 2, b"GET / HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <urn:x:1>"
        )
        + make_external_record("revisit", 3, http_header, digest_header)
        + make_external_record(
            "revisit",
            4,
            http_header,
            "WARC-Payload-Digest: sha1:ELSEWHERE",
            "WARC-Refers-To: <urn:y:1>",
        )
    )
    warc.deduplicate_archives(spark, str(tmp_path), str(tmp_path / "new"))
    records_by_day = {
        record["WARC-Date"][9]: record
        for record in read_warc_records(tmp_path / "new")
        if not record["WARC-Filename"]
    }
    assert (
        records_by_day["2"]["WARC-Concurrent-To"]
        == records_by_day["3"]["WARC-Refers-To"]
        == records_by_day["1"]["WARC-Record-ID"]
    )
    assert records_by_day["4"]["WARC-Refers-To"] == "<urn:y:1>"
    payloads = warc.read_pages(spark, str(tmp_path / "new")).select("payload").collect()
    assert to_multiset(payloads) == to_multiset(
        [(b"\xff" * 200,), (b"\xff" * 200,), (None,)]
    )


def test_url_cannot_inject_headers():
    record = warc_format.response(
        1, "http://a.example/\r\nWARC-Type: revisit", "2020-01-01T00:00:00Z", b""
    )
    assert (
        warc_format.Record.parse(gzip.decompress(record.compressed(1)))["WARC-Type"]
        == "response"
    )


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        # Intentionally corrupted archives.
        (make_external_record("response", 1, b"whole")[:-9], "ends inside"),
        (
            make_external_record(
                "response",
                1,
                b"\r\n\r\nbody",
                "WARC-Payload-Digest: sha256:" + "0" * 64,
            ),
            "does not match",
        ),
    ],
    ids=["cut", "altered"],
)
def test_corrupt_archive_raises_error(spark, tmp_path, damaged, complaint):
    (tmp_path / "damaged.warc.gz").write_bytes(damaged)
    with pytest.raises(PythonException, match=complaint):
        warc.scan_archives(spark, str(tmp_path))


def test_round_trip_of_sample_pages_with_duplicates_matches_brute_force(
    spark, data_root, tmp_path
):
    rows = read_table_rows(data_root / "sf0.01", "pages")
    rows += [
        (page_id + id_offset, url, html)
        for page_id, url, html in rows[::7]
        for id_offset in (-(10**6), 10**6)
    ]
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    actual = queries.warc_round_trip(
        spark, make_data_dir(tmp_path, rows, "pages")
    ).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected) and any(
        row.record_type == "revisit" for row in actual
    )
