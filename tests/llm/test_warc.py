import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.llm.support import sort_rows, make_prose
from wattledger.llm import queries, warc
from wattledger.llm.warc_files import read_archives

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOW = datetime(2025, 3, 10, 8, tzinfo=UTC)
# Synthetic page body that looks like a boundary between two WARC records.
WARC_LIKE_BODY = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
EDGE_CASE_PAGES = [
    (3, "http://a.example/3", WARC_LIKE_BODY),
    (1, "http://a.example/1", WARC_LIKE_BODY),
    (None, "http://a.example/none", WARC_LIKE_BODY),
    (4, None, None),
    (5, "http://a.example/a b\r\nX: y", ""),
    (6, "http://a.example/6", "twice"),
    (6, "http://a.example/6", "twice"),
    (7, "http://a.example/7", make_prose(300_000, 7)),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def read_record_types(spark, folder):
    resolved = warc.resolve_revisits(read_archives(spark, str(folder)))
    return sort_rows(resolved.select("page_id", "record_type", "refers_to").collect())


@pytest.fixture(scope="module")
def archived(table, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web archives")
    pages = table(
        [(*page, 1, 2) for page in EDGE_CASE_PAGES],
        f"{PAGE_SCHEMA}, payload int, sha1 int",
    )
    return folder, warc.write_archives(pages, str(folder), NOW).collect()


def test_lowest_page_id_is_response_and_duplicates_are_revisits(spark, archived):
    assert read_record_types(spark, archived[0]) == [
        (1, "response", None),
        (3, "revisit", 1),
        (4, "response", None),
        (5, "revisit", 4),
        (6, "response", None),
        (6, "revisit", 6),
        (7, "response", None),
        (None, "revisit", 1),
    ]


def test_all_payloads_round_trip(spark, archived):
    records = warc.restore_payloads(read_archives(spark, str(archived[0]))).collect()
    actual = [
        (row.page_id, row.payload.decode(), row.payload_digest) for row in records
    ]

    assert sort_rows(actual) == sort_rows(
        (n, text or "", digest(text)) for n, _, text in EDGE_CASE_PAGES
    )
    assert {None, "http://a.example/a%20b%0D%0AX:%20y"} <= {row.url for row in records}
    by_id = {row.record_id: row for row in records}
    assert len(by_id) == len(records)
    for revisit in (row for row in records if row.record_type == "revisit"):
        original = by_id[revisit.refers_to_record]
        assert (original.record_type, original.payload) == ("response", revisit.payload)


def test_index_locates_each_record_as_separate_gzip_member(archived):
    folder, index = archived
    assert len(index) == len(EDGE_CASE_PAGES)
    for entry in index:
        record = gzip.decompress(
            (folder / entry.archive).read_bytes()[entry.offset :][: entry.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert b"WARC-Date: 2025-03-10T08:00:00Z" in header
        assert (WARC_LIKE_BODY.encode() in block) == (entry.page_id == 1)


def test_merging_crawls_deduplicates_all_but_small_payloads(spark, table, tmp_path):
    crawls_dir = str(tmp_path / "crawls")
    merged_dir = tmp_path / "merged"
    for first_id in (10, 20):
        pages = [
            (first_id, "http://a.example", "long enough"),
            (first_id + 1, "http://b.example", "tiny"),
        ]
        warc.write_archives(table(pages, PAGE_SCHEMA), crawls_dir, NOW)
    records = warc.restore_payloads(read_archives(spark, crawls_dir))
    warc.write_archives(
        records, str(merged_dir), NOW, min_payload_bytes=5, payload_column="payload"
    )

    assert read_record_types(spark, merged_dir) == [
        (10, "response", None),
        (11, "response", None),
        (20, "revisit", 10),
        (21, "response", None),
    ]


def test_revisit_without_original_stays_unresolved(spark, archived):
    orphans = read_archives(spark, str(archived[0])).filter("page_id = 3")
    assert warc.resolve_revisits(orphans).select(
        "refers_to", "payload_bytes"
    ).collect() == [(None, None)]


def test_corrupted_payload_fails_digest_check(spark, archived, tmp_path):
    folder, index = archived
    archive_name = next(
        entry.archive
        for entry in index
        if (entry.page_id, entry.record_type) == (6, "response")
    )
    # Deliberately corrupt the payload.
    corrupted = gzip.decompress((folder / archive_name).read_bytes()).replace(
        b"twice", b"twine"
    )
    (tmp_path / archive_name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table_writes_no_records(spark, table, tmp_path):
    assert (
        warc.write_archives(
            table([], PAGE_SCHEMA), str(tmp_path / "new"), NOW
        ).collect()
        == []
    )
    assert read_record_types(spark, tmp_path / "new") == []


def test_query_returns_metadata_for_every_page(spark, sample_folder):
    first_id_by_text, expected = {}, []
    for page in (
        pq.read_table(f"{sample_folder}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        page_id = page["page_id"]
        text = page["html"] or ""
        first_id = first_id_by_text.setdefault(text, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(text.encode()), digest(text), *type_and_ref))
    assert (
        sorted(queries.archive_round_trip(spark, sample_folder).collect()) == expected
    )
