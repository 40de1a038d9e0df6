import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest

from crosstally.llm.warc import archive_pages, normalize_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from tests.support import count_rows_by_value, get_file_mtimes, records

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CRAWL_TIME = datetime(2024, 1, 2, 12, tzinfo=UTC)


def record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [b"", record(b"nested"), bytes(range(256)) * 2000]
    warc_bytes = b"".join(map(record, blocks))
    # The last two files are deliberately invalid: one is truncated, the other is not gzipped.
    sources = {
        "whole 100%.warc.gz": gzip.compress(warc_bytes),
        "halves.warc.gz": gzip.compress(warc_bytes[:99])
        + gzip.compress(warc_bytes[99:]),
        "cut.warc.gz": gzip.compress(warc_bytes)[:-500],
        "plain.warc.gz": warc_bytes,
    }
    (tmp_path / "in").mkdir()
    for name, content in sources.items():
        (tmp_path / "in" / name).write_bytes(content)
    archives = normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    report = {Path(row["source"]).name: row for row in records(archives.report())}
    statuses = [
        (report[name]["records"], bool(report[name]["error"])) for name in sources
    ]
    assert statuses == [(3, False), (3, False), (2, True), (0, True)]
    archive_name = report["whole 100%.warc.gz"]["archive"]
    content = (tmp_path / "out" / "archives" / archive_name).read_bytes()
    index_df = archives.index().filter(f"archive = '{archive_name}'")
    members = [
        content[offset : offset + length]
        for offset, length in sorted(count_rows_by_value(index_df, "offset", "length"))
    ]
    assert list(map(gzip.decompress, members)) == list(map(record, blocks))
    assert gzip.decompress(content) == warc_bytes
    assert set(
        count_rows_by_value(archives.read(index_df.filter("offset > 0")), "payload")
    ) == set(zip(blocks[1:]))

    mtimes_before = get_file_mtimes(tmp_path)
    normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_edge_case_pages_round_trip(spark, output):
    pages = [
        (None, "http://a.net/x y\r\nWARC-Type: no", html)
        for html in EDGE_CASE_TEXTS * 2
    ]
    rows = records(
        archive_pages(
            with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA)),
            output,
            CRAWL_TIME,
        ).read()
    )
    assert sorted(row["payload"] for row in rows) == sorted(
        (p[2] or "").encode() for p in pages
    )
    for row in rows:
        fields = dict(row["fields"])
        digest = b32encode(sha1(row["payload"]).digest()).decode()
        assert fields["warc-type"] == "response"
        assert fields["warc-payload-digest"] == f"sha1:{digest}"
        assert fields["warc-target-uri"] == "http://a.net/x%20y%0D%0AWARC-Type:%20no"


def test_duplicate_payloads_meeting_size_threshold_become_revisit_records(
    spark, output
):
    pages = [
        (3, None, "same"),
        (3, None, "same"),
        (2, "u", "same"),
        (4, "", "é"),
        (5, "", "é"),
    ]
    rows = records(
        archive_pages(
            make_df(spark, pages, PAGES_SCHEMA), output, CRAWL_TIME, revisit_from=3
        ).read()
    )
    fields_by_page = {
        int(fields["warc-page-id"]): fields
        for fields in (dict(row["fields"]) for row in rows)
    }
    assert [
        page_id
        for page_id in fields_by_page
        if fields_by_page[page_id]["warc-type"] == "revisit"
    ] == [3]
    assert fields_by_page[3]["warc-refers-to"] == fields_by_page[2]["warc-record-id"]
    assert sorted(row["payload"].decode() for row in rows) == ["", "", "same", "é", "é"]


def test_handles_empty_input_and_rejects_overwrite(spark, output):
    assert (
        archive_pages(make_df(spark, [], PAGES_SCHEMA), output, CRAWL_TIME)
        .read()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        archive_pages(make_df(spark, [], PAGES_SCHEMA), output, CRAWL_TIME)
