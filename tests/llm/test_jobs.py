"""Test the jobs on the sample corpus against independently derived expected results."""

import re
from zlib import crc32

import pytest

from crosstally import cli
from crosstally.llm.__main__ import JOBS
from tests.llm.corpus import documents
from tests.support import count_rows_by_value, records, stored

SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


@pytest.fixture(scope="module")
def texts(sample_data) -> dict[int, str]:
    return dict(
        count_rows_by_value(stored(sample_data, "documents"), "doc_id", "text").keys()
    )


def test_cli_applies_blocklist_file(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    page = records(stored(small_data, "pages"))[0]
    (tmp_path / "list.txt").write_text(f"{page['url']}#anchor\n")
    options = [
        "--blocklist",
        f"{tmp_path}/list.txt",
        "--save",
        f"{tmp_path}/judged.parquet",
    ]
    cli.main(
        ["blocked_pages", small_data, *options], {job.__name__: job for job in JOBS}
    )
    results = records(stored(tmp_path, "judged"))
    assert [row["page_id"] for row in results if row["verdict"] == "block"] == [
        page["page_id"]
    ]
