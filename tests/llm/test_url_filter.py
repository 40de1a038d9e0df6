import pytest

from crosstally.llm.url_filter import (
    ALLOW,
    BLOCK,
    Blocklist,
    UrlRule,
    canonical_url,
    classify_urls,
)
from tests.llm.corpus import make_df, uses_python_udf, with_conflicting_columns
from tests.support import count_rows_by_value

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.org", "/es/"),
]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@WWW.Example.com.:443//a/./x/../b/#top": "example.com/a/b",
        "http://example.com/a?z=1&utm_source=q&a=2": "example.com/a?a=2&z=1",
        "http://example.com:8080/%7Eann%2F%zz+1%": "example.com:8080/~ann%2F%zz+1%",
        "http://example.com?fbclid=1": "example.com/",
        "http://example.com/../..": "example.com/",
        "example.com/a": None,
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in expected], "url STRING")
    assert (
        dict(count_rows_by_value(urls_df.select("url", canonical_url("url"))).keys())
        == expected
    )


@pytest.mark.parametrize(
    "most_blocks", [1, 1000], ids=["saturated filter", "roomy filter"]
)
def test_rules_take_precedence_and_blocklist_lookup_is_exact(spark, most_blocks):
    blocked_urls = [f"http://bad.example.net/{n}" for n in range(2000)] + [
        None,
        "x",
        "ftp://a.org/",
    ] * 2
    blocklist = Blocklist(
        make_df(spark, [(url,) for url in blocked_urls], "url STRING"), most_blocks
    )
    cases = {
        "https://BAD.example.net/7/#x": ("bad.example.net", "/7/", None, BLOCK),
        "https://bad.example.net/2000": ("bad.example.net", "/2000", None, ALLOW),
        "http://a.org/": ("a.org", "/", "org/", ALLOW),
        "http://m.example.org/es/1?u=x://y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://É.ORG?/": ("É.org", "", None, ALLOW),
        "http://a.net/" + "x/" * 3000: ("a.net", "/" + "x/" * 3000, None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        make_df(
            spark, [(None, url) for url in [*cases, *cases, None, ""]], PAGES_SCHEMA
        )
    )
    result_df = classify_urls(pages_df, blocklist, RULES)
    expected = dict.fromkeys(cases.values(), 2) | {("", "", None, ALLOW): 4}
    assert count_rows_by_value(result_df, "host", "path", "rule", "verdict") == expected
    assert not uses_python_udf(result_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(20_000).selectExpr(
        "id < 5000 AS listed", "'http://a.net/' || id AS url"
    )
    blocklist = Blocklist(urls_df.filter("listed"))
    screened_df = blocklist.screen(
        urls_df.withColumn("canonical", canonical_url("url"))
    )
    counts = count_rows_by_value(screened_df, "listed", "suspect")
    assert counts[True, True] == 5000 and counts[False, True] < 60


def test_handles_empty_inputs(spark):
    empty_blocklist = Blocklist(make_df(spark, [], "url STRING"))
    pages_df = make_df(spark, [(1, "http://a.net/")], PAGES_SCHEMA)
    assert count_rows_by_value(classify_urls(pages_df, empty_blocklist), "verdict") == {
        (ALLOW,): 1
    }
    assert classify_urls(make_df(spark, [], PAGES_SCHEMA), empty_blocklist).isEmpty()
