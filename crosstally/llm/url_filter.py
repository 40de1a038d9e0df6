"""Classify pages as allowed or blocked by URL, using only DataFrame operations.

A small set of host and path rules takes precedence. Any other page is blocked if its canonical URL
is on a blocklist, which may be of any size. A blocked Bloom filter rules out most pages map-side;
only candidate matches are shuffled to an exact hash join, which removes the false positives.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    url_decode,
    when,
    xxhash64,
)

from crosstally.functions.logic import all_of
from crosstally.llm.rows import null_to_empty, salted_left_join
from crosstally.sources.scratch import materialize, materialize_with_count

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|fbclid|gclid|msclkid)(=|$)"
# Percent-encodings of unreserved characters (letters, digits, '-', '.', '_', '~'), safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i:[46][1-9A-F]|[57][0-9A]|3[0-9]|2[DE]|5F|7E)"

# A block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_WORDS_PER_BLOCK = 8
_BITS_PER_URL = 16
# Caps the filter at 32 MiB. Above 16 million URLs false positives increase, but results stay exact.
MAX_BLOOM_BLOCKS = 1 << 19


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment and tracking parameters. Decodes
    unreserved characters, resolves empty and dot segments, and sorts the remaining parameters.
    """
    host = regexp_replace(url_host(url), _HOST_STRIP_PATTERN, "")
    raw_segments = array_remove(
        array_remove(split(_decode_unreserved(url_path(url)), "/"), ""), "."
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = aggregate(raw_segments, array().cast("array<string>"), resolve_segment)
    segments = when(array_contains(raw_segments, ".."), resolved).otherwise(
        raw_segments
    )
    query = split(_decode_unreserved(regexp_extract(url, _URL_PARTS_PATTERN, 3)), "&")
    params = sort_array(
        F.filter(
            query, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
        )
    )
    base_url = concat(host, lit("/"), array_join(segments, "/"))
    full_url = concat(base_url, lit("?"), array_join(params, "&"))
    return when(host != "", regexp_replace(full_url, r"\?\z", ""))


class Blocklist:
    """Deduplicated canonical URLs from a ``url`` column, with a Bloom filter over them.

    Null, duplicate and hostless entries are ignored. An empty list blocks nothing.
    """

    def __init__(self, listed: DataFrame, max_blocks: int = MAX_BLOOM_BLOCKS):
        urls = (
            listed.select(canonical_url("url").alias("canonical")).dropna().distinct()
        )
        self.urls, count = materialize_with_count(urls)
        self._blocks = min(
            max(math.ceil(count * _BITS_PER_URL / (64 * _WORDS_PER_BLOCK)), 1),
            max_blocks,
        )
        words = [
            bit_or(_bloom_bit_mask(word)).alias(f"word{word}")
            for word in range(_WORDS_PER_BLOCK)
        ]
        self._filter = materialize(self._hashed(self.urls).groupBy("block").agg(*words))

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``suspect``: true for every listed ``canonical`` URL and a few false positives."""
        probed = self._hashed(df).join(broadcast(self._filter), "block", "left")
        all_bits_set = all_of(
            col(f"word{word}").bitwiseAND(_bloom_bit_mask(word)) != 0
            for word in range(_WORDS_PER_BLOCK)
        )
        is_candidate = col("canonical").isNotNull() & coalesce(all_bits_set, lit(False))
        return probed.select(*df.columns, is_candidate.alias("suspect"))

    def _hashed(self, df: DataFrame) -> DataFrame:
        block = pmod(xxhash64("canonical"), lit(self._blocks))
        return df.withColumns(
            {"block": block, "bits": xxhash64(lit("bits"), "canonical")}
        )


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical`` and ``listed``.

    The longest matching rule sets each row's verdict, and blocking rules win ties. If no rule
    matches, a page is blocked only if it is on the blocklist. A URL that is null or has no ``://``
    gets an empty host and path and is allowed. Duplicate rows and null ids are classified like any
    other. URLs may be of any length, other columns are ignored, and empty input gives empty output.
    """
    parsed = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        canonical_url("url").alias("canonical"),
    )
    screened = blocklist.screen(parsed)
    unlisted = screened.filter("NOT suspect").withColumn("listed", lit(False))
    candidates = materialize(screened.filter("suspect"))
    listed = blocklist.urls.withColumn("listed", lit(True))
    verified = salted_left_join(
        candidates, listed, "canonical", ["page_id"], hint="shuffle_hash"
    )

    rule = _match_longest_rule(rules)
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return unlisted.unionByName(verified.fillna({"listed": False})).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], blocklist_verdict).alias("verdict"),
        "canonical",
        "listed",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _bloom_bit_mask(word: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftrightunsigned(bits, {6 * word}) & 63))")


def _decode_unreserved(component: Column) -> Column:
    """Percent-decode only unreserved characters, by escaping the rest before ``url_decode``."""
    escaped = regexp_replace(component, f"%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))
