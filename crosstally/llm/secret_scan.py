"""Detect credentials in text and link their components, using only DataFrame operations.

A credential consists of an identifier, a secret and the endpoint that accepts them. Strong matches
are reported on their own. Weak matches, such as a user name, a short password or an address, are
reported only if a complementary match appears anywhere in the same INI section, or nearby in the
same scope. A scope ends at a blank line or a section header. A section runs from its header to the
next header, or to a paragraph that starts with neither a setting nor a comment.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    floor,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crosstally.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A detection rule that finds the leftmost, non-overlapping matches of ``pattern``.

    Matches must not be empty. The value is taken from capture ``group``, which must end where the
    match ends, and is accepted if ``check`` matches within it. Both ``pattern`` and ``check`` are
    Java regular expressions.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    check: str = ""
    weak: bool = False


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    """Build a regex for assignments such as ``name = value``, capturing the value as group 1."""
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


_PASSWORD_PATTERN = _assignment_pattern(
    "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
)
_USER_PATTERN = _assignment_pattern(
    "(?<![a-z])(?:user_?name|user|login|account|client_?id)", r"[\w.@+-]{2,}"
)
_HOST_PATTERN = _assignment_pattern("(?<![a-z])(?:host|server|endpoint)", r"[\w.-]{3,}")
_BASE64_PATTERN = "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}"

STRONG_DETECTORS = (
    Detector("assign", SECRET, _PASSWORD_PATTERN, group=1, check=".{12}"),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, "[0-9a-f]{16,}"),
)
WEAK_DETECTORS = (
    Detector(
        "short_password",
        SECRET,
        _PASSWORD_PATTERN,
        group=1,
        check="^.{4,11}$",
        weak=True,
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]+:[^\s/@]+@", weak=True),
    Detector(
        "opaque",
        SECRET,
        _BASE64_PATTERN,
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    Detector("user", IDENTIFIER, _USER_PATTERN, group=1, weak=True),
    Detector(
        "url", ENDPOINT, r"""(?<![a-z])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", weak=True
    ),
    Detector("host", ENDPOINT, _HOST_PATTERN, group=1, weak=True),
    Detector(
        "address",
        ENDPOINT,
        r"(?<![\d.])\d{1,3}(\.\d{1,3}){3}(:\d{1,5})?(?!\d)",
        weak=True,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_SCOPE_BREAK = Detector("scope_break", None, r"\n(?=[\x20\t\r]*\n|\[[^\]\n]*\]\r?\n)")

_SECTION_HEADER_PATTERN = (
    r"(?<![^\n])[\x20\t\ufeff]*+\[[^\]\n]*+\](?=[\x20\t\r]*+[\n#;])"
)
_INI_LINE_PATTERN = (
    r"[\x20\t\r]*+(?:[\n#;]|[^\s:=]++[\x20\t\r]*+(?:[:=\n]|\z)|[\w.\x20-]++=)"
)
_SECTION_START = Detector("section_start", None, _SECTION_HEADER_PATTERN)
_SECTION_END = Detector(
    "section_end", None, rf"\n(?=[\x20\t\r]*+\n(?!{_INI_LINE_PATTERN}))"
)
_BOUNDARY_DETECTORS = (_SCOPE_BREAK, _SECTION_START, _SECTION_END)


def find_secrets(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 256
) -> DataFrame:
    """Scan documents for credentials and return one row per finding.

    The output columns are ``doc_id``, ``kind``, ``role``, ``start``, ``end``, ``scope``,
    ``linked``, ``match_start`` and ``text_hash``. Offsets are in code points and ``end`` is
    exclusive; the secret itself is not returned. For an assignment, ``start`` is the offset of the
    value and ``match_start`` is the offset of the whole match, including the name.

    A match is linked if a complementary match is in the same INI section, or within ``reach``
    characters in the same scope. A secret complements an identifier or an endpoint, and vice versa.
    Weak matches are reported only if linked.

    Null and empty texts have no findings. Duplicate rows are reported once. Rows with a shared or
    null id are scanned separately and distinguished by ``text_hash``, the ``xxhash64`` of the text.
    Texts are scanned in full, other columns are ignored, and empty input returns no rows.
    """
    matches = materialize(_parts(documents, detectors))
    # Bin the range join so each match is compared with a bounded number of others in any text.
    bin_width = reach + 1
    partners = (
        _explode_to_bins(matches, col("start") - reach, col("end") + reach, bin_width)
        .groupBy("source", "scope", "cell", (~col("is_secret")).alias("is_secret"))
        .agg(collect_list(struct("start", "end")).alias("partners"))
    )
    has_nearby_partner = exists(
        "partners",
        lambda partner: (partner["start"] <= col("end") + reach)
        & (partner["end"] >= col("start") - reach),
    )
    finding_cols = ("kind", "role", "start", "end", "scope")
    # Force a sort-merge join: size on disk is a poor estimate of the memory a broadcast would need.
    return (
        _explode_to_bins(matches, col("start"), col("end"), bin_width)
        .join(partners.hint("merge"), ["source", "scope", "cell", "is_secret"], "left")
        .groupBy("source", *finding_cols, "match_start", "weak")
        .agg(
            coalesce(bool_or(col("paired") | has_nearby_partner), lit(False)).alias(
                "linked"
            )
        )
        .filter("linked OR NOT weak")
        .select(
            "source.doc_id", *finding_cols, "linked", "match_start", "source.text_hash"
        )
    )


def _parts(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every accepted match with its offsets and scope number.

    ``paired`` is true if the match's INI section contains both a secret and a non-secret match.
    """
    text = col("text")
    # Prefilter: a text with neither a secret nor a strong match cannot produce a finding.
    prefilter_patterns = dict.fromkeys(
        d.pattern for d in detectors if d.role == SECRET or not d.weak
    )
    candidates = documents.filter(
        reduce(or_, map(text.rlike, prefilter_patterns), lit(False))
    )
    matches = candidates.select(
        struct("doc_id", xxhash64(text).alias("text_hash")).alias("source"),
        inline(
            concat(
                *(_extract_matches(text, d) for d in (*detectors, *_BOUNDARY_DETECTORS))
            )
        ),
    )
    kind_window = Window.partitionBy("source", "kind").orderBy("ordinal")
    text_window = Window.partitionBy("source").orderBy("start")
    kind = col("kind")
    # A section is identified by its start offset. Text outside any section gets -1 or null.
    section_marker = when(kind == _SECTION_START.kind, col("start")).when(
        kind == _SECTION_END.kind, -1
    )
    section_window = Window.partitionBy("source", "section")
    has_both_roles = F.min("is_secret").over(section_window) != F.max("is_secret").over(
        section_window
    )
    return (
        matches.distinct()
        .repartition("source")
        .withColumn("end", F.sum("advance").over(kind_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("scope", count_if(kind == _SCOPE_BREAK.kind).over(text_window))
        .withColumn("section", last(section_marker, ignorenulls=True).over(text_window))
        .filter("accepted AND role IS NOT NULL")
        .withColumn("is_secret", col("role") == SECRET)
        .withColumn("paired", (col("section") >= 0) & has_both_roles)
        .drop("ordinal", "advance", "length", "match_length", "accepted", "section")
    )


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Return the detector's matches as an array of structs.

    ``advance`` is the distance from the end of the previous match to the end of this one, so its
    cumulative sum gives the end offsets.
    """

    def to_match_struct(segment: Column, ordinal: Column) -> Column:
        value = regexp_extract(segment["found"], detector.pattern, detector.group)
        value = value if detector.group else segment["found"]
        return struct(
            lit(detector.kind).alias("kind"),
            lit(detector.role).cast("string").alias("role"),
            lit(detector.weak).alias("weak"),
            ordinal.alias("ordinal"),
            (length(segment["gap"]) + length(segment["found"])).alias("advance"),
            length(value).alias("length"),
            length(segment["found"]).alias("match_length"),
            value.rlike(detector.check).alias("accepted"),
        )

    matches = regexp_extract_all(text, lit(detector.pattern), 0).alias("found")
    segments = arrays_zip(matches, split(text, detector.pattern).alias("gap"))
    return transform(
        F.filter(segments, lambda segment: segment["found"].isNotNull()),
        to_match_struct,
    )


def _explode_to_bins(
    matches: DataFrame, start: Column, end: Column, bin_width: int
) -> DataFrame:
    """Explode each match into one row per bin (``cell``) from ``start`` to ``end`` inclusive."""
    bins = sequence(floor(start / bin_width), floor(end / bin_width))
    return matches.withColumn("cell", explode(bins))
