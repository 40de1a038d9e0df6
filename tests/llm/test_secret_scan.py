import random
import re
from collections import Counter

from crosstally.llm.secret_scan import DETECTORS, SECRET, find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, uses_python_udf
from tests.support import count_rows_by_value

# All credentials here are fake test values.
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
TEXT_FRAGMENTS = [
    FAKE_AWS_ACCESS_KEY,
    "AKIASHORT",
    "0123456789abcdef",
    "0123456789abcde",
    'Token = "0123456789abcdef00"',
    "token=token",
    " = notARealValue1",
    "password: hunter",
    "Ab1" * 12,
    "user=ann",
    "db://ann:pw@example.com/x",
    "host: example.net",
    "192.0.2.1:80",
    "\n\n",
    "\n[next]\n",
    "\U0001f404" * 9,
    " " * 15,
]


def find_section_header_line(text: str, offset: int) -> int | None:
    """Return the header line number of the INI section containing the offset, or None."""
    header_line = None
    lines = [line.strip() for line in text.split("\n")]
    for line_number, line in enumerate(lines[: text.count("\n", 0, offset) + 1]):
        setting_match = re.match(r"[^\s:=]+ *([:=]|$)|[\w. -]+=", line, re.ASCII)
        if line == "[next]":
            header_line = line_number
        elif line and not lines[line_number - 1] and not setting_match:
            header_line = None
    return header_line


def brute_force_scan(text: str, max_distance: int) -> list[tuple]:
    boundaries = [match.start() for match in re.finditer(r"\n(?= *\n|\[next]\n)", text)]
    candidates = [
        (
            detector,
            *match.span(detector.group),
            sum(pos < match.start() for pos in boundaries),
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.check, match[detector.group], re.ASCII)
    ]
    findings = []
    for detector, start, end, scope in candidates:
        section = find_section_header_line(text, start)
        linked = any(
            (other.role == SECRET) != (detector.role == SECRET)
            and (
                (
                    other_scope == scope
                    and max(other_start - end, start - other_end) <= max_distance
                )
                or (
                    section is not None
                    and find_section_header_line(text, other_start) == section
                )
            )
            for other, other_start, other_end, other_scope in candidates
        )
        if linked or not detector.weak:
            findings.append((detector.kind, start, end, linked))
    return findings


def test_findings_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        rng.choice(["", " "]).join(rng.choices(TEXT_FRAGMENTS, k=8)) for _ in range(300)
    ]
    findings_df = find_secrets(documents(spark, enumerate(texts)), reach=20)
    expected = Counter(
        (n, *finding)
        for n, text in enumerate(texts)
        for finding in brute_force_scan(text, 20)
    )
    assert (
        count_rows_by_value(findings_df, "doc_id", "kind", "start", "end", "linked")
        == expected
    )
    assert not uses_python_udf(findings_df)


def test_weak_matches_require_complementary_match_in_scope(spark):
    expected_kinds = {
        "user=ann password=hunter": {"user", "short_password"},
        "user=ann\n\npassword=hunter": set(),
        "user=ann" + " " * 257 + "password=hunter": set(),
        "user=ann host=example.net": set(),
        f"{FAKE_AWS_ACCESS_KEY} {'Ab1' * 12}": {"access", "opaque"},
        "secret='exactly12chr'": {"assign"},
        "token=token = consumed_by_the_short_match": set(),
    }
    actual = count_rows_by_value(
        find_secrets(documents(spark, enumerate(expected_kinds))), "doc_id", "kind"
    )
    assert set(actual) == {
        (n, kind) for n, kinds in enumerate(expected_kinds.values()) for kind in kinds
    }


def test_assignment_reports_only_value_span(spark):
    findings_df = find_secrets(
        documents(spark, [(1, 'é API_KEY = "0123456789abcdef"')])
    )
    assert set(count_rows_by_value(findings_df, "kind", "start", "end")) == {
        ("assign", 13, 29),
        ("hex", 13, 29),
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, FAKE_AWS_ACCESS_KEY),
        (1, FAKE_AWS_ACCESS_KEY),
        (None, FAKE_AWS_ACCESS_KEY),
        (None, f"a {FAKE_AWS_ACCESS_KEY}"),
    ]
    rows += [
        (2, "0123456789abcdef user=ann " * 5000),
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    findings_df = find_secrets(documents(spark, rows))
    assert count_rows_by_value(findings_df, "doc_id") == {
        (1,): 1,
        (None,): 2,
        (2,): 10_000,
    }
    assert find_secrets(documents(spark, [])).isEmpty()


def test_links_matches_within_same_ini_section(spark):
    # Synthetic configuration files.
    access_line = f"aws_access_key_id = {FAKE_AWS_ACCESS_KEY}\n"
    secret_line = f"aws_secret_access_key = {'Ab1c' * 10}\n"
    comment = "# a long remark\n" * 200
    cases = {
        f"[default]\n{access_line}{comment}{secret_line}": True,
        f"Some words.\n[default]\n{secret_line}{comment}{access_line}": True,
        f"[default]\n{access_line}\n\n{comment}\n{secret_line}": True,
        f"\ufeff[default] ; main\n\n{access_line}{comment}\n{secret_line}".replace(
            "\n", "\r\n"
        ): True,
        f"[default]\n{access_line}{comment}[other]\n{secret_line}": False,
        f"[default]\n{access_line}\nHere the prose goes on.\n{secret_line}": False,
        f"{access_line}{comment}[default]\n{secret_line}": False,
    }
    actual = count_rows_by_value(
        find_secrets(documents(spark, enumerate(cases))), "doc_id", "kind", "linked"
    )
    expected = Counter(
        (n, "access", is_linked) for n, is_linked in enumerate(cases.values())
    )
    expected.update(
        (n, "opaque", True) for n, is_linked in enumerate(cases.values()) if is_linked
    )
    assert actual == expected
