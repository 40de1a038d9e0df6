from datetime import date, datetime
from decimal import Decimal

import pytest

from crosstally.functions import branches, dates, text
from crosstally.functions.logic import map_codes
from tests.support import records


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each input in the string column ``value``."""

    def assert_results(expression, cases: dict) -> None:
        input_df = spark.createDataFrame([(value,) for value in cases], "value STRING")
        rows = records(input_df.withColumn("result", expression))
        assert {row["value"]: row["result"] for row in rows} == cases

    return assert_results


def test_equality_ignores_case_and_trailing_spaces_only(check):
    cases = {
        "AÇÃO  ": True,
        "ação": True,
        "acao": False,
        " ação": False,
        "ação\t": False,
        None: None,
    }
    check(text.text_equals("value", "Ação "), cases)
    check(
        text.text_equals("value", "0102"),
        {"0102  ": True, "01020": False, "102": False, None: None},
    )


def test_wildcards_in_parameters_are_matched_literally(check):
    check(text.contains("value", "a%'b"), {"xA%'By": True, "axx'b": False})
    check(text.text_equals("value", "1_"), {"1_": True, "12": False})


def test_null_is_neither_blank_nor_filled(check):
    check(
        text.is_blank("value"),
        {"": True, "  ": True, "\t": False, "\n": False, None: None},
    )
    check(text.is_filled("value"), {"": False, "0": True, None: None})


def test_integer_parsing(check):
    valid_cases = {
        "0003": 3,
        " 12 ": 12,
        "+4": 4,
        "-4": -4,
        "": 0,
        "  ": 0,
        "2147483647": 2147483647,
    }
    invalid_cases = dict.fromkeys(
        ["2147483648", "1A", "1.0", "1 2", "1\n", "\t1", "١", "-", None]
    )
    check(text.parse_int_or_zero("value"), valid_cases | invalid_cases)


def test_date_parsing(check):
    invalid_cases = dict.fromkeys(
        ["20230229", "2023021", "2023-2-1", " 20230201", "20230201\n", None]
    )
    check(
        dates.parse_date("value"),
        {"20240229 ": date(2024, 2, 29), "  ": None} | invalid_cases,
    )
    check(
        dates.parse_date_or_default("value"), {"  ": date(1900, 1, 1)} | invalid_cases
    )


def test_date_ranges_use_lexicographic_order(check):
    in_range = dict.fromkeys(["20230801", "20230831  ", "2023081", "2023080x"], True)
    out_of_range = dict.fromkeys(
        ["20230731", "20230832", "202308311", "202308", ""], False
    )
    check(
        dates.date_string_between("value", date(2023, 8, 1), date(2023, 8, 31)),
        in_range | out_of_range,
    )


def test_timestamps_ignore_session_timezone_dst_gap(check):
    invalid_cases = dict.fromkeys(["9:05", "24:00", "12:60", "02:30:00", "", None])
    cases = {"02:30 ": datetime(2023, 3, 12, 2, 30)} | invalid_cases
    check(dates.parse_timestamp("'20230312'", "value"), cases)
    start = datetime(2023, 3, 12, 1)
    end = datetime(2023, 3, 12, 4, 0, 0, 500000)
    check(
        dates.seconds_between(
            dates.timestamp_literal(start), dates.timestamp_literal(end)
        ),
        {"": Decimal("10800.5")},
    )


def test_branch_codes_are_matched_by_numeric_value(check):
    check(
        branches.plant_branch("value"),
        {" 0220 ": "220", "103": "220", "730": None, "+220": None},
    )
    check(
        branches.erp_branch("value"),
        {"0220": "0103", "103": "103", "n/d ": "n/d ", None: None},
    )
    check(
        branches.branch_label("value"),
        {"210": "0102 - NORTE", "0105": "0105 - OESTE", "": ""},
    )


def test_find_branch_resolves_and_validates_codes():
    assert {branches.find_branch(code).plant for code in ("0103", "103", "220")} == {
        "220"
    }
    assert branches.find_branch("999") is None
    with pytest.raises(ValueError, match="number"):
        branches.find_branch("abc")


def test_map_codes_preserves_quotes_and_backslashes(check):
    check(
        map_codes("value", {"it's": "a\\b", "x": "'"}),
        {"it's": "a\\b", "x": "'", "y": None},
    )
