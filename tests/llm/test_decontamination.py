import pytest

from crosstally.llm.decontamination import contamination_report, find_leaks
from crosstally.llm.templates import NAME, NUMBER, UNIT, WORD, Canonicaliser
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    with_conflicting_columns,
)
from tests.support import count_rows_by_value, records

# Synthetic test questions.
QUESTION_TEMPLATE = "{} walks {} to the shop and {} back. How much farther does {} walk than {} on the way?"
QUESTION = QUESTION_TEMPLATE.format("Ann", "3 km", "5 km", "Ann", "Bob")
SHORT_QUESTION = "what colour is a ripe lemon"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, SHORT_QUESTION),
    (4, None),
    (5, "long text"),
]
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

PADDING = "\U0001f404 other words " * 20_000
TEXTS = {
    "verbatim": PADDING + QUESTION,
    "shouted": QUESTION.upper().replace(" ", " \n"),
    "new values": QUESTION_TEMPLATE.format(
        "Mary Lee", "1,200.5 miles", "twenty-one miles", "Mary Lee", "Tom"
    ),
    "two variants": QUESTION
    + " "
    + QUESTION_TEMPLATE.format("Eve", "1 m", "2 m", "Eve", "Ann"),
    "excerpt": QUESTION.removeprefix("Ann walks 3 km to the shop"),
    "short item": f"So {SHORT_QUESTION}?",
    "inconsistent": QUESTION_TEMPLATE.format("Mary", "3 km", "3 hours", "Tom", "Tom"),
    "shared phrase": "she went to the shop and 5 km back. How odd",
}
DOC_IDS = {name: doc_id for doc_id, name in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def report(spark) -> list[dict]:
    edge_case_rows = [
        (0, TEXTS["verbatim"]),
        (None, QUESTION),
        *((-1, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, [*enumerate(TEXTS.values()), *edge_case_rows])
    benchmark_df = with_conflicting_columns(
        make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    return records(contamination_report(docs_df, find_leaks(docs_df, benchmark_df)))


def verdict(report: list[dict], name: str) -> dict:
    return next(row for row in report if row["doc_id"] == DOC_IDS[name])


def test_placeholders_are_typed():
    without_names, with_names, _ = Canonicaliser.of().templates(
        ["Ann Lee pays $1,000 for two kg a day"]
    )
    assert with_names.kind.tolist() == [
        NAME,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        WORD,
    ]
    assert without_names.kind.tolist() == [WORD, WORD, *with_names.kind[1:]]


def test_flags_only_contaminated_documents(report):
    clean_docs = {name for name in TEXTS if not verdict(report, name)["contaminated"]}
    assert clean_docs == {"inconsistent", "shared phrase"}


def test_reports_leak_offsets_and_metrics(report):
    verbatim = verdict(report, "verbatim")
    variant = verdict(report, "new values")
    assert TEXTS["verbatim"][
        verbatim["start"] : verbatim["end"]
    ] == QUESTION.removesuffix("?")
    assert (verbatim["n_items"], verbatim["coverage"], verbatim["changed_slots"]) == (
        1,
        1,
        0,
    )
    assert (variant["coverage"], variant["changed_slots"]) == (1, 7)


def test_ties_are_broken_by_smallest_item_id(report):
    row = verdict(report, "short item")
    assert (row["n_items"], row["item_id"]) == (2, 2)


def test_edge_case_rows_are_reported_once_each(report):
    assert len(report) == len(TEXTS) + 2 + len(EDGE_CASE_TEXTS)
    assert not any(row["contaminated"] for row in report if row["doc_id"] in (None, -1))


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, rows, items):
    assert not count_rows_by_value(
        find_leaks(documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA))
    )


def collect_leaks(spark, texts: list[str], items: list[str]) -> dict[tuple, dict]:
    benchmark_df = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    leaks = records(find_leaks(documents(spark, enumerate(texts)), benchmark_df))
    return {(row["doc_id"], row["item_id"]): row for row in leaks}


def test_mostly_numeric_items_are_matched_by_value(spark):
    # Synthetic test questions and documents.
    items = [
        "Find the median of 12, 15, 18, 22, 27, 31, 40, 44, 52, 60",
        "What is 12 + 35 * 7 - 4 + 18 * 3",
        "17 + 4.5 * 96 + 1,200 * 8",
        "Add 3 kg, 250 g, 7 lb, 12 oz, 9 kg and 40 g",
    ]
    unrelated = [
        "Scores: 11, 14, 19, 23, 28, 32, 41, 45, 53, 61, 70, 72, 85, 99",
        "What is 13 + 36 * 8 - 5 + 19 * 2",
    ]
    texts = [*(f"Try this: {item.upper()}? Good luck." for item in items), *unrelated]
    leaks = collect_leaks(spark, texts, items)
    assert set(leaks) == {(n, n) for n in range(len(items))}
    for (n, _), leak in leaks.items():
        assert (leak["coverage"], leak["changed_slots"]) == (1, 0)
        assert texts[n][leak["start"] : leak["end"]] == items[n].upper()


def test_scripts_without_spaces_are_matched_by_character(spark):
    # Synthetic test questions and documents.
    items = [
        "小明有五个苹果，他给了妹妹两个，请问他还剩下多少个苹果",
        "江戸時代の農業と商業の発展について次のうち正しいものはどれですか",
        "เมืองหลวงของประเทศไทยมีชื่อว่าอะไร",
        "中国的首都是哪里",
    ]
    variant = items[0].replace("五", "九")
    stock_phrase = "猫の飼い方として次のうち正しいものはどれですか"
    texts = [*(f"请回答{item}谢谢" for item in items), variant, stock_phrase]
    leaks = collect_leaks(spark, texts, items)
    assert set(leaks) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)}
    assert (leaks[4, 0]["coverage"], leaks[4, 0]["changed_slots"]) == (1, 1)
    for n, item in enumerate(items):
        assert texts[n][leaks[n, n]["start"] : leaks[n, n]["end"]] == item


def test_short_items_require_full_literal_match(spark):
    # Synthetic test questions and documents.
    items = [
        "Who wrote Hamlet?",
        "What is 12 + 35?",
        "Define photosynthesis",
        "Why?",
        "ありがとう",
    ]
    item_ids_by_text = {
        "Quiz: WHO wrote\nHamlet? Nobody knew.": {0},
        "Who wrote Faust? What is 12 + 36?": set(),
        "So what is 12+35, and can you define photosynthesis?": {1, 2},
        "why": {3},
        "Why not say ありがとう more often?": set(),
        "ありがとう。": {4},
    }
    expected = {
        (n, item_id)
        for n, item_ids in enumerate(item_ids_by_text.values())
        for item_id in item_ids
    }
    assert (
        set(collect_leaks(spark, list(item_ids_by_text), [*items, "", "?"])) == expected
    )
