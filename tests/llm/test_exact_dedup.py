from crosstally.llm.exact_dedup import DigestIndex
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, uses_python_udf
from tests.support import count_rows_by_value

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_handles_whitespace_nulls_and_duplicate_rows(spark, output):
    rows = [
        (3, "a b"),
        (2, "a\t\n\v b"),
        (4, "a b "),
        (5, "a\xa0b"),
        (6, ""),
        (7, None),
        (7, None),
    ]
    rows += [(None, "a\fb"), (None, "c")]
    result_df = DigestIndex(spark, output).add(documents(spark, rows))
    assert count_rows_by_value(result_df, *RESULT_COLUMNS) == {
        (2, 2, 3, True): 1,
        (3, 2, 3, False): 1,
        (None, 2, 3, False): 1,
        (4, 4, 1, True): 1,
        (5, 5, 1, True): 1,
        (6, 6, 3, True): 1,
        (7, 6, 3, False): 2,
        (None, None, 1, True): 1,
    }
    assert not uses_python_udf(result_df)


def test_index_survives_dropped_catalog_table_and_add_is_idempotent(spark, output):
    DigestIndex(spark, output, buckets=3).add(documents(spark, [(5, "old")]))
    for table in spark.catalog.listTables(pattern="digests_*"):
        spark.sql(f"DROP TABLE {table.name}")
    index = DigestIndex(spark, output, buckets=9)
    for _ in range(2):
        result_df = index.add(documents(spark, [(1, "old"), (2, "new")]))
        assert set(count_rows_by_value(result_df, *RESULT_COLUMNS)) == {
            (1, 5, 1, False),
            (2, 2, 1, True),
        }
    assert index.add(documents(spark, [])).isEmpty()
    assert (index.buckets, index.entries().count()) == (3, 2)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, output, capsys):
    index = DigestIndex(spark, output, buckets=3)
    index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_keep_new_removes_duplicates_and_preserves_all_columns(spark, output):
    unique_rows = [*enumerate(EDGE_CASE_TEXTS[1:]), (None, "no id"), (0, "same id")]
    deduplicated_df = DigestIndex(spark, output).keep_new(
        documents(spark, [*unique_rows, *unique_rows, (9, None)])
    )
    assert count_rows_by_value(deduplicated_df) == count_rows_by_value(
        documents(spark, unique_rows)
    )
