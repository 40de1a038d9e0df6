"""Test that skew-handling operators match plain Spark and query plans have the expected shape."""

import random
import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from crosstally.catalog import JOBS
from crosstally.operators import joins, ordering
from crosstally.operators.joins import HOT_KEY_ROWS_CONF
from crosstally.operators.skew import TASK_ROWS_CONF, HotKeys
from crosstally.plans.inputs import build_item_reconciliation, build_pair_reconciliation
from crosstally.plans.resend import PEAK_DAY
from crosstally.sources.extract import Extract
from tests.support import (
    MASTER_DATA,
    assert_same_rows,
    count_rows_by_value,
    make_header,
    line,
    movement,
    run_duckdb_query,
    get_reference_sql,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def lopsided(spark) -> DataFrame:
    rng = random.Random(1)
    keys = [
        rng.choice([0, 0, 0, None, rng.randrange(-200_000, 200_000)])
        for _ in range(300)
    ]
    return spark.createDataFrame(list(enumerate(keys)), "id INT, key INT")


def test_salted_left_join_matches_plain_left_join(lopsided):
    left_df = lopsided.filter("id < 40")
    right_df = lopsided.filter("id > 20").toDF("partner", "key")
    expected_df = left_df.join(right_df, "key", "left").select("id", "key", "partner")
    assert_same_rows(joins.salted_left_join(left_df, right_df, ["key"]), expected_df)


def test_running_total_and_rank_match_window_functions(lopsided, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_window = Window.partitionBy("key").orderBy(desc("id"))
    assert_same_rows(
        ordering.with_running_total(
            lopsided, "total", col("id"), [desc("id")], ["key"]
        ),
        lopsided.withColumn("total", F.sum("id").over(key_window)),
    )
    assert_same_rows(
        ordering.with_rank(lopsided, "rank", "key"),
        lopsided.withColumn("rank", rank().over(Window.orderBy("key")).cast("bigint")),
    )


def test_tied_rows_get_unique_row_numbers_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tied_df = spark.range(400, numPartitions=8).selectExpr("id DIV 400 AS key")
    numbered_df = ordering.with_row_number(tied_df, "n", ["key"])
    assert count_rows_by_value(numbered_df, "n") == {(n,): 1 for n in range(1, 401)}
    assert len(numbered_df.inputFiles()) > 4


def test_group_size_matches_window_count_with_hot_keys(lopsided, configure):
    configure({HOT_KEY_ROWS_CONF: "50"})
    expected_df = lopsided.withColumn(
        "size", count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        joins.with_group_size(lopsided, ["key"], "size", usual=1), expected_df
    )


def test_probe_finds_only_the_hot_key(spark):
    keys_df = spark.range(90_000).selectExpr(
        "decode(id % 3, 0, 'HOT', 1, '', string(id)) AS key"
    )
    anchor_df = spark.sql("SELECT 'HOT' AS key")
    assert list(
        count_rows_by_value(HotKeys.probe("key", anchor_df, keys_df).values)
    ) == [("HOT",)]
    assert (
        HotKeys.probe("key", anchor_df, keys_df.filter("key <> 'HOT'")).values is None
    )


def test_lookup_join_to_aggregate_uses_aqe_skew_join(spark, configure, capsys):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    totals_df = joins.join_lookup(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), F.sum("id")
    )
    assert totals_df.collect()[0][0] == 30_000
    assert "skew=true" in get_query_plan(totals_df, capsys)


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_items_in",
        "reconcile_items_summary",
        "unmapped_products",
        "repair_follow_up",
        "pair_resend_view",
    ],
)
def test_results_are_independent_of_hot_key_threshold(
    spark, messy_data, configure, name
):
    configure({HOT_KEY_ROWS_CONF: "5"})
    assert_same_rows(
        JOBS[name](spark, messy_data),
        run_duckdb_query(get_reference_sql(JOBS[name]), messy_data),
    )


@pytest.mark.parametrize("name", ["unmapped_products", "wrong_product_pairs"])
def test_results_are_independent_of_task_size(spark, messy_data, configure, name):
    configure({HOT_KEY_ROWS_CONF: "20", TASK_ROWS_CONF: "50"})
    assert_same_rows(
        JOBS[name](spark, messy_data),
        run_duckdb_query(get_reference_sql(JOBS[name]), messy_data),
    )


def test_rows_per_task_stay_bounded_as_input_grows(spark, extract, configure, capsys):
    configure({HOT_KEY_ROWS_CONF: "50", TASK_ROWS_CONF: "100"})
    for num_docs in (1_000, 4_000):
        doc_keys = [f"D{n}" for n in range(num_docs)]
        input_dir = extract(
            **MASTER_DATA,
            inbound_headers=[make_header(key) for key in doc_keys],
            inbound_items=[line(key) for key in doc_keys],
            stock_ledger=[movement(n, key) for n, key in enumerate(doc_keys)],
        )
        reconciliation = build_item_reconciliation(Extract(spark, input_dir))
        plan = get_query_plan(reconciliation.product_pairings(), capsys)
        partition_counts = re.findall(
            r"Exchange hashpartitioning\(doc_key[^)]*, (\d+)\)", plan
        )
        assert 3 * num_docs / min(map(int, partition_counts)) <= 100
        assert "BroadcastHashJoin [doc_key" not in plan + get_query_plan(
            reconciliation.lines, capsys
        )


def test_summaries_avoid_join_explosion_when_key_is_hot_on_both_sides(spark, extract):
    num_rows = 30_000
    row_numbers = range(1, num_rows + 1)
    input_dir = extract(
        **MASTER_DATA,
        inbound_headers=[make_header("ITEM"), make_header("LOT", mv_type="T817")],
        inbound_items=[line("ITEM", qty_pri=n) for n in row_numbers]
        + [line("LOT", sub_item=n, qty_pri=n) for n in row_numbers],
        stock_ledger=[movement(n, "ITEM", order_id=str(n), qty=n) for n in row_numbers]
        + [
            movement(-n, "LOT", pair_key="LOT-1", order_id=str(n), qty=n)
            for n in row_numbers
        ],
    )
    mismatch_count = num_rows * (num_rows - 1)
    items_df, pairs_df = (
        JOBS[f"reconcile_{flow}_summary"](spark, input_dir)
        for flow in ("items", "pairs")
    )
    assert set(count_rows_by_value(items_df, "verdict", "row_count")) == {
        (3, mismatch_count),
        (7, num_rows),
    }
    assert set(count_rows_by_value(pairs_df, "verdict", "row_count")) == {
        ("QUANT. COM DIVERGECIA", mismatch_count),
        ("OP M.P <> OP P.A", num_rows),
    }


def test_resend_pushes_branch_filter_down_to_ledger_scan(spark, small_data, capsys):
    PEAK_DAY.narrow(
        build_pair_reconciliation(Extract(spark, small_data))
    ).ledger.explain("formatted")
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(branch,0103\)", capsys.readouterr().out
    )


def test_item_reconciliation_shuffles_the_ledger_once(
    spark, small_data, configure, capsys
):
    configure(NO_BROADCAST_CONF)
    plan = get_query_plan(JOBS["failing_items"](spark, small_data), capsys)
    assert len(re.findall(r"FileScan parquet \[[^]]*item_txt", plan)) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(doc_key#\d+, item_no", plan)) == 2
    )
    assert "observation" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "queue_monitor",
            [
                "StringStartsWith(imported_on,20231027)",
                "StringContains(payload,202310)",
            ],
        ),
    ],
)
def test_selective_filters_are_pushed_down(spark, small_data, capsys, name, pushed):
    JOBS[name](spark, small_data).explain("formatted")
    (filters,) = re.findall(r"PushedFilters: .*", capsys.readouterr().out)
    assert all(predicate in filters for predicate in pushed)
