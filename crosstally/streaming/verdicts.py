"""Streaming item reconciliation, updated incrementally as postings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from crosstally.operators.items import DIRECTED_ITEM_KEY, ITEM_KEY, judge_items
from crosstally.operators.joins import semi_join, drop_null_keys, join_lookup
from crosstally.operators.ledger import get_item_postings
from crosstally.operators.skew import HotKeys
from crosstally.plans.inputs import ITEM_TABLES, build_item_reconciliation
from crosstally.sources.extract import Extract
from crosstally.sources.files import Location
from crosstally.sources.publish import Publication
from crosstally.sources.scratch import resolve_output_folder
from crosstally.streaming.live import (
    IncrementalTable,
    live_table,
    create_result_table,
    run_stream,
)

_VERDICT_SCHEMA = (
    "direction STRING, doc_key STRING, item_no INT, verdict INT, row_count BIGINT"
)


def stream_item_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Reconcile continuously, updating each item's verdict as its ledger postings arrive.

    Each micro-batch recomputes only the affected items. Lines and logged postings carry their
    document's month, so reads are pruned to the affected months. The documents are snapshotted on
    the first run; if they change, the job needs a new ``output``.
    """
    extract = Extract(spark, data_dir)
    folder = resolve_output_folder(spark, output) / "item_verdicts"
    snapshot = _snapshot_documents(extract, folder)
    lines_df = snapshot.read("lines")
    months_df = snapshot.read("months")
    stream_df = drop_null_keys(
        get_item_postings(extract.stream("stock_ledger")), ITEM_KEY
    ).drop("record_id")
    postings_table = IncrementalTable(
        folder / "postings", _with_month(stream_df, months_df).schema
    )

    verdicts_table = create_result_table(
        folder, StructType.fromDDL(_VERDICT_SCHEMA), DIRECTED_ITEM_KEY
    )
    if verdicts_table.is_new():
        initial_hot_keys = HotKeys.probe("doc_key", lines_df)
        verdicts_table.write(
            0,
            initial_hot_keys.run(
                judge_items, ITEM_KEY, lines_df, postings_table.read()
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        postings_table.write(batch_id, _with_month(batch_df, months_df))
        changes_df = postings_table.changes(batch_id)
        month_filter = col("month").isin(
            changes_df.agg(collect_set("month")).first()[0]
        )
        candidate_dfs = (
            lines_df.filter(month_filter),
            postings_table.read(month_filter),
        )
        affected_dfs = (semi_join(df, changes_df, ITEM_KEY) for df in candidate_dfs)
        hot_keys = HotKeys.probe("doc_key", *candidate_dfs)
        verdicts_table.write(
            batch_id, hot_keys.run(judge_items, ITEM_KEY, *affected_dfs)
        )

    run_stream(stream_df, folder, process_batch, every)
    return live_table(spark, folder.path)


def _snapshot_documents(extract: Extract, folder: Location) -> Publication:
    fingerprints = extract.verify(
        *(table for table in ITEM_TABLES if table != "stock_ledger")
    )
    snapshot = Publication(folder, "documents", fingerprints)
    if not snapshot.is_published():
        lines_df = build_item_reconciliation(extract).lines
        month = expr(
            "ifnull(min(year(stock_date) * 100 + month(stock_date)), 0) AS month"
        )
        with snapshot.draft() as draft:
            months_df = draft.write("months", lines_df.groupBy("doc_key").agg(month))
            rebalanced_df = _with_month(lines_df, months_df).hint("rebalance", "month")
            draft.write("lines", rebalanced_df, partition_by=["month"])
    return snapshot


def _with_month(rows: DataFrame, months_df: DataFrame) -> DataFrame:
    return join_lookup(rows, months_df, ["doc_key"], "inner")
