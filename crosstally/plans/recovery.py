"""End-to-end recovery: remove blockers, resend slaughter documents, repair items, reconcile again.

Each stage publishes the tables it modifies, and the next stage reads those instead of the
originals. An interrupted run can be restarted and skips the stages already published.
"""

from datetime import datetime
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from crosstally.codes import EXTRACT_TIME
from crosstally.operators.items import ItemReconciliation
from crosstally.operators.joins import join_lookup
from crosstally.operators.ledger import get_item_postings
from crosstally.operators.prechecks import MovementCheck, OrderCheck
from crosstally.operators.queue import QueueCancel
from crosstally.plans.backfill import (
    BackfillScope,
    get_backfilled_events,
    run_pending_batches,
    open_backfill,
)
from crosstally.plans.corrections import (
    EXTRACT_DAY_CANCEL,
    BulkCorrections,
    corrections_journal,
)
from crosstally.plans.execution import (
    INTEGRATE_EVERYTHING,
    publish_delivery,
    publish_repair,
    plan_requested_repair,
)
from crosstally.plans.inputs import (
    ERP_TABLES,
    ITEM_TABLES,
    RESEND_TABLES,
    build_item_reconciliation,
    build_pair_reconciliation,
)
from crosstally.sources.extract import Extract
from crosstally.sources.parallel import run_in_parallel
from crosstally.sources.publish import Publication
from crosstally.sources.scratch import materialize, resolve_output_folder

_FLOW = ("flow", "doc_key")
_STATES = ("failed_before", "failed_after_cleanup", "fails_now")
_CHANGES = ("reversed_records", "added_movements")


def integration_recovery(
    spark: SparkSession,
    data_dir: str,
    cancel: QueueCancel = EXTRACT_DAY_CANCEL,
    at: datetime = EXTRACT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Recover all branches and report each failing document's status by stage and the changes made.

    The final orders and queue are in ``<output>/delivery``, the ledger in ``<output>/repair``.
    """
    original = Extract(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    run_signature = (cancel, original.verify(*ITEM_TABLES, *RESEND_TABLES, *ERP_TABLES))
    delivery, repair, report = (
        Publication(folder, name, run_signature)
        for name in ("delivery", "repair", "recovery")
    )

    cleanup = BulkCorrections(cancel, MovementCheck(), OrderCheck())
    corrections_journal(spark, data_dir, cleanup, folder.path)
    cleaned = original.after((folder / "corrections").path)

    if not delivery.is_published():
        outbox = open_backfill(folder)
        run_pending_batches(cleaned, BackfillScope(at=at), outbox)
        publish_delivery(cleaned, get_backfilled_events(outbox), delivery, at)
    delivered = cleaned.after(delivery.folder.path)

    if not repair.is_published():
        publish_repair(
            delivered,
            plan_requested_repair(delivered, INTEGRATE_EVERYTHING),
            repair,
            at,
        )
    repaired = delivered.after(repair.folder.path)

    if not report.is_published():
        outcomes_df = repair.read("outcomes")
        removed_df = cleanup.movements.correction().preview(
            original.table("stock_ledger")
        )
        ledger_dfs = (extract.table("stock_ledger") for extract in (cleaned, repaired))
        tasks = [
            partial(
                build_pair_reconciliation(original).divergent_over_time,
                removed_df,
                *ledger_dfs
            ),
            partial(
                _get_prior_item_failures,
                original,
                cleaned,
                delivered,
                removed_df,
                outcomes_df,
            ),
            partial(_get_failing_documents, build_item_reconciliation(repaired)),
        ]
        pair_failure_dfs, prior_item_failure_dfs, current_item_failures_df = (
            run_in_parallel(spark, call, tasks)
        )
        failures_df = _flag_failures_by_state(
            pair=pair_failure_dfs,
            item=[*prior_item_failure_dfs, current_item_failures_df],
        )
        changes_df = _summarize_changes(delivery.read("receipts"), outcomes_df)
        documents_df = failures_df.join(changes_df, list(_FLOW), "left")
        report.ensure(documents=documents_df.fillna(0, _CHANGES))
    return report.read("documents")


def _get_prior_item_failures(
    given: Extract,
    cleaned: Extract,
    delivered: Extract,
    removed: DataFrame,
    outcomes: DataFrame,
) -> list[DataFrame]:
    """Return the documents with failing items before and after the cleanup, in that order.

    The repair ``outcomes`` list every item that failed after delivery. Delivery never adds item
    postings, so an unchanged posting count means the same items failed after the cleanup. Only
    documents with a posting in ``removed`` (the movements the cleanup deleted) can have had a
    different verdict before the cleanup, so only those are reconciled against the original extract.
    """
    posting_counts = {
        get_item_postings(extract.table("stock_ledger")).count()
        for extract in (cleaned, delivered)
    }
    if len(posting_counts) == 1:
        post_cleanup_df = materialize(outcomes.select("doc_key").distinct())
    else:
        post_cleanup_df = _get_failing_documents(build_item_reconciliation(cleaned))
    affected_keys_df = materialize(
        get_item_postings(removed).select("doc_key").distinct()
    )
    affected_failures_df = _get_failing_documents(
        build_item_reconciliation(given).of_documents(affected_keys_df)
    )
    return [
        join_lookup(post_cleanup_df, affected_keys_df, ["doc_key"], "left_anti").union(
            affected_failures_df
        ),
        post_cleanup_df,
    ]


def _get_failing_documents(reconciliation: ItemReconciliation) -> DataFrame:
    return materialize(reconciliation.failing().select("doc_key").distinct())


def _flag_failures_by_state(**failures_by_flow: list[DataFrame]) -> DataFrame:
    """Return one row per flow and failing document, with a boolean flag for each of ``_STATES``."""
    labeled_dfs = (
        documents_df.select(
            lit(flow).alias("flow"), "doc_key", lit(state).alias("state")
        )
        for flow, failure_dfs in failures_by_flow.items()
        for state, documents_df in zip(_STATES, failure_dfs, strict=True)
    )
    flag_cols = (bool_or(col("state") == state).alias(state) for state in _STATES)
    return reduce(DataFrame.union, labeled_dfs).groupBy(*_FLOW).agg(*flag_cols)


def _summarize_changes(receipts: DataFrame, outcomes: DataFrame) -> DataFrame:
    pair_changes_df = receipts.selectExpr(
        "'pair'", "doc_key", "reversed_movements", "posted_movements"
    )
    item_changes_df = outcomes.groupBy(lit("item"), "doc_key").agg(
        F.sum("reversed_movements"), count("posted_id")
    )
    return pair_changes_df.union(item_changes_df).toDF(*_FLOW, *_CHANGES)
