"""DuckDB SQL implementation of the nightly manifest."""

from crosstally.plans import items_sql, pairs_sql, prechecks_sql, queue_sql

STAGES = {
    "queue_backlog": queue_sql.QUEUE_BACKLOG,
    "check_movements_any_note": prechecks_sql.CHECK_MOVEMENTS_ANY_NOTE,
    "check_orders_any_date": prechecks_sql.CHECK_ORDERS_ANY_DATE,
    "reconcile_pairs": pairs_sql.RECONCILE_PAIRS,
    "divergent_documents": pairs_sql.DIVERGENT_DOCUMENTS,
    "reconcile_items_out": items_sql.RECONCILE_ITEMS_OUT,
    "reconcile_items_in": items_sql.RECONCILE_ITEMS_IN,
    "failing_items": items_sql.FAILING_ITEMS,
}

NIGHTLY_RECONCILIATION = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count FROM ({query})"
    for stage, query in STAGES.items()
)
