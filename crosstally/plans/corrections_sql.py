"""DuckDB SQL reference queries for the bulk corrections."""

from crosstally.functions.text_sql import blank, normalize_text
from crosstally.plans.items_sql import item_postings_sql
from crosstally.plans.prechecks_sql import (
    BLOCKING_MOVEMENT,
    CLOSED_ORDER,
    CLOSING_MONTH,
)
from crosstally.plans.queue_sql import FROM_PLANT, DECODED_QUEUE, WAITING

_CANCEL_CONDITION = f"""{FROM_PLANT} AND {WAITING} AND {normalize_text("imported_on")} = '20231027'
    AND {normalize_text("imported_at")} >= '10:19' AND NOT contains(payload, '20231027')"""


def _update_sql(table: str, condition: str, assignments: str) -> str:
    return f"""
    SELECT * FROM {table} WHERE ({condition}) IS NOT TRUE
    UNION ALL
    SELECT * REPLACE ({assignments}) FROM (FROM {table} WHERE {condition})"""


def _change_log_sql(table: str, update_query: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, record_id, '{column}' AS column_name,
           o.{column}::VARCHAR AS old_value, n.{column}::VARCHAR AS new_value
    FROM {table} o JOIN ({update_query}) n USING (record_id)
    WHERE o.{column} IS DISTINCT FROM n.{column}"""


QUEUE_CANCEL_PREVIEW = f"{DECODED_QUEUE} WHERE {_CANCEL_CONDITION}"
QUEUE_CANCEL_APPLY = _update_sql(
    "integration_queue", _CANCEL_CONDITION, "'X' AS status"
)
SOFT_DELETE_APPLY = _update_sql(
    "stock_ledger",
    f"{CLOSING_MONTH} AND {BLOCKING_MOVEMENT}",
    "'*' AS deleted, record_id AS deleted_id",
)
CLEAR_FIELDS_APPLY = _update_sql(
    "production_orders",
    f"{CLOSING_MONTH} AND {CLOSED_ORDER}",
    "'' AS planned_end, '' AS actual_end",
)

CORRECTIONS_JOURNAL = " UNION ".join(
    [
        _change_log_sql("integration_queue", QUEUE_CANCEL_APPLY, "status"),
        _change_log_sql("stock_ledger", SOFT_DELETE_APPLY, "deleted"),
        _change_log_sql("stock_ledger", SOFT_DELETE_APPLY, "deleted_id"),
        _change_log_sql("production_orders", CLEAR_FIELDS_APPLY, "planned_end"),
        _change_log_sql("production_orders", CLEAR_FIELDS_APPLY, "actual_end"),
    ]
)

QUEUE_CANCEL_DUPLICATES = f"""
SELECT record_id,
       min(record_id) OVER (
           PARTITION BY {normalize_text("interface")}, {normalize_text("branch")}, {normalize_text("payload")}) AS kept_id,
       'X' AS status
FROM (FROM integration_queue WHERE {FROM_PLANT} AND {WAITING})
WHERE NOT {blank("payload")} AND interface IS NOT NULL AND branch IS NOT NULL
QUALIFY record_id <> kept_id"""

DUPLICATE_POSTINGS_CLEANUP = f"""
SELECT DISTINCT record_id, doc_key, item_no, mv_code, order_id,
       first_value(order_id) OVER (
           PARTITION BY doc_key, item_no, mv_code ORDER BY record_id) AS kept_order_id,
       qty, '*' AS deleted, record_id AS deleted_id
FROM ({item_postings_sql()}) WHERE doc_key <> '' AND order_id <> '' AND item_no > 0
QUALIFY order_id <> kept_order_id"""

CORRECTIONS_UNDO = """
WITH entry AS (
    SELECT *, new_value IS NOT DISTINCT FROM lead(old_value, 1, new_value) OVER (
                  PARTITION BY table_name, record_id, column_name ORDER BY entry_id) AS picked_up
    FROM (SELECT DISTINCT * FROM correction_log)),
cell AS (
    SELECT table_name, record_id, column_name, bool_and(picked_up) AS unbroken,
           first(old_value ORDER BY entry_id) AS original,
           last(new_value ORDER BY entry_id) AS latest
    FROM entry GROUP BY ALL),
stored (table_name, record_id, column_name, now) AS (
    SELECT 'integration_queue', record_id, 'status', status FROM integration_queue
    UNION SELECT 'stock_ledger', record_id, 'deleted', deleted FROM stock_ledger
    UNION SELECT 'stock_ledger', record_id, 'deleted_id', deleted_id::VARCHAR FROM stock_ledger
    UNION SELECT 'production_orders', record_id, 'planned_end', planned_end FROM production_orders
    UNION SELECT 'production_orders', record_id, 'actual_end', actual_end FROM production_orders),
checked AS (
    SELECT cell.*, now, stored.record_id IS NULL AS missing,
           unbroken AND latest IS NOT DISTINCT FROM now AS intact,
           (table_name = 'integration_queue' AND column_name = 'status'
            OR table_name = 'production_orders' AND column_name IN ('planned_end', 'actual_end')
            OR table_name = 'stock_ledger' AND column_name = 'deleted'
            OR table_name = 'stock_ledger' AND column_name = 'deleted_id'
               AND regexp_full_match(original, '[+-]?[0-9]+')
               AND try_cast(original AS BIGINT) IS NOT NULL) IS TRUE AS valid
    FROM cell LEFT JOIN stored USING (table_name, record_id, column_name)),
judged AS (
    SELECT *, CASE WHEN NOT valid THEN 'invalid' WHEN missing THEN 'missing'
                   WHEN bool_and(valid AND intact) OVER (PARTITION BY table_name, record_id)
                   THEN 'restored' ELSE 'conflict' END AS outcome
    FROM checked)
SELECT table_name, record_id, column_name, outcome,
       CASE WHEN outcome = 'conflict' THEN now
            WHEN outcome = 'restored' AND column_name = 'deleted_id' THEN original::BIGINT::VARCHAR
            WHEN outcome = 'restored' THEN original END AS final_value
FROM judged"""
