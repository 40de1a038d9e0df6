"""DuckDB SQL implementation of the pre-checks."""

from crosstally.functions.text_sql import (
    STANDING,
    blank,
    normalize_text,
    normalize_columns,
)
from crosstally.plans.items_sql import FAILING_ITEMS, ITEM_ROWS, all_line_verdicts_sql

_CHECKED_MOVEMENT = f"{STANDING} AND NOT contains(mv_code, '998')"
_KNOWN_BLOCKER = f"{normalize_text('observation')} = 'ORIGEM.PLEA001'"
_CHECKED_ORDER = f"{blank('deleted')} AND {normalize_text('product')} <> 'MANUTENCAO'"

BLOCKING_MOVEMENT = f"{_CHECKED_MOVEMENT} AND {_KNOWN_BLOCKER}"
CLOSED_ORDER = f"{_CHECKED_ORDER} AND NOT {blank('actual_end')}"
CLOSING_MONTH = f"""{normalize_text("branch")} = '0102'
    AND {normalize_text("issued_on")} BETWEEN '20230801' AND '20230831'"""

CHECK_MOVEMENTS = (
    f"SELECT * FROM stock_ledger WHERE {CLOSING_MONTH} AND {BLOCKING_MOVEMENT}"
)
CHECK_ORDERS = (
    f"SELECT * FROM production_orders WHERE {CLOSING_MONTH} AND {CLOSED_ORDER}"
)

CHECK_MOVEMENTS_ANY_NOTE = f"""
SELECT DISTINCT record_id, branch, issued_on, doc_key, observation,
       {_KNOWN_BLOCKER} AS known_blocker
FROM stock_ledger WHERE {_CHECKED_MOVEMENT} AND NOT {blank("observation")}"""

CHECK_ORDERS_ANY_DATE = f"""
SELECT record_id, order_id, branch, issued_on, doc_key, planned_end, actual_end,
       CASE WHEN NOT {blank("planned_end")} AND NOT {blank("actual_end")} THEN 'both'
            WHEN NOT {blank("planned_end")} THEN 'planned'
            WHEN NOT {blank("actual_end")} THEN 'actual' END AS dates_set
FROM production_orders WHERE {_CHECKED_ORDER} AND dates_set IS NOT NULL"""

_NON_DELETED_RECORDS = f"""
SELECT branch, issued_on, doc_key, if({BLOCKING_MOVEMENT}, record_id, NULL) AS movement_id
FROM stock_ledger WHERE {blank("deleted")}
UNION ALL BY NAME
SELECT branch, issued_on, doc_key, if({CLOSED_ORDER}, record_id, NULL) AS order_record_id
FROM production_orders WHERE {blank("deleted")}"""

_BLOCKER_COUNTS = """
count(DISTINCT movement_id) AS blocking_movements, count(order_record_id) AS blocking_orders"""

PREFLIGHT_GATE = f"""
SELECT *, blocking_movements + blocking_orders = 0 AS ready
FROM (SELECT {normalize_columns("branch")}, {normalize_text("left(issued_on, 6)")} AS month, {_BLOCKER_COUNTS}
      FROM ({_NON_DELETED_RECORDS}) GROUP BY ALL)"""

BLOCKED_REPAIRS = f"""
SELECT *, if(blocking_movements + blocking_orders = 0, 'repair', 'escalate') AS action
FROM (SELECT f.doc_key, f.item_no, {_BLOCKER_COUNTS}
      FROM ({FAILING_ITEMS}) f LEFT JOIN ({_NON_DELETED_RECORDS}) r ON {normalize_text("r.doc_key")} = f.doc_key
      GROUP BY ALL)"""

VERDICTS_AFTER_CLEANUP = f"""
WITH judged AS (
    SELECT false AS cleaned, * FROM ({ITEM_ROWS})
    UNION ALL
    SELECT true, * FROM ({all_line_verdicts_sql(ledger_filter=f"({BLOCKING_MOVEMENT}) IS NOT TRUE")}))
SELECT direction, verdict_before, verdict_after, count(*) AS item_count
FROM (SELECT direction, doc_key, item_no, min(verdict) FILTER (NOT cleaned) AS verdict_before,
             min(verdict) FILTER (cleaned) AS verdict_after
      FROM judged GROUP BY ALL)
GROUP BY ALL"""
