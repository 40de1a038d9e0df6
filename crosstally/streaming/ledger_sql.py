"""DuckDB SQL queries for the ledger streams' expected results once all input has arrived."""

from crosstally.functions.text_sql import (
    STANDING,
    blank,
    day,
    normalize_text,
    normalize_columns,
)
from crosstally.plans.pairs_sql import PAIR_POSTING
from crosstally.plans.prechecks_sql import BLOCKING_MOVEMENT, CLOSED_ORDER

STREAM_BLOCKING_ALERTS = f"""
WITH closed AS (
    SELECT {normalize_text("order_id")} FROM production_orders
    WHERE {CLOSED_ORDER} AND NOT {blank("order_id")})
SELECT DISTINCT record_id, branch, issued_on, doc_key, order_id, inserted_at,
       ({normalize_text("order_id")} IN (FROM closed)) IS TRUE AS order_closed
FROM stock_ledger WHERE {BLOCKING_MOVEMENT}"""

STREAM_LEDGER_TOTALS = f"""
SELECT {normalize_columns("branch", "product", "mv_code")}, {day("issued_on")} AS issued_day,
       count(*) AS movements, sum(qty)::DECIMAL(28, 6) AS qty, max(inserted_at) AS last_inserted
FROM (SELECT DISTINCT * FROM stock_ledger WHERE {STANDING}) GROUP BY ALL"""

STREAM_ORDER_PAIRING = f"""
SELECT *, CASE WHEN finished_at IS NULL THEN 'raw_only' WHEN raw_at IS NULL THEN 'finished_only'
               WHEN finished_at BETWEEN raw_at - INTERVAL 1 HOUR AND raw_at + INTERVAL 1 HOUR
                   THEN 'paired'
               ELSE 'paired_late' END AS state
FROM (SELECT {normalize_columns("pair_key", "order_id")},
             min(inserted_at) FILTER (mv_class ILIKE 'RE%') AS raw_at,
             min(inserted_at) FILTER (mv_class ILIKE 'PR%') AS finished_at
      FROM stock_ledger WHERE {PAIR_POSTING} GROUP BY ALL)
WHERE coalesce(raw_at, finished_at) IS NOT NULL"""
