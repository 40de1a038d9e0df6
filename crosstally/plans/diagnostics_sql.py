"""DuckDB SQL reference queries for the diagnostics."""

from crosstally.functions.text_sql import (
    STANDING,
    blank,
    day,
    normalize_text,
    normalize_columns,
    month,
)
from crosstally.plans.items_sql import ITEM_ROWS, LEDGER_BY_ITEM
from crosstally.plans.loads_sql import ITEMS, QUEUE_PAYLOAD_LOAD
from crosstally.plans.pairs_sql import HEADERS, LEDGER_BY_PAIR

LEDGER_WITHOUT_SOURCE = f"""
WITH orphan AS (
    SELECT 'item' AS flow, branch, doc_key AS source_key, item_no, qty::DECIMAL(28, 6) AS qty
    FROM ({LEDGER_BY_ITEM}) p
    ANTI JOIN ({ITEMS}) i ON {normalize_text("i.doc_key")} = p.doc_key AND i.item_no = p.item_no
    WHERE doc_key <> ''
    UNION ALL
    SELECT 'pair', branch, pair_key, NULL, qty
    FROM ({LEDGER_BY_PAIR}) p
    ANTI JOIN inbound_items i ON concat({normalize_text("i.doc_key")}, '-', i.item_no) = p.pair_key)
SELECT flow, branch, source_key, item_no, count(*) AS ledger_groups, sum(qty) AS qty
FROM orphan GROUP BY ALL"""

UNMAPPED_PRODUCTS = f"""
SELECT product, count(*) AS row_count, count(DISTINCT doc_key) AS documents,
       min(stock_date) AS first_date, max(stock_date) AS last_date,
       first(code ORDER BY votes DESC, code) AS suggested_code, max(votes) AS support
FROM (SELECT *, count(code) OVER (PARTITION BY product, code) AS votes
      FROM (SELECT *, nullif(ledger_product, '') AS code FROM ({ITEM_ROWS}) WHERE verdict = 1))
GROUP BY product"""

WRONG_PRODUCT_PAIRS = f"""
SELECT erp_code,
       (row_number() OVER (
           PARTITION BY erp_code ORDER BY item_count DESC, ledger_product))::INT AS place,
       ledger_product, item_count,
       item_count / sum(item_count) OVER (PARTITION BY erp_code) AS share
FROM (SELECT erp_code, ledger_product, count(DISTINCT (direction, doc_key, item_no)) AS item_count
      FROM ({ITEM_ROWS}) WHERE verdict = 2 GROUP BY ALL)
QUALIFY place <= 3"""

UNPAIRED_ORDERS = f"""
SELECT *, CASE WHEN raw_rows = 0 THEN 'no_raw' WHEN finished_rows = 0 THEN 'no_finished'
               WHEN pair_keys > 1 THEN 'mixed_items'
               WHEN raw_rows + finished_rows > 2 THEN 'extra_rows' END AS problem
FROM (SELECT order_id, count(*) FILTER (mv_class LIKE 'RE%') AS raw_rows,
             count(*) FILTER (mv_class LIKE 'PR%') AS finished_rows,
             count(DISTINCT pair_key) AS pair_keys
      FROM ({LEDGER_BY_PAIR}) WHERE order_id <> '' AND mv_class[:2] IN ('RE', 'PR') GROUP BY ALL)
WHERE problem IS NOT NULL"""

STOCK_GAP_RUNNING = f"""
WITH moved AS (
    SELECT branch, product, stock_date, direction, doc_key, item_no, sum(DISTINCT qty_pri) AS plant
    FROM ({ITEM_ROWS}) WHERE stock_date IS NOT NULL GROUP BY ALL),
booked AS (SELECT doc_key, item_no, sum(qty) AS ledger FROM ({LEDGER_BY_ITEM}) GROUP BY ALL),
gap AS (
    SELECT moved.* EXCLUDE (plant),
           (plant - coalesce(ledger, 0)) * if(direction = 'OUT', -1, 1) AS gap
    FROM moved LEFT JOIN booked USING (doc_key, item_no))
SELECT *, sum(gap) OVER (
              PARTITION BY branch, product
              ORDER BY stock_date, direction, doc_key, item_no NULLS FIRST) AS running_gap
FROM gap"""

MONTH_CUTOFF_ERRORS = f"""
SELECT direction, branch, product, {month("stock_date")} AS plant_month,
       {month("issued_day")} AS ledger_month, count(DISTINCT doc_key) AS documents,
       sum(qty)::DECIMAL(35, 3) AS qty
FROM ({LEDGER_BY_ITEM})
JOIN (SELECT DISTINCT direction, {normalize_columns("doc_key")}, stock_date FROM ({HEADERS})) USING (doc_key)
WHERE issued_day <> DATE '1900-01-01' AND plant_month <> ledger_month
GROUP BY ALL"""

LINES_CHANGED_SINCE_SENT = f"""
WITH sent AS (
    SELECT CASE {normalize_text("interface")} WHEN 'RAA01' THEN 'IN' WHEN 'RAA02' THEN 'OUT' END AS direction,
           doc_key, item_no, sub_item, record_id AS last_id, sum(qty)::DECIMAL(25, 3) AS sent_qty
    FROM ({QUEUE_PAYLOAD_LOAD}) JOIN integration_queue USING (record_id) GROUP BY ALL),
latest AS (
    FROM sent
    WHERE direction IS NOT NULL AND doc_key IS NOT NULL
      AND item_no IS NOT NULL AND sub_item IS NOT NULL
    QUALIFY last_id = max(last_id) OVER (PARTITION BY direction, doc_key, item_no, sub_item)),
plant AS (
    SELECT direction, {normalize_columns("doc_key")}, item_no, sub_item,
           sum(qty_pri)::DECIMAL(25, 3) AS current_qty
    FROM ({ITEMS}) GROUP BY ALL)
SELECT * FROM latest LEFT JOIN plant USING (direction, doc_key, item_no, sub_item)
WHERE sent_qty IS DISTINCT FROM current_qty"""

POSTINGS_ON_CLOSED_ORDERS = f"""
WITH closed AS (
    SELECT {normalize_columns("order_id")}, max({day("actual_end")}) AS closed_day
    FROM production_orders WHERE {blank("deleted")} AND NOT {blank("order_id")}
    GROUP BY ALL HAVING bool_and({day("actual_end")} IS NOT NULL)),
movement AS (
    SELECT DISTINCT record_id, {normalize_columns("order_id")}, {day("issued_on")} AS issued_day, qty
    FROM stock_ledger WHERE {STANDING})
SELECT order_id, closed_day, count(*) AS movements, max(issued_day) AS last_issued_day,
       sum(qty)::DECIMAL(28, 6) AS qty
FROM movement JOIN closed USING (order_id) WHERE issued_day > closed_day GROUP BY ALL"""
