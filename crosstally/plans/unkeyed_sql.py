"""DuckDB SQL query for manual postings that may match missing items."""

from crosstally.functions.text_sql import day, erp_branch
from crosstally.plans.items_sql import ITEM_ROWS, item_postings_sql

UNKEYED_POSTING_CANDIDATES = f"""
SELECT i.direction, i.doc_key, i.item_no, p.record_id,
       min(abs({day("p.issued_on")} - i.stock_date::DATE))::INT AS days_apart
FROM ({ITEM_ROWS}) i
JOIN ({item_postings_sql()}) p
  ON p.mv_code = if(i.direction = 'OUT', '501', '010') AND p.product = i.erp_code
 AND p.branch = {erp_branch("i.branch")} AND round(p.qty, 3) = i.qty_pri
WHERE i.verdict = 4 AND i.item_no IS NOT NULL AND coalesce(p.doc_key, '') = ''
GROUP BY ALL HAVING days_apart <= 5"""
