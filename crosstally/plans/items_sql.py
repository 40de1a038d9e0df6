"""DuckDB SQL implementation of the item reconciliation."""

from crosstally.functions.text_sql import (
    STANDING,
    blank,
    parse_date_or_default,
    normalize_text,
    normalize_columns,
    parse_int_or_zero,
    month,
    same,
)


def item_postings_sql(ledger_filter: str = "true") -> str:
    return f"""
    SELECT record_id, qty, qty_aux, {parse_int_or_zero("item_txt")} AS item_no,
           {normalize_columns("branch", "product", "mv_code", "order_id")},
           {normalize_columns("pair_key", "doc_key", "issued_on", "item_txt")}
    FROM stock_ledger
    WHERE {STANDING} AND {normalize_text("mv_code")} NOT IN ('999', '498')
      AND (pair_key IS NULL OR NOT contains(pair_key, '-')) AND ({ledger_filter})"""


def item_totals_sql(ledger_filter: str = "true") -> str:
    return f"""
    SELECT branch, product, mv_code, order_id, pair_key, doc_key, issued_on, item_txt,
           CASE mv_code WHEN '010' THEN 'Apontamento' WHEN '501' THEN 'Requisição'
                ELSE mv_code END AS kind,
           item_no, {parse_date_or_default("issued_on")} AS issued_day,
           sum(round(qty, 3))::DECIMAL(25, 3) AS qty,
           sum(round(qty_aux, 3))::DECIMAL(25, 3) AS qty_aux
    FROM ({item_postings_sql(ledger_filter)}) GROUP BY ALL"""


def line_verdicts_sql(
    table_prefix: str, line_filter: str = "true", ledger_filter: str = "true"
) -> str:
    """Build the query that assigns a verdict to each line of the 'inbound' or 'outbound' tables."""
    return f"""
    WITH line AS (
        SELECT {normalize_columns("i.doc_key")}, i.item_no, {normalize_columns("h.branch", "h.mv_type")}, h.stock_date,
               {normalize_columns("i.product")}, i.qty_pri, i.qty_aux
        FROM {table_prefix}_items i
        JOIN {table_prefix}_headers h ON {same("h.doc_key", "i.doc_key")}
        JOIN movement_types t ON {same("t.mv_type", "h.mv_type")}
        WHERE {normalize_text("t.profile")} IN ('ABT0104', 'ABT0105', 'ABT0106', 'PCP0301', 'PCP0302')
          AND i.sub_item = 0 AND i.qty_pri <> 0),
    code AS (SELECT {normalize_columns("legacy", "erp_code")} FROM product_map WHERE {blank("deleted")}),
    matched AS (
        SELECT l.*, code.erp_code, p.product AS ledger_product, p.qty AS ledger_qty,
               p.qty_aux AS ledger_qty_aux, p.order_id, p.issued_day
        FROM (FROM line WHERE {line_filter}) l
        LEFT JOIN code ON code.legacy = l.product
        LEFT JOIN ({item_totals_sql(ledger_filter)}) p
               ON p.doc_key = l.doc_key AND p.item_no = l.item_no)
    SELECT *, CASE WHEN erp_code IS NULL THEN 1
                   WHEN ledger_product <> erp_code THEN 2
                   WHEN ledger_qty <> qty_pri THEN 3
                   WHEN ledger_qty IS NULL THEN 4
                   WHEN coalesce(ledger_qty_aux, 0) <> qty_aux THEN 5
                   WHEN issued_day::TIMESTAMP <> stock_date THEN 6
                   WHEN count(*) OVER (PARTITION BY doc_key, product, item_no) > 1 THEN 7
                   ELSE 8 END AS verdict
    FROM matched"""


def all_line_verdicts_sql(
    line_filter: str = "true", ledger_filter: str = "true"
) -> str:
    return f"""
    SELECT 'IN' AS direction, * FROM ({line_verdicts_sql("inbound", line_filter, ledger_filter)})
    UNION ALL
    SELECT 'OUT', * FROM ({line_verdicts_sql("outbound", line_filter, ledger_filter)})"""


def failing(line_filter: str = "true", ledger_filter: str = "true") -> str:
    verdicts_query = all_line_verdicts_sql(line_filter, ledger_filter)
    return (
        f"SELECT DISTINCT doc_key, item_no FROM ({verdicts_query}) WHERE verdict <> 8"
    )


LEDGER_BY_ITEM = item_totals_sql()
RECONCILE_ITEMS_IN = line_verdicts_sql("inbound")
RECONCILE_ITEMS_OUT = line_verdicts_sql("outbound")
ITEM_ROWS = all_line_verdicts_sql()
FAILING_ITEMS = failing()

RECONCILE_ITEMS_SUMMARY = f"""
SELECT direction, branch, month, verdict,
       ['product has no ERP code', 'posted with the wrong product', 'quantity differs',
        'not integrated', 'second quantity differs', 'date differs', 'duplicate',
        'fine'][verdict] AS label,
       count(*) AS row_count, count(DISTINCT doc_key) AS documents,
       count(*) / sum(count(*)) OVER (PARTITION BY direction, branch, month) AS share
FROM (SELECT *, {month("stock_date")} AS month FROM ({ITEM_ROWS}))
GROUP BY direction, branch, month, verdict"""
