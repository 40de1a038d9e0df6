"""DuckDB SQL implementation of the pair reconciliation."""

from crosstally.functions.text_sql import (
    blank,
    branch_label,
    parse_branch_number,
    parse_date_or_default,
    erp_branch,
    normalize_text,
    normalize_columns,
    month,
    same,
)

HEADERS = """
SELECT 'IN' AS direction, * FROM inbound_headers
UNION ALL BY NAME
SELECT 'OUT' AS direction, * FROM outbound_headers"""

MAP_BRANCH = f"""
SELECT direction, doc_key, branch,
       CASE WHEN number IN (102, 210) THEN '210' WHEN number IN (103, 220) THEN '220'
            WHEN number IN (104, 280) THEN '280' WHEN number IN (105, 510) THEN '510'
       END AS plant_branch,
       {erp_branch("branch")} AS erp_branch, {branch_label("branch")} AS label
FROM (SELECT *, {parse_branch_number("branch")} AS number FROM ({HEADERS}))"""

PAIR_POSTING = f"{blank('deleted')} AND contains(pair_key, '-') AND {normalize_text('reversed')} <> 'S'"

LEDGER_BY_PAIR = f"""
SELECT {normalize_columns("branch", "pair_key", "issued_on", "unit", "product", "mv_class", "order_id")},
       sum(qty)::DECIMAL(28, 6) AS qty
FROM stock_ledger WHERE {PAIR_POSTING} GROUP BY ALL"""


def expected(lot_filter: str = "true") -> str:
    return f"""
    WITH lot AS (
        SELECT {normalize_columns("h.branch", "h.doc_no", "i.doc_key", "i.product", "r.sex", "p.description")},
               h.moved_on, i.item_no, i.sub_item, sum(i.qty_pri)::DECIMAL(25, 3) AS qty
        FROM inbound_items i
        JOIN inbound_headers h ON {same("h.doc_key", "i.doc_key")}
        LEFT JOIN product_refs r ON {same("r.product", "i.product")}
        LEFT JOIN products p ON {same("p.product", "i.product")}
        WHERE {normalize_text("h.mv_type")} = 'T817' GROUP BY ALL),
    animal(sex, sub_item, code, name) AS (
        VALUES ('M', 0, '80', 'BOVINO MACHO - ABATE'), ('F', 0, '90', 'BOVINO FEMEA - ABATE'))
    SELECT {erp_branch("branch")} AS branch, concat(doc_key, '-', item_no) AS pair_key, doc_key,
           doc_no, moved_on::DATE AS moved_day, if(sub_item = 0, 'RE0', 'PR0') AS mv_class,
           coalesce(code, product) AS legacy, coalesce(name, description) AS description, qty
    FROM (FROM lot WHERE {lot_filter}) LEFT JOIN animal USING (sex, sub_item)"""


def pair_verdicts_sql(lot_filter: str = "true", counted_by: str = "order_id") -> str:
    return f"""
    WITH code AS (SELECT {normalize_columns("legacy", "erp_code")} FROM product_map WHERE {blank("deleted")}),
    matched AS (
        SELECT e.*, coalesce(code.erp_code, '') AS erp_code, p.order_id,
               coalesce(nullif(p.unit, ''), if(e.mv_class = 'PR0', 'KG', 'CB')) AS unit,
               {parse_date_or_default("p.issued_on")} AS issued_day,
               coalesce(p.qty, 0)::DECIMAL(28, 6) AS ledger_qty, p.pair_key IS NULL AS pending
        FROM ({expected(lot_filter)}) e
        LEFT JOIN code ON code.legacy = e.legacy
        LEFT JOIN ({LEDGER_BY_PAIR}) p
               ON p.pair_key = e.pair_key AND p.branch = e.branch
              AND p.mv_class[:2] = e.mv_class[:2])
    SELECT * EXCLUDE (pending),
           CASE WHEN pending THEN 'PENDENTE INTEGRACAO'
                WHEN round(ledger_qty, 4) <> qty THEN 'QUANT. COM DIVERGECIA'
                WHEN count(*) OVER (PARTITION BY {counted_by}) <> 2 THEN 'OP M.P <> OP P.A'
                WHEN qty <> 0 THEN 'OK' END AS verdict
    FROM matched"""


def divergent_documents_sql(lot_filter: str = "true") -> str:
    return f"SELECT DISTINCT doc_key FROM ({pair_verdicts_sql(lot_filter)}) WHERE verdict <> 'OK'"


EXPECTED_PAIRS = expected()
RECONCILE_PAIRS = pair_verdicts_sql()
DIVERGENT_DOCUMENTS = divergent_documents_sql()

RECONCILE_PAIRS_SUMMARY = f"""
SELECT branch, {month("moved_day")} AS month, mv_class, verdict, count(*) AS row_count,
       count(DISTINCT doc_key) AS documents, sum(qty)::DECIMAL(35, 3) AS qty,
       sum(ledger_qty)::DECIMAL(38, 6) AS ledger_qty
FROM ({RECONCILE_PAIRS}) GROUP BY ALL"""

PAIR_REPORT_TOP_ORDERED = f"""
SELECT row_number() OVER (
           ORDER BY branch NULLS FIRST, moved_day NULLS FIRST, pair_key, mv_class DESC,
                    verdict NULLS FIRST, legacy NULLS FIRST, description NULLS FIRST,
                    order_id NULLS FIRST, qty NULLS FIRST, ledger_qty) AS position,
       {branch_label("branch")} AS branch_label, moved_day, pair_key,
       if(mv_class = 'PR0', 'APONTAMENTO', 'REQUISIÇÃO') AS movement,
       verdict, legacy, description, order_id, qty, ledger_qty
FROM ({RECONCILE_PAIRS}) ORDER BY position LIMIT 1000000"""
