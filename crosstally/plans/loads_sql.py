"""DuckDB SQL implementation of the typed load jobs."""

from crosstally.functions.text_sql import (
    STANDING,
    VALID_PAYLOAD,
    day,
    normalize_text,
    normalize_columns,
    parse_int,
    parse_int_or_zero,
    extract_json_string,
)
from crosstally.plans.pairs_sql import HEADERS
from crosstally.plans.queue_sql import FROM_PLANT

ITEMS = """
SELECT 'IN' AS direction, * FROM inbound_items UNION ALL SELECT 'OUT', * FROM outbound_items"""

LEDGER_LOAD = f"""
SELECT record_id,
       CASE WHEN coalesce(branch, '') = '' THEN 'bad_branch'
            WHEN issued_day IS NULL THEN 'bad_date'
            WHEN item_no IS NULL THEN 'bad_item'
            WHEN qty IS NULL THEN 'bad_qty'
            WHEN known_flags THEN 'loaded' ELSE 'bad_flag' END AS outcome,
       branch, product, doc_key, item_no, issued_day, qty, live
FROM (SELECT DISTINCT record_id, {normalize_columns("branch", "product", "doc_key")}, qty,
             {parse_int_or_zero("item_txt")} AS item_no, {day("issued_on")} AS issued_day,
             ({STANDING}) IS TRUE AS live,
             {normalize_text("deleted")} IN ('', '*') AND {normalize_text("reversed")} IN ('', 'S') AS known_flags
      FROM stock_ledger)"""

DOCUMENTS_LOAD = f"""
WITH header AS (
    SELECT DISTINCT direction, {normalize_columns("doc_key", "branch", "mv_type", "doc_no")}, stock_date,
           moved_on
    FROM ({HEADERS})),
line AS (SELECT * REPLACE ({normalize_columns("doc_key", "product")}) FROM ({ITEMS}))
SELECT line.*, branch, mv_type, stock_date,
       CASE WHEN header.doc_key IS NULL THEN 'no_header'
            WHEN branch IS NULL OR stock_date IS NULL THEN 'bad_header'
            WHEN (mv_type IN (SELECT {normalize_text("mv_type")} FROM movement_types)) IS NOT TRUE
                THEN 'unknown_type'
            WHEN item_no IS NULL OR sub_item IS NULL THEN 'bad_number'
            WHEN (product IN (SELECT {normalize_text("product")} FROM products)) IS NOT TRUE
                THEN 'unknown_product'
            WHEN qty_pri IS NULL THEN 'no_quantity' ELSE 'loaded' END AS outcome
FROM line LEFT JOIN header ON header.direction = line.direction AND header.doc_key = line.doc_key"""

QUEUE_PAYLOAD_LOAD = f"""
WITH message AS (
    SELECT record_id, CASE WHEN {VALID_PAYLOAD} THEN payload::JSON END AS body,
           {normalize_text(extract_json_string("doc"))} AS doc_key, {day(extract_json_string("date"))} AS doc_day
    FROM integration_queue WHERE {FROM_PLANT}),
line AS (
    SELECT record_id, unnest(body -> '$.lines[*]') AS fields,
           generate_subscripts(body -> '$.lines[*]', 1)::INT AS line_no
    FROM message)
SELECT record_id, line_no,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN line_no IS NULL THEN 'no_lines' ELSE 'loaded' END AS outcome,
       doc_key, doc_day, {parse_int("(fields ->> '$.item')")} AS item_no,
       {parse_int("(fields ->> '$.sub')")} AS sub_item,
       if(json_type(fields, '$.product') = 'VARCHAR', fields ->> '$.product', NULL) AS product,
       try_cast(fields ->> '$.qty' AS DECIMAL(15, 3)) AS qty
FROM message LEFT JOIN line USING (record_id)"""
