"""DuckDB SQL reference query for the message payloads of registered events."""

from crosstally.functions.text_sql import normalize_text, normalize_columns

EVENT_PAYLOADS = f"""
WITH document AS (
    SELECT {normalize_columns("doc_key")}, strftime(min(moved_on), '"%Y%m%d"') AS moved
    FROM inbound_headers WHERE {normalize_text("mv_type")} = 'T817' GROUP BY ALL),
content AS (
    SELECT doc_key, count(*) AS line_count,
           string_agg('{{"item":' || coalesce(item_no::VARCHAR, 'null')
                      || ',"sub":' || coalesce(sub_item::VARCHAR, 'null')
                      || ',"product":' || coalesce(to_json(product)::VARCHAR, 'null')
                      || ',"qty":' || coalesce(qty_pri::VARCHAR, 'null') || '}}', ','
                      ORDER BY item_no NULLS FIRST, sub_item NULLS FIRST, product NULLS FIRST,
                               qty_pri NULLS FIRST) AS lines
    FROM (SELECT * REPLACE ({normalize_columns("doc_key", "product")}) FROM inbound_items) GROUP BY ALL)
SELECT event_id, doc_key, operation, coalesce(line_count, 0) AS line_count,
       '{{"doc":' || to_json(doc_key) || ',"type":"T817","date":' || coalesce(moved, 'null')
       || ',"operation":"' || operation || '","lines":[' || coalesce(lines, '') || ']}}' AS payload
FROM (SELECT DISTINCT event_id, {normalize_columns("doc_key", "operation")} FROM registered_events)
JOIN document USING (doc_key) LEFT JOIN content USING (doc_key)
WHERE operation IN ('15', '16')"""
