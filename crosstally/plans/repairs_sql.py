"""DuckDB SQL implementation of the repair commands and reply reports."""

from crosstally.functions.text_sql import (
    normalize_text,
    normalize_columns,
    parse_int_or_zero,
)
from crosstally.plans.items_sql import ITEM_ROWS, failing


def _commands_sql(
    branch: str,
    date_from: str,
    date_to: str,
    integration_kind: str,
    direction: str,
    product: str,
    command: str,
) -> str:
    line_filter = f"""branch = '220' AND stock_date BETWEEN TIMESTAMP '{date_from}' AND TIMESTAMP '{date_to}'
        AND '{product}' IN ('TODOS', product)"""
    return f"""
    SELECT '{branch}' AS branch, DATE '{date_from}' AS date_from, DATE '{date_to}' AS date_to,
           '{integration_kind}' AS integration_kind, '{direction}' AS direction, '{product}' AS product,
           doc_key, item_no, '{command}' AS command
    FROM ({failing(line_filter)})"""


def _rank_by_sequence_sql(replies_query: str) -> str:
    return f"""
    SELECT rank() OVER (ORDER BY seq NULLS FIRST) AS position, *
    FROM (SELECT * EXCLUDE (call_id, called_at) REPLACE ({parse_int_or_zero("seq")} AS seq)
          FROM ({replies_query}))
    ORDER BY position"""


ITEM_REPAIR_COMMANDS = _commands_sql(
    "220", "2023-02-10", "2023-03-31", "INTEGRAR", "TODOS", "TODOS", "PREVIEW"
)
ITEM_REVERSE_ONE_PRODUCT = _commands_sql(
    "0103", "2023-01-01", "2023-10-27", "ESTORNAR", "ENTRADA", "C1060", "EXECUTE"
)

REPAIR_RESULTS = _rank_by_sequence_sql("FROM repair_replies")

ITEM_REPAIR_REPORT = _rank_by_sequence_sql(f"""
FROM repair_replies r SEMI JOIN ({ITEM_REPAIR_COMMANDS}) c
  ON c.doc_key = {normalize_text("r.doc_key")} AND c.item_no = r.item_no AND c.command = {normalize_text("r.command")}
 AND c.integration_kind = {normalize_text("r.integration_kind")}
 AND c.date_from::TIMESTAMP = r.date_from AND c.date_to::TIMESTAMP = r.date_to""")

REPAIR_FOLLOW_UP = f"""
SELECT doc_key, item_no, count(DISTINCT call_id) AS calls, min(called_at) AS first_call,
       max(called_at) AS last_call, min(i.verdict) AS verdict,
       CASE WHEN min(i.verdict) = 8 THEN 'fixed' WHEN min(i.verdict) < 8 THEN 'failing'
            ELSE 'unknown' END AS state
FROM (SELECT {normalize_columns("doc_key")}, item_no, call_id, called_at FROM repair_replies
      WHERE {normalize_text("command")} = 'EXECUTE' AND doc_key IS NOT NULL AND item_no IS NOT NULL)
LEFT JOIN ({ITEM_ROWS}) i USING (doc_key, item_no)
GROUP BY doc_key, item_no"""
