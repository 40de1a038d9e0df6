"""DuckDB reference query for the streaming item verdicts after all input has been processed."""

from crosstally.plans.items_sql import ITEM_ROWS

STREAM_ITEM_VERDICTS = f"""
SELECT direction, doc_key, item_no, min(verdict) AS verdict, count(*) AS row_count
FROM ({ITEM_ROWS}) GROUP BY ALL"""
