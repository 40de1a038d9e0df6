"""DuckDB reference query for the posting timeouts after all input has been processed."""

from crosstally.functions.text_sql import normalize_text
from crosstally.plans.queue_sql import PLANT_MESSAGES

STREAM_POSTING_TIMEOUTS = f"""
SELECT record_id, doc_key, imported_ts
FROM ({PLANT_MESSAGES}) m
ANTI JOIN stock_ledger p
  ON {normalize_text("p.doc_key")} = m.doc_key
 AND p.inserted_at BETWEEN m.imported_ts AND m.imported_ts + INTERVAL 2 HOUR
WHERE status = '2' AND doc_key <> '' AND imported_ts IS NOT NULL"""
