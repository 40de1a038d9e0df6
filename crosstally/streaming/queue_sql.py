"""DuckDB reference queries for the streaming queue views after all input has been processed."""

from crosstally.plans.queue_sql import PLANT_MESSAGES

STREAM_DOCUMENT_STATUS = f"""
SELECT doc_key, count(*) OVER document AS messages,
       count(*) FILTER (status = '3') OVER document AS failures,
       record_id AS last_id, status AS last_status, branch, reply AS last_reply
FROM ({PLANT_MESSAGES}) WHERE status <> '' AND doc_key <> ''
WINDOW document AS (PARTITION BY doc_key)
QUALIFY record_id = max(record_id) OVER document"""

STREAM_QUEUE_LOAD = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, imported_ts) - to_minutes(back) AS window_start, branch,
       count(*) AS messages, count(*) FILTER (status = '1') AS waiting,
       count(*) FILTER (status = '3') AS failed
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM ({PLANT_MESSAGES}))
WHERE imported_ts IS NOT NULL GROUP BY ALL"""

STREAM_RESEND_BURSTS = f"""
WITH message AS (
    SELECT doc_key, imported_ts,
           imported_ts - lag(imported_ts) OVER (PARTITION BY doc_key ORDER BY imported_ts) AS pause
    FROM ({PLANT_MESSAGES}) WHERE doc_key <> '' AND imported_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY doc_key ORDER BY imported_ts) AS burst
    FROM message)
SELECT doc_key, min(imported_ts) AS first_at, max(imported_ts) AS last_at, count(*) AS messages
FROM numbered GROUP BY doc_key, burst HAVING count(*) > 1"""
