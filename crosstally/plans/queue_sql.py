"""DuckDB SQL implementation of the queue reports."""

from crosstally.functions.text_sql import (
    IMPORT_TIME,
    blank,
    normalize_text,
    normalize_columns,
    extract_json_string,
    decode_latin1,
)
from crosstally.plans.items_sql import FAILING_ITEMS
from crosstally.plans.pairs_sql import DIVERGENT_DOCUMENTS

FROM_PLANT = f"{normalize_text('origin')} = 'PLANT'"
WAITING = f"{normalize_text('status')} = '1'"
DECODED_QUEUE = f"SELECT * REPLACE ({decode_latin1('return_text')} AS return_text) FROM integration_queue"

PLANT_MESSAGES = f"""
SELECT record_id, {normalize_text(extract_json_string("doc"))} AS doc_key, {IMPORT_TIME} AS imported_ts,
       {normalize_columns("status", "branch")}, {decode_latin1("return_text")} AS reply
FROM integration_queue WHERE {FROM_PLANT}"""

QUEUE_MONITOR = f"""
{DECODED_QUEUE}
WHERE {FROM_PLANT} AND {normalize_text("interface")} = 'RAA01' AND {normalize_text("branch")} = '0102'
  AND {normalize_text("imported_on")} = '20231027' AND {normalize_text("imported_at")} >= '11:50'
  AND contains(payload, '202310') AND NOT {blank("status")}"""

QUEUE_BACKLOG = f"{DECODED_QUEUE} WHERE {FROM_PLANT} AND {WAITING}"

QUEUE_BACKLOG_AGING = f"""
SELECT origin, branch, interface, count(*) AS waiting,
       count(*) FILTER (age < 60) AS under_hour,
       count(*) FILTER (age BETWEEN 60 AND 1439) AS under_day,
       count(*) FILTER (age >= 1440) AS older,
       count(*) FILTER (age IS NULL) AS unknown_age, max(age) AS oldest_minutes
FROM (SELECT {normalize_columns("origin", "branch", "interface")},
             date_diff('minute', {IMPORT_TIME}, TIMESTAMP '2023-10-27 18:00:00') AS age
      FROM integration_queue WHERE {WAITING})
GROUP BY ALL"""

QUEUE_DEPTH_HOURLY = f"""
WITH stay AS (
    SELECT {IMPORT_TIME} AS came, processed_at AS went FROM integration_queue
    WHERE came IS NOT NULL AND (went >= came OR went IS NULL AND {WAITING})),
arrival AS (
    SELECT date_trunc('hour', came) AS hour_start, count(*) AS n,
           avg(date_diff('microsecond', came, went)) / 1e6 AS wait
    FROM stay GROUP BY ALL),
departure AS (
    SELECT date_trunc('hour', went) AS hour_start, count(*) AS n
    FROM stay WHERE went IS NOT NULL GROUP BY ALL)
SELECT hour_start, coalesce(a.n, 0) AS arrivals, coalesce(d.n, 0) AS departures,
       (sum(coalesce(a.n, 0) - coalesce(d.n, 0)) OVER (ORDER BY hour_start))::BIGINT AS depth,
       wait AS mean_wait_seconds
FROM arrival a FULL JOIN departure d USING (hour_start)"""

QUEUE_ERROR_DIGEST = f"""
SELECT {normalize_columns("interface")},
       trim(regexp_replace(lower(split_part(coalesce(return_text, ''), chr(10), 1)),
                           '[0-9]+', '#', 'g'), ' ') AS pattern,
       count(*) AS messages, count(DISTINCT {normalize_text("branch")}) AS branches,
       min(record_id) AS example_id
FROM ({DECODED_QUEUE} WHERE {normalize_text("status")} = '3') GROUP BY ALL"""

FAILING_DOCUMENTS_LAST_MESSAGE = f"""
SELECT doc_key, count(record_id) AS messages, max(record_id) AS last_id,
       last(status ORDER BY record_id) AS last_status, last(reply ORDER BY record_id) AS last_reply,
       CASE WHEN bool_or(status = '1') THEN 'wait' WHEN count(record_id) = 0 THEN 'send'
            ELSE 'resend' END AS action
FROM (({DIVERGENT_DOCUMENTS}) UNION SELECT doc_key FROM ({FAILING_ITEMS}))
LEFT JOIN ({PLANT_MESSAGES}) USING (doc_key)
GROUP BY doc_key"""
