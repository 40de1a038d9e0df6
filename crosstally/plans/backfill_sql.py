"""DuckDB SQL reference query for the resend backfill."""

from crosstally.plans.pairs_sql import pair_verdicts_sql
from crosstally.plans.resend_sql import SLAUGHTER_EVENTS

_BACKFILL_HEADER_FILTER = (
    "branch IN ('210', '220', '280', '510') AND moved_on = date_trunc('day', moved_on)"
)

PAIR_RESEND_BACKFILL = f"""
WITH plant(run_branch, branch) AS (
    VALUES ('210', '0102'), ('220', '0103'), ('280', '0104'), ('510', '0105')),
finding AS (
    SELECT DISTINCT branch, moved_day, doc_key
    FROM ({pair_verdicts_sql(_BACKFILL_HEADER_FILTER, counted_by="branch, moved_day, order_id")})
    WHERE verdict <> 'OK')
SELECT run_branch, moved_day AS run_day, '15' AS operation, e.*
FROM finding JOIN plant USING (branch) JOIN ({SLAUGHTER_EVENTS}) e ON e.doc_key = finding.doc_key"""
