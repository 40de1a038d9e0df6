"""DuckDB SQL implementation of the issue table."""

from crosstally.plans.items_sql import FAILING_ITEMS, failing


def _failing_as_of_sql(cutoff: str) -> str:
    cutoff_ts = f"TIMESTAMP '{cutoff}'"
    return failing(
        f"stock_date < {cutoff_ts}", f"inserted_at IS NULL OR inserted_at < {cutoff_ts}"
    )


OPEN_ISSUES_MERGE = f"""
SELECT doc_key, item_no, min(run) AS first_run, max(run) AS last_run,
       count(*)::INT AS runs_failing, if(max(run) = 3, 'open', 'resolved') AS state
FROM (SELECT 1 AS run, * FROM ({_failing_as_of_sql("2023-09-01")})
      UNION ALL SELECT 2, * FROM ({_failing_as_of_sql("2023-10-01")})
      UNION ALL SELECT 3, * FROM ({FAILING_ITEMS}))
GROUP BY doc_key, item_no"""
