"""DuckDB SQL queries for slaughter document resend events."""

from crosstally.functions.text_sql import normalize_text, normalize_columns, same
from crosstally.plans.pairs_sql import DIVERGENT_DOCUMENTS, divergent_documents_sql


def _events_sql(header_filter: str) -> str:
    return f"""
    WITH event(profile, event_type, event_text) AS (VALUES
        ('ABT0103', '1', 'Romaneio de Gado'),
        ('ABT0112', '1', 'Bovino/Suíno - Abate - Romaneio de abate valorizado peso vivo'),
        ('ABT0113', '1', 'Bovino/Suíno - Abate - Romaneio de abate valorizado peso morto'),
        ('CPA0101', '2', 'Pedido de Compra'),
        ('VDA0203', '10', 'Autorização Devolução Venda'),
        ('VDA0501', '9', 'Romaneio de Venda'))
    SELECT {normalize_columns("h.doc_key")}, 'DBPLANT' AS user_code, event.*
    FROM inbound_headers h
    JOIN movement_types t ON {same("t.mv_type", "h.mv_type")}
    JOIN event ON event.profile = {normalize_text("t.profile")}
    WHERE {normalize_text("t.integrates")} = 'S' AND {header_filter}"""


def _registered_events_sql(
    events_query: str, run_id: str, operation: str, event_time: str
) -> str:
    return f"""
    SELECT '{run_id}' AS run_id, 1 AS code, event_type, doc_key, padded AS user_code,
           TIMESTAMP '2023-10-27 {event_time}' AS event_ts, event_text, profile,
           '{operation}' AS operation,
           format('REENVIANDO REGISTRO: {{}}-{{}}-{{}}-{{}}-{{}}',
                  doc_key, padded, profile, event_type, event_text) AS audit
    FROM (SELECT *, rpad(user_code, 20, ' ') AS padded FROM ({events_query}))"""


_PEAK_DAY_FILTER = "branch = '220' AND moved_on = TIMESTAMP '2023-10-03'"

INTEGRATION_EVENTS = _events_sql("true")
SLAUGHTER_EVENTS = _events_sql(f"{normalize_text('h.mv_type')} = 'T817'")
RESEND_EVENTS = (
    f"SELECT * FROM ({SLAUGHTER_EVENTS}) WHERE doc_key IN ({DIVERGENT_DOCUMENTS})"
)
PAIR_RESEND_VIEW = f"SELECT * FROM ({SLAUGHTER_EVENTS}) WHERE doc_key IN ({divergent_documents_sql(_PEAK_DAY_FILTER)})"
PAIR_RESEND_SEND = _registered_events_sql(PAIR_RESEND_VIEW, "r1", "15", "18:00:00")

EVENT_OUTBOX = f"""
{_registered_events_sql(RESEND_EVENTS, "r1", "16", "18:00:00")}
UNION ALL
{_registered_events_sql(RESEND_EVENTS, "r2", "15", "19:00:00")}"""
