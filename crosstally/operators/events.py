"""Integration events: requests from the plant to integrate or reverse a document."""

from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, rpad

from crosstally.functions.branches import find_branch, is_plant_branch
from crosstally.functions.dates import timestamp_between, timestamp_literal
from crosstally.functions.logic import map_codes
from crosstally.functions.text import text_equals, normalize_text, normalize_columns
from crosstally.operators.joins import join_lookup
from crosstally.operators.pairs import PairReconciliation, filter_slaughter_headers
from crosstally.parameters import validate_choice

# Maps each movement type profile that emits events to its (event type, event text).
EVENT_PROFILES = {
    "ABT0103": ("1", "Romaneio de Gado"),
    "ABT0112": ("1", "Bovino/Suíno - Abate - Romaneio de abate valorizado peso vivo"),
    "ABT0113": ("1", "Bovino/Suíno - Abate - Romaneio de abate valorizado peso morto"),
    "CPA0101": ("2", "Pedido de Compra"),
    "VDA0203": ("10", "Autorização Devolução Venda"),
    "VDA0501": ("9", "Romaneio de Venda"),
}

# Values expected by the event registrar: its call code, the sending user, and two operation codes.
REGISTRAR_CODE = 1
EVENT_USER = "DBPLANT"
INTEGRATE = "15"
REVERSAL_EVENT_TYPE = "16"

# The registrar's user field is padded to this width.
USER_CODE_WIDTH = 20

# Audit line prefixes for sent events and for dry runs.
SENT_AUDIT_PREFIX = "REENVIANDO REGISTRO: "
DRY_RUN_AUDIT_PREFIX = "TESTANDO REGISTRO: "

EVENT_COLUMNS = ("doc_key", "user_code", "profile", "event_type", "event_text")

# The registrar's arguments in positional order. Those named argument_<n> are always null.
REGISTRAR_ARGUMENTS = (
    "code",
    "event_type",
    "doc_key",
    "user_code",
    "event_ts",
    "argument_6",
    "argument_7",
    "event_text",
    "argument_9",
    "profile",
    "operation",
    "argument_12",
    "argument_13",
    "argument_14",
    "argument_15",
)
NULL_ARGUMENTS = tuple(
    name for name in REGISTRAR_ARGUMENTS if name.startswith("argument_")
)


@dataclass(frozen=True)
class ResendSelection:
    """Criteria for which slaughter documents to reconcile, and which of those to resend.

    ``branch`` is a plant or ERP code. Both dates are interpreted as midnight, so later timestamps
    on ``date_to`` are excluded.
    """

    branch: str
    date_from: date
    date_to: date
    divergent_only: bool = True

    def narrow(self, reconciliation: PairReconciliation) -> PairReconciliation:
        """Filter the reconciliation to the selected documents.

        Lots only match postings in the same branch, so the ledger is filtered by branch. It is not
        filtered by date, because postings match regardless of their date.
        """
        in_period = timestamp_between("moved_on", self.date_from, self.date_to)
        headers = reconciliation.headers.filter(
            is_plant_branch("branch", self.branch) & in_period
        )
        branch = find_branch(self.branch)
        ledger = reconciliation.ledger.filter(
            text_equals("branch", branch.erp) if branch else lit(False)
        )
        return replace(reconciliation, headers=headers, ledger=ledger, selective=True)


@dataclass(frozen=True)
class EventRun:
    """A single event registration run. A retry reuses its ``run_id``; a resend needs a new one.

    ``at`` is excluded from the repr, which is used to recognise a later retry as the same run.
    """

    run_id: str
    operation: str = INTEGRATE
    at: datetime = field(default_factory=datetime.now, repr=False)

    def __post_init__(self) -> None:
        validate_choice("operation", self.operation, INTEGRATE, REVERSAL_EVENT_TYPE)


def build_document_events(headers: DataFrame, movement_types: DataFrame) -> DataFrame:
    """Build an event for each header whose movement type is enabled for integration."""
    event_types = {profile: event[0] for profile, event in EVENT_PROFILES.items()}
    event_texts = {profile: event[1] for profile, event in EVENT_PROFILES.items()}
    enabled_types = movement_types.filter(
        text_equals("integrates", "S") & normalize_text("profile").isin(*EVENT_PROFILES)
    )
    return (
        headers.select(*normalize_columns("doc_key", "mv_type"))
        .join(enabled_types.select(*normalize_columns("mv_type", "profile")), "mv_type")
        .select(
            "doc_key",
            lit(EVENT_USER).alias("user_code"),
            "profile",
            map_codes("profile", event_types).alias("event_type"),
            map_codes("profile", event_texts).alias("event_text"),
        )
    )


def build_slaughter_events(
    headers: DataFrame, movement_types: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build events for the given slaughter documents, keeping extra columns from ``documents``."""
    events = build_document_events(filter_slaughter_headers(headers), movement_types)
    return join_lookup(events, documents, ["doc_key"], "inner")


def build_outbox_rows(
    events: DataFrame, run: EventRun, dry_run: bool = False
) -> DataFrame:
    """Convert events to registrar calls, each with an audit line. Extra columns are passed through."""
    registrar_calls = events.withColumns(
        {
            "run_id": lit(run.run_id),
            "code": lit(REGISTRAR_CODE),
            "user_code": rpad("user_code", USER_CODE_WIDTH, " "),
            "event_ts": timestamp_literal(run.at),
            "operation": lit(run.operation),
            **dict.fromkeys(NULL_ARGUMENTS, lit(None).cast("string")),
        }
    )
    audit_prefix = lit(DRY_RUN_AUDIT_PREFIX if dry_run else SENT_AUDIT_PREFIX)
    return registrar_calls.select(
        "run_id",
        *REGISTRAR_ARGUMENTS,
        concat(audit_prefix, concat_ws("-", *EVENT_COLUMNS)).alias("audit"),
        *(name for name in events.columns if name not in EVENT_COLUMNS),
    )
