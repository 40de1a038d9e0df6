"""Build repair commands for failing items and process the repair routine's replies."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from crosstally.codes import INBOUND, OUTBOUND
from crosstally.functions.branches import is_plant_branch
from crosstally.functions.dates import timestamp_between
from crosstally.functions.logic import first_match
from crosstally.functions.text import (
    text_equals,
    normalize_text,
    normalize_columns,
    parse_int_or_zero,
)
from crosstally.operators.items import (
    FINE,
    ITEM_KEY,
    ItemReconciliation,
    get_min_verdict_per_item,
)
from crosstally.operators.joins import join_lookup
from crosstally.operators.ordering import with_rank
from crosstally.parameters import validate_choice

# Argument values accepted by the repair routine: wildcard, integration kinds, directions, commands.
ALL = "TODOS"
INTEGRATE = "INTEGRAR"
REVERSE = "ESTORNAR"
INCOMING = "ENTRADA"
OUTGOING = "SAIDA"
PREVIEW = "PREVIEW"
EXECUTE = "EXECUTE"

# Columns in the declared reply schema.
RESULT_COLUMNS = (
    "seq",
    "message",
    "command",
    "integration_kind",
    "branch",
    "date_from",
    "date_to",
    "direction",
    "product",
    "doc_key",
    "item_no",
    "qty_pri",
)


@dataclass(frozen=True)
class RepairRequest:
    """Parameters for the repair routine. 'TODOS' and None apply no filter.

    ``branch`` is a plant or ERP code. Both dates are interpreted as midnight, so later times on
    ``date_to`` are excluded. For compatibility with existing callers, 'ENTRADA' selects both
    directions and 'SAIDA' neither; ``strict_direction`` makes each select only its own direction.
    """

    branch: str
    date_from: date | None = None
    date_to: date | None = None
    integration_kind: str = INTEGRATE
    direction: str = ALL
    product: str = ALL
    doc_key: str = ALL
    item_no: int | None = None
    command: str = PREVIEW
    errors_only: bool = True
    strict_direction: bool = False

    def __post_init__(self) -> None:
        validate_choice("integration_kind", self.integration_kind, INTEGRATE, REVERSE)
        validate_choice("direction", self.direction, ALL, INCOMING, OUTGOING)
        validate_choice("command", self.command, PREVIEW, EXECUTE)

    def narrow(self, reconciliation: ItemReconciliation) -> ItemReconciliation:
        """Filter headers and items to match the request, leaving the ledger unfiltered."""
        headers_df = reconciliation.headers.filter(
            col("direction").isin(self._directions())
            & timestamp_between("stock_date", self.date_from, self.date_to)
        )
        items_df = reconciliation.items
        if self.branch != ALL:
            headers_df = headers_df.filter(is_plant_branch("branch", self.branch))
        if self.doc_key != ALL:
            headers_df = headers_df.filter(text_equals("doc_key", self.doc_key))
        if self.product != ALL:
            items_df = items_df.filter(text_equals("product", self.product))
        if self.item_no is not None:
            items_df = items_df.filter(col("item_no") == self.item_no)
        return replace(
            reconciliation,
            headers=headers_df,
            items=items_df,
            selective=self.branch != ALL,
        )

    def selects_everything(self) -> bool:
        """Return whether ``narrow`` keeps all headers and items."""
        return (
            self.branch == self.product == self.doc_key == ALL
            and (self.date_from, self.date_to, self.item_no) == (None, None, None)
            and self._directions() == [INBOUND, OUTBOUND]
        )

    def _directions(self) -> list[str]:
        all_directions = [INBOUND, OUTBOUND]
        if self.strict_direction:
            return {ALL: all_directions, INCOMING: [INBOUND], OUTGOING: [OUTBOUND]}[
                self.direction
            ]
        return [] if self.direction == OUTGOING else all_directions


def build_item_commands(items_df: DataFrame, request: RepairRequest) -> DataFrame:
    """Build one command per item, with the repair routine's nine arguments in call order."""

    def build_request_literals(
        *field_names: str, data_type: str = "string"
    ) -> list[Column]:
        return [
            lit(getattr(request, field_name)).cast(data_type).alias(field_name)
            for field_name in field_names
        ]

    return items_df.select(
        *build_request_literals("branch"),
        *build_request_literals("date_from", "date_to", data_type="date"),
        *build_request_literals("integration_kind", "direction", "product"),
        *ITEM_KEY,
        *build_request_literals("command"),
    )


def build_bulk_command(spark: SparkSession, request: RepairRequest) -> DataFrame:
    """Build a single command that delegates item selection to the repair routine."""
    selection_df = spark.range(1, numPartitions=1).select(
        lit(request.doc_key).alias("doc_key"),
        lit(request.item_no).cast("int").alias("item_no"),
    )
    return build_item_commands(selection_df, request)


def filter_replies_by_commands(
    replies_df: DataFrame, commands_df: DataFrame
) -> DataFrame:
    """Return the replies that match one of the commands."""
    normalized_keys = {
        f"_{col_name}": normalize_text(col_name)
        for col_name in ("doc_key", "command", "integration_kind")
    }
    normalized_keys |= {
        f"_{col_name}": col(col_name).cast("timestamp_ntz")
        for col_name in ("date_from", "date_to")
    }
    join_keys = [*normalized_keys, "item_no"]
    command_keys_df = commands_df.withColumns(normalized_keys).select(*join_keys)
    return join_lookup(
        replies_df.withColumns(normalized_keys), command_keys_df, join_keys, "left_semi"
    ).drop(*normalized_keys)


def convert_replies_to_results(replies_df: DataFrame) -> DataFrame:
    """Project replies to ``RESULT_COLUMNS``, parsing the sequence number as an integer."""
    return replies_df.withColumn("seq", parse_int_or_zero("seq")).select(
        *RESULT_COLUMNS
    )


def find_invalid_sequences(replies_df: DataFrame) -> DataFrame:
    """Return replies whose ``seq`` is non-null but cannot be parsed as an integer."""
    return replies_df.filter(col("seq").isNotNull() & parse_int_or_zero("seq").isNull())


def rank_by_sequence(results_df: DataFrame) -> DataFrame:
    """Sort results by sequence number and add their rank as ``position``; ties share a rank.

    Most replies have sequence number 1, so a row hash is added to the sort key to avoid skew.
    """
    ranked_df = with_rank(results_df, "position", "seq").select(
        "position", *RESULT_COLUMNS
    )
    return ranked_df.orderBy("position", F.hash(*RESULT_COLUMNS))


def summarize_repair_outcomes(
    replies_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Count executed repair attempts per item and report whether the item still fails."""
    attempts_df = (
        replies_df.filter(text_equals("command", EXECUTE))
        .filter("doc_key IS NOT NULL AND item_no IS NOT NULL")
        .groupBy(*normalize_columns("doc_key"), "item_no")
        .agg(
            count_distinct("call_id").alias("calls"),
            F.min("called_at").alias("first_call"),
            F.max("called_at").alias("last_call"),
        )
    )
    min_verdicts_df = get_min_verdict_per_item(verdicts_df)
    verdict = col("verdict")
    state = first_match(
        {"unknown": verdict.isNull(), "fixed": verdict == FINE}, default="failing"
    )
    return attempts_df.join(min_verdicts_df, list(ITEM_KEY), "left").withColumn(
        "state", state
    )
