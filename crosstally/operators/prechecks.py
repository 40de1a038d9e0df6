"""Pre-integration checks for blocking ledger movements and closed production orders."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from crosstally.functions.dates import date_string_between, extract_year_month
from crosstally.functions.logic import all_of, first_match
from crosstally.functions.text import (
    contains,
    text_equals,
    normalize_columns,
    is_filled,
)
from crosstally.operators.corrections import Correction, soft_delete_assignments
from crosstally.operators.joins import join_lookup
from crosstally.operators.ledger import is_not_deleted, is_active_movement

# The observation known to block an integration, and the movement code that is exempt from it.
BLOCKING_OBSERVATION = "ORIGEM.PLEA001"
EXEMPT_MOVEMENT = "998"

# Product code of maintenance orders, which belong to another process and must not be modified.
MAINTENANCE = "MANUTENCAO"

END_DATE_COLUMNS = ("planned_end", "actual_end")

_BLOCKER_COUNT_COLUMNS = ("blocking_movements", "blocking_orders")


@dataclass(frozen=True)
class Scope:
    """Filters on ERP branch and issue date range. Unset fields apply no filter."""

    branch: str | None = None
    date_from: date | None = None
    date_to: date | None = None

    def limits(self) -> list[Column]:
        predicates = [] if self.branch is None else [text_equals("branch", self.branch)]
        if self.date_from or self.date_to:
            date_range = (self.date_from or date.min, self.date_to or date.max)
            predicates.append(date_string_between("issued_on", *date_range))
        return predicates


@dataclass(frozen=True)
class MovementCheck(Scope):
    """Match active movements with ``observation``, or any observation if ``any_note`` is set."""

    spared_code: str = EXEMPT_MOVEMENT
    observation: str = BLOCKING_OBSERVATION
    any_note: bool = False

    def condition(self) -> Column:
        has_observation = is_filled("observation")
        if not self.any_note:
            has_observation = text_equals("observation", self.observation)
        is_exempt = contains("mv_code", self.spared_code)
        return all_of(
            [*self.limits(), has_observation, is_active_movement(), ~is_exempt]
        )

    def correction(self) -> Correction:
        """Build a correction that soft-deletes the matching movements."""
        return Correction("stock_ledger", self.condition(), soft_delete_assignments())


@dataclass(frozen=True)
class OrderCheck(Scope):
    """Match non-deleted orders with an actual end date, or either one if ``any_date`` is set."""

    spared_product: str = MAINTENANCE
    any_date: bool = False

    def condition(self) -> Column:
        is_closed = reduce(
            or_, map(is_filled, END_DATE_COLUMNS if self.any_date else ["actual_end"])
        )
        return all_of(
            [
                *self.limits(),
                is_closed,
                is_not_deleted(),
                ~text_equals("product", self.spared_product),
            ]
        )

    def correction(self) -> Correction:
        """Build a correction that reopens the matching orders by clearing both end dates."""
        assignments = dict.fromkeys(END_DATE_COLUMNS, lit(""))
        return Correction("production_orders", self.condition(), assignments)


def get_movements_with_observation(ledger_df: DataFrame) -> DataFrame:
    """Return distinct active movements with any observation, flagging the known blocker."""
    return (
        ledger_df.filter(MovementCheck(any_note=True).condition())
        .select("record_id", "branch", "issued_on", "doc_key", "observation")
        .distinct()
        .withColumn("known_blocker", text_equals("observation", BLOCKING_OBSERVATION))
    )


def get_orders_with_end_date(orders_df: DataFrame) -> DataFrame:
    """Return non-deleted orders with an end date; ``dates_set`` indicates which dates are set."""
    has_planned_end, has_actual_end = map(is_filled, END_DATE_COLUMNS)
    dates_set = first_match(
        {"both": has_planned_end & has_actual_end, "planned": has_planned_end},
        default="actual",
    )
    return orders_df.filter(OrderCheck(any_date=True).condition()).select(
        "record_id",
        "order_id",
        "branch",
        "issued_on",
        "doc_key",
        *END_DATE_COLUMNS,
        dates_set.alias("dates_set"),
    )


def summarize_monthly_readiness(
    ledger_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Count the blockers for every branch and month that has non-deleted records."""
    group_keys = (
        *normalize_columns("branch"),
        extract_year_month("issued_on").alias("month"),
    )
    counts_df = _count_blockers(
        ledger_df.filter(is_not_deleted()),
        orders_df.filter(is_not_deleted()),
        *group_keys,
    )
    return counts_df.withColumn("ready", is_unblocked())


def with_document_blockers(
    df: DataFrame, ledger_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Add the counts of blocking movements and closed orders for each row's ``doc_key``."""
    counts_df = _count_blockers(
        ledger_df.filter(MovementCheck().condition()),
        orders_df.filter(OrderCheck().condition()),
        *normalize_columns("doc_key"),
    )
    return join_lookup(df, counts_df, ["doc_key"]).fillna(
        0, list(_BLOCKER_COUNT_COLUMNS)
    )


def is_unblocked() -> Column:
    return all_of(col(count_col) == 0 for count_col in _BLOCKER_COUNT_COLUMNS)


def _count_blockers(
    ledger_df: DataFrame, orders_df: DataFrame, *group_keys: Column
) -> DataFrame:
    """Count the distinct blocking movements and orders in each group.

    Non-blocking records get a null ID, so they are deduplicated before the shuffle.
    """

    def select_blocker_ids(
        df: DataFrame, condition: Column, is_order: bool
    ) -> DataFrame:
        blocker_id = when(condition, col("record_id")).alias("record_id")
        return df.select(*group_keys, lit(is_order).alias("is_order"), blocker_id)

    movements_df = select_blocker_ids(ledger_df, MovementCheck().condition(), False)
    records_df = movements_df.union(
        select_blocker_ids(orders_df, OrderCheck().condition(), True)
    ).distinct()
    return records_df.groupBy(*records_df.columns[: len(group_keys)]).agg(
        expr("count(record_id) FILTER (WHERE NOT is_order) AS blocking_movements"),
        expr("count(record_id) FILTER (WHERE is_order) AS blocking_orders"),
    )
