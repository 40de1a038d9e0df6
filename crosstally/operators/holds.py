"""Identify documents that are currently on hold for posting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit, when

from crosstally.codes import WAITING
from crosstally.functions.text import text_equals, normalize_columns
from crosstally.operators.messages import filter_plant_messages, with_document_key
from crosstally.operators.prechecks import MovementCheck, OrderCheck

BLOCKED = "blocked"
STILL_WAITING = "waiting"


def find_document_holds(
    ledger: DataFrame, orders: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return the ``doc_key`` of each document on hold, with the reason in ``hold``.

    A document is 'blocked' if it has a blocking movement or a closed order. Otherwise it is
    'waiting' if it still has a queued message, which would cause a duplicate posting.
    """
    blocking_movements = ledger.filter(MovementCheck().condition()).select(
        *normalize_columns("doc_key")
    )
    closed_orders = orders.filter(OrderCheck().condition()).select(
        *normalize_columns("doc_key")
    )
    queued_messages = with_document_key(
        filter_plant_messages(queue).filter(text_equals("status", WAITING))
    )
    return (
        blocking_movements.union(closed_orders)
        .withColumn("blocked", lit(True))
        .union(queued_messages.select("doc_key", lit(False)))
        .groupBy("doc_key")
        .agg(when(bool_or("blocked"), BLOCKED).otherwise(STILL_WAITING).alias("hold"))
    )
