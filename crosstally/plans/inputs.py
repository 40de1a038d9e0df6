"""Input tables and builders for the item and pair reconciliations and the pre-posting checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crosstally.operators.holds import find_document_holds
from crosstally.operators.items import ItemReconciliation
from crosstally.operators.pairs import PairReconciliation
from crosstally.sources.extract import BOTH_DIRECTIONS, Extract

DOCUMENT_TABLES = (
    "inbound_headers",
    "inbound_items",
    "outbound_headers",
    "outbound_items",
)
ITEM_TABLES = (*DOCUMENT_TABLES, "movement_types", "product_map", "stock_ledger")
PAIR_TABLES = (
    "inbound_headers",
    "inbound_items",
    "product_refs",
    "products",
    "product_map",
    "stock_ledger",
)
RESEND_TABLES = (*PAIR_TABLES, "movement_types")
ERP_TABLES = ("stock_ledger", "production_orders", "integration_queue")


def load_document_holds(extract: Extract) -> DataFrame:
    return find_document_holds(*map(extract.table, ERP_TABLES))


def build_item_reconciliation(
    extract: Extract, directions: Sequence[str] = BOTH_DIRECTIONS
) -> ItemReconciliation:
    return ItemReconciliation(
        headers=extract.headers(directions),
        items=extract.items(directions),
        movement_types=extract.table("movement_types"),
        product_map=extract.table("product_map"),
        ledger=extract.table("stock_ledger"),
    )


def build_pair_reconciliation(extract: Extract) -> PairReconciliation:
    return PairReconciliation(
        headers=extract.table("inbound_headers"),
        items=extract.table("inbound_items"),
        product_refs=extract.table("product_refs"),
        products=extract.table("products"),
        product_map=extract.table("product_map"),
        ledger=extract.table("stock_ledger"),
    )
