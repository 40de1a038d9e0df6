"""DuckDB SQL reference queries for the key audits."""

from crosstally.functions.text_sql import blank, normalize_text, same


def _non_deleted_rows_sql(table: str) -> str:
    return f"(FROM {table} WHERE {blank('deleted')})"


def _duplicate_keys_sql(table: str, key: str, source: str | None = None) -> str:
    item_columns = (
        "item_no, sub_item" if table.endswith("_items") else "NULL::INT, NULL::INT"
    )
    return f"""
    SELECT '{table}', {normalize_text(key)}, {item_columns}, count(*), count(DISTINCT t)
    FROM {source or table} t WHERE NOT {blank(key)} GROUP BY ALL HAVING count(*) > 1"""


def _orphan_keys_sql(check_name: str, key: str, source: str, target: str) -> str:
    return f"""
    SELECT '{check_name}' AS check_name, {normalize_text(key)} AS key_text, count(*) AS row_count
    FROM {source} s ANTI JOIN {target} t ON {same(f"s.{key}", f"t.{key}")}
    WHERE NOT {blank(key)} GROUP BY ALL"""


_DUPLICATE_KEY_QUERIES = [
    _duplicate_keys_sql("inbound_headers", "doc_key"),
    _duplicate_keys_sql("outbound_headers", "doc_key"),
    _duplicate_keys_sql("inbound_items", "doc_key"),
    _duplicate_keys_sql("outbound_items", "doc_key"),
    _duplicate_keys_sql("products", "product"),
    _duplicate_keys_sql("product_refs", "product"),
    _duplicate_keys_sql("movement_types", "mv_type"),
    _duplicate_keys_sql("product_map", "legacy", _non_deleted_rows_sql("product_map")),
    _duplicate_keys_sql(
        "production_orders", "order_id", _non_deleted_rows_sql("production_orders")
    ),
]

KEY_AUDIT = f"""
SELECT * FROM ({" UNION ALL ".join(_DUPLICATE_KEY_QUERIES)})
    AS repeats(table_name, key_text, item_no, sub_item, row_count, distinct_rows)"""

_HEADER_TYPES = """(
SELECT mv_type FROM inbound_headers UNION ALL SELECT mv_type FROM outbound_headers)"""

REFERENCE_AUDIT = " UNION ALL ".join(
    [
        _orphan_keys_sql(
            "inbound_item_header", "doc_key", "inbound_items", "inbound_headers"
        ),
        _orphan_keys_sql(
            "inbound_header_items", "doc_key", "inbound_headers", "inbound_items"
        ),
        _orphan_keys_sql(
            "outbound_item_header", "doc_key", "outbound_items", "outbound_headers"
        ),
        _orphan_keys_sql(
            "outbound_header_items", "doc_key", "outbound_headers", "outbound_items"
        ),
        _orphan_keys_sql("header_type", "mv_type", _HEADER_TYPES, "movement_types"),
        _orphan_keys_sql(
            "ledger_order",
            "order_id",
            _non_deleted_rows_sql("stock_ledger"),
            _non_deleted_rows_sql("production_orders"),
        ),
    ]
)
