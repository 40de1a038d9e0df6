"""Schema definitions and validation for the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TIMESTAMP_TYPE = TimestampNTZType()
_ID_TYPE = LongType()
_INTEGER_TYPE = IntegerType()
_PLANT_QUANTITY_TYPE = DecimalType(15, 3)
_LEDGER_QUANTITY_TYPE = DecimalType(18, 6)


def _table(columns: str, **types: DataType) -> StructType:
    """Build a schema from space-separated column names. Types default to string."""
    return StructType(
        [StructField(c, types.get(c, StringType())) for c in columns.split()]
    )


_ITEMS_SCHEMA = _table(
    "doc_key item_no sub_item product qty_pri qty_aux",
    item_no=_INTEGER_TYPE,
    sub_item=_INTEGER_TYPE,
    qty_pri=_PLANT_QUANTITY_TYPE,
    qty_aux=_PLANT_QUANTITY_TYPE,
)

SCHEMAS = {
    "stock_ledger": _table(
        "record_id branch product mv_code mv_class unit issued_on qty qty_aux pair_key doc_key "
        "item_txt order_id reversed observation deleted deleted_id inserted_at",
        record_id=_ID_TYPE,
        qty=_LEDGER_QUANTITY_TYPE,
        qty_aux=_LEDGER_QUANTITY_TYPE,
        deleted_id=_ID_TYPE,
        inserted_at=_TIMESTAMP_TYPE,
    ),
    "production_orders": _table(
        "record_id order_id branch product issued_on planned_end actual_end doc_key deleted",
        record_id=_ID_TYPE,
    ),
    "integration_queue": _table(
        "record_id status return_text payload imported_on imported_at origin interface branch "
        "processed_at",
        record_id=_ID_TYPE,
        return_text=BinaryType(),
        processed_at=_TIMESTAMP_TYPE,
    ),
    "inbound_headers": _table(
        "doc_key mv_type branch stock_date moved_on doc_no",
        stock_date=_TIMESTAMP_TYPE,
        moved_on=_TIMESTAMP_TYPE,
    ),
    "outbound_headers": _table(
        "doc_key mv_type branch stock_date", stock_date=_TIMESTAMP_TYPE
    ),
    "inbound_items": _ITEMS_SCHEMA,
    "outbound_items": _ITEMS_SCHEMA,
    "repair_replies": _table(
        "call_id called_at seq message command integration_kind branch date_from date_to "
        "direction product doc_key item_no qty_pri",
        call_id=_ID_TYPE,
        called_at=_TIMESTAMP_TYPE,
        date_from=_TIMESTAMP_TYPE,
        date_to=_TIMESTAMP_TYPE,
        item_no=_INTEGER_TYPE,
        qty_pri=DoubleType(),
    ),
    "registered_events": _table(
        "event_id run_id event_ts doc_key event_type profile operation",
        event_id=_ID_TYPE,
        event_ts=_TIMESTAMP_TYPE,
    ),
    "correction_log": _table(
        "entry_id table_name record_id column_name old_value new_value",
        entry_id=_ID_TYPE,
        record_id=_ID_TYPE,
    ),
    "product_map": _table("record_id legacy erp_code deleted", record_id=_ID_TYPE),
    "products": _table("product description"),
    "product_refs": _table("product sex"),
    "movement_types": _table("mv_type integrates profile"),
}
INPUT_TABLES = tuple(SCHEMAS)

# Journal of corrections, stored alongside the corrected tables.
SCHEMAS["journal"] = _table(
    "table_name record_id column_name old_value new_value", record_id=_ID_TYPE
)

# Commands published by the item repair job for the repair routine to execute.
SCHEMAS["commands"] = _table(
    "branch date_from date_to integration_kind direction product doc_key item_no command",
    date_from=DateType(),
    date_to=DateType(),
    item_no=_INTEGER_TYPE,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def validate_schemas(actual_schemas: Iterable[tuple[str, StructType]]) -> None:
    """Raise a single ``SchemaError`` listing all missing columns and type mismatches, if any."""
    errors = []
    for table, schema in actual_schemas:
        actual_types = {field.name.lower(): field.dataType for field in schema}
        for field in SCHEMAS[table]:
            if field.name not in actual_types:
                errors.append(f"{table}.{field.name} is missing")
            elif actual_types[field.name] != field.dataType:
                errors.append(
                    f"{table}.{field.name} is {actual_types[field.name].simpleString()}, "
                    f"not {field.dataType.simpleString()}"
                )
    if errors:
        raise SchemaError("; ".join(errors))
