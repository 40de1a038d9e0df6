"""Test helpers for building small extracts and comparing results as multisets of rows."""

import importlib.util
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from crosstally.sources.schemas import INPUT_TABLES, SCHEMAS

DEFAULT_DATE = datetime(2023, 3, 1)


def make_header(doc_key: str, **overrides) -> dict:
    defaults = {
        "mv_type": "T410",
        "branch": "220",
        "stock_date": DEFAULT_DATE,
        "moved_on": DEFAULT_DATE,
        "doc_no": "1",
    }
    return {"doc_key": doc_key, **defaults, **overrides}


def line(doc_key: str, **overrides) -> dict:
    defaults = {
        "item_no": 1,
        "sub_item": 0,
        "product": "P1",
        "qty_pri": 10,
        "qty_aux": 2,
    }
    return {"doc_key": doc_key, **defaults, **overrides}


def movement(record_id: int, doc_key: str | None, **overrides) -> dict:
    """Build a ledger posting that reconciles with ``line(doc_key)`` and ``make_header(doc_key)``."""
    defaults = {
        "branch": "0103",
        "product": "E1",
        "mv_code": "010",
        "mv_class": "PR0",
        "unit": "KG",
        "issued_on": "20230301",
        "qty": 10,
        "qty_aux": 2,
        "pair_key": " ",
        "item_txt": "0001",
        "order_id": " ",
        "reversed": " ",
        "observation": " ",
        "deleted": " ",
        "deleted_id": 0,
        "inserted_at": DEFAULT_DATE,
    }
    return {"record_id": record_id, "doc_key": doc_key, **defaults, **overrides}


def make_order(record_id: int, doc_key: str, **overrides) -> dict:
    """Build a production order that is closed by default."""
    defaults = {
        "order_id": "O1",
        "branch": "0103",
        "product": "E1",
        "issued_on": "20230301",
        "planned_end": " ",
        "actual_end": "20230302",
        "deleted": " ",
    }
    return {"record_id": record_id, "doc_key": doc_key, **defaults, **overrides}


def message(record_id: int, doc_key: str = "D1", **overrides) -> dict:
    defaults = {
        "status": "1",
        "payload": f'{{"doc":"{doc_key}"}}',
        "imported_on": "20231027",
        "imported_at": "12:00",
        "origin": "PLANT",
        "interface": "RAA01",
        "branch": "0102",
    }
    return {"record_id": record_id, **defaults, **overrides}


MASTER_DATA = {
    "movement_types": [
        {"mv_type": "T410", "integrates": "S", "profile": "ABT0104"},
        {"mv_type": "T817", "integrates": "S", "profile": "ABT0103"},
    ],
    "product_map": [{"record_id": 1, "legacy": "P1", "erp_code": "E1", "deleted": " "}],
}


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])

    def coerce_value(name: str, value):
        is_decimal = name in schema.names and pa.types.is_decimal(
            schema.field(name).type
        )
        return Decimal(str(value)) if is_decimal and value is not None else value

    return pa.Table.from_pylist(
        [{k: coerce_value(k, v) for k, v in row.items()} for row in rows], schema
    )


def write_extract(folder: Path, **tables: list[dict]) -> str:
    for table in INPUT_TABLES:
        append_stream_file(folder, table, tables.get(table, []))
    return str(folder)


def append_stream_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(table, rows), table_dir / f"_{filename}")
    (table_dir / f"_{filename}").rename(table_dir / filename)


def stored(folder: Path | str, table: str) -> pa.Table:
    return pq.read_table(Path(folder) / f"{table}.parquet")


def run_duckdb_query(sql: str, *folders: Path | str) -> pa.Table:
    """Run SQL in DuckDB, reading each table from the last folder that contains it."""
    with duckdb.connect() as connection:
        for folder in folders:
            for path in Path(folder).glob("*.parquet"):
                files = path / "**/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE OR REPLACE VIEW {path.stem} AS FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL that defines a job's result, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    module = (
        importlib.import_module(module_name)
        if importlib.util.find_spec(module_name)
        else None
    )
    return getattr(module, job.__name__.upper(), None)


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def count_rows_by_value(result: DataFrame | pa.Table, *columns: str) -> Counter:
    def round_if_float(value):
        return float(f"{value:.11g}") if isinstance(value, float) else value

    return Counter(
        tuple(round_if_float(row[c]) for c in columns or row) for row in records(result)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts = count_rows_by_value(actual)
    expected_counts = count_rows_by_value(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nmissing: {missing[:5]}"


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a folder, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
