"""Helpers for building boolean, CASE WHEN and lookup expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated or stored."""
    return coalesce(condition, lit(False))


def first_match(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the key of the first rule whose condition is true, or ``default`` if none is."""
    (result, condition), *rest = rules.items()
    case_expr = when(condition, result)
    for result, condition in rest:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def map_codes(key_expr: str, mapping: Mapping[str | int, str]) -> Column:
    """Look up a column or SQL expression in a small literal map, returning null if not found."""
    entries = ", ".join(
        _sql_literal(part) for entry in mapping.items() for part in entry
    )
    return expr(f"try_element_at(map({entries}), {key_expr})")


def _sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
