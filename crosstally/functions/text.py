"""String comparison that matches both source systems by ignoring case and trailing spaces.

Accents and leading spaces are significant, and null is neither blank nor equal to anything.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rtrim, upper

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def normalize_text(name: str) -> Column:
    """Uppercase and right-trim a column for comparisons, joins and grouping."""
    return expr(f"upper(rtrim({name}))")


def normalize_columns(*names: str) -> list[Column]:
    """Normalize the given columns, keeping their names."""
    return [expr(f"upper(rtrim({name})) AS {name}") for name in names]


def normalize_literal(text: str) -> str:
    """Normalize a Python string, such as a job parameter, the same way as ``normalize_text``."""
    return text.rstrip(" ").upper()


def is_blank(name: str) -> Column:
    """Check whether the column is empty or contains only spaces."""
    return expr(f"rtrim({name}) = ''")


def is_filled(name: str) -> Column:
    """Check whether the column contains a non-space character."""
    return expr(f"rtrim({name}) <> ''")


def text_equals(name: str, text: str) -> Column:
    """Check whether the column equals ``text``, ignoring case and trailing spaces.

    For codes without letters the predicate includes a plain prefix match, which unlike a comparison
    of trimmed values can be pushed down to Parquet or a database.
    """
    text = normalize_literal(text)
    if _has_case(text):
        return normalize_text(name) == text
    return col(name).startswith(text) & (rtrim(name) == text)


def contains(name: str, text: str) -> Column:
    """Check whether the column contains ``text``, ignoring case."""
    return (upper(name) if _has_case(text) else col(name)).contains(text.upper())


def parse_int(name: str) -> Column:
    """Parse optionally signed ASCII digits as an int, ignoring outer spaces; null if invalid."""
    return expr(_parse_int_sql(name))


def parse_int_or_zero(name: str) -> Column:
    """Like ``parse_int``, but return 0 for a blank string, as the ERP database does."""
    return expr(f"if(rtrim({name}) = '', 0, {_parse_int_sql(name)})")


def _parse_int_sql(name: str) -> str:
    return (
        f"CASE WHEN {name} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({name} AS INT) END"
    )


def _has_case(text: str) -> bool:
    return text.lower() != text.upper()
