"""Helpers for dates and times, which the ERP stores as text. None use the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, rtrim

from crosstally.functions.text import normalize_text

# The ERP database interprets a blank date as this value.
BLANK_DATE = date(1900, 1, 1)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600

_DATE_PATTERN = r"\A(?!0000)[0-9]{8} *\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9] *\z"
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01'"


def day_text(value: date) -> str:
    """Format a Python date in the ERP's yyyyMMdd format."""
    return f"{value.year:04}{value.month:02}{value.day:02}"


def format_date(name: str) -> Column:
    """Format a date or timestamp column as yyyyMMdd."""
    return expr(f"replace(string(date({name})), '-')")


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def parse_date(name: str) -> Column:
    """Parse a yyyyMMdd string as a date, or return null if it is invalid."""
    return expr(_parse_date_sql(name))


def parse_date_or_default(name: str) -> Column:
    """Like ``parse_date``, but return ``BLANK_DATE`` for a blank string."""
    return expr(f"if(rtrim({name}) = '', DATE '{BLANK_DATE}', {_parse_date_sql(name)})")


def parse_timestamp(date_col: str, time_col: str) -> Column:
    """Combine a yyyyMMdd date and an HH:MM time into a timestamp, or null if either is invalid."""
    return expr(
        f"CASE WHEN {date_col} RLIKE r'{_DATE_PATTERN}' AND {time_col} RLIKE r'{_TIME_PATTERN}' "
        f"THEN try_cast(concat({_iso_date_sql(date_col)}, ' ', {time_col}) AS TIMESTAMP_NTZ) END"
    )


def timestamp_between(
    name: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp is between midnight on the two dates, inclusive.

    Later times on ``end_date`` are excluded. A bound of None is ignored, and with no bounds even a
    null timestamp matches.
    """
    predicates = (
        [f"{name} >= TIMESTAMP_NTZ '{start_date.isoformat()}'"] if start_date else []
    )
    predicates += (
        [f"{name} <= TIMESTAMP_NTZ '{end_date.isoformat()}'"] if end_date else []
    )
    return expr(" AND ".join(predicates) or "true")


def date_string_between(name: str, start_date: date, end_date: date) -> Column:
    """Check whether a date string, valid or not, is lexicographically between two dates.

    The predicates on the raw column enable file skipping; "!" is the character after a space.
    """
    low = day_text(start_date)
    high = day_text(end_date)
    return (col(name) >= low) & (col(name) < high + "!") & (rtrim(name) <= high)


def truncate_to_month(name: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return expr(f"trunc(date({name}), 'month')")


def extract_year_month(name: str) -> Column:
    """Return the yyyyMM prefix of a date string without validating it."""
    return normalize_text(f"substr({name}, 1, 6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, starting from 0 at the Unix epoch."""
    return floor(seconds_between(expr(_EPOCH_SQL), timestamp) / bucket_seconds).cast(
        "bigint"
    )


def time_bucket_start(name: str, bucket_seconds: int) -> Column:
    """Convert a bucket index column to the bucket's start timestamp."""
    return expr(f"{_EPOCH_SQL} + CAST({name} * {bucket_seconds} AS INTERVAL SECOND)")


def _parse_date_sql(name: str) -> str:
    return f"CASE WHEN {name} RLIKE r'{_DATE_PATTERN}' THEN try_cast({_iso_date_sql(name)} AS DATE) END"


def _iso_date_sql(name: str) -> str:
    return f"concat_ws('-', substr({name}, 1, 4), substr({name}, 5, 2), substr({name}, 7, 2))"
