"""Date and time arithmetic in UTC, independent of the session time zone.

Timestamp and date arguments are SQL expressions, such as column names.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def _period_sql(timestamp_expr: str, period: timedelta) -> str:
    return f"floor(unix_seconds({timestamp_expr}) / {period.total_seconds()}D)"


def period_number(timestamp_expr: str, period: timedelta) -> Column:
    """Return the number of full periods between the epoch and the timestamp. `period` must be in whole seconds."""
    return expr(_period_sql(timestamp_expr, period))


def utc_date_sql(timestamp_expr: str) -> str:
    return f"date_from_unix_date(int({_period_sql(timestamp_expr, DAY)}))"


def utc_date(timestamp_expr: str) -> Column:
    return expr(utc_date_sql(timestamp_expr))


def utc_hour(timestamp_expr: str) -> Column:
    return expr(f"int(pmod({_period_sql(timestamp_expr, HOUR)}, 24))")


def month_start(date_expr: str) -> Column:
    return expr(f"trunc({date_expr}, 'month')")


def month_number(date_expr: str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return expr(f"year({date_expr}) * 12 + month({date_expr})")


def whole_seconds(microseconds: Column) -> Column:
    """Convert a non-negative number of microseconds to seconds, rounding down."""
    return call_function("div", microseconds, lit(1_000_000))
