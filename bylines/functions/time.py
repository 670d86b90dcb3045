"""Time handling.  Every time metric works on UTC wall-clock values, so results
never depend on the session time zone.

Each helper returns a SQL expression over a column name, so a whole projection
can be sent to Spark in one call (``selectExpr``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: English weekday names, Monday first (weekday number 1) to Sunday (7).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_wall_clock_sql(column: str, data_type: T.DataType) -> str:
    """SQL: a time column as ``timestamp_ntz`` holding the UTC wall clock.

    Zone-less input is taken as UTC already.  A ``timestamp`` (an instant) is
    converted through its microseconds since the epoch; casting it would use
    the session time zone instead.
    """
    if isinstance(data_type, T.TimestampNTZType):
        return column
    if isinstance(data_type, T.TimestampType):
        seconds = f"CAST(unix_micros({column}) AS DECIMAL(24, 0)) / 1000000"
        return f"{EPOCH_NTZ_SQL} + make_dt_interval(0, 0, 0, {seconds})"
    raise TypeError(f"not a time type: {data_type.simpleString()}")


def epoch_micros_sql(ts: str) -> str:
    """SQL: microseconds since the epoch of a UTC wall-clock ``timestamp_ntz``."""
    return f"timestampdiff(MICROSECOND, {EPOCH_NTZ_SQL}, {ts})"


def effective_time_sql(published: str = "published_time", crawled: str = "crawl_time") -> str:
    """SQL: publication time, or crawl time when publication time is missing."""
    return f"coalesce({published}, {crawled})"


def weekday_number_sql(ts: str) -> str:
    """SQL: 1 for Monday to 7 for Sunday, of a UTC wall-clock timestamp."""
    return f"CAST(weekday(CAST({ts} AS DATE)) + 1 AS INT)"


def weekday_name_sql(number: str) -> str:
    """SQL: English full weekday name of a weekday number (1 = Monday)."""
    names = ", ".join(f"'{n}'" for n in WEEKDAY_NAMES)
    return f"element_at(array({names}), {number})"


def iso_date_sql(ts: str) -> str:
    """SQL: UTC calendar date as ``yyyy-MM-dd``."""
    return f"CAST(CAST({ts} AS DATE) AS STRING)"


def week_start_sql(ts: str) -> str:
    """SQL: Monday (a ``date``) of the UTC week holding ``ts``."""
    return f"date_sub(CAST({ts} AS DATE), weekday(CAST({ts} AS DATE)))"


def utc_wall_clock(column: str, data_type: T.DataType) -> Column:
    return F.expr(utc_wall_clock_sql(column, data_type))


def effective_time(published: str = "published_time", crawled: str = "crawl_time") -> Column:
    return F.expr(effective_time_sql(published, crawled))


def weekday_number(ts: str) -> Column:
    return F.expr(weekday_number_sql(ts))


def weekday_name(number: str) -> Column:
    return F.expr(weekday_name_sql(number))


def iso_date(ts: str) -> Column:
    return F.expr(iso_date_sql(ts))


def week_start(ts: str) -> Column:
    return F.expr(week_start_sql(ts))
