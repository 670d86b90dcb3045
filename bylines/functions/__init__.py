"""Column expressions shared by the operators.

They are built-in Spark SQL expressions, returned as SQL text (``*_sql``) so
that a projection costs one call into Spark, or as columns.  The exception is
:func:`name_key`, whose Unicode normalisation has no built-in form.
"""

from bylines.functions.names import WHITE_SPACE_CLASS, name_key, name_key_python
from bylines.functions.text import word_count, word_count_sql
from bylines.functions.time import (
    WEEKDAY_NAMES,
    effective_time,
    effective_time_sql,
    iso_date,
    iso_date_sql,
    utc_wall_clock,
    utc_wall_clock_sql,
    week_start,
    week_start_sql,
    weekday_name,
    weekday_name_sql,
    weekday_number,
    weekday_number_sql,
)

__all__ = [
    "WEEKDAY_NAMES",
    "WHITE_SPACE_CLASS",
    "effective_time",
    "effective_time_sql",
    "iso_date",
    "iso_date_sql",
    "name_key",
    "name_key_python",
    "utc_wall_clock",
    "utc_wall_clock_sql",
    "week_start",
    "week_start_sql",
    "weekday_name",
    "weekday_name_sql",
    "weekday_number",
    "weekday_number_sql",
    "word_count",
    "word_count_sql",
]
