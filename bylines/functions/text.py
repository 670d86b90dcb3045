"""Word counting by the project's rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count_sql(text: str = "text") -> str:
    """SQL expression: number of words in the string column ``text``.

    The rule: delete every comma; an empty result counts 1 and a result made
    only of U+0020 spaces counts 0; otherwise drop trailing U+0020 spaces and
    count the pieces between single U+0020 spaces.  Leading or doubled spaces
    therefore add empty pieces, while tabs, newlines and no-break spaces do not
    separate words.

    Pieces are counted as ``spaces + 1`` rather than materialising a split
    array, so long texts cost a few linear passes and no per-word objects.
    ``rtrim`` with no trim string removes U+0020 only.  Null text gives null.
    """
    no_commas = f"replace({text}, ',', '')"
    trimmed = f"rtrim({no_commas})"
    spaces = f"octet_length({trimmed}) - octet_length(replace({trimmed}, ' ', ''))"
    return (f"CAST(CASE WHEN {no_commas} <> '' AND {trimmed} = '' THEN 0 "
            f"ELSE {spaces} + 1 END AS INT)")


def word_count(text: str = "text") -> Column:
    """Column: number of words in the string column named ``text``."""
    return F.expr(word_count_sql(text))
